"""Fleet revenue and utilization reporting on Spark DataFrames.

The package is organised by role:

* ``sources``   - table readers, file sinks, stages and extraction from stored pages
* ``functions`` - column expressions shared by the operators (time, numbers, markup)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - whole jobs that read a folder of tables and return a result
* ``streaming`` - Structured Streaming versions of the reports

Importing the package starts nothing; every function takes the caller's session
or DataFrames.
"""

__version__ = "0.1.0"
