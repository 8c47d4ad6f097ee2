"""Whole jobs: each reads a folder of tables and returns its result as a DataFrame.

Jobs that must store their result write it under a fresh folder in the shared
location named by ``spark.checkpoint.dir`` and return what they read back.
"""
