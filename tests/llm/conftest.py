import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(autouse=True)
def package_for_workers(spark):
    """Python workers import the package from where the tests do."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", ROOT)


@pytest.fixture
def documents(spark):
    """A table of (doc_id, text) rows with columns whose names clash with those of results."""
    def make(rows):
        given = spark.createDataFrame([(i, t, "s1" if (i or 0) % 3 else None) for i, t in rows], "doc_id long, text string, source string")
        return given.selectExpr("*", "'x' as row", "1 as n_words", "2 as kept", "'y' as lang", "3 as component_id").repartition(3)
    return make
