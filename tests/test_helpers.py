"""Small helpers: batch splits, parse spreading, version numbering."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from motorpool.plans.incremental import _batches
from motorpool.sources.files import current_version, publish_version


def _arrivals(spark):
    times = [None, dt.datetime(2023, 5, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 1)]
    return spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, t timestamp")


def test_batches_cover_every_row_once(spark):
    df = _arrivals(spark)
    for bounds in ([], ["2024-01-01"], ["2023-01-01", "2024-01-01", "2025-01-01"]):
        seen = []
        for cond in _batches(F.col("t"), bounds):
            seen += [r.id for r in df.where(cond).collect()]
        assert sorted(seen) == [0, 1, 2, 3], bounds
    first = _batches(F.col("t"), ["2024-01-01"])[0]
    assert sorted(r.id for r in df.where(first).collect()) == [0, 1]  # NULL arrives first


def test_versions_are_numbered_in_order(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    assert current_version(spark, store) is None
    first = publish_version(spark.range(3), store)
    second = publish_version(spark.range(5), store)
    assert first.endswith("version=0000000001") and second.endswith("version=0000000002")
    assert current_version(spark, store) == second
