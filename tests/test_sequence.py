import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import rows
from motorpool.operators.sequence import assign_chunks, ordered_scan


def _events(spark, n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    data = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)  # key 1 is hot
        t = base + dt.timedelta(minutes=rnd.randint(0, 50_000))
        val = None if rnd.random() < 0.3 else rnd.randint(-5, 9)
        data.append((key, t, i, val))
    return spark.createDataFrame(data, "k bigint, t timestamp, id bigint, v bigint")


def _brute(df):
    w = Window.partitionBy("k").orderBy("t", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("k", "t", "id", "v",
                     F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"),
                     F.sum(F.coalesce("v", F.lit(0))).over(upto).alias("run_v"),
                     F.last("v", ignorenulls=True).over(upto).alias("carry_v"))


def test_chunked_scan_equals_single_window(spark):
    df = _events(spark)
    got = ordered_scan(df, "k", ["t", "id"], prev=["v"], following=["t"], running=["v"],
                       carry=["v"], rows_per_chunk=7)
    got = got.select("k", "t", "id", "v", "prev_v", "next_t", "run_v", "carry_v")
    assert rows(got) == rows(_brute(df))


def test_scan_without_hot_keys_equals_single_window(spark):
    df = _events(spark, n=60, seed=9)
    got = ordered_scan(df, "k", ["t", "id"], prev=["v"], following=["t"], running=["v"],
                       carry=["v"], rows_per_chunk=10_000)
    got = got.select("k", "t", "id", "v", "prev_v", "next_t", "run_v", "carry_v")
    assert rows(got) == rows(_brute(df))


def test_chunks_stay_near_their_size_despite_a_stray_time(spark):
    df = _events(spark, n=500, seed=5)
    stray = spark.createDataFrame([(1, dt.datetime(1970, 1, 1), 500, 3)], df.schema)
    chunked, split = assign_chunks(df.unionByName(stray), "k", "t", rows_per_chunk=20)
    biggest = chunked.groupBy("k", "_chunk").count().agg(F.max("count")).first()[0]
    assert split and biggest <= 40
