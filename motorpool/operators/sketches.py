"""Approximate summaries, skew exposure, repeatable sampling and stand-in data.

Approximate distinct counts (HyperLogLog++) and quantiles (Greenwald-Khanna
summaries) merge partial states across tasks, so no group is ever gathered whole.
Random choices are hashes of a seed and a stable row identity, never of the
partition layout, so results repeat on any cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.functions.timing import day_of, hours_between, month_start

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *identity: Column) -> Column:
    """A repeatable draw in [0, 1) from the seed and the given identity columns."""
    h = F.xxhash64(F.lit(seed), *identity)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def approx_distinct_per_location_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per interval location and UTC start day."""
    return (history.groupBy("location_id", day_of("start_time").alias("day"))
            .agg(F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")))


def approx_duration_quantiles(history: DataFrame, accuracy: int = 10_000,
                              by: Sequence[str] = ("status",)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of interval hours per ``by`` group."""
    dur = hours_between("start_time", "end_time")
    rows = history.select(*by, dur.alias("_h")).where(F.col("_h").isNotNull())
    q = F.percentile_approx("_h", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_revenue_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of sale revenue per month."""
    rows = sales.where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.95], accuracy)
    return (rows.groupBy(month_start("sale_date").alias("month_only"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month_only", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_hitters(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows (ties to the smaller key) and their share of all rows.

    Counting is a partial/final aggregation; the top ``k`` is taken per task and
    merged (take-ordered), and the total is a scalar subquery.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(k)
    total = df.groupBy().agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rows").desc(), F.col(key).asc())).cast("int"))
    return ranked.select("rank", key, "rows", (F.col("rows") / total).alias("share"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int,
                     identity: Sequence[Column]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``identity`` must tell rows apart, copies included (for a file scan, the file
    name and row index), so the sample does not depend on partitioning.
    """
    return df.where(uniform(seed, *identity) < F.lit(fraction))


def synthetic_sales(spark: SparkSession, n: int, seed: int, as_of: str = "2024-12-31",
                    max_id: int = 1000, days_back: int = 365, low: float = 100.0,
                    high: float = 1000.0) -> DataFrame:
    """``n`` stand-in sales with uniform ids, dates and revenue, repeatable by seed.

    Row ``row_no`` draws sale_id in 1..max_id, sale_date in
    [as_of - days_back, as_of] and revenue in [low, high), each from its own hash.
    """
    rows = spark.range(0, n).withColumnRenamed("id", "row_no")
    rid = F.col("row_no")
    sale_id = (F.floor(uniform(seed, F.lit("sale_id"), rid) * F.lit(max_id)) + 1).cast("bigint")
    back = F.floor(uniform(seed, F.lit("sale_date"), rid) * F.lit(days_back + 1)).cast("int")
    revenue = F.lit(low) + F.lit(high - low) * uniform(seed, F.lit("revenue"), rid)
    return rows.select("row_no", sale_id.alias("sale_id"),
                       F.date_sub(F.lit(as_of).cast("date"), back).alias("sale_date"),
                       revenue.alias("revenue"))
