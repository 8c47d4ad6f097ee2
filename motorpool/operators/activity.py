"""Per-vehicle and per-location activity summaries over raw history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.functions.timing import SECONDS_PER_HOUR, day_of, whole_seconds_between
from motorpool.operators.sequence import ordered_scan


def activity_span(history: DataFrame) -> DataFrame:
    """Rows, first and last start, last end and distinct active start days per vehicle."""
    return history.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"), F.max("end_time").alias("last_end"),
        F.countDistinct(day_of("start_time")).alias("active_days"))


def location_daily_vehicles(history: DataFrame) -> DataFrame:
    """Distinct vehicles and rows per interval location and UTC start day."""
    return (history.groupBy("location_id", day_of("start_time").alias("day"))
            .agg(F.countDistinct("vehicle_id").alias("vehicles"),
                 F.count(F.lit(1)).alias("rows")))


def outlier_days(history: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Vehicle days whose hours lie more than ``threshold`` population deviations from the mean.

    Day totals come from one aggregation, per-vehicle mean and deviation from a
    second over those day rows, joined back on the vehicle (one row per vehicle).
    """
    secs = whole_seconds_between("start_time", "end_time")
    days = (history.where(F.col("created_at").isNotNull())
            .groupBy("vehicle_id", day_of("created_at").alias("day"))
            .agg((F.coalesce(F.sum(secs), F.lit(0)) / F.lit(float(SECONDS_PER_HOUR)))
                 .alias("day_hours")))
    stats = days.groupBy("vehicle_id").agg(F.avg("day_hours").alias("_mean"),
                                           F.stddev_pop("day_hours").alias("_sd"))
    z = (F.col("day_hours") - F.col("_mean")) / F.col("_sd")
    return (days.join(stats, "vehicle_id")
            .where((F.col("_sd") > 0)
                   & (F.abs(F.col("day_hours") - F.col("_mean")) > F.lit(threshold) * F.col("_sd")))
            .select("vehicle_id", "day", "day_hours", z.alias("z")))


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Per url: the page id and time of its latest fetch (ties to the greater id) and fetch count."""
    pick = F.max(F.struct("fetched_at", "page_id")).alias("_m")
    return (pages.groupBy("url").agg(pick, F.count(F.lit(1)).alias("fetch_count"))
            .select("url", F.col("_m.page_id").alias("page_id"),
                    F.col("_m.fetched_at").alias("fetched_at"), "fetch_count"))


def refetch_changes(pages: DataFrame) -> DataFrame:
    """Every re-fetch of a page address compared with the previous fetch of that address.

    Fetches of a url are ordered by time (then page id) with the chunked ordered
    scan, so an address fetched very often is still split across tasks. Pages are
    compared by a 64-bit hash of their html, which keeps the scan narrow.
    """
    keyed = pages.select("url", "page_id", "fetched_at", F.xxhash64("html").alias("_h"))
    scanned = ordered_scan(keyed, "url", ["fetched_at", "page_id"], prev=["page_id", "_h"])
    return (scanned.where(F.col("prev_page_id").isNotNull())
            .select("url", "page_id", "fetched_at",
                    F.col("prev_page_id").alias("previous_page_id"),
                    (F.col("_h") != F.col("prev__h")).alias("changed")))
