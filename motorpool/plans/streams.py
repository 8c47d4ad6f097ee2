"""Streaming jobs over the table folder: each stream runs to the end of the available
files, is restarted once from its checkpoint, and its stored result is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.session import fresh_folder, use_utc
from motorpool.sources.files import read_parquet
from motorpool.sources.tables import (
    SALE_RECORDS_SCHEMA, VEHICLE_HISTORY_SCHEMA, locations, vehicles,
)
from motorpool.streaming import records, reports
from motorpool.streaming.sources import table_stream


def streaming_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily utilization report maintained by a stream of history files."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-utilization")
    for _ in range(2):  # the second start resumes from the checkpoint
        reports.maintain_utilization(table_stream(spark, source_dir, "vehicle_history"),
                                     f"{root}/totals", f"{root}/checkpoint")
    return reports.utilization_report_from_totals(
        spark, f"{root}/totals", vehicles(spark, source_dir), locations(spark, source_dir))


def streaming_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue growth maintained by a stream of sale record files."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-revenue")
    for _ in range(2):
        reports.maintain_monthly_revenue(table_stream(spark, source_dir, "sale_records"),
                                         f"{root}/totals", f"{root}/checkpoint")
    return reports.growth_report_from_totals(spark, f"{root}/totals")


def streaming_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct sale delivery once, from a stream of sale record files."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-sales-dedup")
    for _ in range(2):
        records.deduplicate_sales(table_stream(spark, source_dir, "sale_records"),
                                  f"{root}/out", f"{root}/checkpoint")
    return read_parquet(spark, f"{root}/out", SALE_RECORDS_SCHEMA,
                        SALE_RECORDS_SCHEMA.fieldNames())


def streaming_history_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every history interval, upserted from a stream."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-history-upsert")
    for _ in range(2):
        records.upsert_history(table_stream(spark, source_dir, "vehicle_history"),
                               f"{root}/store", f"{root}/checkpoint")
    return records.read_history_store(spark, f"{root}/store",
                                      VEHICLE_HISTORY_SCHEMA.fieldNames())


def streaming_late_history_window(spark: SparkSession, source_dir: str,
                                  lateness: str = "2 hours") -> DataFrame:
    """Hourly interval starts per location and status, closed after ``lateness``."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-hourly-status")
    for _ in range(2):
        records.hourly_status_counts(table_stream(spark, source_dir, "vehicle_history"),
                                     f"{root}/out", f"{root}/checkpoint", lateness)
    return read_parquet(spark, f"{root}/out")
