"""Record-level streams: de-duplication, current-state upserts and hourly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.sources.files import read_keyed, upsert_latest
from motorpool.streaming.sources import run_to_end

ID_RANGE = 1_000_000


def deduplicate_sales(sales_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append each distinct (sale_id, recorded_at) once; seen keys live in the query state."""
    distinct = sales_stream.dropDuplicates(["sale_id", "recorded_at"])
    run_to_end(distinct.writeStream.format("parquet").option("path", out)
               .outputMode("append"), checkpoint)


def upsert_history(history_stream: DataFrame, store: str, checkpoint: str,
                   id_range: int = ID_RANGE) -> None:
    """Keep the latest version of every interval id in ``store``.

    Each micro-batch is merged by greatest ``updated_at`` (NULL oldest) into the
    id-range partitions it touches, so an older version arriving late never
    replaces a newer one and a repeated batch changes nothing.
    """
    spark = history_stream.sparkSession

    def apply(batch: DataFrame, _epoch: int) -> None:
        upsert_latest(spark, store, batch, "id", "updated_at", id_range)

    run_to_end(history_stream.writeStream.foreachBatch(apply), checkpoint)


def read_history_store(spark: SparkSession, store: str, columns) -> DataFrame:
    """The current-history store written by ``upsert_history``."""
    return read_keyed(spark, store, columns)


def hourly_status_counts(history_stream: DataFrame, out: str, checkpoint: str,
                         lateness: str = "2 hours") -> None:
    """Interval starts per hour, location and status; an hour closes ``lateness`` after it ends.

    Rows arriving after their hour has closed are dropped by the watermark.
    """
    counts = (history_stream.withWatermark("start_time", lateness)
              .groupBy(F.window("start_time", "1 hour"), "location_id", "status")
              .agg(F.count(F.lit(1)).alias("intervals"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "location_id", "status",
                      "intervals"))
    run_to_end(counts.writeStream.format("parquet").option("path", out).outputMode("append"),
               checkpoint)
