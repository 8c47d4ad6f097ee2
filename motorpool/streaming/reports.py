"""Daily utilization and monthly revenue kept current by streaming aggregations.

The aggregation state holds exact running sums per report key (integer seconds,
decimal money). In update mode each micro-batch emits the new totals of the keys
it changed; ``foreachBatch`` merges them into the stored totals. Utilization rewrites
only the months that hold an affected day; the few revenue totals are written as a new
version. Writing totals rather than increments makes a re-executed batch harmless.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorpool.functions.numbers import MONEY_SUM_TYPE
from motorpool.functions.timing import day_of, month_start, whole_seconds_between
from motorpool.operators.growth import growth_from_totals
from motorpool.operators.utilization import (
    finish_utilization, listed_vehicles, status_second_sums,
)
from motorpool.session import cut_lineage
from motorpool.sources.files import (
    path_exists, publish_version, read_current, read_parquet, write_parquet,
)
from motorpool.streaming.sources import run_to_end
from motorpool.vocabulary import REPORT_COLUMNS, REPORT_KEYS

TOTALS_KEYS = ("created_date", "vehicle_id", "location_id")


def _null_safe_keys(left: DataFrame, right: DataFrame, keys):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_totals(spark: SparkSession, changed: DataFrame, store: str, keys,
                  partition_col: str) -> None:
    """Overwrite the stored totals of ``changed`` keys, leaving other keys as they are.

    Only the partitions the change touches are rewritten.
    """
    if path_exists(spark, store):
        existing = read_parquet(spark, store, changed.schema, changed.columns)
        parts = changed.select(partition_col).distinct()
        existing = existing.join(F.broadcast(parts),
                                 _null_safe_keys(existing, parts, [partition_col]), "left_semi")
        kept = existing.join(changed, _null_safe_keys(existing, changed, keys), "left_anti")
        merged = cut_lineage(kept.unionByName(changed))
    else:
        merged = changed
    write_parquet(merged, store, partition_by=[partition_col], only_touched_partitions=True)


def maintain_utilization(history_stream: DataFrame, store: str, checkpoint: str) -> None:
    """Run the utilization stream over all available files, updating the stored totals.

    Totals are kept by day, vehicle id and location id, for all vehicles, so that they stay
    right when a vehicle's status or a name changes later.
    """
    spark = history_stream.sparkSession
    secs = whole_seconds_between("start_time", "end_time")
    totals = (history_stream.groupBy(day_of("created_at").alias("created_date"), *TOTALS_KEYS[1:])
              .agg(*status_second_sums(F.col("status"), secs)))

    def apply(batch: DataFrame, _epoch: int) -> None:
        monthly = batch.withColumn("report_month", F.trunc("created_date", "month"))
        upsert_totals(spark, monthly, store, TOTALS_KEYS, "report_month")

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def utilization_report_from_totals(spark: SparkSession, store: str, vehicles: DataFrame,
                                   locations: DataFrame) -> DataFrame:
    """The daily report from the stored second totals and the vehicles as they are now."""
    totals = read_parquet(spark, store).drop("report_month")
    veh = listed_vehicles(vehicles, columns=("vehicle_id", "vehicle_name", "license_plate_number"))
    named = totals.join(veh, "vehicle_id").join(locations.select("location_id", "location_name"),
                                                "location_id", "left")
    sums = named.groupBy(*REPORT_KEYS).agg(
        *[F.sum(c).alias(c) for c in totals.columns if c not in TOTALS_KEYS])
    return finish_utilization(sums).select(*REPORT_COLUMNS)


def maintain_monthly_revenue(sales_stream: DataFrame, store: str, checkpoint: str) -> None:
    """Run the sales stream over all available files, updating stored monthly sums."""
    spark = sales_stream.sparkSession
    totals = (sales_stream.groupBy(month_start("sale_date").alias("month_only"))
              .agg(F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue_sum")))

    def apply(batch: DataFrame, _epoch: int) -> None:
        # A new version beside the last one: a stop during the write leaves that in use.
        stored = read_current(spark, store, batch.schema)
        kept = stored.join(batch, _null_safe_keys(stored, batch, ["month_only"]), "left_anti")
        publish_version(kept.unionByName(batch), store)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def growth_report_from_totals(spark: SparkSession, store: str) -> DataFrame:
    """Monthly growth from the stored exact monthly sums."""
    schema = StructType().add("month_only", "date").add("revenue_sum", MONEY_SUM_TYPE)
    sums = read_current(spark, store, schema).select(
        "month_only", F.col("revenue_sum").cast("double").alias("revenue_sum"))
    return growth_from_totals(sums)
