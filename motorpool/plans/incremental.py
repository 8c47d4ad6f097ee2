"""Incremental and restartable report jobs.

* Monthly growth: each arriving batch stores its own monthly sums as a partition
  keyed by batch id (exact decimals), so re-running a batch replaces, never adds;
  report rows are rewritten only for months the batch touched and the next
  present month after each.
* Daily utilization: a batch names the report days it touched; only those day
  partitions are recomputed from the rows received so far and replaced.
* Backfill writes a range of report days in one job, leaving other days as they are.
* Monthly loads merge deliveries of history into a stored table and log what each one did.
* Resume reuses a committed enriched stage and ignores one left unfinished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.functions.numbers import MONEY_SUM_TYPE
from motorpool.functions.timing import day_of, month_start
from motorpool.operators.enrich import enrich_history
from motorpool.operators.growth import growth_from_totals
from motorpool.operators.utilization import daily_utilization, utilization_from_enriched
from motorpool.plans.schemas import GROWTH_SCHEMA, UTILIZATION_SCHEMA
from motorpool.session import cut_lineage, fresh_folder, use_utc
from motorpool.sources.deliveries import delivery_log, load_delivery, merge_deliveries
from motorpool.sources.files import (
    load_or_build_stage, path_exists, read_parquet, write_parquet,
)
from motorpool.sources.tables import history, locations, sale_records, vehicles
from motorpool.vocabulary import REPORT_COLUMNS

DEFAULT_SALE_BATCHES = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")
DEFAULT_HISTORY_BATCHES = ("2024-01-01 00:00:00", "2024-07-01 00:00:00")


def _batches(arrival, boundaries: Sequence[str]):
    """Filters splitting rows by ``arrival`` at ``boundaries``; NULL arrival goes first."""
    edges = [F.lit(b).cast("timestamp") for b in boundaries]
    if not edges:
        return [F.lit(True)]
    out = []
    for i in range(len(edges) + 1):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (arrival >= edges[i - 1])
        if i < len(edges):
            cond = cond & (F.coalesce(arrival < edges[i], F.lit(True)))
        else:
            cond = cond & arrival.isNotNull()
        out.append(cond)
    return out


# ---------------------------------------------------------------- monthly growth

def apply_sales_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> None:
    """Store one batch's monthly sums and refresh the affected report rows.

    Sums live in ``store/sums`` partitioned by batch id; the report in
    ``store/report`` partitioned by month (one row each).
    """
    sums_path, report_path = f"{store}/sums", f"{store}/report"
    batch_sums = (batch.groupBy(month_start("sale_date").alias("month_only"))
                  .agg(F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue_sum"))
                  .withColumn("batch_id", F.lit(batch_id)))
    write_parquet(batch_sums, sums_path, partition_by=["batch_id"], only_touched_partitions=True)
    touched = batch_sums.select("month_only").distinct()
    totals = (read_parquet(spark, sums_path).groupBy("month_only")
              .agg(F.sum("revenue_sum").cast("double").alias("revenue_sum")))
    report = growth_from_totals(totals)
    # Affected rows: touched months and the next present month after each of them.
    w = Window.orderBy(F.col("month_only").asc_nulls_first())
    flags = touched.select(F.col("month_only").alias("_tm"), F.lit(True).alias("_touched"))
    marked = report.join(flags, report["month_only"].eqNullSafe(flags["_tm"]), "left").drop("_tm")
    affected = marked.withColumn("_prev_touched", F.lag("_touched").over(w)).where(
        F.col("_touched").isNotNull() | F.col("_prev_touched").isNotNull())
    rows = affected.select(*GROWTH_SCHEMA.fieldNames()).withColumn(
        "month_key", F.coalesce(F.col("month_only").cast("string"), F.lit("none")))
    write_parquet(rows, report_path, partition_by=["month_key"], only_touched_partitions=True)


def read_growth_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored growth report of an incremental store."""
    path = f"{store}/report"
    if not path_exists(spark, path):
        return spark.createDataFrame([], GROWTH_SCHEMA)
    return read_parquet(spark, path).select(*GROWTH_SCHEMA.fieldNames())


def revenue_growth_incremental(spark: SparkSession, source_dir: str,
                               boundaries: Sequence[str] = DEFAULT_SALE_BATCHES) -> DataFrame:
    """Replay sale records in ``recorded_at`` order as batches, updating the report each time."""
    use_utc(spark)
    sales = sale_records(spark, source_dir)
    store = fresh_folder(spark, "growth-incremental")
    for i, cond in enumerate(_batches(F.col("recorded_at"), boundaries)):
        apply_sales_batch(spark, store, sales.where(cond), i)
    return read_growth_report(spark, store)


# ---------------------------------------------------------- daily utilization

def arrival_time():
    """When a history row was last written: its update time, else its creation time."""
    return F.greatest(F.col("created_at"), F.col("updated_at"))


def replace_report_days(report: DataFrame, store: str, days: DataFrame | None = None) -> None:
    """Replace the day partitions present in ``report``; other days stay as they are.

    ``days`` (created_date) may name all days that were recomputed. If the store holds one
    of them that now has no rows, the store is written anew without it.
    """
    spark = report.sparkSession
    if days is not None and path_exists(spark, store):
        report, held = cut_lineage(report), read_report(spark, store)
        same = lambda other: F.col("h.created_date").eqNullSafe(F.col(f"{other}.created_date"))
        emptied = (held.select("created_date").distinct().alias("h").join(days.alias("d"), same("d"), "left_semi")
                   .join(report.select("created_date").distinct().alias("r"), same("r"), "left_anti"))
        if not emptied.isEmpty():
            others = held.alias("h").join(days.alias("d"), same("d"), "left_anti")
            write_parquet(cut_lineage(others.unionByName(report)), store, partition_by=["created_date"])
            return
    write_parquet(report, store, partition_by=["created_date"], only_touched_partitions=True)


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily report with its declared schema and column order."""
    return read_parquet(spark, store, UTILIZATION_SCHEMA, REPORT_COLUMNS)


def recompute_days(received: DataFrame, vehicles_df: DataFrame, locations_df: DataFrame,
                   days: DataFrame) -> DataFrame:
    """Report rows of ``days`` (a one-column table of created dates, NULL allowed).

    The touched days' range is applied as a plain time filter as well, so the scan
    can skip row groups outside it; the semi-join then keeps exactly those days.
    """
    span = days.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"),
                    F.max(F.col("created_date").isNull().cast("int")).alias("nulls")).first()
    if span is not None and span["lo"] is not None:
        window = ((F.col("created_at") >= F.lit(span["lo"]).cast("timestamp"))
                  & (F.col("created_at") < F.date_add(F.lit(span["hi"]), 1).cast("timestamp")))
        if span["nulls"]:
            window = window | F.col("created_at").isNull()
        received = received.where(window)
    keyed = received.withColumn("_day", day_of("created_at"))
    chosen = keyed.join(F.broadcast(days.select(F.col("created_date").alias("_pick"))),
                        keyed["_day"].eqNullSafe(F.col("_pick")), "left_semi").drop("_day")
    return daily_utilization(chosen, vehicles_df, locations_df)


def utilization_incremental_days(spark: SparkSession, source_dir: str,
                                 boundaries: Sequence[str] = DEFAULT_HISTORY_BATCHES) -> DataFrame:
    """Replay history in arrival order; each batch recomputes only the days it touched."""
    use_utc(spark)
    hist, veh, loc = (history(spark, source_dir), vehicles(spark, source_dir),
                      locations(spark, source_dir))
    store = fresh_folder(spark, "utilization-incremental")
    conds = _batches(arrival_time(), boundaries)
    received_cond = F.lit(False)
    for cond in conds:
        received_cond = received_cond | cond
        batch = hist.where(cond)
        days = batch.select(day_of("created_at").alias("created_date")).distinct()
        replace_report_days(recompute_days(hist.where(received_cond), veh, loc, days), store, days)
    return read_report(spark, store)


def backfill_days(spark: SparkSession, source_dir: str, store: str,
                  from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """Write report days in [from_date, to_date) to ``store`` in one job.

    Only those day partitions are replaced; other days stay as they are. Without
    bounds the range covers every day of the history. Returns the stored report.
    """
    use_utc(spark)
    hist = history(spark, source_dir).withColumn("created_date", day_of("created_at"))
    in_range = F.col("created_date").isNotNull()
    if from_date is not None:
        in_range = in_range & (F.col("created_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        in_range = in_range & (F.col("created_date") < F.lit(to_date).cast("date"))
    chosen = hist.where(in_range)
    days = chosen.select("created_date")
    if path_exists(spark, store):
        days = days.unionByName(read_report(spark, store).where(in_range).select("created_date"))
    report = daily_utilization(chosen.drop("created_date"), vehicles(spark, source_dir), locations(spark, source_dir))
    replace_report_days(report, store, days.distinct())
    return read_report(spark, store)


def utilization_backfill_range(spark: SparkSession, source_dir: str,
                               from_date: str | None = None,
                               to_date: str | None = None) -> DataFrame:
    """Catch up a range of report days into a new store and return what it holds."""
    return backfill_days(spark, source_dir, fresh_folder(spark, "utilization-backfill"),
                         from_date, to_date)


def utilization_with_stage(spark: SparkSession, source_dir: str, stage: str) -> DataFrame:
    """The report from the enriched stage at ``stage``, building the stage only if needed."""
    use_utc(spark)
    enriched = load_or_build_stage(spark, stage, lambda: enrich_history(
        history(spark, source_dir), vehicles(spark, source_dir), locations(spark, source_dir)))
    return utilization_from_enriched(enriched)


def utilization_resume_from_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first run saves the enriched stage; the restarted run reuses it for the report."""
    stage = f"{fresh_folder(spark, 'utilization-stage')}/enriched"
    utilization_with_stage(spark, source_dir, stage).count()
    return utilization_with_stage(spark, source_dir, stage)


# ---------------------------------------------------------------- monthly deliveries

# What each month's updates insert, replace and repeat, given the ids of the months before.
HISTORY_MONTHLY_LOAD_SQL = """
WITH delivered AS (
  SELECT id, CAST(date_trunc('month', updated_at) AS DATE) AS delivery_month, count(*) AS n FROM vehicle_history GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivery_month NULLS FIRST) = 1 AS is_new FROM delivered
), counted AS (
  SELECT delivery_month, sum(n) AS received_rows, count(*) FILTER (is_new) AS inserted_ids, count(*) FILTER (NOT is_new) AS replaced_ids,
         sum(n) - count(*) AS ignored_rows
  FROM marked GROUP BY delivery_month
)
SELECT *, sum(inserted_ids) OVER (ORDER BY delivery_month NULLS FIRST) AS stored_rows FROM counted
"""


def history_monthly_load(spark: SparkSession, source_dir: str, store: str | None = None, merge_every: int = 6) -> DataFrame:
    """Load history month by month of its last update into ``store``, and log each delivery.

    The deliveries are first laid out by month in one pass, so that each load reads only its own
    rows. Rows without an update time come first. The table is merged after ``merge_every``
    deliveries and then whenever their number has doubled, so that all merges together write
    about twice the table, however many deliveries there are.
    """
    use_utc(spark)
    store, rows = store or fresh_folder(spark, "delivered-history"), history(spark, source_dir)
    by_month = rows.withColumn("delivery_month", month_start("updated_at"))
    arrived = fresh_folder(spark, "history-deliveries")
    write_parquet(by_month, arrived, partition_by=["delivery_month"])
    deliveries = read_parquet(spark, arrived, by_month.schema)
    months = [row[0] for row in deliveries.select("delivery_month").distinct().orderBy(F.asc_nulls_first("delivery_month")).collect()]
    for number, month in enumerate(months, 1):
        delivery = deliveries.where(F.col("delivery_month").eqNullSafe(F.lit(month).cast("date"))).select(*rows.columns)
        load_delivery(delivery, store, "id", "updated_at", month)
        if number == merge_every:
            merge_deliveries(spark, store, rows.schema, "id", "updated_at")
            merge_every *= 2
    return delivery_log(spark, store, rows.schema, "id")
