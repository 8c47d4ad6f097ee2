"""Stored, incremental and streaming jobs end equal to a full batch run."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import rows
from motorpool.operators.growth import revenue_growth
from motorpool.operators.quality import quarantine_history, quarantine_sales
from motorpool.operators.sketches import bernoulli_sample, synthetic_sales
from motorpool.operators.utilization import daily_utilization
from motorpool.plans import incremental
from motorpool.session import use_utc
from motorpool.sources.files import (
    publish_version, read_csv, read_current, save_stage, stage_is_complete, write_csv,
)
from motorpool.sources.tables import (
    SALE_RECORDS_SCHEMA, history, locations, sale_records, vehicles,
)
from motorpool.streaming import records, reports
from motorpool.streaming.sources import table_stream


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split_table(src_dir, name, parts, dest):
    """Copy a table into ``parts`` files named like arriving batches."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _report(spark, d):
    return daily_utilization(history(spark, d), vehicles(spark, d), locations(spark, d))


def test_csv_round_trip_keeps_everything(spark, odd_dir):
    use_utc(spark)
    sales = sale_records(spark, odd_dir)
    out = os.path.join(_scratch(), "sales")
    write_csv(sales, out)
    assert rows(read_csv(spark, out, SALE_RECORDS_SCHEMA)) == rows(sales)


def test_stage_round_trip_and_commit_marker(spark, odd_dir):
    use_utc(spark)
    hist = history(spark, odd_dir)
    path = os.path.join(_scratch(), "stage")
    assert not stage_is_complete(spark, path)
    back = save_stage(hist, path)
    assert stage_is_complete(spark, path)
    assert back.schema == hist.schema and rows(back) == rows(hist)


def test_resume_ignores_an_unfinished_stage(spark, odd_dir):
    from motorpool.sources.files import current_version
    use_utc(spark)
    stage = os.path.join(_scratch(), "enriched")
    partial = os.path.join(stage, "version=0000000001")
    os.makedirs(partial)
    # A stopped run left a file but no commit marker.
    with open(os.path.join(partial, "part-00000.parquet"), "wb") as f:
        f.write(b"unfinished")
    got = incremental.utilization_with_stage(spark, odd_dir, stage)
    assert rows(got) == rows(_report(spark, odd_dir))
    committed = current_version(spark, stage)
    assert committed is not None and stage_is_complete(spark, committed)
    assert os.path.exists(os.path.join(partial, "part-00000.parquet"))
    again = incremental.utilization_with_stage(spark, odd_dir, stage)
    assert current_version(spark, stage) == committed
    assert rows(again) == rows(got)


def test_versioned_refresh_holds_only_the_last_run(spark, odd_dir):
    use_utc(spark)
    store = os.path.join(_scratch(), "store")
    report = revenue_growth(sale_records(spark, odd_dir))
    publish_version(report, store)
    publish_version(report, store)
    assert rows(read_current(spark, store, report.schema)) == rows(report)


def test_refresh_after_a_failed_run(spark, odd_dir):
    use_utc(spark)
    store = os.path.join(_scratch(), "store")
    report = revenue_growth(sale_records(spark, odd_dir))
    publish_version(report, store)
    # A run that died while writing leaves a version folder without its commit marker.
    broken = os.path.join(store, "version=0000000002")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"partial")
    assert rows(read_current(spark, store, report.schema)) == rows(report)
    publish_version(report, store)
    assert rows(read_current(spark, store, report.schema)) == rows(report)


def test_incremental_growth_equals_full(spark, odd_dir):
    use_utc(spark)
    sales = sale_records(spark, odd_dir)
    store = os.path.join(_scratch(), "growth")
    for i, cond in enumerate(incremental._batches(F.col("recorded_at"),
                                                  ["2023-09-01", "2024-03-01", "2024-08-15"])):
        incremental.apply_sales_batch(spark, store, sales.where(cond), i)
    incremental.apply_sales_batch(spark, store, sales.where(
        F.col("recorded_at") >= F.lit("2024-08-15").cast("timestamp")), 3)  # a repeated batch
    assert rows(incremental.read_growth_report(spark, store)) == rows(revenue_growth(sales))


def test_incremental_days_equal_full(spark, odd_dir):
    got = incremental.utilization_incremental_days(spark, odd_dir,
                                                   ["2023-06-01", "2024-02-01", "2024-10-01"])
    assert rows(got) == rows(_report(spark, odd_dir))


def test_backfill_replaces_only_its_days(spark, odd_dir):
    use_utc(spark)
    store = os.path.join(_scratch(), "report")
    full = _report(spark, odd_dir)
    incremental.replace_report_days(full.where(F.col("created_date").isNotNull()), store)
    stale = full.where(F.col("created_date") == F.lit("2024-03-05").cast("date")).withColumn(
        "vehicle_name", F.lit("stale"))
    incremental.replace_report_days(stale, store)
    fixed = full.where(F.col("created_date") == F.lit("2024-03-05").cast("date"))
    incremental.replace_report_days(fixed, store)
    assert rows(incremental.read_report(spark, store)) == rows(
        full.where(F.col("created_date").isNotNull()))


def test_streaming_utilization_restarts_without_loss(spark, odd_dir):
    use_utc(spark)
    src, root = _scratch(), _scratch()
    parts = _split_table(odd_dir, "vehicle_history", 3, _scratch())
    args = (f"{root}/totals", f"{root}/cp")
    for part in parts:  # each file lands, then the query is restarted
        os.link(part, os.path.join(src, os.path.basename(part)))
        reports.maintain_utilization(table_stream(spark, src, "vehicle_history"), *args)
    reports.maintain_utilization(table_stream(spark, src, "vehicle_history"), *args)
    veh, loc = vehicles(spark, odd_dir), locations(spark, odd_dir)
    got = reports.utilization_report_from_totals(spark, f"{root}/totals", veh, loc)
    assert rows(got) == rows(_report(spark, odd_dir))
    sold = veh.withColumn("status", F.lit("SOLD"))  # the report follows the vehicles as they are now
    assert reports.utilization_report_from_totals(spark, f"{root}/totals", sold, loc).isEmpty()


def test_streaming_revenue_and_dedup_restart(spark, odd_dir):
    use_utc(spark)
    src, root = _scratch(), _scratch()
    parts = _split_table(odd_dir, "sale_records", 2, _scratch())
    for part in parts:
        os.link(part, os.path.join(src, os.path.basename(part)))
        reports.maintain_monthly_revenue(table_stream(spark, src, "sale_records"),
                                         f"{root}/totals", f"{root}/cp")
        records.deduplicate_sales(table_stream(spark, src, "sale_records"), f"{root}/dedup",
                                  f"{root}/cp2")
    sales = sale_records(spark, odd_dir)
    assert rows(reports.growth_report_from_totals(spark, f"{root}/totals")) == rows(
        revenue_growth(sales))
    deduped = spark.read.schema(SALE_RECORDS_SCHEMA).parquet(f"{root}/dedup")
    assert rows(deduped) == rows(sales.dropDuplicates(["sale_id", "recorded_at"]))


def test_streaming_upsert_keeps_latest(spark, odd_dir):
    from motorpool.operators.versions import latest_version
    use_utc(spark)
    src, root = _scratch(), _scratch()
    parts = _split_table(odd_dir, "vehicle_history", 3, _scratch())
    for part in reversed(parts):  # arrival order must not matter
        os.link(part, os.path.join(src, os.path.basename(part)))
        records.upsert_history(table_stream(spark, src, "vehicle_history"), f"{root}/store",
                               f"{root}/cp", id_range=1000)
    hist = history(spark, odd_dir)
    got = records.read_history_store(spark, f"{root}/store", hist.columns)
    assert rows(got) == rows(latest_version(hist, ["id"], "updated_at"))


def test_quarantines_partition_their_input(spark, odd_dir):
    use_utc(spark)
    hist, sales = history(spark, odd_dir), sale_records(spark, odd_dir)
    valid, bad = quarantine_history(hist, vehicles(spark, odd_dir))
    assert valid.count() + bad.count() == hist.count()
    assert rows(valid.unionByName(bad.drop("reason"))) == rows(hist)
    valid, bad = quarantine_sales(sales)
    assert rows(valid.unionByName(bad.drop("reason"))) == rows(sales)
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "no_date", "placeholder_date", "no_revenue"}


def test_synthetic_sales_repeat_across_partitioning(spark):
    a = synthetic_sales(spark, 5000, seed=3)
    b = synthetic_sales(spark, 5000, seed=3).repartition(7)
    assert rows(a) == rows(b)
    stats = a.agg(F.min("sale_id"), F.max("sale_id"), F.min("sale_date"), F.max("sale_date"),
                  F.min("revenue"), F.max("revenue")).first()
    assert 1 <= stats[0] and stats[1] <= 1000
    assert str(stats[2]) >= "2023-12-31" and str(stats[3]) <= "2024-12-31"
    assert 100 <= stats[4] and stats[5] < 1000
    assert rows(synthetic_sales(spark, 50, seed=4)) != rows(synthetic_sales(spark, 50, seed=3))


@pytest.mark.parametrize("fraction", [0.01, 0.2])
def test_sample_is_repeatable_and_sized(spark, odd_dir, fraction):
    hist = spark.read.parquet(os.path.join(odd_dir, "vehicle_history.parquet"))
    ident = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    a = bernoulli_sample(hist, fraction, 42, ident).select(*hist.columns)
    b = bernoulli_sample(hist.repartition(5), fraction, 42, ident).select(*hist.columns)
    n, k = hist.count(), a.count()
    assert rows(a) == rows(b)
    sd = (n * fraction * (1 - fraction)) ** 0.5
    assert abs(k - n * fraction) <= 4 * sd


def test_command_line_runs_are_repeatable(spark, odd_dir):
    from motorpool import cli
    store = os.path.join(_scratch(), "store")
    first = cli.run(spark, ["refresh-utilization", "--tables", odd_dir, "--store", store])
    again = cli.run(spark, ["refresh-utilization", "--tables", odd_dir, "--store", store])
    assert first == again == _report(spark, odd_dir).count()
    days = os.path.join(_scratch(), "days")
    n = cli.run(spark, ["backfill-utilization", "--tables", odd_dir, "--store", days,
                        "--from", "2024-01-01", "--to", "2024-02-01"])
    only = _report(spark, odd_dir).where(
        (F.col("created_date") >= "2024-01-01") & (F.col("created_date") < "2024-02-01"))
    assert n == only.count()
