"""Physical plans keep the properties the operators are built for."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from motorpool.operators import sketches, timeline
from motorpool.operators.utilization import daily_utilization, top_vehicles_by_rent_hours
from motorpool.session import use_utc
from motorpool.sources.tables import history, locations, vehicles
from motorpool.streaming import records
from motorpool.streaming.sources import table_stream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _no_slow_paths(plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_report_with_small_dimensions_has_one_shuffle(spark, tables_dir):
    use_utc(spark)
    df = daily_utilization(history(spark, tables_dir), vehicles(spark, tables_dir),
                           locations(spark, tables_dir))
    plan = _plan(df)
    _no_slow_paths(plan)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2


def test_monthly_top_k_limits_before_the_shuffle(spark, tables_dir):
    use_utc(spark)
    plan = _plan(top_vehicles_by_rent_hours(history(spark, tables_dir),
                                            vehicles(spark, tables_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_heavy_hitters_take_ordered(spark, tables_dir):
    plan = _plan(sketches.heavy_hitters(history(spark, tables_dir), "vehicle_id"))
    assert "TakeOrderedAndProject" in plan
    _no_slow_paths(plan)


def test_timelines_never_pair_rows(spark, tables_dir):
    use_utc(spark)
    h = history(spark, tables_dir)
    for df in (timeline.overlapping_intervals(h), timeline.rental_sessions(h),
               timeline.status_at_sale(spark.read.parquet(
                   os.path.join(tables_dir, "sale_records.parquet")), h),
               timeline.status_snapshot_daily(h)):
        _no_slow_paths(_plan(df))


def test_snapshot_fills_in_days_only_for_totals(spark, tables_dir):
    use_utc(spark)
    plan = _plan(timeline.status_snapshot_daily(history(spark, tables_dir)))
    # No shuffle or aggregation sees a row for each day that an interval lasts.
    assert plan.index("Generate explode(sequence(") < plan.index("Exchange")


def test_availability_groups_totals_and_not_vehicle_days(spark, tables_dir):
    use_utc(spark)
    plan = _plan(timeline.availability_daily(timeline.status_snapshot_daily(history(spark, tables_dir))))
    # Days are made from each status's totals, after the vehicles' intervals are resolved.
    assert "MapInArrow" in plan[plan.index("Generate explode(sequence("):]


def test_history_versions_are_compared_after_the_shuffle(spark, tables_dir):
    plan = _plan(timeline.current_intervals(history(spark, tables_dir)))
    # Before it, the sort of such an aggregation would hold a whole file split.
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_history_scan_reads_only_needed_columns(spark, tables_dir):
    df = history(spark, tables_dir).where(F.col("status") == "YARD").select("vehicle_id")
    plan = _plan(df)
    assert "ReadSchema: struct<vehicle_id:bigint,status:string>" in plan
    assert "EqualTo(status,YARD)" in plan


def test_hourly_window_drops_rows_after_lateness(spark):
    use_utc(spark)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pa.schema([("id", pa.int64()), ("vehicle_id", pa.int64()),
                        ("location_id", pa.int64()), ("status", pa.string()),
                        ("start_time", pa.timestamp("us", tz="UTC")),
                        ("end_time", pa.timestamp("us", tz="UTC")),
                        ("created_at", pa.timestamp("us", tz="UTC")),
                        ("updated_at", pa.timestamp("us", tz="UTC")),
                        ("deleted_at", pa.timestamp("us", tz="UTC"))])

    def land(name, starts):
        import datetime as dt
        ts = [dt.datetime(2024, 1, 1, h, m, tzinfo=dt.timezone.utc) for h, m in starts]
        n = len(ts)
        table = pa.table([list(range(n)), [1] * n, [7] * n, ["YARD"] * n, ts, ts, ts, ts,
                          [None] * n], schema=schema)
        pq.write_table(table, os.path.join(src, f"vehicle_history-{name}.parquet"))

    land("a", [(10, 5), (10, 10), (13, 30)])
    records.hourly_status_counts(table_stream(spark, src, "vehicle_history"), f"{out}/o",
                                 f"{out}/cp", "2 hours")
    land("b", [(10, 20), (12, 15)])  # 10:20 arrives after its hour closed
    records.hourly_status_counts(table_stream(spark, src, "vehicle_history"), f"{out}/o",
                                 f"{out}/cp", "2 hours")
    got = [(r.window_start.hour, r.location_id, r.status, r.intervals)
           for r in spark.read.parquet(f"{out}/o").collect()]
    assert got == [(10, 7, "YARD", 2)]
