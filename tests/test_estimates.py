"""Queries without exact SQL: approximations within their error, clusters, page reports."""

import datetime as dt
import math

from pyspark.sql import functions as F

from frames import history_frame, rows, vehicles_frame
from motorpool.functions.timing import hours_between
from motorpool.operators import clusters, sketches
from motorpool.operators.utilization import daily_utilization
from motorpool.session import use_utc
from motorpool.sources.tables import history, sale_records


def test_approx_distinct_within_six_percent(spark, tables_dir):
    use_utc(spark)
    h = history(spark, tables_dir)
    approx = sketches.approx_distinct_per_location_day(h)
    exact = (h.groupBy("location_id", F.to_date("start_time").alias("day"))
             .agg(F.countDistinct("vehicle_id").alias("exact")))
    joined = approx.join(exact, [approx.location_id.eqNullSafe(exact.location_id),
                                 approx.day == exact.day])
    assert joined.count() == exact.count() == approx.count()
    worst = joined.select(F.max(F.abs(F.col("approx_vehicles") - F.col("exact"))
                                / F.col("exact"))).first()[0]
    assert worst <= 0.06


def _rank_ok(values, estimate, q):
    """The estimate's rank range among sorted values lies within 1% of n of q x n."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_duration_quantiles_rank_error(spark, tables_dir):
    use_utc(spark)
    h = history(spark, tables_dir)
    got = {r.status: r for r in sketches.approx_duration_quantiles(h).collect()}
    durations = {}
    for r in h.select("status", hours_between("start_time", "end_time").alias("d")).collect():
        if r.d is not None:
            durations.setdefault(r.status, []).append(r.d)
    assert set(got) == set(durations)
    for status, values in durations.items():
        row = got[status]
        assert row.n == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, est, q), (status, q)


def test_dwell_quantiles_per_location_rank_error(spark, tables_dir):
    use_utc(spark)
    h = history(spark, tables_dir)
    got = {(r.status, r.location_id): r for r in sketches.approx_duration_quantiles(
        h, by=("status", "location_id")).collect()}
    groups = {}
    for r in h.select("status", "location_id",
                      hours_between("start_time", "end_time").alias("d")).collect():
        if r.d is not None:
            groups.setdefault((r.status, r.location_id), []).append(r.d)
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key].n == len(values)
        assert _rank_ok(values, got[key].p50, 0.5) and _rank_ok(values, got[key].p90, 0.9)


def test_revenue_quantiles_rank_error(spark, tables_dir):
    use_utc(spark)
    s = sale_records(spark, tables_dir)
    got = {r.month_only: r for r in sketches.approx_revenue_quantiles(s).collect()}
    by_month = {}
    for r in s.select(F.trunc("sale_date", "month").alias("m"), "revenue").collect():
        if r.revenue is not None:
            by_month.setdefault(r.m, []).append(r.revenue)
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        assert got[m].n == len(values)
        assert _rank_ok(values, got[m].p50, 0.5) and _rank_ok(values, got[m].p95, 0.95)


def test_clusters_separate_distinct_behaviour(spark):
    use_utc(spark)
    # Made-up fleet for the test: renters, yard sitters and workshop regulars.
    mixes = {"rent": ("ONRENT", "YARD", 0.9), "idle": ("YARD", "ONRENT", 0.9),
             "ops": ("MAINTENANCE", "YARD", 0.9)}
    rows_, vehicles_, label = [], [], {}
    i = 0
    for group, (main, other, share) in mixes.items():
        for v in range(10):
            vid = 1000 * (list(mixes).index(group) + 1) + v
            label[vid] = group
            vehicles_.append((vid, "car", f"P{vid}", "YARD", 1, "2022-01-01 00:00:00", None, None))
            for month in (1, 2, 3):
                start = dt.datetime(2024, month, 1)
                main_s = int(100 * 3600 * share)
                rows_.append((i, vid, 1, main, start, start + dt.timedelta(seconds=main_s),
                              start, start, None))
                rows_.append((i + 1, vid, 1, other, start, start + dt.timedelta(
                    seconds=100 * 3600 - main_s), start, start, None))
                i += 2
    h = history_frame(spark, rows_)
    mix = clusters.monthly_mix(h, vehicles_frame(spark, vehicles_))
    got = {r.vehicle_id: r.cluster for r in clusters.cluster_vehicles(mix, k=3).collect()}
    assert set(got) == set(label)
    for group in mixes:
        assert len({got[v] for v in label if label[v] == group}) == 1
    assert len(set(got.values())) == 3
