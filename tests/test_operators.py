"""Operators on small hand-built tables, odd rows included."""

import datetime as dt


from frames import history_frame, locations_frame, rows, sales_frame, vehicles_frame
from motorpool.operators import activity, network, quality, sketches, timeline, trends
from motorpool.operators.utilization import (
    top_vehicles_by_rent_hours, utilization_split_at_midnight,
)
from motorpool.operators.versions import duplicate_ids, latest_version
from motorpool.session import use_utc

T = dt.datetime


def _h(i, vehicle, status, start, end, location=1, created="start", updated="same",
       deleted=None):
    start = T.fromisoformat(start)
    end = T.fromisoformat(end) if end else None
    created = start if created == "start" else created
    updated = created if updated == "same" else updated
    return (i, vehicle, location, status, start, end, created, updated, deleted)


def _vehicles(spark, ids, status="YARD"):
    return vehicles_frame(spark, [(v, f"car {v}", f"P{v}", status, 1, "2022-01-01 00:00:00",
                                   None, None) for v in ids])


def test_latest_version_prefers_any_update_over_null(spark):
    use_utc(spark)
    h = history_frame(spark, [
        _h(1, 5, "YARD", "2024-01-01 00:00:00", "2024-01-01 01:00:00", updated=None),
        _h(1, 5, "ONRENT", "2024-01-01 00:00:00", "2024-01-01 02:00:00",
           updated=T(2024, 1, 1, 3)),
        _h(1, 5, "ONRENT", "2024-01-01 00:00:00", "2024-01-01 02:00:00",
           updated=T(2024, 1, 1, 3)),  # exact repeat
        _h(2, 5, "YARD", "2024-01-02 00:00:00", None, updated=None)])
    got = {r.id: r.status for r in latest_version(h, ["id"], "updated_at").collect()}
    assert got == {1: "ONRENT", 2: "YARD"}
    dup = {r.id: (r.row_count, r.version_count, r.exact_repeats, r.status_changed)
           for r in duplicate_ids(h).collect()}
    assert dup == {1: (3, 2, 1, True)}


def test_vocabulary_and_plates(spark):
    use_utc(spark)
    v = vehicles_frame(spark, [
        (1, "a", "ab-12 c", "YARD", 1, "2022-01-01 00:00:00", None, None),
        (2, "b", "AB12C", " yard\t", 1, "2022-01-01 00:00:00", None, None),
        (3, "c", None, None, 1, "2022-01-01 00:00:00", None, None),
        (4, "d", "  ", "", 1, "2022-01-01 00:00:00", None, None),
        (5, "e", "Ab 1 2-C", "SOLD", 1, "2022-01-01 00:00:00", None, None)])
    h = history_frame(spark, [_h(1, 1, "ONRENT", "2024-01-01 00:00:00", None)])
    plates = [(r.plate_key, r.vehicle_count, list(r.vehicle_ids))
              for r in quality.plate_conflicts(v).collect()]
    assert plates == [("AB12C", 3, [1, 2, 5])]
    vocab = {(r.source, r.status): (r.row_count, r.exact_listed, r.normalized_status,
                                    r.normalized_listed)
             for r in quality.status_vocabulary(v, h).collect()}
    assert vocab[("vehicles", " yard\t")] == (1, False, "YARD", True)
    assert vocab[("vehicles", None)] == (1, False, None, False)
    assert vocab[("vehicles", "")] == (1, False, "", False)
    assert vocab[("vehicle_history", "ONRENT")] == (1, True, "ONRENT", True)


def test_quality_counts_and_references(spark):
    use_utc(spark)
    day = T(2024, 1, 1, 8)
    h = history_frame(spark, [
        _h(1, 1, "YARD", "2024-01-01 00:00:00", None, created=day),            # open
        _h(2, 9, "yard", "2024-01-01 05:00:00", "2024-01-01 04:00:00",
           created=day, deleted=day),                                          # orphan etc.
        _h(3, 1, "ONRENT", "2023-12-30 00:00:00", "2024-01-01 01:00:00",
           location=None, created=day),                                        # long, late
        _h(4, 1, "ONRENT", "2024-01-02 00:00:00", "2024-01-02 01:00:00", location=7,
           created=None)])
    v = _vehicles(spark, [1])
    loc = locations_frame(spark, [(1, "Depot", None, None, "2022-01-01 00:00:00",
                                   "2022-01-01 00:00:00", None)])
    q = {r.created_date: r for r in quality.history_quality_daily(h, v, loc).collect()}
    r = q[dt.date(2024, 1, 1)]
    assert (r.total_rows, r.open_rows, r.negative_rows, r.over_24h_rows, r.orphan_rows,
            r.unknown_location_rows, r.unlisted_status_rows, r.deleted_rows, r.late_rows) == (
        3, 1, 1, 1, 1, 1, 1, 1, 1)
    assert q[None].total_rows == 1
    orphans = [(r.vehicle_id, r.row_count) for r in quality.orphan_vehicles(h, v).collect()]
    assert orphans == [(9, 1)]
    unmatched = {r.location_id: (r.row_count, r.vehicle_count)
                 for r in quality.unmatched_locations(h, loc).collect()}
    assert unmatched == {None: (1, 1), 7: (1, 1)}


def test_sessions_streaks_and_gaps(spark):
    use_utc(spark)
    h = history_frame(spark, [
        _h(1, 1, "ONRENT", "2024-01-01 00:00:00", "2024-01-01 02:00:00"),
        _h(2, 1, "OVERDUE", "2024-01-01 02:00:00", "2024-01-01 03:00:00"),
        _h(3, 1, "YARD", "2024-01-01 05:00:00", "2024-01-01 06:00:00"),
        _h(4, 1, "YARD", "2024-01-01 06:00:00", "2024-01-01 06:30:00"),
        _h(5, 1, "ONRENT", "2024-01-01 07:00:00", "2024-01-01 08:00:00"),
        _h(6, 1, "YARD", "2024-01-01 09:00:00", None),                       # open: left out
        _h(7, 1, "YARD", "2024-01-01 10:00:00", "2024-01-01 09:00:00"),      # negative
        _h(8, 1, "YARD", "2024-01-01 08:00:00", "2024-01-01 09:30:00")])
    sessions = sorted((r.session_start.hour, r.intervals, r.rent_hours)
                      for r in timeline.rental_sessions(h).collect())
    assert sessions == [(0, 2, 3.0), (7, 1, 1.0)]
    (streak,) = timeline.longest_idle_streak(h).collect()
    assert (streak.streak_start.hour, streak.intervals, streak.streak_hours) == (5, 2, 1.5)
    (gaps,) = timeline.timeline_gaps(h).collect()
    assert (gaps.intervals, gaps.gaps_over_1h, gaps.longest_gap_hours) == (6, 1, 2.0)


def test_snapshot_latest_status_and_as_of(spark):
    use_utc(spark)
    h = history_frame(spark, [
        _h(1, 1, "YARD", "2024-01-01 00:00:00", None),
        _h(2, 1, "ONRENT", "2024-01-02 12:00:00", "2024-01-03 06:00:00"),
        _h(3, 2, "CLEANING", "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
        _h(4, 2, "TRANSIT", "2024-01-03 00:00:00", "2024-01-03 02:00:00",
           deleted=T(2024, 1, 4))])
    snap = sorted((str(r.day), r.status, r.vehicles)
                  for r in timeline.status_snapshot_daily(h).collect())
    assert snap == [("2024-01-01", "YARD", 1), ("2024-01-02", "YARD", 1),
                    ("2024-01-03", "ONRENT", 1), ("2024-01-03", "TRANSIT", 1)]
    latest = {r.vehicle_id: r.status for r in timeline.latest_status(h).collect()}
    assert latest == {1: "ONRENT", 2: "CLEANING"}
    sales = sales_frame(spark, [(10, "2024-01-02", 5.0, 1, 1, "2024-01-05 00:00:00"),
                                (10, "2024-01-02", 5.0, 1, 1, "2024-01-05 00:00:00"),
                                (11, "2023-12-01", 1.0, 1, 1, "2024-01-05 00:00:00"),
                                (12, "2024-01-02", 1.0, 2, 1, "2024-01-05 00:00:00"),
                                (13, None, 1.0, 1, 1, "2024-01-05 00:00:00")])
    at = {r.sale_id: (r.status, r.interval_id) for r in timeline.status_at_sale(sales, h).collect()}
    assert at == {10: ("ONRENT", 2), 11: (None, None), 12: ("CLEANING", 3)}


def test_transfers_and_components(spark):
    use_utc(spark)
    h = history_frame(spark, [
        _h(1, 1, "YARD", "2024-01-01 00:00:00", None, location=10),
        _h(2, 1, "YARD", "2024-01-01 01:00:00", None, location=None),
        _h(3, 1, "YARD", "2024-01-01 02:00:00", None, location=20),
        _h(4, 1, "YARD", "2024-01-01 03:00:00", None, location=20),
        _h(5, 2, "YARD", "2024-01-01 00:00:00", None, location=20),
        _h(6, 2, "YARD", "2024-01-01 01:00:00", None, location=10),
        _h(7, 3, "YARD", "2024-01-01 00:00:00", None, location=40),
        _h(8, 3, "YARD", "2024-01-01 01:00:00", None, location=30)])
    edges = sorted((r.from_location_id, r.to_location_id, r.moves, r.vehicles)
                   for r in timeline.transfer_edges(h).collect())
    assert edges == [(10, 20, 1, 1), (20, 10, 1, 1), (40, 30, 1, 1)]
    comps = sorted(tuple(r) for r in network.connected_groups(timeline.transfer_edges(h)).collect())
    assert comps == [(10, 10, 2), (20, 10, 2), (30, 30, 2), (40, 30, 2)]


def test_split_at_midnight_and_top_k(spark):
    use_utc(spark)
    h = history_frame(spark, [
        _h(1, 1, "ONRENT", "2024-01-01 22:00:00", "2024-01-03 01:00:00"),
        _h(2, 1, "YARD", "2024-01-03 01:00:00", "2024-01-03 00:00:00"),   # negative: left out
        _h(3, 2, "ONRENT", "2024-01-01 10:00:00", "2024-01-01 12:00:00"),
        _h(4, 3, "YARD", "2024-01-01 10:00:00", "2024-01-01 12:00:00")])
    split = sorted((str(r.day), r.vehicle_id, r.total_hours, r.rent_hours)
                   for r in utilization_split_at_midnight(h, _vehicles(spark, [1, 2, 3])).collect())
    assert split == [("2024-01-01", 1, 2.0, 2.0), ("2024-01-01", 2, 2.0, 2.0),
                     ("2024-01-01", 3, 2.0, 0.0), ("2024-01-02", 1, 24.0, 24.0),
                     ("2024-01-03", 1, 1.0, 1.0)]
    top = [(r.rank, r.vehicle_id, r.rent_hours)
           for r in top_vehicles_by_rent_hours(h, _vehicles(spark, [1, 2, 3]), k=1).collect()]
    assert top == [(1, 1, 27.0)]


def test_trends_and_sketches(spark):
    use_utc(spark)
    s = sales_frame(spark, [(1, "2024-01-10", 30.0, 1, 1, "2024-02-01 00:00:00"),
                            (2, "2024-03-05", 60.0, 1, 1, "2024-04-01 00:00:00"),
                            (3, "2025-01-01", 5.0, 1, 1, "2025-01-02 00:00:00"),
                            (4, None, 7.0, 1, 1, "2025-01-02 00:00:00"),
                            (5, "2024-03-06", None, 1, 1, "2025-01-02 00:00:00")])
    avg = {str(r.month_only): (r.revenue_sum, r.avg_3m)
           for r in trends.trailing_average(s).collect()}
    assert avg["2024-02-01"] == (0.0, 15.0) and avg["2024-03-01"] == (60.0, 30.0)
    assert len(avg) == 13
    ytd = {str(r.sale_date): r.ytd_revenue for r in trends.running_total_by_year(s).collect()}
    assert ytd == {"2024-01-10": 30.0, "2024-03-05": 90.0, "2024-03-06": 90.0,
                   "2025-01-01": 5.0}
    one = sales_frame(spark, [(1, "2024-05-10", 10.0, 1, 1, "2024-06-01 00:00:00")])
    assert sorted((str(r.month_only), r.forecast) for r in trends.linear_forecast(one).collect()) == [
        ("2024-06-01", 10.0), ("2024-07-01", 10.0), ("2024-08-01", 10.0)]
    hh = [(r.rank, r.vehicle_id, r.rows) for r in sketches.heavy_hitters(
        history_frame(spark, [_h(i, v, "YARD", "2024-01-01 00:00:00", None)
                              for i, v in enumerate([3, 3, 1, 1, 2])]), "vehicle_id", 2).collect()]
    assert hh == [(1, 1, 2), (2, 3, 2)]


def test_activity_outliers_and_fetches(spark):
    use_utc(spark)
    base = [_h(i, 1, "YARD", f"2024-01-{i:02d} 00:00:00", f"2024-01-{i:02d} 01:00:00")
            for i in range(1, 21)]
    spike = [_h(99, 1, "YARD", "2024-01-21 00:00:00", "2024-01-21 20:00:00")]
    h = history_frame(spark, base + spike)
    out = [(str(r.day), r.day_hours) for r in activity.outlier_days(h).collect()]
    assert out == [("2024-01-21", 20.0)]
    span = activity.activity_span(h).first()
    assert (span.rows, span.active_days) == (21, 21)
    pages = spark.createDataFrame(
        [(1, "u", T(2024, 1, 1), "x"), (2, "u", T(2024, 1, 2), "x"), (3, "u", T(2024, 1, 2), "x"),
         (4, "v", T(2024, 1, 1), "y")],
        "page_id bigint, url string, fetched_at timestamp, html string")
    assert rows(activity.latest_fetch(pages)) == rows(spark.createDataFrame(
        [("u", 3, T(2024, 1, 2), 3), ("v", 4, T(2024, 1, 1), 1)],
        "url string, page_id bigint, fetched_at timestamp, fetch_count bigint"))


def test_snapshot_with_several_open_intervals(spark):
    use_utc(spark)
    h = history_frame(spark, [
        _h(1, 1, "YARD", "2024-01-01 06:00:00", None),
        _h(2, 1, "ONRENT", "2024-01-03 06:00:00", None),
        _h(3, 1, "CLEANING", "2024-01-04 12:00:00", "2024-01-06 12:00:00"),
        _h(4, 1, "TRANSIT", "2024-01-07 00:00:00", "2024-01-07 00:00:00"),  # never covers
        _h(5, 2, "PENDING", "2024-01-02 00:00:00", None)])
    snap = sorted((str(r.day), r.status, r.vehicles)
                  for r in timeline.status_snapshot_daily(h, rows_per_chunk=1).collect())
    assert snap == [("2024-01-02", "PENDING", 1), ("2024-01-02", "YARD", 1),
                    ("2024-01-03", "PENDING", 1), ("2024-01-03", "YARD", 1),
                    ("2024-01-04", "ONRENT", 1), ("2024-01-04", "PENDING", 1),
                    ("2024-01-05", "CLEANING", 1), ("2024-01-05", "PENDING", 1),
                    ("2024-01-06", "CLEANING", 1), ("2024-01-06", "PENDING", 1),
                    ("2024-01-07", "ONRENT", 1), ("2024-01-07", "PENDING", 1)]



def test_refetch_changes(spark):
    # Made-up fetches for the test: one address fetched three times, one once.
    pages = spark.createDataFrame(
        [(1, "u", T(2024, 1, 1), "<p>a</p>"), (2, "u", T(2024, 1, 2), "<p>a</p>"),
         (3, "u", T(2024, 1, 3), "<p>b</p>"), (4, "v", T(2024, 1, 1), "<p>a</p>")],
        "page_id bigint, url string, fetched_at timestamp, html string")
    got = sorted((r.url, r.page_id, r.previous_page_id, r.changed)
                 for r in activity.refetch_changes(pages).collect())
    assert got == [("u", 2, 1, False), ("u", 3, 2, True)]
