"""Revenue growth and daily utilization: golden values, edge rules and laws."""

import datetime as dt

import pytest

from frames import history_frame, locations_frame, rows, sales_frame, vehicles_frame
from motorpool.operators.growth import revenue_growth, revenue_growth_staged
from motorpool.operators.utilization import daily_utilization
from motorpool.session import use_utc

# Monthly totals of the saved growth report, November 2023 to November 2024.
SAVED_TOTALS = [
    ("2023-11-01", 1219.5695387826572), ("2023-12-01", 5905.270696372385),
    ("2024-01-01", 3502.524719683244), ("2024-02-01", 4588.023529640132),
    ("2024-03-01", 1561.78862927706), ("2024-04-01", 6500.80446059534),
    ("2024-05-01", 4854.591571684812), ("2024-06-01", 6550.3153001863975),
    ("2024-07-01", 6407.765337055567), ("2024-08-01", 8006.938173879222),
    ("2024-09-01", 4134.839653836544), ("2024-10-01", 6576.121491381198),
    ("2024-11-01", 1043.3809695096243),
]
# Growth rates of the saved report for December 2023 onwards.
SAVED_GROWTH = [384.2094287027596, -40.68815978520936, 30.991895756129235,
                -65.95944595341776, 316.2409905368893, -25.323218055381542,
                34.930306771679156, -2.1762305568218046, 24.95679465001274,
                -48.35929085445546, 59.041753536427734, -84.13379419955818]


def _sales(spark, pairs):
    return sales_frame(spark, [(i, d, v, None, 1, "2024-12-31 00:00:00")
                               for i, (d, v) in enumerate(pairs)])


def test_growth_matches_saved_report(spark):
    use_utc(spark)
    got = revenue_growth(_sales(spark, SAVED_TOTALS)).orderBy("month_only").collect()
    assert [r.revenue_sum for r in got] == [v for _, v in SAVED_TOTALS]
    assert got[0].previous_month_revenue is None and got[0].growth_rate is None
    assert [r.previous_month_revenue for r in got[1:]] == [v for _, v in SAVED_TOTALS[:-1]]
    assert [r.growth_rate for r in got[1:]] == pytest.approx(SAVED_GROWTH, rel=1e-12)


@pytest.mark.parametrize("pairs, expected", [
    ([("2024-01-05", 100.0), ("2024-03-02", 150.0)],  # no February: March follows January
     [(dt.date(2024, 1, 1), None), (dt.date(2024, 3, 1), 50.0)]),
    ([("2024-01-05", 0.0), ("2024-02-02", 10.0)],  # zero divisor gives NULL
     [(dt.date(2024, 1, 1), None), (dt.date(2024, 2, 1), None)]),
    ([("2024-01-05", -100.0), ("2024-02-02", -50.0)],  # signed, not absolute
     [(dt.date(2024, 1, 1), None), (dt.date(2024, 2, 1), -50.0)]),
    ([(None, 50.0), ("2024-01-09", 100.0)],  # NULL month sorts first and feeds the lag
     [(None, None), (dt.date(2024, 1, 1), 100.0)]),
])
def test_growth_rules(spark, pairs, expected):
    use_utc(spark)
    got = revenue_growth(_sales(spark, pairs)).collect()
    got = sorted(((r.month_only, r.growth_rate) for r in got),
                 key=lambda t: (t[0] is not None, t[0]))
    assert got == expected


def test_sql_forms_equal_dataframe_form(spark, tables_dir):
    from motorpool.operators.growth import revenue_growth_single_statement
    from motorpool.sources.tables import sale_records
    use_utc(spark)
    sales = sale_records(spark, tables_dir)
    staged = revenue_growth_staged(spark, sales, "t_staged").toDF(
        "month_only", "revenue_sum", "previous_month_revenue", "growth_rate")
    single = revenue_growth_single_statement(spark, sales, "t_sales_cte")
    assert rows(staged) == rows(revenue_growth(sales)) == rows(single)


VEHICLE = [(2, "Ford Everest", "1Q9243", "ONRENT", 1, "2022-01-01 00:00:00", None, None)]
LOCATION = [(1, "Mandalay Airport", 16.9, 96.1, "2022-01-01 00:00:00", "2022-01-01 00:00:00",
             None)]


def _interval(i, status, start, seconds, vehicle=2, location=1, created=None):
    begin = dt.datetime.fromisoformat(start)
    end = begin + dt.timedelta(seconds=seconds) if seconds is not None else None
    return (i, vehicle, location, status, begin, end, created or begin, created or begin, None)


def _report(spark, history_rows, vehicle_rows=VEHICLE, location_rows=LOCATION):
    use_utc(spark)
    return daily_utilization(history_frame(spark, history_rows),
                             vehicles_frame(spark, vehicle_rows),
                             locations_frame(spark, location_rows))


def test_utilization_matches_saved_row(spark):
    intervals = [_interval(1, "YARD", "2022-11-14 00:00:00", 37671),
                 _interval(2, "ONRENT", "2022-11-14 03:00:00", 41399),
                 _interval(3, "RELOCATION", "2022-11-14 05:00:00", 45),
                 _interval(4, "PENDING", "2022-11-14 06:00:00", 6113),
                 _interval(5, "OVERDUE", "2022-11-14 07:00:00", 1175)]
    (r,) = _report(spark, intervals).collect()
    assert (r.created_date, r.vehicle_id, r.vehicle_name, r.license_plate_number,
            r.location_name) == (dt.date(2022, 11, 14), 2, "Ford Everest", "1Q9243",
                                 "Mandalay Airport")
    assert [r.available_utilization_hours, r.idle_in_yard_hrs, r.on_rent_hrs, r.replacement_hrs,
            r.drive_car_hrs, r.cleaning_hrs, r.relocation_hrs, r.transit_hrs, r.panelshop_hrs,
            r.maintenance_hrs, r.pending_hrs, r.overdue_hrs] == [
        24.0008, 10.4642, 11.4997, 0.0, 0.0, 0.0, 0.0125, 0.0, 0.0, 0.0, 1.6981, 0.3264]
    assert (r.utilization_pct, r.drive_car_utilization_pct, r.ops_utilization_pct,
            r.idle_utilization_pct) == ("49", "0", "7", "44")


def test_current_vehicle_status_filters_history(spark):
    sold = [(2, "Van", "P1", "SOLD", 1, "2022-01-01 00:00:00", None, None)]
    assert _report(spark, [_interval(1, "ONRENT", "2024-01-01 00:00:00", 3600)], sold).count() == 0


def test_history_without_vehicle_drops(spark):
    hist = [_interval(1, "ONRENT", "2024-01-01 00:00:00", 3600, vehicle=99)]
    assert _report(spark, hist).count() == 0


def test_day_comes_from_created_at_and_is_not_split(spark):
    hist = [_interval(1, "ONRENT", "2024-01-01 20:00:00", 30 * 3600,
                      created=dt.datetime(2024, 1, 2, 1, 0))]
    (r,) = _report(spark, hist).collect()
    assert (r.created_date, r.available_utilization_hours, r.on_rent_hrs) == (
        dt.date(2024, 1, 2), 30.0, 30.0)


def test_unlisted_status_adds_to_total_only(spark):
    hist = [_interval(1, "ONRENT", "2024-01-01 00:00:00", 3600),
            _interval(2, "UNKNOWN", "2024-01-01 02:00:00", 3600)]
    (r,) = _report(spark, hist).collect()
    assert (r.available_utilization_hours, r.utilization_pct, r.idle_utilization_pct) == (
        2.0, "50", "0")


def test_unmatched_location_gives_null_name(spark):
    (r,) = _report(spark, [_interval(1, "YARD", "2024-01-01 00:00:00", 60, location=77)]).collect()
    assert r.location_name is None


def test_bounds_are_cut_to_whole_seconds(spark):
    start = "2024-01-01 00:00:00.900000"
    hist = [(1, 2, 1, "YARD", dt.datetime.fromisoformat(start),
             dt.datetime(2024, 1, 1, 0, 0, 1, 100000), dt.datetime(2024, 1, 1), None, None)]
    (r,) = _report(spark, hist).collect()
    assert r.available_utilization_hours == 0.0003


def test_open_interval_gives_zero_hours_and_null_ratios(spark):
    (r,) = _report(spark, [_interval(1, "ONRENT", "2024-01-01 00:00:00", None)]).collect()
    assert r.available_utilization_hours == 0.0
    assert (r.utilization_pct, r.idle_utilization_pct) == (None, None)


def test_negative_interval_keeps_sign(spark):
    (r,) = _report(spark, [_interval(1, "ONRENT", "2024-01-01 05:00:00", -3600)]).collect()
    assert r.available_utilization_hours == -1.0
    assert (r.utilization_pct, r.drive_car_utilization_pct, r.ops_utilization_pct,
            r.idle_utilization_pct) == ("100", "-0", "-0", "-0")


def test_ratios_round_half_even(spark):
    hist = [_interval(1, "ONRENT", "2024-01-01 00:00:00", 3600),
            _interval(2, "YARD", "2024-01-01 01:00:00", 7 * 3600)]
    (r,) = _report(spark, hist).collect()
    assert (r.utilization_pct, r.idle_utilization_pct) == ("12", "88")


def test_report_does_not_depend_on_partitioning(spark, tables_dir):
    from motorpool.sources.tables import history, locations, vehicles
    use_utc(spark)
    h = history(spark, tables_dir)
    a = daily_utilization(h, vehicles(spark, tables_dir), locations(spark, tables_dir))
    b = daily_utilization(h.repartition(13, "status"), vehicles(spark, tables_dir),
                          locations(spark, tables_dir))
    assert rows(a) == rows(b)


def test_report_plan_has_no_python_and_no_cartesian(spark, tables_dir):
    from motorpool.sources.tables import history, locations, vehicles
    use_utc(spark)
    df = daily_utilization(history(spark, tables_dir), vehicles(spark, tables_dir),
                           locations(spark, tables_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The vehicle status filter reaches the vehicles scan.
    assert "PushedFilters: [In(status" in plan or "PushedFilters: [IsNotNull(status)" in plan


def test_utilization_columns(spark):
    df = _report(spark, [_interval(1, "YARD", "2024-01-01 00:00:00", 60)])
    assert dict(df.dtypes)["vehicle_id"] == "bigint"
    assert [c for c, t in df.dtypes if t == "string"][-4:] == [
        "utilization_pct", "drive_car_utilization_pct", "ops_utilization_pct",
        "idle_utilization_pct"]
