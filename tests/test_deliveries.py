"""Deliveries into a stored table, sales under published names, and expected demand."""

import tempfile
from datetime import date, timedelta

from frames import history_frame, rows, sales_frame
from motorpool.operators.demand import demand_forecast
from motorpool.operators.versions import latest_version
from motorpool.plans import incremental, revenue
from motorpool.session import use_utc
from motorpool.sources.deliveries import delivery_log, load_delivery, merge_deliveries, read_delivered
from motorpool.sources.published import latest_definitions, store_published_tables
from motorpool.sources.tables import VEHICLE_HISTORY_SCHEMA, history, sale_records


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"


def _row(i, status, updated):
    return (i, 1, 1, status, "2024-01-01 00:00:00", None, None, updated, None)


def test_deliveries_merge_by_id_and_repeat_without_change(spark):
    use_utc(spark)
    store, schema = _scratch(), VEHICLE_HISTORY_SCHEMA
    first = history_frame(spark, [_row(1, "YARD", None), _row(1, "YARD", None), _row(2, "ONRENT", "2024-01-05 00:00:00")])
    second = history_frame(spark, [_row(1, "TRANSIT", "2024-02-01 00:00:00"), _row(2, "YARD", "2024-01-01 00:00:00"), _row(3, None, None)])
    current = lambda: rows(read_delivered(spark, store, schema, "id", "updated_at"))
    load_delivery(first, store, "id", "updated_at")
    load_delivery(second, store, "id", "updated_at", date(2024, 2, 1))
    wanted = rows(latest_version(first.unionByName(second), ["id"], "updated_at"))
    assert current() == wanted
    merge_deliveries(spark, store, schema, "id", "updated_at")
    merge_deliveries(spark, store, schema, "id", "updated_at")
    load_delivery(second, store, "id", "updated_at", date(2024, 2, 1))
    load_delivery(second.limit(0), store, "id", "updated_at", date(2024, 3, 1))
    assert current() == wanted
    log = sorted(tuple(r) for r in delivery_log(spark, store, schema).drop("delivery_month").collect())
    assert log == [(3, 0, 3, 0, 3), (3, 1, 2, 0, 3), (3, 2, 0, 1, 2)]


def test_a_stopped_delivery_is_not_read(spark):
    use_utc(spark)
    store = _scratch()
    delivery = history_frame(spark, [_row(1, "YARD", None)])
    load_delivery(delivery, store, "id", "updated_at")
    # A change file without its commit marker, as a stopped load leaves it.
    delivery.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/changes/version=0000000002")
    assert read_delivered(spark, store, delivery.schema, "id", "updated_at").count() == 1
    load_delivery(history_frame(spark, [_row(2, "YARD", None)]), store, "id", "updated_at")
    assert read_delivered(spark, store, delivery.schema, "id", "updated_at").count() == 2


def test_monthly_load_ends_as_the_current_history(spark, odd_dir):
    store = _scratch()
    incremental.history_monthly_load(spark, odd_dir, store, merge_every=10)
    loaded = read_delivered(spark, store, VEHICLE_HISTORY_SCHEMA, "id", "updated_at")
    assert rows(loaded) == rows(latest_version(history(spark, odd_dir), ["id"], "updated_at"))


def test_merges_write_about_twice_the_table(spark):
    use_utc(spark)
    folder, store = _scratch(), _scratch()
    history_frame(spark, [_row(i, "YARD", f"2024-0{i}-01 00:00:00") for i in range(1, 9)]).write.parquet(f"{folder}/vehicle_history.parquet")
    log = incremental.history_monthly_load(spark, folder, store, merge_every=1)
    assert sorted(tuple(r)[1:] for r in log.collect()) == [(1, 1, 0, 0, n) for n in range(1, 9)]
    assert spark.read.parquet(f"{store}/base").count() <= 2 * 8


def test_published_tables_hold_what_fits(spark):
    use_utc(spark)
    sales = sales_frame(spark, [(1, "2024-01-01", 12.345, 7, 1, None), (2 ** 40, None, 99999.0, None, 1, None), (3, "2024-01-02", 5, 8, 1, None)])
    pages = spark.createDataFrame([(1, 5), (2, 9), (3, 7)], "page_id bigint, fetched_at int")
    schemas = spark.createDataFrame([
        (1, 0, "ledger", "old", "INT"),
        (2, 0, "Ledger", "SALE_ID", "INT"), (2, 1, "Ledger", "revenue", "DECIMAL(5,2)"), (2, 2, "Ledger", "sale_id", "BIGINT"),
        (2, 3, "Ledger", "sale_date", "VARCHAR(4)"), (2, 4, "Ledger", "none", "DATE"), (2, 5, "Ledger", "vehicle_id", None),
        (3, 0, "a.b", "revenue", "INT"), (3, 1, "a.b", "sale_date", "INT")],
        "page_id bigint, position int, table_name string, column_name string, data_type string")
    report = store_published_tables(sales, latest_definitions(schemas, pages), _scratch())
    assert {tuple(r) for r in report.collect()} == {
        ("Ledger", 0, "SALE_ID", "INT", 2, 1), ("Ledger", 1, "revenue", "DECIMAL(5,2)", 2, 1), ("Ledger", 3, "sale_date", "VARCHAR(4)", 2, 0),
        ("Ledger", 4, "none", "DATE", 0, 0), ("Ledger", 5, "vehicle_id", None, 2, 0), ("a.b", 0, "revenue", "INT", 2, 1), ("a.b", 1, "sale_date", "INT", 0, 2)}
    stored = spark.sql("SELECT * FROM ledger ORDER BY revenue")
    assert stored.columns == ["SALE_ID", "revenue", "sale_date", "none", "vehicle_id"]
    assert [str(r["revenue"]) for r in stored.collect()] == ["None", "5.00", "12.35"]
    assert spark.sql("SELECT * FROM `a.b`").count() == 3


def test_forecast_of_passed_days_ignores_them_and_beats_last_week(spark, tables_dir):
    use_utc(spark)
    sales = sale_records(spark, tables_dir)
    found = {(r[0], r[1]): r[2:] for r in demand_forecast(sales).collect()}
    last = max(day for (_, day), (actual, _) in found.items() if actual is not None)
    sold = {}
    for place, day in revenue.sale_records_dedup(spark, tables_dir).select("location_id", "sale_date").collect():
        sold[place, day] = sold.get((place, day), 0) + 1
    passed = {key: values for key, values in found.items() if key[1] <= last}
    assert all(actual == sold.get(key, 0) for key, (actual, _) in passed.items())
    weeks = lambda day: 1 + (day - last + timedelta(27)).days // 7  # back to the last week before the test
    plain = lambda place, day: sold.get((place, day - timedelta(7 * weeks(day))), 0)
    error = sum((expected - actual) ** 2 for actual, expected in passed.values())
    assert error <= 0.8 * sum((plain(*key) - actual) ** 2 for key, (actual, _) in passed.items())

    kept = sales.where((sales.sale_date <= last - timedelta(28)) | (sales.sale_date == last))
    again = {(r[0], r[1]): r[3] for r in demand_forecast(kept).collect()}
    assert all(abs(again[key] - found[key][1]) < 1e-9 for key in again if key[1] <= last)


def test_forecast_without_sales_is_empty(spark):
    assert demand_forecast(sales_frame(spark, [])).count() == 0
