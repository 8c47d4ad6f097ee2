"""Revenue jobs over ``sale_records``: growth reports, trends, dedup, merges and exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.operators import demand, growth, lifetime, restatement, sketches, trends
from motorpool.operators.quality import quarantine_sales
from motorpool.operators.utilization import revenue_per_rent_hour as per_rent_hour
from motorpool.operators.versions import latest_version
from motorpool.plans.schemas import GROWTH_SCHEMA
from motorpool.session import fresh_folder, lasting_folder, stored, use_utc
from motorpool.sources.files import (
    import_csv, read_csv, read_keyed, read_parquet, read_stored, replace_stored, upsert_latest, write_csv,
    write_parquet,
)
from motorpool.sources.tables import SALE_RECORDS_SCHEMA, history, sale_records, vehicles

_MONEY = "CAST(SUM(CAST(revenue AS DECIMAL(38,18))) AS DOUBLE)"
_MONTH = "CAST(date_trunc('month', sale_date) AS DATE)"


def _growth_sql(by: str = "", where: str = "") -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH monthly AS (
  SELECT {keys}{_MONTH} AS month_only, {_MONEY} AS revenue_sum
  FROM sale_records {where}
  GROUP BY ALL
), previous AS (
  SELECT {keys}month_only, revenue_sum,
         LAG(revenue_sum) OVER ({part}ORDER BY month_only ASC NULLS FIRST) AS previous_month_revenue
  FROM monthly
)
SELECT {keys}month_only, revenue_sum, previous_month_revenue,
       (revenue_sum - previous_month_revenue) / NULLIF(previous_month_revenue, 0) * 100
         AS growth_rate
FROM previous
"""


# Monthly revenue growth over all sale records, for DuckDB with the tables as views.
MONTHLY_REVENUE_GROWTH_SQL = _growth_sql()

# The same growth computed separately per selling location and per rented vehicle.
REVENUE_GROWTH_BY_LOCATION_SQL = _growth_sql("location_id")
REVENUE_GROWTH_BY_VEHICLE_SQL = _growth_sql("vehicle_id", "WHERE vehicle_id IS NOT NULL")

# The staged form: the same values under the names month and total_revenue.
STAGED_REVENUE_GROWTH_SQL = f"""
SELECT month_only AS month, revenue_sum AS total_revenue, previous_month_revenue, growth_rate
FROM ({MONTHLY_REVENUE_GROWTH_SQL}) AS g
"""

# Monthly revenue over every calendar month with its three-month trailing mean.
REVENUE_MOVING_AVERAGE_SQL = f"""
WITH monthly AS (
  SELECT {_MONTH} AS m, {_MONEY} AS s FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 1
), calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(m) FROM monthly), (SELECT max(m) FROM monthly),
                                     INTERVAL 1 MONTH)) AS DATE) AS month_only
), filled AS (
  SELECT c.month_only, CASE WHEN mo.m IS NULL THEN 0.0 ELSE mo.s END AS revenue_sum
  FROM calendar c LEFT JOIN monthly mo ON mo.m = c.month_only
)
SELECT month_only, revenue_sum,
       AVG(revenue_sum) OVER (ORDER BY month_only ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_3m
FROM filled
"""

# Daily revenue with its running total inside each calendar year.
REVENUE_RUNNING_TOTAL_SQL = f"""
WITH daily AS (
  SELECT sale_date, {_MONEY} AS day_revenue FROM sale_records
  WHERE sale_date IS NOT NULL GROUP BY 1
)
SELECT sale_date, day_revenue,
       SUM(COALESCE(day_revenue, 0)) OVER (PARTITION BY year(sale_date) ORDER BY sale_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS ytd_revenue
FROM daily
"""

# Least-squares monthly trend extended three months past the last month.
REVENUE_TREND_FORECAST_SQL = f"""
WITH monthly AS (
  SELECT {_MONTH} AS m, {_MONEY} AS y FROM sale_records GROUP BY 1
), pts AS (
  SELECT m, y, CAST(date_diff('month', (SELECT min(m) FROM monthly
                                         WHERE m IS NOT NULL AND y IS NOT NULL), m) AS DOUBLE) AS x
  FROM monthly WHERE m IS NOT NULL AND y IS NOT NULL
), fit AS (
  SELECT count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy,
         max(m) AS last_m, min(m) AS first_m
  FROM pts
), line AS (
  SELECT *, CASE WHEN n * sxx - sx * sx = 0 THEN 0.0
                 ELSE (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS b
  FROM fit WHERE n > 0
)
SELECT CAST(last_m + to_months(CAST(k AS INTEGER)) AS DATE) AS month_only,
       (sy - b * sx) / n
         + b * date_diff('month', first_m, CAST(last_m + to_months(CAST(k AS INTEGER)) AS DATE))
         AS forecast
FROM line, range(1, 4) AS t(k)
"""

# Monthly revenue per rented hour for each vehicle.
REVENUE_PER_RENT_HOUR_SQL = f"""
WITH s AS (
  SELECT vehicle_id, {_MONTH} AS month_start, {_MONEY} AS revenue
  FROM sale_records
  WHERE vehicle_id IS NOT NULL AND sale_date IS NOT NULL AND revenue IS NOT NULL
  GROUP BY 1, 2
), h AS (
  SELECT vehicle_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month_start,
         SUM(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000) / 3600.0
           AS rent_hours
  FROM vehicle_history WHERE status IN ('ONRENT', 'REPLACEMENT', 'OVERDUE')
  GROUP BY 1, 2
)
SELECT COALESCE(s.vehicle_id, h.vehicle_id) AS vehicle_id,
       COALESCE(s.month_start, h.month_start) AS month_start,
       COALESCE(s.revenue, 0.0) AS revenue, COALESCE(h.rent_hours, 0.0) AS rent_hours,
       COALESCE(s.revenue, 0.0) / NULLIF(COALESCE(h.rent_hours, 0.0), 0) AS revenue_per_hour
FROM s FULL OUTER JOIN h ON s.vehicle_id = h.vehicle_id AND s.month_start = h.month_start
"""

# Current version of each sale: the row with the greatest recorded_at.
SALE_RECORDS_DEDUP_SQL = """
SELECT sale_id, sale_date, revenue, vehicle_id, location_id, recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY recorded_at DESC) AS rn
      FROM sale_records)
WHERE rn = 1
"""

# Sale records that break a rule, with the first rule broken.
SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN sale_date IS NULL THEN 'no_date'
                 WHEN sale_date < DATE '2000-01-01' THEN 'placeholder_date'
                 WHEN revenue IS NULL THEN 'no_revenue' END AS reason
  FROM sale_records)
WHERE reason IS NOT NULL
"""

# Each location's share of every month's revenue.
REVENUE_SHARE_BY_LOCATION_MONTH_SQL = f"""
WITH monthly AS (
  SELECT {_MONTH} AS month_only, location_id, {_MONEY} AS revenue_sum
  FROM sale_records GROUP BY 1, 2
)
SELECT month_only, location_id, revenue_sum,
       SUM(revenue_sum) OVER (PARTITION BY month_only) AS month_total,
       revenue_sum / NULLIF(SUM(revenue_sum) OVER (PARTITION BY month_only), 0) AS share
FROM monthly
"""

# One row per distinct delivery (sale_id, recorded_at).
DISTINCT_SALE_DELIVERIES_SQL = """
SELECT DISTINCT ON (sale_id, recorded_at) * FROM sale_records
"""

# A lossless export and re-import returns the table itself.
SALE_RECORDS_SQL = "SELECT * FROM sale_records"


def revenue_growth_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growth over all sale records, stored as a CSV report with a header.

    Returns the report as read back from the CSV with its declared schema.
    """
    use_utc(spark)
    report = growth.revenue_growth(sale_records(spark, source_dir))
    out = fresh_folder(spark, "revenue-growth-report")
    write_csv(report, out)
    return read_csv(spark, out, GROWTH_SCHEMA)


def revenue_growth_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growth as chained SQL statements over views named at run time."""
    use_utc(spark)
    prefix = f"revenue_{uuid.uuid4().hex[:8]}"
    return growth.revenue_growth_staged(spark, sale_records(spark, source_dir), prefix)


def revenue_growth_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth computed separately for each selling location."""
    use_utc(spark)
    return growth.revenue_growth(sale_records(spark, source_dir), by=["location_id"])


def revenue_growth_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth for each rented vehicle (sales without a vehicle left out)."""
    use_utc(spark)
    sales = sale_records(spark, source_dir).where(F.col("vehicle_id").isNotNull())
    return growth.revenue_growth(sales, by=["vehicle_id"])


def revenue_share_by_location_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each selling location's monthly revenue and its share of the month's revenue."""
    use_utc(spark)
    return growth.revenue_share(sale_records(spark, source_dir), by=["location_id"])


def revenue_moving_average_3m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue over every calendar month with its three-month trailing mean."""
    use_utc(spark)
    return trends.trailing_average(sale_records(spark, source_dir), months=3)


def revenue_running_total_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with its running total inside each calendar year."""
    use_utc(spark)
    return trends.running_total_by_year(sale_records(spark, source_dir))


def revenue_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line monthly revenue trend and its next three months."""
    use_utc(spark)
    return trends.linear_forecast(sale_records(spark, source_dir), horizon=3)


def revenue_per_rent_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per rented hour for each vehicle."""
    use_utc(spark)
    return per_rent_hour(sale_records(spark, source_dir), history(spark, source_dir))


def approx_monthly_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of sale revenue per month."""
    use_utc(spark)
    return sketches.approx_revenue_quantiles(sale_records(spark, source_dir))


def sale_records_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of each sale: the delivery with the latest recorded_at."""
    use_utc(spark)
    return latest_version(sale_records(spark, source_dir), ["sale_id"], "recorded_at")


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split sale records; write the valid and the quarantined tables; return the quarantine."""
    use_utc(spark)
    valid, quarantined = quarantine_sales(sale_records(spark, source_dir))
    root = fresh_folder(spark, "sales-quarantine")
    write_parquet(valid, f"{root}/valid")
    write_parquet(quarantined, f"{root}/quarantined")
    return read_parquet(spark, f"{root}/quarantined", columns=quarantined.columns)


def sales_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export sale records to CSV with a header and read them back with the declared schema."""
    use_utc(spark)
    out = fresh_folder(spark, "sales-csv")
    write_csv(sale_records(spark, source_dir), out)
    return read_csv(spark, out, SALE_RECORDS_SCHEMA)


def synthetic_sales(spark: SparkSession, source_dir: str, seed: int = 7,
                    as_of: str = "2024-12-31") -> DataFrame:
    """Stand-in sales of the same size as ``sale_records``, repeatable by seed."""
    use_utc(spark)
    n = sale_records(spark, source_dir).count()
    return sketches.synthetic_sales(spark, n, seed, as_of)


def sale_records_merge(spark: SparkSession, source_dir: str,
                       cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Store sales recorded before ``cutoff``, then upsert the later ones by sale_id.

    The later batch is merged twice to show that a repeated merge changes nothing;
    the returned table is the store after the merges.
    """
    use_utc(spark)
    sales = sale_records(spark, source_dir)
    edge = F.lit(cutoff).cast("timestamp")
    store = fresh_folder(spark, "current-sales")
    upsert_latest(spark, store, sales.where(F.col("recorded_at") < edge), "sale_id",
                  "recorded_at")
    batch = sales.where(F.col("recorded_at") >= edge)
    upsert_latest(spark, store, batch, "sale_id", "recorded_at")
    upsert_latest(spark, store, batch, "sale_id", "recorded_at")
    return read_keyed(spark, store, sales.columns)


def refresh_revenue_report(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """One scheduled run: re-read sale records, recompute growth and replace the report at ``store``."""
    use_utc(spark)
    replace_stored(growth.revenue_growth(sale_records(spark, source_dir)), store)
    return read_stored(spark, store, GROWTH_SCHEMA)


def revenue_report_refresh(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the monthly report at its lasting address, by default under the shared folder."""
    return refresh_revenue_report(spark, source_dir, store or lasting_folder(spark, "revenue-growth"))


# Months whose report row differs between the records before a time and all of them.
REVENUE_REPORT_CHANGES_SQL = f"""
WITH earlier AS ({_growth_sql(where="WHERE recorded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}), later AS ({_growth_sql()})
SELECT l.month_only, CASE WHEN e.found IS NULL THEN 'added' ELSE 'changed' END AS change, e.revenue_sum AS old_revenue_sum,
       l.revenue_sum AS new_revenue_sum, e.growth_rate AS old_growth_rate, l.growth_rate AS new_growth_rate
FROM later l LEFT JOIN (SELECT *, 1 AS found FROM earlier) e ON e.month_only IS NOT DISTINCT FROM l.month_only
WHERE e.found IS NULL
   OR coalesce(abs(e.revenue_sum - l.revenue_sum) > 0.005, (e.revenue_sum IS NULL) <> (l.revenue_sum IS NULL))
   OR coalesce(abs(e.previous_month_revenue - l.previous_month_revenue) > 0.005,
               (e.previous_month_revenue IS NULL) <> (l.previous_month_revenue IS NULL))
"""


def replace_report_with_changes(report: DataFrame, store: str) -> DataFrame:
    """Replace the growth report at ``store`` and return the months in which the new one differs.

    A month is 'added' if the stored report lacks it, 'changed' if its revenue or the previous
    month's differs by more than half a cent, or is NULL in one of them only.
    """
    old = read_stored(report.sparkSession, store, GROWTH_SCHEMA).alias("old")
    new = stored(report, "revenue-report").alias("new")

    def differs(name: str):
        before, after = F.col(f"old.{name}"), F.col(f"new.{name}")
        return F.coalesce(F.abs(before - after) > 0.005, before.isNull() != after.isNull())

    both = new.join(old.withColumn("found", F.lit(True)), F.col("new.month_only").eqNullSafe(F.col("old.month_only")), "left")
    changed = both.where(F.col("found").isNull() | differs("revenue_sum") | differs("previous_month_revenue"))
    values = [F.col(f"{run}.{name}").alias(f"{run}_{name}") for name in ("revenue_sum", "growth_rate") for run in ("old", "new")]
    result = stored(changed.select("new.month_only", F.when(F.col("found"), "changed").otherwise("added").alias("change"), *values), "revenue-report-changes")
    replace_stored(new, store)
    return result


def revenue_report_changes(spark: SparkSession, source_dir: str, cutoff: str = "2024-07-01 00:00:00", store: str | None = None) -> DataFrame:
    """Run the report over records before ``cutoff``, then over all, and list the months that changed."""
    use_utc(spark)
    store, sales = store or lasting_folder(spark, "revenue-growth"), sale_records(spark, source_dir)
    replace_stored(growth.revenue_growth(sales.where(F.col("recorded_at") < F.lit(cutoff).cast("timestamp"))), store)
    return replace_report_with_changes(growth.revenue_growth(sales), store)


# For each month with arrivals, every sale by its latest record known at that month's end.
REVENUE_RESTATEMENTS_SQL = f"""
WITH closes AS (SELECT DISTINCT CAST(date_trunc('month', recorded_at) AS DATE) AS close_month FROM sale_records),
known AS (
  SELECT close_month, sale_id, arg_max({{'d': sale_date, 'r': revenue}}, recorded_at) AS s
  FROM closes JOIN sale_records ON recorded_at < close_month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT close_month, CAST(date_trunc('month', s.d) AS DATE) AS month_only, COUNT(*) AS sales,
       CAST(SUM(CAST(s.r AS DECIMAL(38,18))) AS DOUBLE) AS revenue_sum
FROM known GROUP BY ALL
"""


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue as known at every later month-end."""
    use_utc(spark)
    return restatement.revenue_restatements(sale_records(spark, source_dir))


def import_sales(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Import CSV files of sale records; replace ``<store>/rows`` by the good lines and ``<store>/bad_lines`` by the others.

    Returns both: a line that is no sale record is kept as written in ``bad_line``.
    """
    use_utc(spark)
    lines = stored(import_csv(spark, path, SALE_RECORDS_SCHEMA), "imported-sales")
    rows, bad = lines.where("bad_line is null").drop("bad_line"), lines.where("bad_line is not null").select("bad_line")
    replace_stored(bad, f"{store}/bad_lines")
    replace_stored(rows, f"{store}/rows")
    return read_stored(spark, f"{store}/rows", rows.schema).unionByName(read_stored(spark, f"{store}/bad_lines", bad.schema), allowMissingColumns=True)


def revenue_growth_single_query(spark: SparkSession, source_dir: str, relation: str = "Sales") -> DataFrame:
    """The growth report as one SQL statement over the sales, registered as ``relation``."""
    use_utc(spark)
    return growth.revenue_growth_single_statement(spark, sale_records(spark, source_dir), relation)


# Every vehicle in every month that it counts in, with its sales and workshop hours.
REVENUE_BY_VEHICLE_AGE_SQL = f"""
WITH sold AS (
  SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS m FROM ({SALE_RECORDS_DEDUP_SQL}) WHERE sale_date >= DATE '2000-01-01'
), months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM sold
), counted AS (
  SELECT v.vehicle_id, m, date_diff('month', CAST(date_trunc('month', created_at) AS DATE), m) AS age_months
  FROM vehicles v JOIN months ON m >= date_trunc('month', created_at) AND (deleted_at IS NULL OR m <= date_trunc('month', deleted_at))
), earned AS (
  SELECT vehicle_id, m, sum(CAST(revenue AS DECIMAL(38,18))) AS revenue FROM sold GROUP BY ALL
), cur AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM vehicle_history
), repaired AS (
  SELECT vehicle_id, CAST(date_trunc('month', start_time) AS DATE) AS m, sum(epoch_us(end_time) - epoch_us(start_time)) AS us
  FROM cur WHERE rn = 1 AND status IN ('PANELSHOP', 'MAINTENANCE') AND end_time >= start_time GROUP BY ALL
)
SELECT age_months, count(*) AS vehicle_months, coalesce(CAST(sum(revenue) AS DOUBLE), 0) AS revenue, coalesce(sum(us), 0) / 3.6e9 AS workshop_hours,
       coalesce(CAST(sum(revenue) AS DOUBLE), 0) / count(*) AS revenue_per_month
FROM counted LEFT JOIN earned USING (vehicle_id, m) LEFT JOIN repaired USING (vehicle_id, m) GROUP BY age_months
"""


def revenue_by_vehicle_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and workshop hours per month of vehicle age."""
    use_utc(spark)
    return lifetime.revenue_by_vehicle_age(vehicles(spark, source_dir), sale_records(spark, source_dir), history(spark, source_dir))


def location_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected daily sales of each location for four weeks, and for the last four as a test."""
    use_utc(spark)
    return demand.demand_forecast(sale_records(spark, source_dir))
