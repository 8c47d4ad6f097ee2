"""Daily vehicle utilization jobs over ``vehicle_history``, ``vehicles`` and ``locations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.operators.enrich import enrich_history
from motorpool.operators import utilization as util
from motorpool.operators.restatement import hours_by_record_state
from motorpool.plans.schemas import ENRICHED_SCHEMA, UTILIZATION_SCHEMA
from motorpool.session import fresh_folder, lasting_folder, use_utc
from motorpool.sources.files import (
    read_parquet, read_stored, replace_stored, save_stage, write_csv, write_parquet,
)
from motorpool.sources.tables import history, locations, vehicles
from motorpool.vocabulary import LISTED_STATUSES, REPORT_COLUMNS, REPORT_KEYS


def _secs(col: str) -> str:
    return f"(epoch_us({col}) // 1000000)"


def _duration() -> str:
    return f"({_secs('h.end_time')} - {_secs('h.start_time')})"


def _hours_sum(pred: str | None) -> str:
    inner = _duration() if pred is None else f"CASE WHEN {pred} THEN {_duration()} END"
    return f"ROUND(COALESCE(SUM({inner}), 0) / 3600.0, 4)"


_LISTED = ("'YARD','ONRENT','REPLACEMENT','DRIVE_CAR','CLEANING','RELOCATION','TRANSIT',"
           "'PANELSHOP','MAINTENANCE','PENDING','OVERDUE'")


def _ratio(parts: list[str]) -> str:
    expr = " + ".join(parts)
    return (f"format('{{:,.0f}}', ({expr}) / NULLIF(available_utilization_hours, 0) * 100)")


# Daily utilization report for DuckDB with the tables as views.
DAILY_UTILIZATION_SQL = f"""
WITH sums AS (
  SELECT CAST(timezone('UTC', h.created_at) AS DATE) AS created_date,
         h.vehicle_id, v.vehicle_name, v.license_plate_number, l.location_name,
         {_hours_sum(None)} AS available_utilization_hours,
         {_hours_sum("h.status = 'YARD'")} AS idle_in_yard_hrs,
         {_hours_sum("h.status = 'ONRENT'")} AS on_rent_hrs,
         {_hours_sum("h.status = 'REPLACEMENT'")} AS replacement_hrs,
         {_hours_sum("h.status = 'DRIVE_CAR'")} AS drive_car_hrs,
         {_hours_sum("h.status = 'CLEANING'")} AS cleaning_hrs,
         {_hours_sum("h.status = 'RELOCATION'")} AS relocation_hrs,
         {_hours_sum("h.status = 'TRANSIT'")} AS transit_hrs,
         {_hours_sum("h.status = 'PANELSHOP'")} AS panelshop_hrs,
         {_hours_sum("h.status = 'MAINTENANCE'")} AS maintenance_hrs,
         {_hours_sum("h.status = 'PENDING'")} AS pending_hrs,
         {_hours_sum("h.status = 'OVERDUE'")} AS overdue_hrs
  FROM vehicle_history h
  JOIN vehicles v ON v.vehicle_id = h.vehicle_id
  LEFT JOIN locations l ON l.location_id = h.location_id
  WHERE v.status IN ({_LISTED})
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *,
       {_ratio(["on_rent_hrs", "replacement_hrs", "overdue_hrs"])} AS utilization_pct,
       {_ratio(["drive_car_hrs"])} AS drive_car_utilization_pct,
       {_ratio(["cleaning_hrs", "relocation_hrs", "transit_hrs", "panelshop_hrs",
                "maintenance_hrs", "pending_hrs"])} AS ops_utilization_pct,
       {_ratio(["idle_in_yard_hrs"])} AS idle_utilization_pct
FROM sums
"""

# The report over every day with a created date (a backfill of the whole range).
DAILY_UTILIZATION_SQL_WITH_DAY = f"""
SELECT * FROM ({DAILY_UTILIZATION_SQL}) AS r WHERE created_date IS NOT NULL
"""

# The first 20 report rows in key order, NULLs first.
UTILIZATION_PREVIEW_SQL = f"""
SELECT * FROM ({DAILY_UTILIZATION_SQL}) AS r
ORDER BY created_date ASC NULLS FIRST, vehicle_id ASC NULLS FIRST,
         vehicle_name ASC NULLS FIRST, license_plate_number ASC NULLS FIRST,
         location_name ASC NULLS FIRST
LIMIT 20
"""


_SECS = "(epoch_us(h.end_time) // 1000000 - epoch_us(h.start_time) // 1000000)"
_RENT = "('ONRENT', 'REPLACEMENT', 'OVERDUE')"
_OPS = "('CLEANING', 'RELOCATION', 'TRANSIT', 'PANELSHOP', 'MAINTENANCE', 'PENDING')"
_LISTED_VEHICLES = f"(SELECT vehicle_id FROM vehicles WHERE status IN ({_LISTED}))"


def _group_hours(secs: str, scale: str) -> str:
    groups = (("total_hours", None), ("rent_hours", f"h.status IN {_RENT}"),
              ("idle_hours", "h.status = 'YARD'"), ("ops_hours", f"h.status IN {_OPS}"),
              ("drive_hours", "h.status = 'DRIVE_CAR'"))
    parts = []
    for name, cond in groups:
        inner = secs if cond is None else f"CASE WHEN {cond} THEN {secs} END"
        parts.append(f"COALESCE(SUM({inner}), 0) / {scale} AS {name}")
    return ", ".join(parts)


# Hours and rows per day, vehicle and exact history status.
STATUS_HOURS_LONG_SQL = f"""
SELECT CAST(timezone('UTC', h.created_at) AS DATE) AS created_date, h.vehicle_id, h.status,
       COALESCE(SUM({_SECS}), 0) / 3600.0 AS hours, COUNT(*) AS rows
FROM vehicle_history h JOIN {_LISTED_VEHICLES} v ON v.vehicle_id = h.vehicle_id
GROUP BY 1, 2, 3
"""

# Daily hours by status group per location name, with distinct vehicles.
UTILIZATION_BY_LOCATION_DAY_SQL = f"""
SELECT CAST(timezone('UTC', h.created_at) AS DATE) AS created_date, l.location_name,
       {_group_hours(_SECS, "3600.0")}, COUNT(DISTINCT h.vehicle_id) AS vehicles
FROM vehicle_history h JOIN {_LISTED_VEHICLES} v ON v.vehicle_id = h.vehicle_id
LEFT JOIN locations l ON l.location_id = h.location_id
GROUP BY 1, 2
"""

# Weekly hours by status group per location name (weeks start on Monday).
UTILIZATION_WEEKLY_BY_LOCATION_SQL = f"""
SELECT CAST(date_trunc('week', CAST(timezone('UTC', h.created_at) AS DATE)) AS DATE) AS week_start,
       l.location_name, {_group_hours(_SECS, "3600.0")}, COUNT(DISTINCT h.vehicle_id) AS vehicles
FROM vehicle_history h JOIN {_LISTED_VEHICLES} v ON v.vehicle_id = h.vehicle_id
LEFT JOIN locations l ON l.location_id = h.location_id
GROUP BY 1, 2
"""

# Monthly total and rented hours per vehicle and the rent share in percent.
UTILIZATION_MONTHLY_BY_VEHICLE_SQL = f"""
WITH m AS (
  SELECT h.vehicle_id,
         CAST(date_trunc('month', timezone('UTC', h.created_at)) AS DATE) AS month_start,
         COALESCE(SUM({_SECS}), 0) / 3600.0 AS total_hours,
         COALESCE(SUM(CASE WHEN h.status IN {_RENT} THEN {_SECS} END), 0) / 3600.0 AS rent_hours
  FROM vehicle_history h JOIN {_LISTED_VEHICLES} v ON v.vehicle_id = h.vehicle_id
  GROUP BY 1, 2
)
SELECT *, rent_hours * 100 / NULLIF(total_hours, 0) AS utilization_pct FROM m
"""

# Ten vehicles with the most rented hours per month.
TOP_VEHICLES_BY_UTILIZATION_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', timezone('UTC', h.created_at)) AS DATE) AS month_start,
         h.vehicle_id, SUM({_SECS}) AS secs
  FROM vehicle_history h JOIN {_LISTED_VEHICLES} v ON v.vehicle_id = h.vehicle_id
  WHERE h.status IN {_RENT} AND h.created_at IS NOT NULL
  GROUP BY 1, 2
  HAVING SUM({_SECS}) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY secs DESC, vehicle_id) AS rank
  FROM r
)
SELECT month_start, CAST(rank AS INTEGER) AS rank, vehicle_id, secs / 3600.0 AS rent_hours
FROM ranked WHERE rank <= 10
"""

# Calendar-day hours per vehicle and status group with intervals cut at UTC midnight.
UTILIZATION_SPLIT_AT_MIDNIGHT_SQL = f"""
WITH valid AS (
  SELECT h.* FROM vehicle_history h JOIN {_LISTED_VEHICLES} v ON v.vehicle_id = h.vehicle_id
  WHERE h.end_time IS NOT NULL AND h.end_time > h.start_time
), days AS (
  SELECT v.*, CAST(d AS DATE) AS day
  FROM valid v, unnest(generate_series(
      CAST(timezone('UTC', v.start_time) AS DATE),
      CAST(timezone('UTC', v.end_time - INTERVAL 1 MICROSECOND) AS DATE),
      INTERVAL 1 DAY)) AS t(d)
), parts AS (
  SELECT day, vehicle_id, status AS st,
         epoch_us(least(timezone('UTC', end_time), CAST(day + 1 AS TIMESTAMP)))
           - epoch_us(greatest(timezone('UTC', start_time), CAST(day AS TIMESTAMP))) AS us
  FROM days
)
SELECT day, h.vehicle_id, {_group_hours("h.us", "3600000000.0")}
FROM (SELECT day, vehicle_id, st AS status, us FROM parts WHERE us > 0) h
GROUP BY 1, 2
"""

# Every history row with its vehicle and location under qualified names.
FLEET_HISTORY_ENRICHED_SQL = """
SELECT h.location_id, h.vehicle_id, v.vehicle_name, v.license_plate_number,
       v.status AS status_vehicle, v.location_id AS location_id_vehicle,
       v.created_at AS created_at_vehicle, v.updated_at AS updated_at_vehicle,
       v.deleted_at AS deleted_at_vehicle, h.id AS history_id,
       h.status AS status_vehicle_history, h.start_time AS start_time_vehicle_history,
       h.end_time AS end_time_vehicle_history, h.created_at AS created_at_vehicle_history,
       h.updated_at AS updated_at_vehicle_history, h.deleted_at AS deleted_at_vehicle_history,
       l.location_name, l.latitude, l.longitude, l.created_at AS created_at_location,
       l.updated_at AS updated_at_location, l.deleted_at AS deleted_at_location
FROM vehicle_history h
LEFT JOIN vehicles v ON v.vehicle_id = h.vehicle_id
LEFT JOIN locations l ON l.location_id = h.location_id
"""

# A stage of raw history read back equals the table itself.
VEHICLE_HISTORY_SQL = "SELECT * FROM vehicle_history"


def utilization_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily utilization report computed from the three fleet tables."""
    use_utc(spark)
    return util.daily_utilization(history(spark, source_dir), vehicles(spark, source_dir),
                                  locations(spark, source_dir))


def daily_vehicle_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily utilization written as a CSV report and as a Parquet report.

    Returns the Parquet report as read back.
    """
    report = utilization_report(spark, source_dir)
    root = fresh_folder(spark, "daily-utilization")
    write_parquet(report, f"{root}/parquet")
    stored = read_parquet(spark, f"{root}/parquet", UTILIZATION_SCHEMA, REPORT_COLUMNS)
    write_csv(stored, f"{root}/csv")
    return stored


def utilization_report_preview(spark: SparkSession, source_dir: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` report rows in key order with NULLs first, for inspection."""
    report = utilization_report(spark, source_dir)
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in REPORT_KEYS]).limit(rows)


def fleet_history_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every history row with its vehicle and location, saved as a typed Parquet stage."""
    use_utc(spark)
    enriched = enrich_history(history(spark, source_dir), vehicles(spark, source_dir),
                              locations(spark, source_dir))
    stage = save_stage(enriched, fresh_folder(spark, "enriched-history"))
    return stage.select(*ENRICHED_SCHEMA.fieldNames())


def status_hours_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours and rows per day, vehicle and history status exactly as written."""
    use_utc(spark)
    return util.status_hours_long(history(spark, source_dir), vehicles(spark, source_dir))


def utilization_by_location_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily hours by status group per location name."""
    use_utc(spark)
    return util.utilization_by_location_day(history(spark, source_dir),
                                            vehicles(spark, source_dir),
                                            locations(spark, source_dir))


def utilization_weekly_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly hours by status group per location, over vehicles with a listed status."""
    use_utc(spark)
    return util.utilization_by_location_day(history(spark, source_dir),
                                            vehicles(spark, source_dir),
                                            locations(spark, source_dir),
                                            period="week", period_col="week_start")


def utilization_monthly_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly total and rented hours per vehicle with the rent share."""
    use_utc(spark)
    return util.utilization_monthly_by_vehicle(history(spark, source_dir),
                                               vehicles(spark, source_dir))


def top_vehicles_by_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vehicles with the most rented hours in each month."""
    use_utc(spark)
    return util.top_vehicles_by_rent_hours(history(spark, source_dir),
                                           vehicles(spark, source_dir))


def utilization_split_at_midnight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-day hours per vehicle and status group, intervals cut at midnight."""
    use_utc(spark)
    return util.utilization_split_at_midnight(history(spark, source_dir),
                                              vehicles(spark, source_dir))


def history_stage_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save raw history as a typed stage; later steps read the stored copy, not the source."""
    use_utc(spark)
    return save_stage(history(spark, source_dir), fresh_folder(spark, "history-stage"))


def utilization_parquet_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily report as Parquet partitioned by report day and read it back.

    Rows without a created date land in Spark's default partition and read back as NULL.
    """
    report = utilization_report(spark, source_dir)
    out = fresh_folder(spark, "utilization-by-day")
    write_parquet(report, out, partition_by=["created_date"])
    return read_parquet(spark, out, UTILIZATION_SCHEMA, REPORT_COLUMNS)


def refresh_utilization_report(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """One scheduled run: re-read the fleet tables, recompute and replace the report at ``store``."""
    replace_stored(utilization_report(spark, source_dir), store)
    return read_stored(spark, store, UTILIZATION_SCHEMA)


def utilization_report_refresh(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the daily report at its lasting address, by default under the shared folder."""
    return refresh_utilization_report(spark, source_dir, store or lasting_folder(spark, "daily-utilization"))


# Hours of each report day by the state of the record that each row is.
UTILIZATION_HOURS_AUDIT_SQL = f"""
WITH classed AS (
  SELECT *, row_number() OVER (PARTITION BY id, updated_at) AS copy,
         coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00') < max(coalesce(updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00')) OVER (PARTITION BY id) AS old
  FROM vehicle_history
), hours AS (
  SELECT CAST(h.created_at AS DATE) AS created_date, (floor(epoch(h.end_time)) - floor(epoch(h.start_time))) / 3600.0 AS hrs,
         CASE WHEN copy > 1 THEN 'repeated' WHEN old THEN 'superseded' WHEN h.deleted_at IS NOT NULL THEN 'deleted' ELSE 'current' END AS class
  FROM classed h JOIN vehicles v ON v.vehicle_id = h.vehicle_id AND v.status IN {LISTED_STATUSES}
)
SELECT created_date, coalesce(sum(hrs), 0) AS reported_hours, coalesce(sum(hrs) FILTER (class = 'current'), 0) AS current_hours,
       coalesce(sum(hrs) FILTER (class = 'deleted'), 0) AS deleted_hours, coalesce(sum(hrs) FILTER (class = 'superseded'), 0) AS superseded_hours,
       coalesce(sum(hrs) FILTER (class = 'repeated'), 0) AS repeated_hours
FROM hours GROUP BY created_date
"""


def utilization_hours_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hours of each report day, split into current, deleted, superseded and repeated records."""
    use_utc(spark)
    return hours_by_record_state(history(spark, source_dir), vehicles(spark, source_dir))
