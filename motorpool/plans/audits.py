"""Audit and summary jobs over vehicle history, vehicles, locations and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.operators import activity, quality, sketches
from motorpool.operators.versions import duplicate_ids
from motorpool.session import fresh_folder, use_utc
from motorpool.sources.files import read_keyed, read_parquet, upsert_latest, write_parquet
from motorpool.sources.tables import fleet_pages, history, locations, vehicles

_LISTED = ("'YARD','ONRENT','REPLACEMENT','DRIVE_CAR','CLEANING','RELOCATION','TRANSIT',"
           "'PANELSHOP','MAINTENANCE','PENDING','OVERDUE'")
_DAY = "CAST(timezone('UTC', {}) AS DATE)"
_US = "(epoch_us({end}) - epoch_us({start}))"

# Current version of each history interval: greatest updated_at, NULL oldest.
HISTORY_LATEST_VERSION_SQL = """
SELECT id, vehicle_id, location_id, status, start_time, end_time, created_at, updated_at, deleted_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn
      FROM vehicle_history)
WHERE rn = 1
"""

# History ids delivered more than once, with exact repeats and changed status.
HISTORY_DUPLICATE_IDS_SQL = """
WITH versions AS (
  SELECT id, vehicle_id, location_id, status, start_time, end_time, created_at, updated_at,
         deleted_at, count(*) AS copies
  FROM vehicle_history GROUP BY ALL
)
SELECT id, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS version_count,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS exact_repeats,
       (COUNT(DISTINCT status) + MAX(CASE WHEN status IS NULL THEN 1 ELSE 0 END)) > 1
         AS status_changed
FROM versions GROUP BY id HAVING SUM(copies) >= 2
"""

# History rows breaking a rule, with the first rule broken.
HISTORY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT h.*, CASE WHEN v.vehicle_id IS NULL THEN 'no_vehicle'
                   WHEN h.status IS NULL OR h.status NOT IN ({_LISTED}) THEN 'bad_status'
                   WHEN h.end_time < h.start_time THEN 'negative'
                   WHEN h.created_at IS NULL THEN 'no_created_at' END AS reason
  FROM vehicle_history h
  LEFT JOIN (SELECT DISTINCT vehicle_id FROM vehicles) v ON v.vehicle_id = h.vehicle_id)
WHERE reason IS NOT NULL
"""

# Daily data-quality counts by UTC day of created_at.
HISTORY_QUALITY_DAILY_SQL = f"""
SELECT {_DAY.format('h.created_at')} AS created_date,
       COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE h.end_time IS NULL) AS open_rows,
       COUNT(*) FILTER (WHERE h.end_time < h.start_time) AS negative_rows,
       COUNT(*) FILTER (WHERE {_US.format(end='h.end_time', start='h.start_time')} > 86400000000)
         AS over_24h_rows,
       COUNT(*) FILTER (WHERE v.vehicle_id IS NULL) AS orphan_rows,
       COUNT(*) FILTER (WHERE l.location_id IS NULL) AS unknown_location_rows,
       COUNT(*) FILTER (WHERE h.status IS NULL OR h.status NOT IN ({_LISTED}))
         AS unlisted_status_rows,
       COUNT(*) FILTER (WHERE h.deleted_at IS NOT NULL) AS deleted_rows,
       COUNT(*) FILTER (WHERE {_US.format(end='h.created_at', start='h.start_time')} > 86400000000)
         AS late_rows
FROM vehicle_history h
LEFT JOIN (SELECT DISTINCT vehicle_id FROM vehicles) v ON v.vehicle_id = h.vehicle_id
LEFT JOIN (SELECT DISTINCT location_id FROM locations) l ON l.location_id = h.location_id
GROUP BY 1
"""

# History vehicle ids that no vehicle row matches.
ORPHAN_HISTORY_VEHICLES_SQL = """
SELECT vehicle_id, COUNT(*) AS row_count, MIN(start_time) AS first_start,
       MAX(start_time) AS last_start
FROM vehicle_history
WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
GROUP BY vehicle_id
"""

# History location ids (NULL included) that no location row matches.
UNMATCHED_HISTORY_LOCATIONS_SQL = """
SELECT h.location_id, COUNT(*) AS row_count, COUNT(DISTINCT h.vehicle_id) AS vehicle_count
FROM vehicle_history h
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = h.location_id)
GROUP BY h.location_id
"""

# Status spellings per source with exact and normalised vocabulary matches.
STATUS_VOCABULARY_AUDIT_SQL = f"""
WITH counts AS (
  SELECT 'vehicles' AS source, status, COUNT(*) AS row_count FROM vehicles GROUP BY status
  UNION ALL
  SELECT 'vehicle_history', status, COUNT(*) FROM vehicle_history GROUP BY status
)
SELECT source, status, row_count,
       COALESCE(status IN ({_LISTED}), false) AS exact_listed,
       upper(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS normalized_status,
       COALESCE(upper(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) IN ({_LISTED}), false)
         AS normalized_listed
FROM counts
"""

# Plates shared by several vehicles once case, white space and hyphens are ignored.
PLATE_CONFLICTS_SQL = r"""
WITH keyed AS (
  SELECT DISTINCT upper(regexp_replace(license_plate_number, '[\s\pZ\-]', '', 'g')) AS plate_key,
         vehicle_id
  FROM vehicles WHERE vehicle_id IS NOT NULL
)
SELECT plate_key, COUNT(*) AS vehicle_count, list_sort(list(vehicle_id)) AS vehicle_ids
FROM keyed WHERE plate_key IS NOT NULL AND plate_key <> ''
GROUP BY plate_key HAVING COUNT(*) >= 2
"""

# The ten vehicles with the most history rows and their share of all rows.
HEAVY_HITTER_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, vehicle_id) AS INTEGER) AS rank,
       vehicle_id, rows, rows / (SELECT COUNT(*) FROM vehicle_history) AS share
FROM (SELECT vehicle_id, COUNT(*) AS rows FROM vehicle_history GROUP BY vehicle_id)
ORDER BY rows DESC, vehicle_id LIMIT 10
"""

# Distinct vehicles and rows per location and UTC start day.
LOCATION_DAILY_VEHICLES_SQL = f"""
SELECT location_id, {_DAY.format('start_time')} AS day, COUNT(DISTINCT vehicle_id) AS vehicles,
       COUNT(*) AS rows
FROM vehicle_history GROUP BY 1, 2
"""

# First and last activity and active days per vehicle.
VEHICLE_ACTIVITY_SPAN_SQL = f"""
SELECT vehicle_id, COUNT(*) AS rows, MIN(start_time) AS first_start, MAX(start_time) AS last_start,
       MAX(end_time) AS last_end, COUNT(DISTINCT {_DAY.format('start_time')}) AS active_days
FROM vehicle_history GROUP BY vehicle_id
"""

# Vehicle days more than three population deviations from the vehicle's mean day.
UTILIZATION_OUTLIER_DAYS_SQL = f"""
WITH days AS (
  SELECT vehicle_id, {_DAY.format('created_at')} AS day,
         COALESCE(SUM(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000), 0)
           / 3600.0 AS day_hours
  FROM vehicle_history WHERE created_at IS NOT NULL GROUP BY 1, 2
), stats AS (
  SELECT vehicle_id, AVG(day_hours) AS mean, STDDEV_POP(day_hours) AS sd FROM days GROUP BY 1
)
SELECT d.vehicle_id, d.day, d.day_hours, (d.day_hours - s.mean) / s.sd AS z
FROM days d JOIN stats s USING (vehicle_id)
WHERE s.sd > 0 AND abs(d.day_hours - s.mean) > 3 * s.sd
"""

# Latest fetch per page address and the number of fetches.
PAGE_LATEST_FETCH_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, MAX(fetched_at) AS fetched_at,
       COUNT(*) AS fetch_count
FROM fleet_pages GROUP BY url
"""


# Each re-fetch of a page address with whether its html differs from the previous fetch.
PAGE_REFETCH_CHANGES_SQL = """
SELECT url, page_id, fetched_at, previous_page_id, html <> previous_html AS changed
FROM (SELECT url, page_id, fetched_at, html,
             LAG(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_page_id,
             LAG(html) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_html
      FROM fleet_pages)
WHERE previous_page_id IS NOT NULL
"""


def history_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of each history interval, upserted by id into a stored table."""
    use_utc(spark)
    rows = history(spark, source_dir)
    store = fresh_folder(spark, "current-history")
    upsert_latest(spark, store, rows, "id", "updated_at")
    return read_keyed(spark, store, rows.columns)


def history_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """History ids delivered more than once: copies, versions and status changes."""
    use_utc(spark)
    return duplicate_ids(history(spark, source_dir), "id", "status")


def history_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split history; write the valid and the quarantined tables; return the quarantine."""
    use_utc(spark)
    valid, quarantined = quality.quarantine_history(history(spark, source_dir),
                                                    vehicles(spark, source_dir))
    root = fresh_folder(spark, "history-quarantine")
    write_parquet(valid, f"{root}/valid")
    write_parquet(quarantined, f"{root}/quarantined")
    return read_parquet(spark, f"{root}/quarantined", columns=quarantined.columns)


def history_quality_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts of open, negative, overlong, orphaned, unlisted, deleted and late rows."""
    use_utc(spark)
    return quality.history_quality_daily(history(spark, source_dir), vehicles(spark, source_dir),
                                         locations(spark, source_dir))


def orphan_history_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """History vehicle ids with no vehicle row, with row counts and time range."""
    use_utc(spark)
    return quality.orphan_vehicles(history(spark, source_dir), vehicles(spark, source_dir))


def unmatched_history_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """History location ids (NULL included) that match no location."""
    use_utc(spark)
    return quality.unmatched_locations(history(spark, source_dir), locations(spark, source_dir))


def status_vocabulary_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status spelling per table, checked against the listed vocabulary."""
    use_utc(spark)
    return quality.status_vocabulary(vehicles(spark, source_dir), history(spark, source_dir))


def plate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """License plates shared by several vehicles once case, spaces and hyphens are ignored."""
    use_utc(spark)
    return quality.plate_conflicts(vehicles(spark, source_dir))


def heavy_hitter_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vehicles with the most history rows and their share, to expose skew."""
    use_utc(spark)
    return sketches.heavy_hitters(history(spark, source_dir), "vehicle_id", 10)


def approx_distinct_vehicles_per_location_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct vehicles per location and start day."""
    use_utc(spark)
    return sketches.approx_distinct_per_location_day(history(spark, source_dir))


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of interval hours per status."""
    use_utc(spark)
    return sketches.approx_duration_quantiles(history(spark, source_dir))


def vehicle_status_dwell_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate dwell-time quantiles per status and interval location, to spot slow sites."""
    use_utc(spark)
    return sketches.approx_duration_quantiles(history(spark, source_dir),
                                              by=("status", "location_id"))


def history_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of history rows.

    A row is drawn by its values and, among equal rows, its number, so the sample does not
    depend on how the table is stored.
    """
    use_utc(spark)
    rows = history(spark, source_dir)
    cols = rows.columns
    copies = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    # Each column with its null mark: a hash skips nulls, which would let values change places.
    identity = [part for c in cols for part in (F.col(c).isNull(), F.col(c))] + [F.col("_copy")]
    return sketches.bernoulli_sample(numbered, fraction, seed, identity).select(*cols)


def location_daily_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct vehicles and rows per location and start day."""
    use_utc(spark)
    return activity.location_daily_vehicles(history(spark, source_dir))


def vehicle_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last activity and active days of each vehicle."""
    use_utc(spark)
    return activity.activity_span(history(spark, source_dir))


def utilization_outlier_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle days more than three deviations from the vehicle's mean day."""
    use_utc(spark)
    return activity.outlier_days(history(spark, source_dir))


def page_latest_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest stored fetch of each page address and its number of fetches."""
    use_utc(spark)
    return activity.latest_fetch(fleet_pages(spark, source_dir))


def page_refetch_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every re-fetch of a page address and whether its html changed since the last fetch."""
    use_utc(spark)
    return activity.refetch_changes(fleet_pages(spark, source_dir))
