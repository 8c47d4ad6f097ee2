"""Per-vehicle timeline jobs: sessions, streaks, gaps, overlaps, snapshots, moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.operators import clusters, network, rentals, resolved, timeline
from motorpool.session import lasting_folder, use_utc
from motorpool.sources.files import read_stored, replace_stored
from motorpool.sources.tables import history, sale_records, vehicles

# Latest version of each interval id, shared by the statements below.
_CURRENT = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM vehicle_history) WHERE rn = 1
), closed AS (
  SELECT * FROM cur WHERE end_time IS NOT NULL AND end_time >= start_time
)"""


def _islands(statuses: str) -> str:
    return f"""islands AS (
  SELECT *, COALESCE(status IN {statuses}, false) AS hit,
         SUM(CASE WHEN COALESCE(status IN {statuses}, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY vehicle_id ORDER BY start_time, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM closed
)"""


# Maximal runs of consecutive rented intervals per vehicle.
RENTAL_SESSIONS_SQL = f"""
WITH {_CURRENT}, {_islands("('ONRENT', 'REPLACEMENT', 'OVERDUE')")}
SELECT vehicle_id, MIN(start_time) AS session_start, MAX(end_time) AS session_end,
       COUNT(*) AS intervals, SUM(epoch_us(end_time) - epoch_us(start_time)) / 3600000000.0
         AS rent_hours
FROM islands WHERE hit GROUP BY vehicle_id, island
"""

# Longest run of consecutive yard intervals per vehicle.
LONGEST_IDLE_STREAK_SQL = f"""
WITH {_CURRENT}, {_islands("('YARD')")}, streaks AS (
  SELECT vehicle_id, MIN(start_time) AS streak_start, COUNT(*) AS intervals,
         SUM(epoch_us(end_time) - epoch_us(start_time)) AS us
  FROM islands WHERE hit GROUP BY vehicle_id, island
)
SELECT vehicle_id, streak_start, intervals, us / 3600000000.0 AS streak_hours
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY us DESC, streak_start) AS rn
      FROM streaks) WHERE rn = 1
"""

# Unrecorded time between consecutive intervals per vehicle.
VEHICLE_TIMELINE_GAPS_SQL = f"""
WITH {_CURRENT}, g AS (
  SELECT vehicle_id,
         epoch_us(LEAD(start_time) OVER (PARTITION BY vehicle_id ORDER BY start_time, id))
           - epoch_us(end_time) AS gap
  FROM closed
)
SELECT vehicle_id, COUNT(*) AS intervals,
       COUNT(*) FILTER (WHERE gap > 3600000000) AS gaps_over_1h,
       COALESCE(MAX(CASE WHEN gap > 0 THEN gap END), 0) / 3600000000.0 AS longest_gap_hours
FROM g GROUP BY vehicle_id
"""

# Overlapping interval pairs per vehicle, by brute-force pairing.
OVERLAPPING_INTERVALS_SQL = f"""
WITH {_CURRENT}
SELECT a.vehicle_id, COUNT(*) AS overlapping_pairs,
       SUM(epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time)))
         / 3600000000.0 AS overlap_hours
FROM closed a JOIN closed b
  ON a.vehicle_id = b.vehicle_id AND a.id < b.id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY a.vehicle_id
"""

# Latest-starting live interval of each vehicle.
VEHICLE_LATEST_STATUS_SQL = f"""
WITH {_CURRENT}
SELECT vehicle_id, status, location_id, start_time AS since
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY start_time DESC, id DESC) AS rn
      FROM cur WHERE deleted_at IS NULL)
WHERE rn = 1
"""

# Status of the rented vehicle as of the end of each sale day.
VEHICLE_STATUS_AT_SALE_SQL = f"""
WITH {_CURRENT}, s AS (
  SELECT DISTINCT ON (sale_id, recorded_at) sale_id, recorded_at, vehicle_id, sale_date
  FROM sale_records WHERE vehicle_id IS NOT NULL AND sale_date IS NOT NULL
), m AS (
  SELECT s.*, c.status, c.id AS interval_id, c.start_time AS interval_start,
         row_number() OVER (PARTITION BY s.sale_id, s.recorded_at
                            ORDER BY c.start_time DESC NULLS LAST, c.id DESC NULLS LAST) AS rn
  FROM s LEFT JOIN cur c
    ON c.vehicle_id = s.vehicle_id
   AND c.start_time < CAST(s.sale_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
)
SELECT sale_id, recorded_at, vehicle_id, sale_date, status, interval_id, interval_start
FROM m WHERE rn = 1
"""

# Moves between locations from consecutive intervals.
LOCATION_TRANSFER_EDGES_SQL = f"""
WITH {_CURRENT}, moves AS (
  SELECT vehicle_id,
         LAG(location_id) OVER (PARTITION BY vehicle_id ORDER BY start_time, id) AS from_location_id,
         location_id AS to_location_id
  FROM cur WHERE location_id IS NOT NULL
)
SELECT from_location_id, to_location_id, COUNT(*) AS moves, COUNT(DISTINCT vehicle_id) AS vehicles
FROM moves WHERE from_location_id IS NOT NULL AND from_location_id <> to_location_id
GROUP BY 1, 2
"""

# Connected groups of locations over the undirected move links.
LOCATION_TRANSFER_COMPONENTS_SQL = f"""
WITH RECURSIVE {_CURRENT}, moves AS (
  SELECT LAG(location_id) OVER (PARTITION BY vehicle_id ORDER BY start_time, id) AS a,
         location_id AS b
  FROM cur WHERE location_id IS NOT NULL
), links AS (
  SELECT a, b FROM moves WHERE a IS NOT NULL AND a <> b
  UNION SELECT b, a FROM moves WHERE a IS NOT NULL AND a <> b
), reach(node, root) AS (
  SELECT DISTINCT a, a FROM links
  UNION
  SELECT l.b, r.root FROM reach r JOIN links l ON l.a = r.node
), comp AS (
  SELECT node AS location_id, MIN(root) AS component_id FROM reach GROUP BY node
)
SELECT location_id, component_id,
       COUNT(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
"""

# Vehicles per status at every UTC midnight of the history span.
FLEET_STATUS_SNAPSHOT_DAILY_SQL = f"""
WITH {_CURRENT}, span AS (
  SELECT MIN(CAST(timezone('UTC', start_time) AS DATE)) AS lo,
         MAX(CAST(timezone('UTC', start_time) AS DATE)) AS hi FROM cur
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
), cover AS (
  SELECT d.day, c.vehicle_id, c.status, c.start_time, c.id
  FROM days d JOIN cur c
    ON timezone('UTC', c.start_time) <= CAST(d.day AS TIMESTAMP)
   AND (c.end_time IS NULL OR timezone('UTC', c.end_time) > CAST(d.day AS TIMESTAMP))
), pick AS (
  SELECT *, row_number() OVER (PARTITION BY day, vehicle_id ORDER BY start_time DESC, id DESC) AS rn
  FROM cover
)
SELECT day, status, COUNT(*) AS vehicles FROM pick WHERE rn = 1 GROUP BY day, status
"""


# Vehicles per status group at every midnight and their share of the day's vehicles.
FLEET_AVAILABILITY_DAILY_SQL = f"""
WITH snap AS ({FLEET_STATUS_SNAPSHOT_DAILY_SQL}), grouped AS (
  SELECT day,
         CASE WHEN status IN ('ONRENT', 'REPLACEMENT', 'OVERDUE') THEN 'rent'
              WHEN status IN ('YARD') THEN 'idle'
              WHEN status IN ('CLEANING', 'RELOCATION', 'TRANSIT', 'PANELSHOP', 'MAINTENANCE',
                              'PENDING') THEN 'ops'
              WHEN status IN ('DRIVE_CAR') THEN 'drive'
              ELSE 'other' END AS status_group,
         SUM(vehicles) AS vehicles
  FROM snap GROUP BY 1, 2
)
SELECT day, status_group, CAST(vehicles AS BIGINT) AS vehicles,
       vehicles / SUM(vehicles) OVER (PARTITION BY day) AS share
FROM grouped
"""


def rental_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive rented intervals of each vehicle merged into sessions."""
    use_utc(spark)
    return timeline.rental_sessions(history(spark, source_dir))


def longest_idle_streak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's longest run of consecutive yard intervals."""
    use_utc(spark)
    return timeline.longest_idle_streak(history(spark, source_dir))


def vehicle_timeline_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unrecorded time between consecutive intervals of each vehicle."""
    use_utc(spark)
    return timeline.timeline_gaps(history(spark, source_dir))


def overlapping_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping interval pairs per vehicle and their summed overlap."""
    use_utc(spark)
    return timeline.overlapping_intervals(history(spark, source_dir))


def vehicle_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's status and location from its latest-starting live interval."""
    use_utc(spark)
    return timeline.latest_status(history(spark, source_dir))


def vehicle_status_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rented vehicle's status as of the end of each sale day."""
    use_utc(spark)
    return timeline.status_at_sale(sale_records(spark, source_dir), history(spark, source_dir))


def location_transfer_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle moves between locations counted per (from, to) pair."""
    use_utc(spark)
    return timeline.transfer_edges(history(spark, source_dir))


def location_transfer_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of locations connected by vehicle moves."""
    use_utc(spark)
    return network.connected_groups(timeline.transfer_edges(history(spark, source_dir)))


def fleet_status_snapshot_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles per status at every midnight of the history span."""
    use_utc(spark)
    return timeline.status_snapshot_daily(history(spark, source_dir))


def vehicle_utilization_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """k-means clusters of vehicles by their mean monthly rented, idle and operations share."""
    use_utc(spark)
    mix = clusters.monthly_mix(history(spark, source_dir), vehicles(spark, source_dir))
    return clusters.cluster_vehicles(mix, k=k)


def fleet_availability_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles per status group at every midnight and their share of that day's vehicles."""
    use_utc(spark)
    return timeline.availability_daily(timeline.status_snapshot_daily(history(spark, source_dir)))


# Time from each rental to the vehicle's next one, with the hours in between by what they were.
RENTAL_TURNAROUND_SQL = f"""
WITH {_CURRENT}, {_islands("('ONRENT', 'REPLACEMENT', 'OVERDUE')")},
rentals AS (
  SELECT vehicle_id, island, arg_min(id, (start_time, id)) AS rental_id, last({{'l': location_id}} ORDER BY start_time, id).l AS location_id,
         max(end_time) AS returned_at, min(start_time) AS rented_at, min((start_time, id)) AS first, max((start_time, id)) AS last
  FROM islands WHERE hit GROUP BY vehicle_id, island
), turns AS (
  SELECT *, lead(rented_at) OVER w AS next_rented_at, lead(first) OVER w AS next_first FROM rentals WINDOW w AS (PARTITION BY vehicle_id ORDER BY island)
)
SELECT rental_id, t.vehicle_id, any_value(t.location_id) AS location_id, any_value(returned_at) AS returned_at, any_value(next_rented_at) AS next_rented_at,
       greatest(any_value(epoch_us(next_rented_at) - epoch_us(returned_at)) / 3.6e9, 0) AS turnaround_hours,
       coalesce(sum(epoch_us(i.end_time) - epoch_us(i.start_time)) FILTER (i.status = 'YARD'), 0) / 3.6e9 AS idle_hours,
       coalesce(sum(epoch_us(i.end_time) - epoch_us(i.start_time))
         FILTER (i.status IN ('CLEANING', 'RELOCATION', 'TRANSIT', 'PANELSHOP', 'MAINTENANCE', 'PENDING')), 0) / 3.6e9 AS ops_hours
FROM turns t LEFT JOIN islands i ON i.vehicle_id = t.vehicle_id AND NOT i.hit AND (i.start_time, i.id) > t.last AND (i.start_time, i.id) < t.next_first
WHERE next_rented_at IS NOT NULL GROUP BY rental_id, t.vehicle_id
"""


def rental_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time from each rental's end to the vehicle's next one, with yard and operations hours in between."""
    use_utc(spark)
    return rentals.rental_turnaround(history(spark, source_dir))


# Vehicles on rent at every start and midnight, counted one by one.
LOCATION_PEAK_RENTALS_DAILY_SQL = f"""
WITH {_CURRENT},
rented AS (
  SELECT coalesce(location_id, -1) AS loc, vehicle_id, start_time, end_time FROM closed
  WHERE status IN ('ONRENT', 'REPLACEMENT', 'OVERDUE') AND end_time > start_time
), moments AS (
  SELECT loc, start_time AS t FROM rented
  UNION SELECT loc, unnest(generate_series(date_trunc('day', start_time) + INTERVAL 1 DAY, end_time, INTERVAL 1 DAY)) FROM rented
), counted AS (
  SELECT m.loc, m.t, count(DISTINCT r.vehicle_id) AS n
  FROM moments m JOIN rented r ON r.loc = m.loc AND r.start_time <= m.t AND r.end_time > m.t GROUP BY m.loc, m.t
)
SELECT nullif(loc, -1) AS location_id, CAST(t AS DATE) AS day, max(n) AS peak_vehicles, arg_max(t, (n, -epoch_us(t))) AS peak_start
FROM counted GROUP BY loc, CAST(t AS DATE)
"""


def location_peak_rentals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most vehicles on rent at the same moment, per location and day."""
    use_utc(spark)
    return rentals.peak_rentals_daily(history(spark, source_dir))


# The deciding record of every span between two bounds of a vehicle's records, spans of one record joined.
VEHICLE_TIMELINE_SQL = f"""
WITH {_CURRENT},
live AS (SELECT * FROM cur WHERE deleted_at IS NULL AND (end_time IS NULL OR end_time > start_time)),
bounded AS (
  SELECT *, coalesce(end_time, min(start_time) OVER (PARTITION BY vehicle_id ORDER BY start_time GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING),
                     TIMESTAMPTZ 'infinity') AS until
  FROM live
), points AS (
  SELECT vehicle_id, start_time AS t FROM bounded UNION SELECT vehicle_id, until FROM bounded
), spans AS (
  SELECT vehicle_id, t, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS upto FROM points
), decided AS (
  SELECT s.vehicle_id, s.t, s.upto, max((b.start_time, b.id)) AS pick
  FROM spans s JOIN bounded b ON b.vehicle_id = s.vehicle_id AND b.start_time <= s.t AND b.until > s.t GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lag(pick) OVER w = pick AND lag(upto) OVER w = t THEN 0 ELSE 1 END AS begins FROM decided WINDOW w AS (PARTITION BY vehicle_id ORDER BY t)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY vehicle_id ORDER BY t) AS run FROM marked
), stretches AS (
  SELECT vehicle_id, run, pick, min(t) AS start_time, max(upto) AS upto FROM runs GROUP BY ALL
)
SELECT s.vehicle_id, s.start_time, CASE WHEN isfinite(s.upto) THEN s.upto END AS end_time, b.id AS interval_id, b.status, b.location_id
FROM stretches s JOIN bounded b ON b.vehicle_id = s.vehicle_id AND (b.start_time, b.id) = s.pick
"""


def vehicle_timeline(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Each vehicle's timeline without overlaps, stored in order of vehicle and time at a lasting address."""
    use_utc(spark)
    stretches = resolved.vehicle_timeline(history(spark, source_dir))
    store = store or lasting_folder(spark, "vehicle-timeline")
    replace_stored(stretches, store, arranged_by=("vehicle_id", "start_time"))
    return read_stored(spark, store, stretches.schema)


# Each sale by the last rental of its vehicle that began before the sale's day ended.
RENTAL_REVENUE_SQL = f"""
WITH {_CURRENT}, {_islands("('ONRENT', 'REPLACEMENT', 'OVERDUE')")},
rentals AS (
  SELECT vehicle_id, arg_min(id, (start_time, id)) AS rental_id, min(start_time) AS rented_at, max(end_time) AS returned_at
  FROM islands WHERE hit GROUP BY vehicle_id, island
), sold AS (
  SELECT sale_id, arg_max({{'v': vehicle_id, 'd': sale_date, 'r': revenue}}, recorded_at) AS s FROM sale_records GROUP BY sale_id
), matched AS (
  SELECT sale_id, s.v AS vehicle_id, s.r AS revenue, arg_max(r.rental_id, (r.rented_at, r.rental_id)) AS rental_id
  FROM sold LEFT JOIN rentals r ON r.vehicle_id = s.v AND r.rented_at < CAST(s.d + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' GROUP BY ALL
)
SELECT r.rental_id, r.vehicle_id, r.rented_at, r.returned_at, count(m.sale_id) AS sales,
       coalesce(CAST(sum(CAST(m.revenue AS DECIMAL(38,18))) AS DOUBLE), 0) AS revenue
FROM rentals r LEFT JOIN matched m ON m.rental_id = r.rental_id GROUP BY ALL
UNION ALL
SELECT NULL, vehicle_id, NULL, NULL, count(*), coalesce(CAST(sum(CAST(revenue AS DECIMAL(38,18))) AS DOUBLE), 0)
FROM matched WHERE rental_id IS NULL GROUP BY vehicle_id
"""


def rental_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and revenue of each rental, and those that no rental explains."""
    use_utc(spark)
    return rentals.rental_revenue(history(spark, source_dir), sale_records(spark, source_dir))
