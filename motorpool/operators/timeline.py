"""Per-vehicle timelines: sessions, streaks, gaps, overlaps, latest status, as-of matches.

Rows are first reduced to the latest version of each interval id. Everything
that depends on the order of a vehicle's intervals goes through
``ordered_scan``, so a vehicle with a large share of all rows is split across
tasks; islands of consecutive intervals are numbered with running counts and
then summarised with ordinary aggregations. Hot-vehicle statistics are taken
from the raw history (a superset of the current intervals by vehicle and time),
so the current-version reduction is computed once per scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions.timing import MICROS_PER_HOUR, micros_between
from motorpool.operators.resolved import decided_records
from motorpool.operators.sequence import ROWS_PER_CHUNK, ordered_scan
from motorpool.operators.utilization import GROUP_COLUMNS
from motorpool.operators.versions import latest_version
from motorpool.session import stored
from motorpool.vocabulary import IDLE_STATUSES, RENT_STATUSES

ORDER = ["start_time", "id"]
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def current_intervals(history: DataFrame) -> DataFrame:
    """Latest version of each interval id (greatest updated_at, NULL oldest).

    Rows are shuffled before versions are compared. Few rows share an id, so comparing them
    where they are read would sort a whole file split in memory to leave out next to none.
    """
    return latest_version(history.repartition("id"), ["id"], "updated_at")


def closed_intervals(history: DataFrame) -> DataFrame:
    """Current intervals with an end that is not before their start."""
    cur = current_intervals(history)
    return cur.where(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))


def _hours(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_HOUR))


def status_islands(intervals: DataFrame, statuses: Sequence[str],
                   rows_per_chunk: int = ROWS_PER_CHUNK,
                   stats_from: DataFrame | None = None) -> DataFrame:
    """Intervals whose status is in ``statuses``, each tagged with ``_island``.

    Consecutive matching intervals of a vehicle share an island number: the count
    of all intervals so far minus the count of matching ones is constant along a
    run and changes whenever a non-matching interval intervenes.
    """
    flagged = intervals.withColumns({
        "_one": F.lit(1), "_in": F.col("status").isin(list(statuses)).cast("int")})
    scanned = ordered_scan(flagged, "vehicle_id", ORDER, running=["_one", "_in"],
                           rows_per_chunk=rows_per_chunk, stats_from=stats_from)
    return (scanned.where(F.col("_in") == 1)
            .withColumn("_island", F.col("run__one") - F.col("run__in")))


def rental_sessions(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Maximal runs of consecutive rented intervals per vehicle."""
    rented = status_islands(closed_intervals(history), RENT_STATUSES, rows_per_chunk, history)
    return (rented.groupBy("vehicle_id", "_island")
            .agg(F.min("start_time").alias("session_start"), F.max("end_time").alias("session_end"),
                 F.count(F.lit(1)).alias("intervals"),
                 F.sum(micros_between("start_time", "end_time")).alias("_us"))
            .select("vehicle_id", "session_start", "session_end", "intervals",
                    _hours(F.col("_us")).alias("rent_hours")))


def longest_idle_streak(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per vehicle, the run of consecutive yard intervals with the most hours."""
    idle = status_islands(closed_intervals(history), IDLE_STATUSES, rows_per_chunk, history)
    streaks = (idle.groupBy("vehicle_id", "_island")
               .agg(F.min("start_time").alias("streak_start"),
                    F.count(F.lit(1)).alias("intervals"),
                    F.sum(micros_between("start_time", "end_time")).alias("_us")))
    best = F.max(F.struct(F.col("_us"), (-F.unix_micros("streak_start")).alias("_early"),
                          "streak_start", "intervals")).alias("_b")
    return (streaks.groupBy("vehicle_id").agg(best)
            .select("vehicle_id", "_b.streak_start", "_b.intervals",
                    _hours(F.col("_b._us")).alias("streak_hours")))


def timeline_gaps(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per vehicle: intervals, gaps over an hour and the longest unrecorded gap."""
    scanned = ordered_scan(closed_intervals(history), "vehicle_id", ORDER,
                           following=["start_time"], rows_per_chunk=rows_per_chunk,
                           stats_from=history)
    gap = micros_between("end_time", "next_start_time")
    positive = F.when(gap > 0, gap)
    return (scanned.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.count(F.when(positive > F.lit(HOUR_MICROS), F.lit(1))).alias("gaps_over_1h"),
                 F.coalesce(F.max(positive), F.lit(0)).alias("_us"))
            .select("vehicle_id", "intervals", "gaps_over_1h",
                    _hours(F.col("_us")).alias("longest_gap_hours")))


def overlapping_intervals(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per vehicle, the number of overlapping interval pairs and their summed overlap.

    A sweep over start and end events replaces the pairwise self-join: a start
    counts the intervals still open before it (ends at the same instant close
    first, so touching intervals do not overlap), and the summed overlap is the
    integral of C(open, 2) over time. Zero-length intervals count the intervals
    open strictly across their instant and add no length.
    """
    cur = closed_intervals(history)
    positive = cur.where(F.col("end_time") > F.col("start_time"))
    instant = cur.where(F.col("end_time") == F.col("start_time"))

    def events(df: DataFrame, t: str, kind: int, delta: int, counts: int) -> DataFrame:
        return df.select("vehicle_id", "id", F.col(t).alias("_t"), F.lit(kind).alias("_kind"),
                         F.lit(delta).alias("_delta"), F.lit(counts).alias("_counts"))

    ev = (events(positive, "end_time", 0, -1, 0)
          .unionByName(events(instant, "start_time", 1, 0, 1))
          .unionByName(events(positive, "start_time", 2, 1, 1)))
    scanned = ordered_scan(ev, "vehicle_id", ["_t", "_kind", "id"], following=["_t"],
                           running=["_delta"], rows_per_chunk=rows_per_chunk)
    open_after = F.col("run__delta")
    open_before = open_after - F.col("_delta")
    segment = F.coalesce(micros_between("_t", "next__t"), F.lit(0))
    # Many open intervals over a long time exceed 64 bits.
    pairs = (open_after.cast("decimal(18,0)") * (open_after - 1).cast("decimal(18,0)") / 2).cast("decimal(19,0)")
    pair_time = (pairs * segment.cast("decimal(18,0)")).cast("decimal(38,0)")
    per_vehicle = scanned.groupBy("vehicle_id").agg(
        F.sum(F.when(F.col("_counts") == 1, open_before).otherwise(0)).alias("overlapping_pairs"),
        F.sum(pair_time).alias("_us"))
    return (per_vehicle.where(F.col("overlapping_pairs") > 0)
            .select("vehicle_id", F.col("overlapping_pairs").cast("long"),
                    _hours(F.col("_us").cast("double")).alias("overlap_hours")))


def latest_status(history: DataFrame) -> DataFrame:
    """Status, location and start of each vehicle's latest-starting live interval."""
    live = current_intervals(history).where(F.col("deleted_at").isNull())
    pick = F.max(F.struct("start_time", "id", "status", "location_id")).alias("_m")
    return (live.groupBy("vehicle_id").agg(pick)
            .select("vehicle_id", F.col("_m.status").alias("status"),
                    F.col("_m.location_id").alias("location_id"),
                    F.col("_m.start_time").alias("since")))


def status_at_sale(sales: DataFrame, history: DataFrame,
                   rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """For each sale, the rented vehicle's latest interval started before the sale day ended.

    As-of join by one ordered scan over sales and intervals together: each sale
    is an event at the next midnight after its date, sorted before intervals
    starting at that same instant, and takes the last interval carried so far.
    """
    sale = (sales.where(F.col("vehicle_id").isNotNull() & F.col("sale_date").isNotNull())
            .dropDuplicates(["sale_id", "recorded_at"])
            .select("vehicle_id", F.to_timestamp(F.date_add("sale_date", 1)).alias("_t"),
                    F.lit(0).alias("_kind"), F.col("sale_id").alias("_id"), "recorded_at",
                    "sale_id", "sale_date", F.lit(None).cast(
                        "struct<status:string,interval_id:bigint,interval_start:timestamp>")
                    .alias("_interval")))
    intervals = current_intervals(history).select(
        "vehicle_id", F.col("start_time").alias("_t"), F.lit(1).alias("_kind"),
        F.col("id").alias("_id"), F.lit(None).cast("timestamp").alias("recorded_at"),
        F.lit(None).cast("bigint").alias("sale_id"), F.lit(None).cast("date").alias("sale_date"),
        F.struct(F.col("status").alias("status"), F.col("id").alias("interval_id"),
                 F.col("start_time").alias("interval_start")).alias("_interval"))
    scanned = ordered_scan(sale.unionByName(intervals), "vehicle_id",
                           ["_t", "_kind", "_id", "recorded_at"], carry=["_interval"],
                           rows_per_chunk=rows_per_chunk)
    return (scanned.where(F.col("_kind") == 0)
            .select("sale_id", "recorded_at", "vehicle_id", "sale_date",
                    F.col("carry__interval.status").alias("status"),
                    F.col("carry__interval.interval_id").alias("interval_id"),
                    F.col("carry__interval.interval_start").alias("interval_start")))


def transfer_moves(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Consecutive intervals of a vehicle at different locations, as (from, to) moves."""
    located = current_intervals(history).where(F.col("location_id").isNotNull())
    scanned = ordered_scan(located, "vehicle_id", ORDER, prev=["location_id"],
                           rows_per_chunk=rows_per_chunk, stats_from=history)
    return (scanned.where(F.col("prev_location_id").isNotNull()
                          & (F.col("prev_location_id") != F.col("location_id")))
            .select("vehicle_id", F.col("prev_location_id").alias("from_location_id"),
                    F.col("location_id").alias("to_location_id")))


def transfer_edges(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Move counts and distinct moving vehicles per (from, to) location pair."""
    return (transfer_moves(history, rows_per_chunk)
            .groupBy("from_location_id", "to_location_id")
            .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("vehicle_id").alias("vehicles")))


def status_snapshot_daily(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Vehicles per status at each UTC midnight of the history span.

    Each current interval covers the midnights from its start to before its end, or to the
    last of the span when open; of those that cover one, the latest-starting decides. A
    vehicle's intervals are read once in order, which gives stretches of midnights with one
    status. Only their first midnight and the one after their last are counted, so an interval
    takes no more room the longer it lasts; days are filled in for the totals of each status.
    """
    columns = ["id", "vehicle_id", "status", "start_time", "end_time", "updated_at"]
    midnight = lambda time: F.unix_micros(F.date_trunc("day", time - F.expr("INTERVAL 1 MICROSECOND"))) + F.lit(DAY_MICROS)
    started = F.unix_micros("start_time")
    intervals = stored(current_intervals(history.select(*columns)).select(
        "vehicle_id", F.lit(0).cast("long").alias("chunk"), midnight(F.col("start_time")).alias("since"),
        midnight(F.col("end_time")).alias("until"), F.col("id").alias("interval_id"), "status",
        F.lit(None).cast("long").alias("location_id"), started.alias("started")), "midnights-covered")
    last_day = F.unix_micros(F.date_trunc("day", F.timestamp_micros(F.max("started"))))
    after = F.lit(intervals.select(last_day + F.lit(DAY_MICROS)).first()[0]).cast("long")
    until = F.least(F.coalesce("until", after), after)
    stretches, _ = decided_records(intervals.withColumn("until", until).where("since < until"), rows_per_chunk)
    ends = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))))
    changes = stretches.select("status", ends.alias("end")).groupBy("status", "end.at").agg(F.sum("end.change").alias("change"))
    by_time = Window.partitionBy("status").orderBy("at")  # at most one row a day
    levels = changes.select("status", F.to_date(F.timestamp_micros("at")).alias("first"), F.sum("change").over(by_time).alias("vehicles"),
                            F.to_date(F.timestamp_micros(F.lead("at").over(by_time))).alias("next"))
    return levels.where("vehicles > 0").select(
        F.explode(F.sequence("first", F.date_sub("next", 1))).alias("day"), "status", "vehicles")


def availability_daily(snapshot: DataFrame, groups=None) -> DataFrame:
    """Per midnight: vehicles in each status group and their share of all vehicles seen.

    Works on the per-status snapshot (one row per day and status), so the share is
    a window over a handful of rows per day. Statuses outside the groups count as
    ``other``.
    """
    groups = groups or GROUP_COLUMNS
    group = None
    for name, members in groups:
        cond = F.col("status").isin(list(members))
        group = F.when(cond, F.lit(name)) if group is None else group.when(cond, F.lit(name))
    per_group = (snapshot.groupBy("day", group.otherwise(F.lit("other")).alias("status_group"))
                 .agg(F.sum("vehicles").alias("vehicles")))
    total = F.sum("vehicles").over(Window.partitionBy("day"))
    return per_group.select("day", "status_group", "vehicles",
                            (F.col("vehicles") / total).alias("share"))
