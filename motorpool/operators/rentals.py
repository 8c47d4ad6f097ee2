"""Rentals from status intervals: turnaround between them and vehicles on rent at one moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.functions.numbers import exact_money_sum
from motorpool.functions.timing import exact_hours_between, micros_between
from motorpool.operators.sequence import ROWS_PER_CHUNK, ordered_scan
from motorpool.operators.timeline import ORDER, closed_intervals, status_islands
from motorpool.operators.versions import latest_version
from motorpool.session import stored
from motorpool.vocabulary import IDLE_STATUSES, OPS_STATUSES, RENT_STATUSES

MICROS_PER_HOUR = 3_600_000_000


def rental_turnaround(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """For each rental that another one of the vehicle follows, the time until then and what filled it.

    A vehicle's intervals fall into runs: rentals, and what lies between two of them. The
    number of rented intervals so far is the same all through a run in between; it is the
    rental's last count before it, and one less than the next rental's first. So runs that
    follow each other are joined by that number, and only one ordered scan is needed.
    """
    flagged = closed_intervals(history).withColumns({
        "one": F.lit(1), "rented": F.coalesce(F.col("status").isin(list(RENT_STATUSES)), F.lit(False)).cast("int")})
    scanned = ordered_scan(flagged, "vehicle_id", ORDER, running=["one", "rented"],
                           rows_per_chunk=rows_per_chunk, stats_from=history)
    run = F.when(F.col("rented") == 1, F.col("run_one") - F.col("run_rented")).otherwise(F.col("run_rented"))
    micros = lambda statuses: F.coalesce(F.sum(F.when(F.col("status").isin(list(statuses)), micros_between("start_time", "end_time"))), F.lit(0))
    runs = stored(scanned.groupBy("vehicle_id", "rented", run.alias("run")).agg(
        F.min(F.struct("start_time", "id")).alias("first"), F.max(F.struct("start_time", "id", "location_id")).alias("last"),
        F.max("end_time").alias("returned_at"), F.min("run_rented").alias("from"), F.max("run_rented").alias("upto"),
        micros(IDLE_STATUSES).alias("idle"), micros(OPS_STATUSES).alias("ops")), "rental-runs")
    rentals = runs.where("rented = 1")
    following = rentals.select("vehicle_id", (F.col("from") - 1).alias("upto"), F.col("first.start_time").alias("next_rented_at"))
    between = runs.where("rented = 0").select("vehicle_id", F.col("run").alias("upto"), "idle", "ops")
    joined = rentals.drop("idle", "ops").join(following, ["vehicle_id", "upto"]).join(between, ["vehicle_id", "upto"], "left")
    hours = lambda name: (F.coalesce(name, F.lit(0)) / F.lit(float(MICROS_PER_HOUR))).alias(f"{name}_hours")
    return joined.select(
        F.col("first.id").alias("rental_id"), "vehicle_id", F.col("last.location_id").alias("location_id"), "returned_at", "next_rented_at",
        F.greatest(exact_hours_between("returned_at", "next_rented_at"), F.lit(0.0)).alias("turnaround_hours"), hours("idle"), hours("ops"))


def rental_revenue(history: DataFrame, sales: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Number and revenue of each rental's sales, with one more row per vehicle for sales without a rental.

    A sale belongs to the vehicle's last rental that began before its day ended. Sales and
    rentals are read together in order of time, each sale taking the rental seen last.
    """
    rented = status_islands(closed_intervals(history), RENT_STATUSES, rows_per_chunk, history)
    first = F.min(F.struct("start_time", "id")).alias("first")
    rentals = rented.groupBy("vehicle_id", "_island").agg(first, F.max("end_time").alias("returned_at")).select(
        "vehicle_id", F.col("first.start_time").alias("at"), F.lit(1).alias("kind"), F.col("first.id").alias("id"), F.lit(None).cast("double").alias("revenue"),
        F.struct(F.col("first.id").alias("rental_id"), F.col("first.start_time").alias("rented_at"), "returned_at").alias("rental"))
    sold = latest_version(sales, ["sale_id"], "recorded_at").select(
        "vehicle_id", F.date_add("sale_date", 1).cast("timestamp").alias("at"), F.lit(0).alias("kind"), F.col("sale_id").alias("id"), "revenue",
        F.lit(None).cast(rentals.schema["rental"].dataType).alias("rental"))
    events = stored(rentals.unionByName(sold), "rentals-and-sales")
    placed = F.col("vehicle_id").isNotNull() & F.col("at").isNotNull()
    matched = ordered_scan(events.where(placed), "vehicle_id", ["at", "kind", "id"], carry=["rental"], rows_per_chunk=rows_per_chunk)
    matched = matched.withColumn("rental", F.col("carry_rental")).select(*events.columns).unionByName(events.where(~placed))
    return matched.groupBy("vehicle_id", "rental").agg(
        F.count(F.when(F.col("kind") == 0, 1)).alias("sales"), F.coalesce(exact_money_sum("revenue"), F.lit(0.0)).alias("revenue")
    ).select("rental.rental_id", "vehicle_id", "rental.rented_at", "rental.returned_at", "sales", "revenue")


def changes(intervals: DataFrame, *keys: str) -> DataFrame:
    """(keys, at, change): at each start and end of an interval, how many more are open from then on."""
    ends = F.explode(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change"))))
    return intervals.select(*keys, ends.alias("end")).groupBy(*keys, "end.at").agg(F.sum("end.change").alias("change"))


def peak_rentals_daily(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per location and day, the most vehicles on rent at the same moment, and when that was first so.

    Open intervals are counted twice in a row. Counted per vehicle and location, a vehicle is
    there while its count is above zero, however many records overlap. Counted per location,
    the vehicles there at each moment follow. A count holds until the next change, so it also
    stands at every midnight before that.
    """
    place = F.coalesce(F.col("location_id").cast("string"), F.lit("-"))  # NULL is one location
    rented = lambda rows: rows.where(F.col("status").isin(list(RENT_STATUSES)) & (F.col("end_time") > F.col("start_time"))).withColumn(
        "pair", F.concat_ws(":", place, "vehicle_id"))
    own = changes(rented(closed_intervals(history)), "location_id", "pair")
    ends = rented(history).select("pair", F.explode(F.array("start_time", "end_time")).alias("at"))
    counted = ordered_scan(own, "pair", ["at"], running=["change"], rows_per_chunk=rows_per_chunk, stats_from=ends)
    there = (F.col("run_change") > 0).cast("int") - (F.col("run_change") - F.col("change") > 0).cast("int")
    moves = counted.select("location_id", "at", there.alias("change")).where("change != 0").groupBy("location_id", "at").agg(F.sum("change").alias("change"))
    moves = stored(moves.withColumn("place", place), "rental-moves")
    levels = ordered_scan(moves, "place", ["at"], running=["change"], following=["at"], rows_per_chunk=rows_per_chunk).where("run_change > 0")
    day, last = F.to_date("at"), F.to_date(F.timestamp_micros(F.unix_micros("next_at") - 1))
    midnights = F.when(last > day, F.transform(F.sequence(F.date_add(day, 1), last), lambda day: day.cast("timestamp")))
    moments = F.concat(F.array("at"), F.coalesce(midnights, F.array().cast("array<timestamp>")))
    peaks = levels.select("location_id", "run_change", F.explode(moments).alias("at")).groupBy("location_id", F.to_date("at").alias("day")).agg(F.max(F.struct("run_change", (-F.unix_micros("at")).alias("early"), "at")).alias("peak"))
    return peaks.select("location_id", "day", F.col("peak.run_change").alias("peak_vehicles"), F.col("peak.at").alias("peak_start"))
