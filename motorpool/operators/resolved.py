"""One status for every moment of a vehicle, resolved from overlapping status records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.sequence import MICROS_PER_HOUR, ROWS_PER_CHUNK, Chunks, chunk_starts, ordered_scan
from motorpool.operators.versions import latest_version
from motorpool.session import stored

NO_END = 2 ** 63 - 1
RECORD = ["interval_id", "status", "location_id"]
STRETCH = "vehicle_id bigint, since bigint, until bigint, interval_id bigint, status string, location_id bigint"
STRETCH_ARROW = pa.schema([("vehicle_id", pa.int64()), ("since", pa.int64()), ("until", pa.int64()),
                           ("interval_id", pa.int64()), ("status", pa.string()), ("location_id", pa.int64())])


def decided_until(open_records: list, now: int, then: int) -> Iterator[tuple]:
    """(since, until, record) from ``now`` to ``then``; drops the records that end by then."""
    while open_records and now < then:
        until, record = open_records[-1]
        yield now, min(until, then), record
        now = min(until, then)
        if until <= then:
            open_records.pop()


def decided_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of (vehicle, chunk) groups, whose records come in order of start and id.

    A record decides from its start on, as it starts later than all before it. Those that end
    no later than it never return, so only records that may are held, the next one on top.
    """
    group, now, open_records = None, 0, []
    for batch in batches:
        found = []
        for vehicle, chunk, since, until, *record in zip(*(column.to_pylist() for column in batch.columns)):
            if (vehicle, chunk) != group:
                if group:
                    found += [(group[0], a, b, *r) for a, b, r in decided_until(open_records, now, NO_END)]
                group, open_records = (vehicle, chunk), []
            found += [(vehicle, a, b, *r) for a, b, r in decided_until(open_records, now, since)]
            while open_records and open_records[-1][0] <= until:
                open_records.pop()
            open_records.append((until, record))
            now = since
        yield stretch_batch(found)
    if group:
        yield stretch_batch([(group[0], a, b, *r) for a, b, r in decided_until(open_records, now, NO_END)])


def stretch_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(STRETCH_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, STRETCH_ARROW)], schema=STRETCH_ARROW)


def cut_at_chunks(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records of vehicles with many rows, cut where their chunks start.

    Of the records that span a whole chunk only the one that starts last can decide in it, so
    the others are left out before the shuffle.
    """
    edges = F.transform(F.slice(F.sort_array("_starts"), 2, F.greatest(F.size("_starts") - 1, F.lit(0))), lambda hour: hour * MICROS_PER_HOUR)
    cut = records.join(starts, "vehicle_id", "left").withColumn("edges", F.coalesce(edges, F.array().cast("array<bigint>"))).drop("_starts")
    inner = F.filter("edges", lambda edge: (edge > F.col("since")) & (edge < F.col("until")))
    cut = cut.withColumn("inner", inner).select("*", F.posexplode(F.arrays_zip(
        F.concat(F.array("since"), "inner").alias("a"), F.concat("inner", F.array("until")).alias("b"))).alias("place", "piece"))
    chunk = F.size(F.filter("edges", lambda edge: edge <= F.col("piece.a"))).cast("long")
    cut = cut.withColumns({"chunk": chunk, "spans": (F.col("place") > 0) & (F.col("place") < F.size("inner")),
                           "since": F.col("piece.a"), "until": F.col("piece.b")}).select(*records.columns, "spans")
    last = F.max_by(F.struct(*records.columns), F.struct("started", "interval_id")).alias("row")
    spanning = cut.where("spans").groupBy("vehicle_id", "chunk").agg(last).select("row.*")
    return cut.where("not spans").drop("spans").unionByName(spanning)


def joined_at_chunks(stretches: DataFrame) -> DataFrame:
    """Stretches with those put together again that were cut where a chunk starts, on a full hour."""
    stretches = stored(stretches, "cut-stretches")
    touches = (F.col("since") % MICROS_PER_HOUR == 0) | (F.col("until") % MICROS_PER_HOUR == 0)
    order = Window.partitionBy("vehicle_id", "interval_id").orderBy("since")
    begins = F.coalesce(F.lag("until").over(order) != F.col("since"), F.lit(True)).cast("int")
    runs = stretches.where(touches).withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    whole = runs.groupBy("vehicle_id", "interval_id", "run").agg(
        F.min("since").alias("since"), F.max("until").alias("until"), F.first("status").alias("status"), F.first("location_id").alias("location_id"))
    return stretches.where(~touches).unionByName(whole.drop("run"))


def decided_records(records: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK, chunks: Chunks | None = None) -> tuple[DataFrame, bool]:
    """Stretches of the records that decide, and whether vehicles were cut at chunks.

    ``records`` are rows of vehicle_id, chunk (0), since, until, the record and the time it started.
    They are read several times, and so to be stored, unless ``chunks`` tell that no vehicle is cut.
    """
    if chunks is None:
        bounds = records.select("vehicle_id", F.explode(F.array("since", "until")).alias("at")).where(F.col("at") < NO_END)
        chunks = Chunks(chunk_starts(bounds.withColumn("at", F.timestamp_micros("at")), "vehicle_id", "at", rows_per_chunk))
    starts = chunks.starts
    pieces = records if starts is None else cut_at_chunks(records, starts)
    ordered = pieces.repartition("vehicle_id", "chunk").sortWithinPartitions("vehicle_id", "chunk", "started", "interval_id")
    return ordered.drop("started").mapInArrow(decided_stretches, STRETCH), starts is not None


def vehicle_timeline(history: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Stretches of time per vehicle, each with the one record that decides its status.

    Of the current, undeleted records that cover a moment the one that started last decides,
    then the greatest id. A record without an end lasts until the vehicle's next later start.
    The records of a vehicle are read once in order; a vehicle with many is cut by time, so
    that no task holds all of them. Where to cut is counted once, over the starts and ends of all
    versions; a record without an end ends at a start, so it counts as two starts.
    """
    bounds = history.select("vehicle_id", F.explode(F.array("start_time", F.coalesce("end_time", "start_time"))).alias("at"))
    chunks = Chunks(chunk_starts(bounds, "vehicle_id", "at", rows_per_chunk))
    live = latest_version(history.repartition("id"), ["id"], "updated_at").where("deleted_at is null and (end_time is null or end_time > start_time)")
    # Open records come last among those of one start, so the next row's start is a later one
    # for the last of them; the others would never decide.
    live = live.select("vehicle_id", "start_time", F.col("id").alias("interval_id"), "status", "location_id", "end_time",
                       F.col("end_time").isNull().alias("is_open"))
    scanned = ordered_scan(live, "vehicle_id", ["start_time", "is_open", "interval_id"], following=["start_time"],
                           rows_per_chunk=rows_per_chunk, chunks=chunks)
    since, until = F.unix_micros("start_time"), F.coalesce(F.unix_micros(F.coalesce("end_time", "next_start_time")), F.lit(NO_END))
    records = scanned.select("vehicle_id", F.lit(0).cast("long").alias("chunk"), since.alias("since"), until.alias("until"), *RECORD,
                             since.alias("started")).where("until > since")
    if chunks.starts is not None:
        records = stored(records, "timeline-records")
    stretches, cut = decided_records(records, rows_per_chunk, chunks)
    if cut:
        stretches = joined_at_chunks(stretches)
    return stretches.select("vehicle_id", F.timestamp_micros("since").alias("start_time"),
                            F.when(F.col("until") < NO_END, F.timestamp_micros("until")).alias("end_time"), *RECORD)
