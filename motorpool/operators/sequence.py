"""Ordered scans per key (previous row, next row, running totals, last value seen).

A window partitioned by vehicle sorts all of a vehicle's rows in one task, which
does not hold when one vehicle carries a large share of the history. Here the
rows of each *hot* key (more than ``rows_per_chunk`` rows) are cut into chunks of
consecutive time that hold about ``rows_per_chunk`` rows each:

1. One aggregation finds the hot keys. Their rows are counted per hour, and the running
   count tells at which hour each chunk starts, so one stray timestamp does not stretch
   a chunk. An hour is never cut.
2. The window runs per (key, chunk), so no task sorts more than about a chunk.
3. A summary of each hot chunk, read off its first and last windowed rows (last
   and first values, totals, last non-NULL value), goes through a window per key
   over chunks - a handful of rows per key - and is joined back, on the partitioning the
   window left, to carry values across chunk borders.

Keys below the threshold form a single chunk and skip the border step.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from motorpool.session import stored

ROWS_PER_CHUNK = 200_000
MICROS_PER_HOUR = 3_600_000_000


class Chunks(NamedTuple):
    """What ``chunk_starts`` found, for several steps over the same rows to share."""

    starts: DataFrame | None


def _time_bucket(df: DataFrame, time_col: str) -> Column:
    """The hour of a timestamp, counted from 1970; other types are their own bucket."""
    if isinstance(df.schema[time_col].dataType, TimestampType):
        return F.floor(F.unix_micros(F.col(time_col)) / F.lit(MICROS_PER_HOUR)).cast("long")
    return F.col(time_col).cast("long")


def chunk_starts(source: DataFrame, key: str, time_col: str,
                 rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame | None:
    """(key, ``_starts``): the hours at which the chunks of each hot key start; None without hot keys."""
    hot = stored(source.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > rows_per_chunk).select(key), "hot-keys")
    if hot.isEmpty():
        return None
    counts = (source.select(key, _time_bucket(source, time_col).alias("_bucket")).join(hot, key)
              .groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n")))
    before = (Window.partitionBy(key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (counts.withColumn("_chunk", F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0))
                                                / F.lit(rows_per_chunk)))
            .groupBy(key, "_chunk").agg(F.min("_bucket").alias("_start"))
            .groupBy(key).agg(F.collect_list("_start").alias("_starts")))
    return stored(cuts, "chunk-starts")


def assign_chunks(df: DataFrame, key: str, time_col: str,
                  rows_per_chunk: int = ROWS_PER_CHUNK,
                  stats_from: DataFrame | None = None,
                  chunks: Chunks | None = None) -> tuple[DataFrame, bool]:
    """Add ``_chunk`` (0 for ordinary keys) and ``_hot`` (true for split keys).

    Also returns whether any key was split. ``stats_from`` may name a cheaper table whose
    rows per key and time contain those of ``df`` (for example the raw table ``df`` was
    reduced from); only the balance of chunks depends on it. With ``chunks`` nothing is counted.
    """
    if chunks is None:
        chunks = Chunks(chunk_starts(df if stats_from is None else stats_from, key, time_col, rows_per_chunk))
    starts = chunks.starts
    if starts is None:
        return df.withColumns({"_chunk": F.lit(0).cast("long"), "_hot": F.lit(False)}), False
    bucket = _time_bucket(df, time_col)
    begun = F.size(F.filter("_starts", lambda start: start <= bucket))
    out = (df.join(starts, key, "left")
           .withColumn("_hot", F.col("_starts").isNotNull())
           .withColumn("_chunk", F.when(F.col("_hot"), begun).otherwise(0).cast("long"))
           .drop("_starts"))
    return out, True


def ordered_scan(df: DataFrame, key: str, order: Sequence[str], *,
                 prev: Sequence[str] = (), following: Sequence[str] = (),
                 running: Sequence[str] = (), carry: Sequence[str] = (),
                 rows_per_chunk: int = ROWS_PER_CHUNK,
                 stats_from: DataFrame | None = None,
                 chunks: Chunks | None = None) -> DataFrame:
    """Per ``key`` in ``order`` (first column is the time; the whole order must be unique)
    add:

    * ``prev_<c>``  - ``c`` on the previous row, NULL on the first
    * ``next_<c>``  - ``c`` on the following row, NULL on the last
    * ``run_<c>``   - running total of ``c`` up to and including the row (NULL adds 0)
    * ``carry_<c>`` - the last non-NULL ``c`` up to and including the row
    """
    chunked, split = assign_chunks(df, key, order[0], rows_per_chunk, stats_from, chunks)
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {"_is_first": F.row_number().over(w) == 1,
            "_is_last": F.lead(F.lit(1)).over(w).isNull()}
    cols.update({f"prev_{c}": F.lag(c).over(w) for c in prev})
    cols.update({f"next_{c}": F.lead(c).over(w) for c in following})
    cols.update({f"run_{c}": F.sum(F.coalesce(F.col(c), F.lit(0))).over(upto) for c in running})
    cols.update({f"carry_{c}": F.last(c, ignorenulls=True).over(upto) for c in carry})
    scanned = chunked.withColumns(cols)
    internal = ["_chunk", "_hot", "_is_first", "_is_last", "_prev_row", "_next_row"]
    internal += [f"_off_{c}" for c in running] + [f"_cin_{c}" for c in carry]
    if not split:
        return scanned.drop(*[c for c in internal if c in scanned.columns])

    # Border summary from each chunk's first and last windowed row. Only rows of hot keys
    # are windowed again for it; both branches need other columns, so they share no shuffle.
    edge = F.col("_is_last")
    aggs = []
    if prev:
        aggs.append(F.first(F.when(edge, F.struct(*prev)), ignorenulls=True).alias("_last_row"))
    if following:
        aggs.append(F.first(F.when(F.col("_is_first"), F.struct(*following)), ignorenulls=True)
                    .alias("_first_row"))
    aggs += [F.first(F.when(edge, F.col(f"run_{c}")), ignorenulls=True).alias(f"_tot_{c}")
             for c in running]
    aggs += [F.first(F.when(edge, F.col(f"carry_{c}")), ignorenulls=True).alias(f"_lnn_{c}")
             for c in carry]
    summary = (chunked.where("_hot").withColumns(cols).where("_is_first or _is_last")
               .groupBy(key, "_chunk").agg(*aggs))
    wc = Window.partitionBy(key).orderBy("_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    border = [key, "_chunk"]
    if prev:
        border.append(F.lag("_last_row").over(wc).alias("_prev_row"))
    if following:
        border.append(F.lead("_first_row").over(wc).alias("_next_row"))
    border += [F.sum(f"_tot_{c}").over(before).alias(f"_off_{c}") for c in running]
    border += [F.last(f"_lnn_{c}", ignorenulls=True).over(before).alias(f"_cin_{c}")
               for c in carry]
    borders = summary.select(*border)
    joined = scanned.join(borders, [key, "_chunk"], "left")
    fixed = {}
    fixed.update({f"prev_{c}": F.when(F.col("_is_first") & F.col("_hot"), F.col("_prev_row")[c])
                  .otherwise(F.col(f"prev_{c}")) for c in prev})
    fixed.update({f"next_{c}": F.when(F.col("_is_last") & F.col("_hot"), F.col("_next_row")[c])
                  .otherwise(F.col(f"next_{c}")) for c in following})
    fixed.update({f"run_{c}": F.col(f"run_{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0))
                  for c in running})
    fixed.update({f"carry_{c}": F.coalesce(F.col(f"carry_{c}"), F.col(f"_cin_{c}"))
                  for c in carry})
    out = joined.withColumns(fixed)
    return out.drop(*[c for c in internal if c in out.columns])
