"""Passages that documents repeat from each other, by super-k-mers.

Every window of ``window_words`` consecutive words has a minimiser: the least hash among
its runs of a few words. Equal windows have equal minimisers, so a window can only repeat
if its minimiser occurs in several documents. Neighbouring windows mostly share theirs
and travel as one packed string, at a few words for each window, to the minimiser's bucket.
There the windows are sorted, which brings equal ones together, and each learns the
first document it starts in. Equal strings travel once, and not at all where their bucket
has no others: then all their windows start first where the string does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, row_key, utf8
from motorpool.llm.shingles import shingle_digests, word_ends
from motorpool.session import stored

WINDOW_WORDS, MINIMISER_WORDS = 50, 8
#: Occurrences of a minimiser from which on its windows travel one by one, each to a
#: bucket of its own hash, so that no bucket has to hold them all.
CROWDED = 200_000
LAST = (1 << 63) - 1
RUNS = pa.list_(pa.struct([("bucket", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("digest", pa.binary())]))
FIRSTS = pa.list_(pa.struct([("skip", pa.int32()), ("windows", pa.int32()), ("first", pa.int64())]))


def super_kmers(words: list[bytes], window: int, minimiser: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows with one minimiser."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, width = np.frombuffer(shingle_digests(words, minimiser), ">i8").astype(np.int64), 1
    span = window - minimiser + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[starts], starts, np.diff(np.r_[starts, len(least)])


def spans(text: bytes, runs: list[dict], window: int) -> list[bytes]:
    """The words that each run of windows covers, joined by one space."""
    words = text.split()
    joined, ends = b" ".join(words), word_ends(words)
    starts = np.r_[0, ends[:-1] + 1]
    first = np.array([r["start"] for r in runs], np.int64)
    last = first + np.array([r["windows"] for r in runs], np.int64) + window - 2
    return [joined[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())]


def repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, minimiser_words: int = MINIMISER_WORDS, crowded: int = CROWDED) -> DataFrame:
    """What is left of each row of ``docs`` without passages that an earlier document has.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. Words are runs
    of characters other than ASCII white space. A word goes if a window of
    ``window_words`` words over it also starts in a document with a smaller doc_id, in the
    texts as given. Null and empty texts have no words, shorter texts than a window lose
    none. A null doc_id counts as larger than all others; rows that share a doc_id take
    nothing from each other.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words, joined by one
    space) and kept (these words, null where all words were kept).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").select(row_key().alias("row"), "text")
    order = F.coalesce("row.doc_id", F.lit(LAST))

    @F.arrow_udf("array<struct<bucket: bigint, start: int, windows: int, digest: binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in utf8(texts):
            runs = [{"bucket": m, "start": s, "windows": n} for m, s, n in zip(*(x.tolist() for x in super_kmers((text or b"").split(), window_words, minimiser_words)))]
            out.append([r | {"digest": xxhash.xxh3_128_digest(s)} for r, s in zip(runs, spans(text, runs, window_words))] if runs else [])
        return pa.array(out, RUNS)

    runs = stored(docs.select("row", F.explode(cut("text")).alias("run")).select("row", "run.*"), "super-k-mers")
    shared = runs.groupBy("bucket").agg(F.min(order).alias("a"), F.max(order).alias("b"), F.count("*").alias("n")).where("a < b")
    shared = stored(shared.select("bucket", (F.col("n") >= crowded).alias("alone")), "shared-minimisers")
    suspects = stored(runs.join(shared, "bucket"), "suspect-runs")

    @F.arrow_udf("array<struct<bucket: bigint, start: int, windows: int, digest: binary>>")
    def single_windows(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, some in zip(utf8(texts), runs.to_pylist()):
            windows = [{"start": at, "windows": 1} for run in some for at in range(run["start"], run["start"] + run["windows"])]
            digests = [xxhash.xxh3_128_digest(s) for s in spans(text, windows, window_words)]
            out.append([w | {"bucket": int.from_bytes(d[:8], "big", signed=True), "digest": d} for w, d in zip(windows, digests)])
        return pa.array(out, RUNS)

    alone = stored(suspects.where("alone").groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("runs")), "crowded-runs")
    alone = docs.join(alone, "row").select("row", F.explode(single_windows("text", "runs")).alias("run")).select("row", "run.*")
    strings = stored(suspects.where("not alone").drop("alone").unionByName(alone), "strings")

    # Equal strings are merged by digest. Only buckets with different ones need their words.
    different = strings.groupBy("bucket", "digest").agg(F.min(F.struct(order.alias("first"), "row", "start", "windows")).alias("s"), F.max(order).alias("last"))
    different = stored(different.select("bucket", "digest", "s.*", "last"), "different-strings")
    mixed = different.groupBy("bucket").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b")).where("n > 1")
    mixed = stored(mixed.select("bucket", (F.col("a") < F.col("b")).alias("meets")), "mixed-buckets")
    uniform = different.join(mixed, "bucket", "left_anti").where("first < last").select(
        "digest", F.array(F.struct(F.lit(0).alias("skip"), "windows", "first")).alias("firsts"))

    @F.arrow_udf("array<binary>")
    def packed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([spans(text, some, window_words) for text, some in zip(utf8(texts), runs.to_pylist())], pa.list_(pa.binary()))

    senders = different.join(mixed.where("meets"), "bucket").groupBy("row").agg(F.collect_list(
        F.struct("start", "windows", "bucket", "digest", "first", (F.col("last") > F.col("first")).alias("again"))).alias("runs"))
    sent = docs.join(stored(senders, "senders"), "row").select(F.explode(F.arrays_zip("runs", packed("text", F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["windows"].alias("windows")))).alias("packed"))).alias("s"))
    sent = sent.select("s.runs.bucket", "s.runs.digest", "s.runs.first", "s.packed", "s.runs.again")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "digest", "first", "packed", "again"))):
                if row[0] != bucket:
                    done += first_documents(rows, window_words)
                    bucket, rows = row[0], []
                rows.append(row[1:])
            yield as_batch(done)
        yield as_batch(first_documents(rows, window_words))

    def as_batch(done: list[tuple[bytes, list[int]]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([stretches(d[1]) for d in done], FIRSTS)], ["digest", "firsts"])

    firsts = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "digest binary, firsts array<struct<skip: int, windows: int, first: bigint>>")
    firsts = stored(firsts.dropDuplicates(["digest"]).unionByName(uniform), "first-documents")
    gone = strings.select("row", "digest", "start").join(firsts, "digest").select("row", "start", order.alias("own"), F.explode("firsts").alias("f")).where("f.first < own")
    gone = gone.groupBy("row").agg(F.collect_set(F.struct((F.col("start") + F.col("f.skip")).alias("start"), "f.windows")).alias("gone"))

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_sha256: string, kept: string>")
    def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(utf8(texts), gone.to_pylist()):
            words, stays = (text or b"").split(), None
            if runs:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [r["start"] for r in runs], 1)
                np.add.at(edges, [r["start"] + r["windows"] + window_words - 1 for r in runs], -1)
                stays = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
            kept = b" ".join(words if stays is None else stays)
            out.append((len(words), 0 if stays is None else len(words) - len(stays), hashlib.sha256(kept).hexdigest(), None if stays is None else kept.decode()))
        columns = list(zip(*out)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_words", "n_removed", "kept_sha256", "kept"])

    return docs.join(stored(gone, "repeated-runs"), "row", "left").select("row.doc_id", without("text", "gone").alias("w")).select("doc_id", "w.*")


def stretches(firsts: list[int]) -> list[dict]:
    """Neighbouring windows with one first document, as one entry."""
    edges = [0, *[i for i in range(1, len(firsts)) if firsts[i] != firsts[i - 1]], len(firsts)]
    return [{"skip": a, "windows": b - a, "first": firsts[a]} for a, b in zip(edges, edges[1:])]


def first_documents(rows: list[tuple[bytes, int, bytes, bool]], window: int) -> list[tuple[bytes, list[int]]]:
    """For each string of a bucket, the first document that each of its windows starts in.

    ``rows`` are (digest, first document, words, whether other documents have it too).
    Strings whose windows have no earlier or later document are left out.
    """
    if len(rows) == 1 and not rows[0][3]:
        return []
    windows, firsts = [], []
    for i, (_, first, packed, _) in enumerate(rows):
        ends = word_ends(packed.split(b" ")).tolist()
        starts = [0, *[e + 1 for e in ends]]
        firsts.append([first] * (len(ends) - window + 1))
        windows += [(packed[starts[k]:ends[k + window - 1]], first, i, k) for k in range(len(ends) - window + 1)]
    windows.sort()
    text, lowest = None, 0
    for words, first, i, k in windows:
        if words != text:
            text, lowest = words, first
        firsts[i][k] = lowest
    return [(row[0], first) for row, first in zip(rows, firsts) if row[3] or min(first) < row[1]]


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the number of its words in passages of 50 words that an earlier one has."""
    return repeated_passages(corpus_table(spark, tables, "documents")).drop("kept")
