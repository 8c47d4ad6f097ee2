"""Lines that repeat earlier lines, exactly or but for one word.

Exact repeats of any length meet by a hash of their words. Those but for a word are found by
a deletion-neighbourhood join of the longer lines.

Two lines are a word apart if leaving out a word at the same place of both makes them
equal, or leaving one out of the longer makes it the other. So each line emits itself and
all its variants with one word left out, as hashes, and equal hashes meet. Of those that
match, a line learns the earliest, which is compared with it word by word before it goes.

A changed word lies in one half of a line and leaves the other half alone. Lines that share
no half with another line can have no such neighbour and emit nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, row_key, utf8
from motorpool.session import stored

LEAST_WORDS = 10
BASE = 0x9E3779B97F4A7C15
LAST = (1 << 63) - 1
MOST_MARKS = 1 << 27


def halves(words: list[bytes]) -> list[int]:
    """Hashes of the line's beginnings and ends of about half its length.

    Two lines a word apart, with the change in one half, share a hash of the other: the
    lengths overlap for lines that differ by a word in length.
    """
    n = len(words)
    parts = [b"<" + b" ".join(words[:h]) for h in {n // 2, (n + 1) // 2}] + [b">" + b" ".join(words[n - h:]) for h in {n // 2, (n - 1) // 2}]
    return [signed(xxhash.xxh64_intdigest(part)) for part in parts]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def variants(words: list[bytes]) -> np.ndarray:
    """Hash of the words, then of the words without the first, without the second and so on."""
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), ">u8").astype(np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(words), BASE, np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1])]
    shifted = np.r_[np.uint64(0), np.cumsum(hashes[1:] * powers[:-2])]  # as if each word stood one place earlier
    without = sums[:-1] + shifted[-1] - shifted
    return np.r_[sums[-1], without].view(np.int64)


def a_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether one word put in, left out or replaced makes the lines equal."""
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return len(long) - len(short) <= 1 and short[same + (len(short) == len(long)):] == long[same + 1:]


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row, removed): for rows of ``docs`` that lose lines, the numbers of those lines, from 0.

    A line goes if an earlier line, of any document, has the same words or is one word
    apart from it. Earlier is a smaller doc_id, then a smaller line number; null comes
    last, and rows that share a doc_id take nothing from each other's same lines. Lines of
    fewer than ``least_words`` words go only if they have the same words, as one word is
    much of them. Blank lines stay.
    """

    @F.arrow_udf("array<struct<line: int, same: bigint, halves: array<bigint>>>")
    def hashed(texts: pa.Array) -> pa.Array:
        out = []
        for text in utf8(texts):
            found = []
            for i, line in enumerate((text or b"").split(b"\n")):
                words = line.split()
                if words:
                    found.append({"line": i, "same": signed(xxhash.xxh64_intdigest(b" ".join(words))), "halves": halves(words) if len(words) >= least_words else []})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("line", pa.int32()), ("same", pa.int64()), ("halves", pa.list_(pa.int64()))])))

    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", row_key())
    lines = rows.select("row", F.explode(hashed("text")).alias("l")).select(
        "row", "l.*", F.struct(F.coalesce("row.doc_id", F.lit(LAST)).alias("doc"), F.col("l.line").alias("line")).alias("place"))
    lines = stored(lines, "line-hashes")
    firsts = stored(lines.groupBy("same").agg(F.min(F.struct("place", "row", "halves")).alias("f"), F.count("*").alias("n")).select("same", "f.*", "n"), "different-lines")
    half = firsts.select("same", F.explode(F.array_distinct("halves")).alias("half"))
    shared = half.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    suspects = firsts.select("same", "place", "row").join(half.join(shared, "half").select("same").distinct(), "same")
    asked = stored(suspects.groupBy("row").agg(F.collect_list(F.struct("same", "place")).alias("lines")), "lines-that-share-a-half")

    @F.arrow_udf("array<struct<words: string, variants: array<bigint>>>")
    def emitted(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(utf8(texts), wanted.to_pylist()):
            every = text.split(b"\n")
            split = [every[p["place"]["line"]].split() for p in places]
            out.append([{"words": b" ".join(w).decode(), "variants": variants(w)} for w in split])
        return pa.array(out, pa.list_(pa.struct([("words", pa.string()), ("variants", pa.list_(pa.int64()))])))

    near = likely_among(rows, asked).dropDuplicates(["row"]).select("row", "text").join(asked, "row").select(F.explode(F.arrays_zip("lines", emitted("text", "lines").alias("e"))).alias("z"))
    near = stored(near.select("z.lines.same", "z.lines.place", "z.e.words", "z.e.variants"), "line-variants")
    emits = near.select("same", "place", F.posexplode("variants").alias("at", "hash"))  # at 0: the line itself
    found = earliest_neighbours(emits)
    texts = near.select("same", "words")
    pairs = found.join(texts, "same").join(texts.select(F.col("same").alias("other"), F.col("words").alias("other_words")), "other")

    @F.arrow_udf("boolean")
    def verified(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([a_word_apart(x.split(" "), y.split(" ")) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())

    # A line with an earlier neighbour goes wherever it stands, others go after their first place.
    late = pairs.where(verified("words", "other_words")).select("same", F.lit(None).cast(firsts.schema["place"].dataType).alias("first"))
    known = firsts.where("n > 1").select("same", F.col("place").alias("first")).unionByName(late)
    gone = lines.select("row", "same", "place", "line").join(known, "same").where(F.col("first").isNull() | (F.col("place") > F.col("first")))
    return gone.groupBy("row").agg(F.collect_set("line").alias("removed"))


def likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose ``row`` is in ``wanted``, and few others, picked where they are read.

    A join on ``row`` is still needed, but no longer has to shuffle the texts of all rows. Each
    wanted row marks one bit of a small table, which has eight for each up to ``MOST_MARKS``;
    past that more other rows stay.
    """
    marks = min(MOST_MARKS, max(64, 8 * wanted.count()))
    placed = lambda df: df.withColumn("mark", F.pmod(F.xxhash64("row"), F.lit(marks).cast("long"))).withColumns(
        {"word": F.expr("mark div 64"), "bit": F.expr("cast(mark % 64 as int)")})
    words = placed(wanted.select("row")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return placed(rows).join(F.broadcast(words), "word").where(F.getbit("bits", "bit") == 1).select(*rows.columns)


def earliest_neighbours(emits: DataFrame) -> DataFrame:
    """(same, other): each line with the earliest line before it that a shared hash matches.

    Matches are at the same place, or of a whole line with a shortened one. They are minima
    over all lines with a hash, so no pairs are made however many share it.
    """
    line, whole = F.struct("place", "same"), F.col("at") == 0
    by_hash = emits.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.when(whole, line)).alias("whole"),
                                        F.min(F.when(~whole, line)).alias("shortened")).where("n > 1").drop("n")
    shared = stored(emits.join(by_hash, "hash"), "shared-variants")
    by_place = shared.groupBy("hash", "at").agg(F.min(line).alias("first"))
    met = shared.join(by_place, ["hash", "at"])
    best = F.when(F.col("at") == 0, F.col("shortened")).otherwise(F.least("first", "whole"))
    met = met.select("same", "place", best.alias("best")).where(F.col("best.place") < F.col("place"))
    return met.groupBy("same").agg(F.min("best").alias("best")).select("same", F.col("best.same").alias("other"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines of these numbers; unchanged where ``removed`` is null."""
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(removed, i))
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))


def deduplicate_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with its own columns, text without repeated lines, and lines_removed.

    Other columns are kept as they are, but for one called lines_removed. All rows stay; a
    text of repeated lines alone becomes empty, a null text stays null.
    """
    own = [c for c in docs.columns if c != "lines_removed"]
    gone = stored(repeated_lines(docs, least_words), "repeated-lines")
    rows = docs.select(F.struct(*own).alias("own"), F.struct(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")).alias("row"))
    text = without_lines(F.col("own.text"), F.col("removed"))
    return rows.join(gone, "row", "left").select(*[text.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in own],
                                                 F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line but for a word."""
    found = deduplicate_lines(corpus_table(spark, tables, "documents"))
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1))
    return found.select("doc_id", "text", "lines_removed", lines.alias("lines_left"))
