"""Near-duplicate documents by the overlap of their word shingles, found with HyperMinHash.

A text is the set of its different shingles. Its sketch has 256 registers. The first bits
of a shingle's hash choose a register, which keeps the least of the remaining bits as a
floating-point number has it: 6 bits for the count of leading zeros, 10 for the mantissa. Two
texts agree in a register about as often as they share shingles.

Registers are taken in bands of six. Texts that agree in a whole band are candidates, and
the share of equal registers, corrected for those that agree by accident, estimates their
overlap.

Candidates are not listed pair by pair, as a large group of copies would have too many. In
each band every text is first compared with one other, and with a different one in each
band, which gathers related texts in families. Inside a family the full sets of shingles
are compared by an inverted index, and a text that has joined the largest group needs no
comparison of its own. Texts that share a band but no family are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, perhaps_in, utf8
from motorpool.llm.shingles import shingle_digests
from motorpool.operators.network import components
from motorpool.session import stored

SHINGLE_WORDS, SIMILARITY = 5, 80
REGISTER_BITS, MANTISSA_BITS, BAND_REGISTERS = 8, 10, 6
REGISTERS = 1 << REGISTER_BITS
BANDS = REGISTERS // BAND_REGISTERS
#: How far below the bound, in percent, an estimate may lie: five standard errors, and more
#: for sets of few shingles, whose registers are copies of each other.
MARGIN, SMALL_SET_MARGIN = 13, 20
#: The same for texts of one family. Wide enough that a text has its near copies in its family.
FAMILY_MARGIN = 30
#: Shingles of a family, about, that are dealt to one share; two shares are searched at once.
SHINGLES_PER_SHARE = 1 << 20
#: Last bits of a register that are compared before families are told apart.
LAST_BITS = 4


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted hashes of a text's different shingles: words split at ASCII white space, A-Z lower-cased."""
    return np.unique(np.frombuffer(shingle_digests((text or b"").lower().split(), shingle_words), ">u8").astype(np.uint64))


@cache
def preferences() -> np.ndarray:
    """For each register, a rank of all registers from which it borrows while it is empty."""
    of, by = np.ogrid[:REGISTERS, :REGISTERS]
    mixed = (of * REGISTERS + by + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of sorted hashes, which is not to be empty.

    An empty register copies the filled one that it ranks first, so small sets fill all
    registers and agree in as large a share of them as large sets do.
    """
    place = (hashes >> np.uint64(64 - REGISTER_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    rest = (hashes[first] << np.uint64(REGISTER_BITS)) >> np.uint64(11) | np.uint64(1)  # 53 bits fit a double exactly
    values = (rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)
    registers = np.zeros(REGISTERS, np.uint16)
    filled = place[first]
    registers[filled] = values
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        registers[empty] = values[np.argmin(preferences()[empty[:, None], filled], axis=1)]
    return registers


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated overlap (0 to 1) of sets, from rows of registers and the sets' sizes.

    The minima of unrelated sets fall into the same cell of the number format with a chance
    of about ``ln 2 * ab / (a + b)^2`` in ``2 ^ MANTISSA_BITS``.
    """
    accident = np.log(2) * size_a * size_b / (size_a + size_b) ** 2.0 / (1 << MANTISSA_BITS)
    return ((a == b).mean(axis=1) - accident) / (1 - accident)


def described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, id, registers): each row's set by size, hash and sketch."""

    @F.arrow_udf("struct<n_shingles: bigint, id: bigint, registers: binary>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, ids, sketches = [], [], []
        for text in utf8(texts):
            hashes = shingle_set(text, shingle_words)
            sizes.append(len(hashes))
            ids.append(xxhash.xxh3_64_intdigest(hashes.tobytes()))
            sketches.append(sketch(hashes).tobytes() if len(hashes) else None)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(sketches, pa.binary())],
                                          ["n_shingles", "id", "registers"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), describe.asNondeterministic()("text").alias("d"))
    return rows.select("doc_id", "text_hash", "d.*")


def banded(sets: DataFrame) -> DataFrame:
    """(band, id) for each band of each set: a hash of the band's number and registers."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), BANDS))
            for i in range(BAND_REGISTERS):
                keys = (keys ^ rows[:, i:BANDS * BAND_REGISTERS:BAND_REGISTERS]) * np.uint64(0x9E3779B97F4A7C15)
                keys = keys ^ (keys >> np.uint64(32))
            ids = np.repeat(batch.column("id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["band", "id"])

    return sets.select("id", "registers").mapInArrow(bands, "band bigint, id bigint")


def margin(size: str) -> Column:
    """How far below the bound the estimate for a set of this size may lie, in percent."""
    return F.when(F.col(size) < REGISTERS, SMALL_SET_MARGIN).otherwise(MARGIN)


def last_bits(registers: str) -> Column:
    """The last bits of all registers, then the bits before them and so on, in integers of 64 bits."""

    @F.arrow_udf("array<bigint>")
    def packed(registers: pa.Array) -> pa.Array:
        rows = np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(-1, REGISTERS)
        planes = [np.packbits((rows >> i & 1).astype(np.uint8), axis=1).view(np.int64) for i in range(LAST_BITS)]
        return pa.array(list(np.hstack(planes)), pa.list_(pa.int64()))

    return packed(registers)


def related(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) whose estimated overlap is ``least`` percent or more."""

    @F.arrow_udf("double")
    def estimated(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, REGISTERS) for x in (a, b)]
        return pa.array(estimate(*rows, size_a.to_numpy(), size_b.to_numpy()))

    side = lambda name: sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("registers").alias(f"registers_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(100 * estimated("registers_a", "registers_b", "n_a", "n_b") >= least).select("a", "b")


def across(members: DataFrame, families: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) that share a band but no family, and whose registers do not rule out the similarity.

    Each member of a band has been compared with the band's leader before.
    """
    named = members.where("n > 2 and id != leader").join(families, "id", "left")
    named = stored(named.select("band", "id", F.coalesce("family", "id").alias("family")), "band-families")
    divided = named.groupBy("band").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low != high")
    left = named.join(stored(divided.select("band"), "divided-bands"), "band").join(sets.select("id", "n_shingles", last_bits("registers").alias("bits")), "id")
    left = stored(left, "texts-apart")
    words = REGISTERS // 64
    differ = lambda i: F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])
    differing = sum(F.bit_count(reduce(Column.bitwiseOR, [differ(i + words * j) for j in range(LAST_BITS)])) for i in range(words))
    near = (100 * differing <= REGISTERS * (100 - similarity + margin("x.n_shingles"))) & (
        100 * F.least("x.n_shingles", "y.n_shingles") >= similarity * F.greatest("x.n_shingles", "y.n_shingles"))
    pairs = left.alias("x").join(left.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.family") < F.col("y.family")) & near)
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def joined(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set of hashes, the first of the sets that a chain of similar ones joins to it.

    A set's overlaps with all others are counted at once, from lists of the sets that have
    its hashes. Two groups are apart only if all sets of the smaller one have been counted.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    starts, own = np.r_[0, np.cumsum(np.bincount(codes))], np.split(codes, np.cumsum(sizes)[:-1])
    first, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        left = np.flatnonzero(waiting & (first != np.bincount(first).argmax()))
        if not len(left):
            return first
        one = left[0]
        begin, count = starts[own[one]], starts[own[one] + 1] - starts[own[one]]
        places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        both = np.bincount(owners[places], minlength=len(sets))
        groups = np.unique(first[100 * both >= similarity * (sizes[one] + sizes - both)])
        first[np.isin(first, groups)] = groups[0]
        waiting[one] = False


def shares(families: DataFrame, sets: DataFrame) -> DataFrame:
    """(family, i, j, id): what is searched at once, so that any two texts of a family meet.

    A family is dealt to shares of bounded size, and each two shares are searched together.
    """
    sized = families.join(sets.select("id", "n_shingles"), "id")
    total = sized.groupBy("family").agg(F.floor(F.sum("n_shingles") / SHINGLES_PER_SHARE).alias("last"))
    dealt = sized.join(total, "family").withColumn("own", F.pmod(F.xxhash64("id"), F.col("last") + 1))
    met = dealt.select("family", "id", "own", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"))
    return met.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id")


def linked(sets: DataFrame, docs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """(node, component_id) of the ``sets`` that links join to others, by their ids."""
    band = Window.partitionBy("band")
    first = F.min(F.struct(F.xxhash64("id", "band").alias("order"), "id")).over(band)
    members = banded(sets).select("band", "id", first["id"].alias("leader"), F.count("*").over(band).alias("n"))
    members = stored(members.where("n > 1"), "band-members")
    sets = stored(perhaps_in(sets, members, "id").join(members.select("id").distinct(), "id"), "candidates")
    pairs = members.where("id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    families = components(related(pairs, sets, similarity - FAMILY_MARGIN), "a", "b")
    families = stored(families.select(F.col("node").alias("id"), F.col("component_id").alias("family")), "families")
    pairs = stored(across(members, families, sets, similarity), "pairs-across-families")
    pairs = pairs.select(F.col("a").alias("family"), F.col("b").alias("i"), F.lit(-1).cast("long").alias("j"), F.explode(F.array("a", "b")).alias("id"))
    searched = stored(shares(families, sets).unionByName(pairs).join(sets.select("id", "doc_id", "text_hash"), "id"), "searched-together")

    def search(rows: pa.Table) -> pa.Table:
        ids, places = np.unique(rows["id"].to_numpy(), return_index=True)
        found = joined([shingle_set(text, shingle_words) for text in utf8(rows["text"].take(pa.array(places)))], similarity)
        return pa.table({"a": ids[found], "b": ids})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    together = perhaps_in(texts, searched, "text_hash").join(searched, ["doc_id", "text_hash"]).select("family", "i", "j", "id", "text")
    return components(together.groupBy("family", "i", "j").applyInArrow(search, "a bigint, b bigint"), "a", "b")


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Each row of ``docs`` with its group of documents that share most of their shingles.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. Two texts are
    linked if their sets' intersection is at least ``similarity`` percent of their union;
    component_id is the smallest doc_id that links reach. Texts with equal sets enter the
    search once. A text with fewer words than a shingle is one shingle; one that is null or
    has no word is linked with nothing. Rows that repeat a doc_id are each returned; a row
    with a null doc_id makes no link, and has the component of rows with its set, if any.

    Returns doc_id, n_shingles (size of the set) and component_id.
    """
    rows = stored(described(docs, shingle_words), "shingle-sets")
    key = ["id", "n_shingles"]
    sets = rows.where("n_shingles > 0 and doc_id is not null").groupBy(key).agg(F.min(F.struct("doc_id", "text_hash", "registers")).alias("first"))
    sets = stored(sets.select(*key, "first.*"), "distinct-sets")
    # A set of n can only be alike another one if n of n + 1 shingles are enough.
    searched = sets.where(100 * F.col("n_shingles") >= similarity * (F.col("n_shingles") + 1))
    groups = linked(searched, docs, shingle_words, similarity)
    named = stored(sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*key, "doc_id", F.coalesce("component_id", "id").alias("group")), "groups-of-sets")
    first = stored(named.groupBy("group").agg(F.min("doc_id").alias("component_id")), "first-documents")
    found = stored(named.join(first, "group").select(*key, "component_id"), "components-of-sets")
    return rows.join(found, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near duplicates by shingles of two words."""
    found = similar_documents(corpus_table(spark, tables, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
