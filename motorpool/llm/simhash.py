"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has a bit for each bit of a 64-bit hash, set if most shingles of the text
have it set. Two fingerprints within the distance bound agree on at least one of
``bound + 1`` segments of bits, so each is sent once for every segment to the bucket of
that segment's value, and all links are found inside buckets.

Inside a bucket the fingerprints are sorted by Gray rank, which puts those with common
bits side by side. Groups of eight, then of eight groups and so on, form a tree; a node
holds the bits on which all its members agree. A search adds up the differences to these
shared bits on its way down, each bit once, and drops a whole group as soon as the sum
exceeds the bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, utf8
from motorpool.llm.shingles import shingle_digests
from motorpool.operators.network import components
from motorpool.session import stored

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
FAN_OUT_BITS = 3
#: Candidate pairs held at once while searching, about.
PAIRS_AT_ONCE = 1 << 21


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: words split at ASCII white space, A-Z lower-cased.

    Repeated shingles count each time. A text with fewer words is one shingle, one
    with no word has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    rows = np.frombuffer(shingle_digests(words, shingle_words), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(rows[i:i + 4096], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(rows), 4096))
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle_words) for t in utf8(texts)], np.uint64).view(np.int64))

    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Groups:
    """Groups found so far: each member points to the first member of its group."""

    def __init__(self, size: int):
        self.first = np.arange(size)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            left, right = self.first[a], self.first[b]
            apart = left != right
            if not apart.any():
                return
            a, b, left, right = a[apart], b[apart], left[apart], right[apart]
            np.minimum.at(self.first, np.maximum(left, right), np.minimum(left, right))
            while (self.first[self.first] != self.first).any():
                self.first = self.first[self.first]


class GrayIndex:
    """Hierarchical index over fingerprints that are sorted by bucket and Gray rank."""

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        self.codes, size = codes, len(codes)
        new = np.r_[True, buckets[1:] != buckets[:-1]]
        place = np.arange(size) - np.maximum.accumulate(np.where(new, np.arange(size), 0))
        self.starts = [np.arange(size)]
        self.masks, self.shared = [np.full(size, ~np.uint64(0))], [codes]
        while len(self.starts[-1]) > new.sum():
            starts = np.flatnonzero(place & ((1 << FAN_OUT_BITS * len(self.starts)) - 1) == 0)
            every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
            self.starts.append(starts)
            self.masks.append(~(every ^ some))
            self.shared.append(every)
        self.root = np.cumsum(new) - 1

    def groups(self, bound: int) -> Groups:
        """Members of one bucket joined when a chain of codes within ``bound`` links them."""
        codes, size = self.codes, len(self.codes)
        found, at, block = Groups(size), 0, 256
        for lag in (1, 2):  # cheap links first: whole groups of one kind are then skipped below
            near = np.flatnonzero((self.root[lag:] == self.root[:-lag]) & (np.bitwise_count(codes[lag:] ^ codes[:-lag]) <= bound))
            found.merge(near, near + lag)
        while at < size:
            of, node, most = np.arange(at, min(size, at + block)), None, 1
            node, sums = self.root[of], np.zeros(len(of), np.int64)
            for level in range(len(self.starts) - 1, 0, -1):
                below = self.starts[level - 1]
                first = np.searchsorted(below, self.starts[level])
                count = np.diff(np.r_[first, len(below)])[node]
                child = np.repeat(first[node] - np.cumsum(count) + count, count) + np.arange(count.sum())
                of, parent, sums = np.repeat(of, count), np.repeat(node, count), np.repeat(sums, count)
                most = max(most, len(of))
                one = np.minimum.reduceat(found.first, below)
                one[one != np.maximum.reduceat(found.first, below)] = -1
                later = np.r_[below[1:], size][child] > of + 1
                keep = later & (one[child] != found.first[of])
                of, child, parent, sums = of[keep], child[keep], parent[keep], sums[keep]
                fresh = self.masks[level - 1][child] & ~self.masks[level][parent]
                sums = sums + np.bitwise_count((codes[of] ^ self.shared[level - 1][child]) & fresh)
                near = sums <= bound
                of, node, sums = of[near], child[near], sums[near]
            if len(self.starts) > 1:
                found.merge(of, node)
            at += block
            block = int(min(1 << 16, 2 * block, max(1, block * PAIRS_AT_ONCE // most)))
        return found


def links(codes: DataFrame, bound: int) -> DataFrame:
    """Links (a, b) that join all rows (id, code) within ``bound`` bits of each other.

    One link for each member of a group found in a bucket, to the group's first member,
    and so never all pairs of a large group. Codes are to be distinct.
    """
    edges = np.linspace(0, 64, bound + 2).astype(int)
    segments = [F.struct(F.lit(i).alias("segment"), F.shiftrightunsigned("code", int(low)).bitwiseAND((1 << int(high - low)) - 1).alias("value"))
                for i, (low, high) in enumerate(zip(edges, edges[1:]))]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
        if rows:
            ids, code, bucket = (np.concatenate(c) for c in zip(*rows))
            code = code.view(np.uint64)
            order = np.lexsort((gray_rank(code), bucket))
            first = GrayIndex(bucket[order], code[order]).groups(bound).first
            joined = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[order[joined]]), pa.array(ids[order[first[joined]]])], ["a", "b"])

    dealt = codes.select("id", "code", F.explode(F.array(*segments)).alias("at")).select(
        "id", "code", (F.col("at.value") * len(segments) + F.col("at.segment")).alias("bucket"))
    return dealt.repartition("bucket").mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and component of each row of ``docs``.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. Rows whose
    fingerprints differ in ``max_distance`` bits or fewer are linked; component_id is the
    smallest doc_id that links reach. Rows with equal fingerprints enter the search once.
    Null and empty texts have fingerprint 0 and are linked like any other. A row with a
    null doc_id makes no link and has the component of other rows with its fingerprint,
    if any. Rows that repeat a doc_id are each returned.

    Returns doc_id, fingerprint (bigint) and component_id.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle_words).alias("code")), "fingerprints")
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(links(codes.where("id is not null"), max_distance), "a", "b")
    named = codes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("code", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "code").select("doc_id", F.col("code").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id names their component.

    That leaves one document of each component. Rows that share its doc_id all stay, and so
    do rows with a null doc_id whose fingerprint no other row has.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    others = stored(found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "fingerprint").distinct(), "near-duplicates")
    marked = docs.select(F.struct(*docs.columns).alias("own"), F.col("doc_id").cast("long").alias("id"), fingerprint(F.col("text"), shingle_words).alias("code"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("code") == F.col("fingerprint"))
    return marked.join(others, same, "left_anti").select(*[F.col("own")[c].alias(c) for c in docs.columns])


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near duplicates."""
    found = near_duplicates(corpus_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
