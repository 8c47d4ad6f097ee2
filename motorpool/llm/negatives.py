"""Hard negatives for contrastive training, by exact inner products from lookup tables.

For an anchor, its nearest vectors of the same label are positives. A hard negative is a
vector of another label that is nearly as near as a positive. Scores are exact integers,
found by the method of the Four Russians. Eight dimensions of an anchor have 256 possible
subset sums, which go into a table. A candidate's components are cut into bit planes, and
the eight bits of a plane's group are an index into that table. Adding up the looked-up sums
of all groups, and doubling from one plane to the next, gives the inner product.

Anchors and candidates meet in cells of bounded size, each a task's work of its own, which
returns only the best of the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.session import stored

SCALE, POSITIVES, NEGATIVES = 256, 5, 5
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 80, 100
#: Size of a cell, and how many candidates are scored at once.
ANCHORS_PER_CELL, CANDIDATES_PER_CELL, AT_ONCE = 4096, 16384, 128
#: Magnitude that a whole component may have.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector): rows that take part, their components as whole numbers.

    A component x becomes ``floor(scale * x)``. Rows with a null label or vector, or with a null
    or non-finite component, are left out. A magnitude over ``LARGEST`` is an error.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null").where(F.forall("vector", finite))
    fits = lambda x: F.when(F.abs(x) <= LARGEST, x.cast("int")).otherwise(F.raise_error(F.lit("A vector's component is too large to score exactly.")).cast("int"))
    return rows.withColumn("vector", F.transform("vector", lambda x: fits(F.floor(x * scale))))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    out, lengths = np.zeros((len(lists), width), np.int64), np.asarray(lists.value_lengths())
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes (plane, group, row) of whole vectors in two's complement, eight dimensions to a byte; the sign comes last."""
    planes = int(max(vectors.max(initial=0), ~vectors.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((vectors >> i & 1).astype(np.uint8), axis=1, bitorder="little").T for i in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table (group, byte, anchor) of the sums of each anchor's components at the bits of a byte."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    return np.stack([bits @ anchors[:, i:i + 8].T for i in range(0, anchors.shape[1], 8)])


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) from the anchors' tables and the rows' bit planes."""
    total = None
    for plane in planes[::-1]:
        sums = tables[0][plane[0]]
        for table, index in zip(tables[1:], plane[1:]):
            sums += table[index]
        total = -sums if total is None else 2 * total + sums
    return total


def best(slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` entries of each slot with the highest scores, of equal ones those with the least ids."""
    order = np.lexsort((vec_id, -score, slot))
    new = np.r_[True, slot[order][1:] != slot[order][:-1]] if len(order) else np.zeros(0, bool)
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) if len(order) else order
    return order[np.arange(len(order)) - start < most]


class Leaders:
    """The best entries (slot, score, vec_id) so far for each slot."""

    def __init__(self, slots: int, most: int):
        self.most, self.least = most, np.full(slots, np.iinfo(np.int64).min)
        self.held = (np.zeros(0, np.int64),) * 3

    def add(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        may = score >= self.least[slot]
        if not may.any():
            return
        joined = [np.concatenate([old, new[may]]) for old, new in zip(self.held, (slot, score, vec_id))]
        keep = best(*joined, self.most)
        self.held = tuple(column[keep] for column in joined)
        slots, first, count = np.unique(self.held[0], return_index=True, return_counts=True)
        full = count == self.most
        self.least[slots[full]] = self.held[1][first[full] + self.most - 1]


def cells(anchors: DataFrame, candidates: DataFrame, blocks: int, strips: int) -> tuple[DataFrame, DataFrame]:
    """Both sides dealt to a grid, so that each anchor meets each candidate in one cell (block, strip)."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    own = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # both sides may come from one table
    return (own.withColumn("block", deal(blocks)).withColumn("strip", every(strips)),
            candidates.withColumn("strip", deal(strips)).withColumn("block", every(blocks)))


def scored(anchors: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of a cell's candidates with its anchors, a few candidates at a time."""
    width = -(-max(int(np.max(np.asarray(t.column("vector").combine_chunks().value_lengths()))) for t in (anchors, candidates)) // 8) * 8
    tables, rows = subset_sums(matrix(anchors.column("vector"), max(width, 8))), matrix(candidates.column("vector"), max(width, 8))
    if int(np.abs(tables).max()) * tables.shape[0] * int(np.abs(rows).max() + 1) < 1 << 29:
        tables = tables.astype(np.int32)
    planes = bit_planes(rows)
    for at in range(0, len(rows), AT_ONCE):
        yield slice(at, at + AT_ONCE), scores(tables, planes[:, :, at:at + AT_ONCE])


def nearest_positives(anchors: DataFrame, candidates: DataFrame, most: int, grid: tuple[int, int]) -> DataFrame:
    """(anchor_id, label, vector, positive_id, positive_score): each anchor's nearest other rows of its label."""

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = Leaders(anchors.num_rows, most)
        if anchors.num_rows and candidates.num_rows:
            anchor, label = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
            vec_id, other = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
            for value in np.unique(label):  # labels apart: only vectors of one label are scored here
                own, rows = np.flatnonzero(label == value), np.flatnonzero(other == value)
                if len(rows):
                    for part, score in scored(anchors.take(own), candidates.take(rows)):
                        row, slot = np.nonzero(vec_id[rows[part], None] != anchor[own])
                        found.add(own[slot], score[row, slot].astype(np.int64), vec_id[rows[part]][row])
        slot, score, vec_id = found.held
        return pa.table({"anchor_id": anchors.column("vec_id").take(pa.array(slot)), "positive_id": pa.array(vec_id), "positive_score": pa.array(score)})

    left, right = cells(anchors, candidates, *grid)
    near = left.groupBy("block", "strip").cogroup(right.groupBy("block", "strip")).applyInArrow(
        search, "anchor_id bigint, positive_id bigint, positive_score bigint")
    return ranked(near, ["anchor_id"], "positive_score", "positive_id", most)


def ranked(rows: DataFrame, key: list[str], score: str, vec_id: str, most: int) -> DataFrame:
    """The first ``most`` rows of each key with their ``rank``."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: str = "true", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """The nearest vectors of other labels for each anchor and positive.

    ``vectors`` needs vec_id (an integer), embedding (numbers) and label (an integer); other
    columns are ignored. ``anchor`` is a condition in SQL that picks the anchors. A score is the
    inner product of vectors whose components are ``floor(scale * x)``; higher ones come first, of
    equal ones the least vec_id. An anchor's positives are its first other rows of its label,
    and a positive's negatives the first rows of other labels whose score is between
    ``lowest`` and ``highest`` percent of the positive's.

    Rows with a null vec_id, label, vector or component, or with one that is not finite, take no
    part. Shorter vectors count as filled up with zeros. Rows that share a vec_id are candidates
    each, but never their own positives; exact copies count once. An empty table gives no rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    candidates = stored(whole_vectors(vectors, scale).distinct(), "whole-vectors")
    anchors = candidates.where(F.expr(anchor))
    size = candidates.agg(F.count("*").alias("all"), F.count(F.when(F.expr(anchor), 1)).alias("anchors")).first()
    grid = max(1, -(-size["anchors"] // ANCHORS_PER_CELL)), max(1, -(-size["all"] // CANDIDATES_PER_CELL))
    near = stored(nearest_positives(anchors, candidates, positives, grid), "positives")
    bounds = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    asked = anchors.join(bounds, anchors["vec_id"] == bounds["anchor_id"]).drop("anchor_id")

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        near = anchors.column("near").to_pylist()
        bound = np.full((positives, len(near)), np.iinfo(np.int64).min // 128)  # no positive: no score is in reach
        for i, some in enumerate(near):
            bound[:len(some), i] = [p["positive_score"] for p in some]
        found = Leaders(positives * len(near), negatives)
        if anchors.num_rows and candidates.num_rows:
            vec_id, label, other = candidates.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), candidates.column("label").to_numpy()
            floor = np.where(bound >= 0, -(-lowest * bound // 100), np.iinfo(np.int64).max)
            for part, score in scored(anchors, candidates):
                row, slot = np.nonzero((score >= floor.min(axis=0)) & (other[part, None] != label))
                value = score[row, slot].astype(np.int64)
                for i in range(positives):
                    fits = (value >= floor[i, slot]) & (100 * value <= highest * bound[i, slot])
                    found.add(i * len(near) + slot[fits], value[fits], vec_id[part][row[fits]])
        slot, score, vec_id = found.held
        of = [(slot % max(len(near), 1)).tolist(), (slot // max(len(near), 1)).tolist()]
        positive = [near[i][j] for i, j in zip(*of)]
        return pa.table({"anchor_id": anchors.column("vec_id").take(pa.array(of[0], pa.int64())), "positive_id": pa.array([p["positive_id"] for p in positive], pa.int64()),
                         "negative_id": pa.array(vec_id), "positive_score": pa.array([p["positive_score"] for p in positive], pa.int64()), "negative_score": pa.array(score)})

    left, right = cells(asked, candidates, *grid)
    found = left.groupBy("block", "strip").cogroup(right.groupBy("block", "strip")).applyInArrow(
        search, "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
