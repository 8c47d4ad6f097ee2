"""A Merkle tree over a dataset, kept as a log of node digests in postorder.

Each row is a leaf: the SHA-256 of its fields. Eight nodes in a row hash to one on the next
level, until one is left. The leaves of a tree are dealt to builders in aligned stretches
of 4096, four levels each, so a builder finishes whole subtrees and appends their nodes in
the order in which they are complete: a node follows all nodes below it. The roots of the
stretches are the leaves of the next round of builders.

Where a node stands in such a log follows from its level, its place there and the number of
leaves, so siblings are read by address. The siblings on the way from a leaf to the root are
its proof: with them, anyone who holds the row can work out the root again.

Every group of rows (here, every language) has a tree of its own, and the roots of these are
the leaves of one more tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from hashlib import sha256
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.session import stored

FAN_OUT, LEVELS = 8, 4
STRETCH = FAN_OUT ** LEVELS
#: For each level, the digests before and after a node among its siblings, joined.
PROOF = "array<struct<before: string, after: string>>"
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
ROW_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` for a null."""
    written = [F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in (c.cast("string") for c in fields)]
    return F.sha2(F.encode(F.concat(*written), "UTF-8"), 256)


def joined(digests: str) -> str:
    """Digest of a node, from those of its children in one string."""
    return sha256(digests.encode()).hexdigest()


def postorder(level: int, place: int, leaves: int, top: int) -> int:
    """Position in the log of the ``place``-th node on a level of a tree with ``top`` levels above its leaves.

    When the node's last leaf is written, each level has a node for every run of leaves
    begun so far but, above the node itself, for the run that is still open.
    """
    written = min((place + 1) * FAN_OUT ** level, leaves)
    return sum(-(-written // FAN_OUT ** i) - (i > level) for i in range(top + 1)) - 1


def append_all(leaves: list[str], top: int) -> list[str]:
    """Digests of all nodes over ``leaves``, each appended as soon as its last child is."""
    log, begun = [], [[] for _ in range(top)]
    for written, digest in enumerate(leaves, 1):
        log.append(digest)
        for run in begun:
            run.append(digest)
            if len(run) < FAN_OUT and written < len(leaves):
                break
            digest = joined("".join(run))
            run.clear()
            log.append(digest)
    return log


@dataclass
class Log:
    """The log of a stretch, from which siblings are read by their positions."""

    nodes: list[str]
    leaves: int
    top: int
    runs: dict[tuple[int, int], list[str]] = field(default_factory=dict)

    def run(self, level: int, number: int) -> list[str]:
        """Digests of the ``number``-th run of siblings on a level."""
        if (level, number) not in self.runs:
            width = -(-self.leaves // FAN_OUT ** level)
            places = range(number * FAN_OUT, min((number + 1) * FAN_OUT, width))
            self.runs[level, number] = [self.nodes[postorder(level, i, self.leaves, self.top)] for i in places]
        return self.runs[level, number]

    def proof(self, place: int) -> list[tuple[str, str]]:
        """The siblings before and after the node over a leaf, level by level."""
        found = []
        for level in range(self.top):
            place, at = divmod(place, FAN_OUT)
            run = self.run(level, place)
            found.append(("".join(run[:at]), "".join(run[at + 1:])))
        return found


def levels(leaves: int, stretches: int) -> int:
    """Levels over a stretch: four, or in a tree of one stretch as many as lead to one node."""
    return LEVELS if stretches > 1 else next(i for i in range(LEVELS + 1) if FAN_OUT ** i >= leaves)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in ``order`` among the ``size`` nodes of their ``tree``.

    Rows are sorted by tree and order together over many tasks, so none holds a large tree.
    The places before each task's rows follow from the counts.
    """
    given = stored(nodes.withColumn("given", F.monotonically_increasing_id()), "nodes")  # tells equal rows apart
    sort = ["tree", *order, "given"]
    line = stored(given.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("at", F.monotonically_increasing_id()), "nodes-in-order")
    line = line.withColumn("part", F.shiftright("at", 33))
    counts = line.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("start"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(counts.select("tree", "part", (before - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size")), "places")
    return line.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("given", "at", "part", "shift")


def appended(nodes: DataFrame) -> DataFrame:
    """The logs of all stretches of numbered nodes (tree, place, size, digest).

    Returns tree, stretch, stretches (how many the tree has), leaves, root and log.
    """

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        leaves, stretches = rows.sort_by("place").column("digest").to_pylist(), -(-rows.column("size")[0].as_py() // STRETCH)
        log = append_all(leaves, levels(len(leaves), stretches))
        return pa.table({"tree": [key[0].as_py()], "stretch": [key[1].as_py()], "stretches": [stretches], "leaves": [len(leaves)], "root": [log[-1]], "log": [log]})

    dealt = nodes.select("tree", F.expr(f"place div {STRETCH}").alias("stretch"), "place", "size", "digest")
    return dealt.groupBy("tree", "stretch").applyInArrow(build, "tree string, stretch bigint, stretches bigint, leaves bigint, root string, log array<string>")


def built(nodes: DataFrame) -> list[DataFrame]:
    """The stored logs over numbered nodes, a table for each round of builders."""
    rounds = [stored(appended(nodes), "postorder-log")]
    while not (parts := rounds[-1].where("stretches > 1")).isEmpty():
        nodes = parts.select("tree", F.col("stretch").alias("place"), F.col("stretches").alias("size"), F.col("root").alias("digest"))
        rounds.append(stored(appended(nodes), "postorder-log"))
    return rounds


def roots(rounds: list[DataFrame]) -> DataFrame:
    """(tree, digest) of each tree's root."""
    found = [logs.where("stretches = 1").select("tree", F.col("root").alias("digest")) for logs in rounds]
    return found[0] if len(rounds) == 1 else found[0].unionByName(roots(rounds[1:]))


def node_proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, place, proof) for the nodes that the first of the rounds started from.

    ``above`` (tree, proof) has what leads on from the root of each tree.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                log = Log(row["log"], row["leaves"], levels(row["leaves"], row["stretches"]))
                proofs = [[{"before": b, "after": a} for b, a in log.proof(i)] + row["proof"] for i in range(log.leaves)]
                places = range(row["stretch"] * STRETCH, row["stretch"] * STRETCH + log.leaves)
                yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * log.leaves), pa.array(places, pa.int64()), pa.array(proofs, PROOF_TYPE)], ["tree", "place", "proof"])

    return proved_logs(rounds, above).mapInArrow(extend, f"tree string, place bigint, proof {PROOF}")


def proved_logs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The logs of the first round, each with the ``proof`` of its root."""
    logs = rounds[0].where("stretches = 1").join(above, "tree")
    if len(rounds) > 1:
        proofs = node_proofs(rounds[1:], above).withColumnRenamed("place", "stretch")
        logs = logs.unionByName(rounds[0].where("stretches > 1").join(proofs, ["tree", "stretch"]))
    return stored(logs, "proved-logs")


def proved(nodes: DataFrame, logs: DataFrame) -> DataFrame:
    """Each numbered node (tree, place, doc_id, digest, claim) with its proof's digest and the root it leads to.

    ``claim`` is the leaf that a reader has worked out from the row as received, null if it is
    the same. Returns tree, doc_id, digest, proof_sha256 and folded_root.
    """

    def prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
        held = logs.to_pylist()[0]
        log, above = Log(held["log"], held["leaves"], levels(held["leaves"], held["stretches"])), [(p["before"], p["after"]) for p in held["proof"]]
        shared, proofs, folded = "".join([b + a for b, a in above]), [], []
        for place, digest, claim in zip(*(rows.column(c).to_pylist() for c in ("place", "digest", "claim"))):
            own = log.proof(place % STRETCH)
            proofs.append(joined("".join([b + a for b, a in own]) + shared))
            node = claim or digest
            for before, after in own + above:
                node = joined(before + node + after)
            folded.append(node)
        found = rows.select(["tree", "doc_id", "digest"])
        return found.append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(folded, pa.string()))

    dealt = nodes.select("tree", F.expr(f"place div {STRETCH}").alias("stretch"), "place", "doc_id", "digest", "claim")
    key = ["tree", "stretch"]
    return dealt.groupBy(key).cogroup(logs.groupBy(key)).applyInArrow(
        prove, f"tree string, doc_id {dict(nodes.dtypes)['doc_id']}, digest string, proof_sha256 string, folded_root string")


def manifest(rows: DataFrame) -> DataFrame:
    """Leaf, roots and proof of each row (group, doc_id, digest, claim), checked against its claim.

    ``digest`` is the row's leaf, and ``claim`` the leaf of the row as received elsewhere, null if
    nothing is to be checked but the leaf itself. Within a group, leaves ascend by doc_id, then
    digest, nulls first; groups ascend by their UTF-8 bytes, the null group first. Repeated rows
    are leaves of their own. An empty table gives no rows.

    Returns group, doc_id, leaf, subroot (of the group's tree), root, proof_sha256 (of all siblings,
    from the leaf up), folded_root and verified.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    nodes = numbered(rows.select(tree.alias("tree"), "doc_id", "digest", "claim"), ["doc_id", "digest"])
    rounds = built(nodes)
    subroots = stored(roots(rounds), "subroots")
    tops = stored(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "groups-in-order")
    over = built(tops)
    root = next((r["digest"] for r in roots(over).collect()), None)  # one row
    end = over[0].select("tree").distinct().withColumn("proof", F.array().cast(PROOF))
    above = tops.join(node_proofs(over, end), ["tree", "place"]).select(F.col("name").alias("tree"), "proof")
    found = proved(nodes, proved_logs(rounds, stored(above, "proofs-of-groups"))).join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    group = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return found.select(group.alias("group"), "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), "proof_sha256",
                        "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))


def document_manifest(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """The manifest of documents, with a tree for each lang, checked against rows as received.

    ``docs`` needs the columns doc_id, source, lang, n_chars and text, which make up a leaf.
    ``received`` maps some of them to further columns of ``docs`` that hold what another copy of the
    dataset has there. A row of that copy is verified if it leads to the same root.
    """
    own = [F.col(name) for name in ROW_FIELDS]
    other = [F.col((received or {}).get(name, name)) for name in ROW_FIELDS]
    same = reduce(and_, [a.eqNullSafe(b) for a, b in zip(own, other)])
    return manifest(docs.select(F.col("lang").alias("group"), "doc_id", leaf_digest(*own).alias("digest"), F.when(~same, leaf_digest(*other)).alias("claim")))
