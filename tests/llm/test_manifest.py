"""The Merkle manifest against a plain recursive tree over small rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from motorpool.llm import manifest

H = lambda parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root over ``leaves``, and for each of them its siblings as (before, after) by level."""
    proofs, spots, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, spot in zip(proofs, spots):
            run = nodes[spot // 8 * 8:spot // 8 * 8 + 8]
            proof.append((run[:spot % 8], run[spot % 8 + 1:]))
        spots = [s // 8 for s in spots]
        nodes = [H(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 63, 64, 65, 500, 513])
def test_nodes_are_addressed_by_position(leaves):
    digests = [H([str(i)]) for i in range(leaves)]
    top = manifest.levels(leaves, 1)
    log = manifest.append_all(digests, top)
    root, proofs = plain_tree(digests)
    assert log[-1] == root
    found = manifest.Log(log, leaves, top)
    assert [found.proof(i) for i in range(leaves)] == [[("".join(b), "".join(a)) for b, a in p] for p in proofs]


def test_manifest_of_all_groups(spark):
    rows = [(None if i % 50 == 0 else ["en", "é", "zh", "EN"][i % 4 if i < 700 else 0], i, f"Text {i}" if i % 7 else None) for i in range(9500)]
    rows += [("alone", 1, ""), ("en", 2, "again"), ("en", 2, "again"), ("en", None, "x")]
    docs = spark.createDataFrame(rows, "group string, doc_id long, text string").repartition(5)
    given = docs.select("group", "doc_id", manifest.leaf_digest(F.col("doc_id"), F.col("text")).alias("digest"),
                        F.when(F.col("doc_id") % 3 == 0, F.lit("changed")).alias("claim"))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for group, i, text in rows:
        groups.setdefault(group, []).append((-1 if i is None else i, H([field(i), field(text)])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in sorted(groups[g])]) for g in order}
    root, over = plain_tree([trees[g][0] for g in order])
    want = []
    for group, above in zip(order, over):
        for (i, leaf), own in zip(sorted(groups[group]), trees[group][1]):
            node = "changed" if i % 3 == 0 and i >= 0 else leaf
            for before, after in own + above:
                node = H([*before, node, *after])
            want.append((group, None if i < 0 else i, leaf, trees[group][0], root, H([d for b, a in own + above for d in b + a]), node, node == root))
            assert (node == root) == (i % 3 != 0 or i < 0)
    assert sorted(map(tuple, manifest.manifest(given).collect()), key=str) == sorted(want, key=str)
    assert manifest.manifest(given.limit(0)).collect() == []
