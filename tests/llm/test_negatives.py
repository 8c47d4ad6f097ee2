"""Hard negatives against plain inner products over small vectors made up for the tests."""

import math
import random

from motorpool.llm import negatives


def plain(rows, positives=3, most=2):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in dict.fromkeys((i, label, tuple(v)) for i, label, v in rows)]
    found = []
    for anchor, own, a in whole:
        if anchor % 4:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, label, b in whole)
        for minus, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:positives]:
            near = [(i, -s) for s, i, label in scored if label != own and 80 * -minus <= 100 * -s <= 100 * -minus]
            found += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near[:most], 1)]
    return sorted(found)


def test_hard_negatives(spark, monkeypatch):
    pick = random.Random(6)
    kinds = [[pick.uniform(-1, 1) for _ in range(11)] for _ in range(4)]
    rows = [(i, i % 3, [x + pick.uniform(-0.4, 0.4) for x in kinds[i % 4]]) for i in range(160)]
    rows += [(200 + i, i % 3, rows[8][2]) for i in range(9)] + [rows[3], (300, 1, [0.0] * 11), (301, 2, [30_000.0, 1.0]), (304, 1, [])]
    odd = [(400, None, rows[0][2]), (404, 1, None), (408, 1, [1.0, None]), (412, 1, [float("nan")]), (416, 1, [float("inf")]), (None, 1, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").selectExpr("*", "'x' as rank", "1 as block").repartition(3)
    mine = lambda t: negatives.hard_negatives(t, "vec_id % 4 = 0", positives=3, negatives=2)
    want = plain(rows)
    assert len(want) > 100 and sorted(map(tuple, mine(table).collect())) == want
    monkeypatch.setattr(negatives, "ANCHORS_PER_CELL", 7)
    monkeypatch.setattr(negatives, "CANDIDATES_PER_CELL", 50)
    assert sorted(map(tuple, mine(table).collect())) == want
    assert mine(table.limit(0)).collect() == []
