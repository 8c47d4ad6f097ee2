"""Near duplicates by shingle overlap against a comparison of all pairs of small texts made up for the tests."""

import random

import numpy as np

from motorpool.llm import hypermin


def shingles(text, length=2):
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def test_groups_equal_all_pairs(documents):
    pick = random.Random(8)
    said = lambda n: [pick.choice("abcdefghijklmnop") * pick.randrange(1, 4) for _ in range(n)]
    rows = []
    for family in range(12):
        words = said(pick.choice([4, 6, 15, 60, 400]))
        for i in range(15):
            rows.append((20 * family + i, " ".join(words)))
            if i % 4:
                words = list(words)
                words[pick.randrange(len(words))] = pick.choice(["x", "Y", "é"])
    rows += [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "two words"), (905, " "), (906, "a " * 9000)]
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, other in sets.items():
                if group[b] < group[a] and one and 100 * len(one & other) >= 80 * len(one | other):
                    group[a], changed = group[b], True
    found = hypermin.similar_documents(documents(rows), shingle_words=2).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), group[i]) for i in sets)
    assert 20 < len(set(group.values())) < 150
    repeated = hypermin.similar_documents(documents([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "d e f"), (1, "d e f")]), shingle_words=2)
    assert sorted(map(str, (r.component_id for r in repeated.collect()))) == ["1"] * 5
    assert hypermin.similar_documents(documents([])).collect() == []


def test_related_texts_are_not_listed_pair_by_pair(documents, monkeypatch):
    pick, sizes = random.Random(3), {}
    base, texts = [f"w{i}" for i in range(300)], []
    for i in range(300):  # any two share some 72 percent of their shingles
        words = list(base)
        for place in pick.sample(range(300), 12):
            words[place] = f"own{i}x{place}"
        texts.append(words)
    copies = [texts[i][:-1] + ["end"] for i in range(10)]
    write = hypermin.stored

    def counted(df, label):
        kept = write(df, label)
        sizes[label] = max(sizes.get(label, 0), kept.count())
        return kept

    monkeypatch.setattr(hypermin, "stored", counted)
    found = hypermin.similar_documents(documents([(i, " ".join(words)) for i, words in enumerate(texts + copies)]), shingle_words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 300 for i in range(310)}
    assert max(sizes.values()) <= hypermin.BANDS * 310


def test_shares_of_a_family_meet(spark, monkeypatch):
    monkeypatch.setattr(hypermin, "SHINGLES_PER_SHARE", 50)
    families = spark.range(40).selectExpr("id", "id div 30 as family")
    dealt = hypermin.shares(families, spark.range(40).selectExpr("id", "10L as n_shingles")).collect()
    together = {}
    for row in dealt:
        together.setdefault((row.family, row.i, row.j), set()).add(row.id)
    met = {(a, b) for ids in together.values() for a in ids for b in ids}
    assert met == {(a, b) for a in range(40) for b in range(40) if a // 30 == b // 30}
    assert len(together) > 2


def test_estimates_are_near_the_true_overlap():
    random_sets = np.random.default_rng(1)
    for size in (20, 300, 20_000):
        hashes = random_sets.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
        for shared in (0.5, 0.8, 0.95):
            both = int(shared * 2 * size / (1 + shared))
            a, b = np.sort(hashes[:size]), np.sort(np.r_[hashes[:both], hashes[size:2 * size - both]])
            found = hypermin.estimate(hypermin.sketch(a)[None], hypermin.sketch(b)[None], np.array([size]), np.array([size]))[0]
            assert abs(found - both / (2 * size - both)) < 0.2
