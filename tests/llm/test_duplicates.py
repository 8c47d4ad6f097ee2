"""Duplicate and contamination operators against brute force over small rows made up for the tests."""

import hashlib
import random
import re

import pytest
import xxhash

from motorpool.llm import decontamination, exact, lines, simhash, substrings

WORDS = [f"w{i}" for i in range(60)]


def texts(seed=1, n=40):
    pick = random.Random(seed)
    said = lambda k: " ".join(pick.choice(WORDS) for _ in range(k))
    shared = [said(14) for _ in range(4)]
    rows = [(i, "\n".join([said(pick.randrange(1, 20)), pick.choice(shared), said(12)])) for i in range(n)]
    rows += [(100 + i, rows[i][1]) for i in range(6)] + [(110 + i, rows[i][1].replace(" ", "\t ", 2).replace("w1", "w2", 1)) for i in range(6)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "w1"), (204, "é ü x"), (5, rows[5][1]), (None, rows[7][1]), (205, "w1 " * 3000)]
    return rows


def test_exact_duplicates(documents):
    rows = texts()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(norm(t), []).append(i)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    want = sorted(((i, least(groups[norm(t)]), len(groups[norm(t)]), i == least(groups[norm(t)]), hashlib.sha256(norm(t).encode()).hexdigest())
                   for i, t in rows), key=str)
    assert sorted(map(tuple, exact.exact_duplicates(documents(rows), prefix_chars=5, digests=True).collect()), key=str) == want
    assert exact.exact_duplicates(documents([])).collect() == []


def test_near_duplicates_are_linked_through_chains(documents):
    rows = [r for r in texts() if r[0] is not None]

    def print_of(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))  # other white space joins words
        parts = [" ".join(words[k:k + 2]) for k in range(max(1, len(words) - 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [print_of(t) for _, t in rows]
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 12 and group[b] < group[a]:
                    group[a], changed = group[b], True
    want = sorted((i, p - (1 << 64) if p >> 63 else p, g) for (i, _), p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(documents(rows), shingle_words=2, max_distance=12)
    assert sorted(map(tuple, found.collect())) == want
    assert len(set(group)) < len(rows) - 10  # chains are there to be found
    kept = simhash.without_near_duplicates(documents(rows), 2, 12)
    assert {r.doc_id for r in kept.collect()} == {i for i, g in zip([i for i, _ in rows], group) if i == g}
    assert simhash.near_duplicates(documents([])).collect() == []


def test_contamination(documents, spark):
    rows = texts()
    items = [(1, " ".join(rows[3][1].split()[2:16])), (2, "W1 w1"), (3, None), (4, "..."), (5, "w1"), (6, "no such words at all here"), (2, rows[9][1]), (None, "é")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = words(t)
        n = min(6, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(i) if i is not None else "")
    want = []
    for i, t in rows:
        w, hit, named = words(t), set(), set()
        for k in range(len(w)):
            for n in range(1, 7):
                if k + n <= len(w) and (found := windows.get(tuple(w[k:k + n]))):
                    hit |= set(range(k, k + n))
                    named |= found
        want.append((i, len(w), len(hit), sorted(named)))
    table = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.contamination(documents(rows), table, window_words=6).drop("text_hash")
    assert sorted(((r[0], r[1], r[2], list(r[3])) for r in found.collect()), key=str) == sorted(want, key=str)
    clean = decontamination.without_contaminated(documents(rows), table, 6)
    assert {r.row for r in clean.collect()} == {"x"}
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(x[0]) for x in want if not x[2])
    assert decontamination.contamination(documents([]), table).collect() == []
    assert {r.n_hit for r in decontamination.contamination(documents(rows), table.limit(0)).collect()} == {0}


@pytest.mark.parametrize("crowded", [10 ** 6, 1])
def test_repeated_passages(documents, crowded):
    rows = texts()
    order = lambda i: 1 << 62 if i is None else i
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in split:
        for k in range(len(w) - 8):
            first[tuple(w[k:k + 9])] = min(order(i), first.get(tuple(w[k:k + 9]), 1 << 63))
    want = []
    for i, w in split:
        gone = {j for k in range(len(w) - 8) if first[tuple(w[k:k + 9])] < order(i) for j in range(k, k + 9)}
        want.append((i, len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()))
    found = substrings.repeated_passages(documents(rows), 9, 3, crowded).drop("kept")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert sum(x[2] for x in want) > 100


def test_texts_without_suspect_lines_are_not_fetched(spark):
    row = "named_struct('doc_id', nullif(id, 0), 'text_hash', xxhash64(id)) as row"
    rows = spark.range(5000).selectExpr("id", row)
    found = {r["id"] for r in lines.likely_among(rows, spark.range(0, 5000, 50).selectExpr(row)).collect()}
    assert set(range(0, 5000, 50)) <= found and len(found) < 1000
    assert lines.likely_among(rows, rows.select("row").limit(0)).count() == 0


def test_repeated_lines(documents):
    rows = texts() + [(300 + i, f"All rights reserved.\n\n版权所有，保留一切权利。\nw{i} x") for i in range(3)]
    order = lambda i: 1 << 62 if i is None else i
    every = [(order(i), k, line.split()) for i, t in rows for k, line in enumerate((t or "").encode().split(b"\n"))]
    near = lambda a, b: min(len(a), len(b)) >= 10 and lines.a_word_apart(a, b)
    goes = lambda i, k, w: w and any(x[:2] < (order(i), k) and (x[2] == w or near(x[2], w)) for x in every)
    want = []
    for i, t in rows:
        kept = [line for k, line in enumerate((t or "").split("\n")) if not goes(i, k, line.encode().split())]
        want.append((i, None if t is None else "\n".join(kept)))
    found = lines.deduplicate_lines(documents(rows))
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(want, key=str)
    assert found.columns == [*documents([]).columns, "lines_removed"]
    assert lines.deduplicate_lines(documents([])).collect() == []


@pytest.mark.parametrize("a, b, near", [("a b c", "a x c", True), ("a b c", "a c", True), ("a b c", "b c", True), ("a b c", "a b c d", True),
                                        ("a b c", "c b a", False), ("a b c", "a b c", True), ("a b c", "a", False), ("a b c d", "b c d e", False)])
def test_a_word_apart(a, b, near):
    assert lines.a_word_apart(a.split(), b.split()) == near == lines.a_word_apart(b.split(), a.split())
