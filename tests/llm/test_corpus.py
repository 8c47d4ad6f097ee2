"""Archives, packing, personal data and classifiers over small rows made up for the tests."""

import base64
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motorpool.llm import language, packing, privacy, quality, tokens, warc
from motorpool.session import fresh_folder


def test_archive_round_trip(spark):
    rows = [(i, f"https://www.site{i % 5}.example.org/p/{i % 11}?q={i}", f"<p>{i % 17} é</p>" * (i % 4)) for i in range(90)]
    rows += [(90, None, None), (91, "not a url\r\nX: y", "x"), (92, "http://[bad", "x"), (93, rows[0][1], "new"), (93, rows[0][1], "new"), (None, "http://a.b/", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit(1)).repartition(4)
    archive = warc.write_archive(pages, fresh_folder(spark, "archive"), revisit_bytes=3, block_lines=7)
    latest = {}
    for i, _, h in rows:
        latest[h or ""] = max(-1 if i is None else i, latest.get(h or "", -1))
    want = []
    for i, _, h in rows:
        data = (h or "").encode()
        again = len(data) >= 3 and i != latest[h or ""] and latest[h or ""] >= 0
        want.append((i, "revisit" if again else "response", latest[h] if again else None, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()))
    records = warc.read_records(archive, warc.find(archive, pages.select("url"))).drop("payload")
    assert sorted(map(tuple, records.collect()), key=str) == sorted(want, key=str)
    asked = spark.createDataFrame([(rows[3][1],), ("http://no.such.host/",)], "url string")
    assert [r.page_id for r in warc.read_records(archive, warc.find(archive, asked)).collect()] == [3]
    assert warc.find(warc.write_archive(pages.limit(0), fresh_folder(spark, "archive")), asked).collect() == []


def test_only_words_of_several_texts_are_remembered():
    file = packing.tokenizer_file()
    words, whole = tokens.WordEncoder(file), Tokenizer.from_file(file)
    for i in range(40):
        text = " ".join(["The", "café's", "日本", *(f"once{i}x{j}" for j in range(50))])
        assert words.encode(text.encode()) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert {"The".encode(), "café's".encode(), "日本".encode()} <= set(words.words)
    assert len(words.words) < 50


def test_packing_keeps_every_token_and_the_mixture(spark, documents):
    pick = random.Random(2)
    rows = [(i, " ".join(pick.choice(["Motor", "pool's", "Éé", "12a!", "\x1cq", "<|endoftext|>", "ﬁ", "áb"]) for _ in range(pick.randrange(90)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "word " * 5000), (None, "x"), (3, "again")]
    file = packing.tokenizer_file()
    pieces = packing.pack(documents(rows), file, capacity=256).collect()
    whole = Tokenizer.from_file(file)
    want = sorted((str(i), [*whole.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows if i != 3)
    found = {}
    for p in sorted((p for p in pieces if p.doc_id != 3), key=lambda p: p.start):
        so_far = found.setdefault(str(p.doc_id), [])
        assert p.start == len(so_far)
        so_far += np.frombuffer(bytes(p.tokens), "<u4").tolist()
    assert sorted(found.items()) == want
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.source))
    assert sorted(sequences) == list(range(len(sequences)))
    total = sum(p.length for p in pieces)
    share = sum(p.length for p in pieces if p.source is None) / total
    for number, some in sequences.items():
        some.sort()
        assert [o for o, _, _ in some] == np.cumsum([0, *[n for _, n, _ in some]])[:-1].tolist()
        if number < len(sequences) - 1:
            assert sum(n for _, n, _ in some) == 256
            assert abs(sum(n for _, n, s in some if s is None) - 256 * share) < 2
    assert packing.pack(documents([]), file).collect() == []


def test_personal_data_and_revealing_terms(documents):
    # Invented addresses, numbers and names.
    rows = [(i, f"Text {i} says Zorblatt wrote from zed@mail.example.org and more {i}") for i in range(4)]
    rows += [(10 + i, f"mail plain{i}@mail.example.org from here, more text") for i in range(6)] + [(20 + i, f"more plain text from here {i}") for i in range(40)]
    rows += [(70, None), (71, ""), (72, "é 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8"), (73, "4111-1111 1111 1111, 4111111111111112, +49 (30) 1234-567 +1"), (74, "a@b a@b.c_d@e.f " + "x" * 50_000)]
    found = {r.doc_id: r for r in privacy.personal_data(documents(rows)).collect()}
    assert [s.found for s in found[72].ip] == ["10.0.0.1", "1.2.3.4", "5.6.7.8"]
    assert found[72].ip[0].start == 2 and found[72].ip[0].end == 10
    assert [s.found for s in found[73].card] == ["4111-1111 1111 1111"] and [s.found for s in found[73].phone] == ["+49 (30) 1234-567"]
    assert [s.found for s in found[74].email] == ["a@b.c", "_d@e.f"]
    assert {s.found for i in range(4) for s in found[i].term} == {"Zorblatt", "says", "wrote", "and"} and not any(r.term for i, r in found.items() if i > 3)
    assert len(found) == len(rows) and not found[70].email and privacy.personal_data(documents([])).collect() == []


def test_terms_are_found_anywhere(documents):
    # Invented addresses and names.
    rows = [(i, f"plain words {i}") for i in range(2000)]
    rows += [(3000 + i, f"Quibbler {'plain words ' * 20} {i} q@mail.example.org") for i in range(4)] + [(3010, "plain words of quibbler"), (3011, "plain words of quibblers")]
    found = {r.doc_id: [(s.start, s.found) for s in r.term] for r in privacy.personal_data(documents(rows)).collect() if r.term}
    assert found == {3000 + i: [(0, "Quibbler")] for i in range(4)} | {3010: [(15, "quibbler")]}


def test_terms_at_the_ends_and_without_spaces(documents):
    # Invented addresses and names.
    rows = [(i, f"plain name and mail {i}") for i in range(2000)]
    rows += [(3000 + i, f"Quibbler: {i} q@mail.example.org {i} Snorkack") for i in range(4)] + [(3010 + i, f"name=Wibbleton;mail=w@mail.example.org;{i}") for i in range(4)]
    found = {r.doc_id: {s.found for s in r.term} for r in privacy.personal_data(documents(rows)).collect() if r.term}
    assert found == {3000 + i: {"Quibbler", "Snorkack"} for i in range(4)} | {3010 + i: {"Wibbleton"} for i in range(4)}


def test_terms_of_an_entity_that_occurs_once(documents):
    # An invented address and name.
    rows = [(i, f"plain words of {i}") for i in range(2000)] + [(3000, "plain words of Quibbler, once@mail.example.org")]
    found = {r.doc_id: [s.found for s in r.term] for r in privacy.personal_data(documents(rows)).collect() if r.term}
    assert found == {3000: ["Quibbler"]}


def test_short_names_are_terms(documents):
    # Invented addresses and names.
    rows = [(i, f"plain words {i} 普通") for i in range(2000)] + [(3000, "plain words Li, li@mail.example.org"), (3001, "普通 王芳 fang@mail.example.org")]
    found = {r.doc_id: ([s.found for s in r.term], r.redacted) for r in privacy.personal_data(documents(rows)).collect() if r.term}
    assert found == {3000: (["Li"], "plain words [TERM], [EMAIL]"), 3001: (["王芳"], "普通 [TERM] [EMAIL]")}


def test_places_of_terms_are_not_shuffled(documents, monkeypatch):
    # An invented address and name.
    plans, stored = {}, privacy.stored

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(privacy, "stored", watched)
    told = "plain words of Quibbler, quibbler: once@mail.example.org"
    rows = [(i, f"plain words of {i}") for i in range(2000)] + [(3000, told), (3000, told), (3001, told), (None, told), (3002, None), (3002, "")]
    found = [(r.doc_id, [(s.start, s.found) for s in r.term]) for r in privacy.personal_data(documents(rows)).collect() if r.doc_id is None or r.doc_id >= 3000]
    assert sorted(found, key=str) == sorted([(i, [(15, "Quibbler"), (25, "quibbler")]) for i in (3000, 3000, 3001, None)] + [(3002, []), (3002, [])], key=str)
    for label in ("terms-beside-personal-data", "places-of-terms"):
        assert not re.search(r"hashpartitioning\((text_hash|term)", plans[label]), plans[label]


def test_entities_equal_plain_patterns(documents):
    pick = random.Random(7)
    parts = ["a", "é", "@", ".", "-", "+", " ", "(", ")", "1", "23", "4111", "256", "10.0.0.1", "b.cd", "x@y.z", "4111 1111 1111 1111", "%", "_"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randrange(1, 60)))) for i in range(1500)]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def right(kind, match):
        digits = [int(d) for d in match if d.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    for row in privacy.with_entities(documents(rows)).select("doc_id", "text", *plain).collect():
        for kind, pattern in plain.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, row.text) if right(kind, m[0])]
            assert [(s.start, s.end) for s in row[kind]] == want, (kind, row.text)


def test_a_text_with_very_many_addresses(documents):
    # Invented addresses.
    rows = [(1, " ".join(f"é a{i}@mail.example.org" for i in range(12_000)))]
    found = privacy.personal_data(documents(rows)).first()
    assert len(found.email) == 12_000 and found.redacted == " ".join(["é [EMAIL]"] * 12_000)


def test_redaction(documents):
    spans = F.array(F.struct(F.lit(2).alias("start"), F.lit(5).alias("end"), F.lit("[IP]").alias("label")))
    assert documents([(1, "é 123 x")]).select(privacy.redacted(F.col("text"), spans)).first()[0] == "é [IP] x"


def test_texts_are_redacted_by_what_is_found(documents):
    # Invented addresses, numbers and a name.
    rows = [(i, f"plain words of é {i}") for i in range(2000)] + [(3000, None), (3001, ""), (3002, "é a@10.0.0.1, +49 (30) 1234-567 plain"), (3003, "Quibbler: words of q@mail.example.org")]
    found = {r.doc_id: r.redacted for r in privacy.personal_data(documents(rows)).collect()}
    assert found == dict(rows) | {3002: "é [EMAIL], [PHONE] plain", 3003: "[TERM]: words of [EMAIL]"}


def test_languages_are_told_apart(documents):
    pick = random.Random(3)
    tongue = {"aa": "kato miru sena".split(), "bb": "grolf üst wrenk".split(), "cc": "çeli ooba ñandi".split()}
    rows = [(i, " ".join("".join(pick.sample(tongue[lang], 2)) for _ in range(12))) for i, lang in enumerate(list(tongue) * 40)]
    docs = documents(rows).withColumn("lang", F.element_at(F.array(*map(F.lit, tongue)), (F.col("doc_id") % 3 + 1).cast("int")))
    model = language.fit(docs.where("doc_id < 60"))
    found = docs.where("doc_id >= 60").select("lang", language.predict(model, F.col("text")).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0.5 < r.p.score <= 1 for r in found)
    odd = documents([(1, None), (2, ""), (3, "12 !?"), (4, "kato " * 20_000)])
    assert {r[0]: r[1] for r in odd.select("doc_id", language.predict(model, F.col("text"))["lang"]).collect()} == {1: "und", 2: "und", 3: "und", 4: "aa"}
    assert {r[0] for r in odd.select(language.predict(language.fit(docs.limit(0)), F.col("text"))["lang"]).collect()} == {"und"}
    assert language.with_languages(docs).columns == docs.columns


def test_quality_is_learned(spark, documents):
    pick = random.Random(4)
    said = lambda end: " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randrange(2, 9))) + end for _ in range(pick.randrange(20, 60)))
    rows = [(i, said("" if i % 2 else pick.choice(["$$", "##", "|"]))) for i in range(160)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(5000, 1), (7, None)], "doc_id long, label int")
    found = quality.classify(documents([*rows, (900, None), (901, "")]), labels).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in found if 100 <= r.doc_id < 160)
    assert len(found) == 162 and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in quality.classify(documents(rows), labels.where("label = 1")).collect()} == {1.0}


def test_texts_are_classified_once_and_kept_without_labels(documents):
    docs = documents([(1, "kato miru"), (2, "grolf wrenk"), (3, None), (4, "12")])
    kept = language.with_languages(docs)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    unlabelled = language.with_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert sorted((r.doc_id, r.lang) for r in unlabelled.collect()) == [(1, "und"), (2, "und")]


def test_sample_texts_are_marked_once(spark, documents, monkeypatch):
    texts, cut = spark.sparkContext.accumulator(0), language.pieces

    def counted(codes):
        texts.add(1)
        return cut(codes)

    monkeypatch.setattr(language, "pieces", counted)
    sample = language.training_sample(documents([(i, f"text {i}") for i in range(30)]), 100)
    assert len(sample) == texts.value == 30


def test_first_operator_sets_the_environment_of_workers(spark, documents, monkeypatch):
    monkeypatch.delitem(spark.sparkContext.environment, "PYTHONPATH")
    language.with_languages(documents([(1, "some text")]))
    assert "PYTHONPATH" in spark.sparkContext.environment


def test_long_texts_keep_their_language(documents):
    pick = random.Random(5)
    word = lambda letters: "".join(pick.choice(letters) for _ in range(pick.randrange(3, 9)))
    said = lambda lang, n: " ".join(word({"aa": "abcdefghijklm", "bb": "klmnopqrstuvwxyz"}[lang]) for _ in range(n))
    rows = [(i, said("ab"[i % 2] * 2, 30)) for i in range(80)]
    docs = documents(rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    long = documents([(0, said("aa", 100_000)), (1, said("bb", 100_000))])
    found = long.select("doc_id", language.predict(language.fit(docs), F.col("text")).alias("p")).collect()
    assert {r.doc_id: r.p.lang for r in found} == {0: "aa", 1: "bb"} and all(r.p.score > 0.6 for r in found)
