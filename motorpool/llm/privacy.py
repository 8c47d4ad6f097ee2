"""Personal data in texts, and terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Each of these is a
protected entity. A term in the same text is information about it: the corpus tells how
much, as the pointwise mutual information of term and entity, in parts of the information
that the entity itself carries. A term at 1 occurs only with the entity and names it as well
as the entity does. Terms above the disclosure threshold are reported wherever they stand,
to be removed, while entities are generalised to their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, perhaps_in
from motorpool.session import stored

#: Patterns in the order in which kinds are listed. They find the leftmost matches, written
#: so that a long run of letters or digits is read once and needs no backtracking.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Scripts that put no space between words; they are cut into runs of two letters.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: Terms, and addresses so that their parts are not taken for terms.
WORDS = rf"{PATTERNS['email']}|[{UNSPACED}]{{1,2}}|[\p{{L}}&&[^{UNSPACED}]]+"
DISCLOSURE = 0.9
#: Common words that are told from possible terms where texts are read: 1 MB of hashes at most.
COMMON_WORDS = 1 << 17
SPANS = "array<struct<start: int, end: int, found: string>>"
BLOCK = 128


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once although functions over arrays refer to it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of integers from 0 up, all values so far combined, such as their sum.

    Works in blocks, so that the time hardly grows faster than the array.
    """
    def within(every: Column, b: Column, start: Column) -> Column:
        last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), start)
        return F.aggregate(F.slice(every, b * BLOCK + 1, F.lit(BLOCK)), F.array().cast("array<int>"), lambda done, v: F.concat(done, F.array(combine(last(done), v))))

    def all_blocks(every: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(every) / BLOCK).cast("int"))
        whole = F.transform(blocks, lambda b: F.aggregate(F.slice(every, b * BLOCK + 1, F.lit(BLOCK)), F.lit(0), lambda done, v: combine(done, v)))
        starts = F.aggregate(whole, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))
        return computed_once(starts, lambda before: F.flatten(F.transform(blocks, lambda b: within(every, b, F.get(before, b)))))

    return computed_once(values, all_blocks)


def located(text: Column, pattern: str, found: Column, wanted: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """Array of (start, end, found) for the wanted of ``found``, all matches of ``pattern`` in ``text``, in characters."""
    def spans(both: Column) -> Column:
        ends = running(F.transform(both, lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))), lambda a, b: a + b)
        placed = F.zip_with(both, ends, lambda part, end: F.struct((end - F.length(part["match"])).alias("start"), end.alias("end"), part["match"].alias("found")))
        return F.filter(placed, lambda span: span["found"].isNotNull() & wanted(span["found"]))

    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    return F.when(F.size(found) > 0, computed_once(both, spans)).otherwise(F.array().cast(SPANS))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def holds(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one of that kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {"email": F.lit(True), "ip": match.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"), "card": passes_luhn(digits),
            "phone": F.length(digits).between(8, 15)}[kind]


def spans_of(kind: str) -> Column:
    """Array of (start, end, found) for a kind, from columns ``text`` and ``<kind>_found``."""
    return F.filter(located(F.col("text"), PATTERNS[kind], F.col(f"{kind}_found")), lambda s: holds(kind, s["found"]))


def listed(kind: str) -> Column:
    """Array of kind:start:end for the spans in a kind's column."""
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (doc_id, text), and of terms that reveal it.

    A term is a word, or two letters in a row in a script without spaces. It is reported in every
    text, outside the addresses there, if its disclosure of any entity, counted over all different
    texts, reaches the threshold. An entity may occur in a single text. Null and empty texts have
    no spans. Rows that repeat a doc_id are each returned.

    Returns doc_id, text_hash and for each kind, and for ``term``, an array of (start, end,
    found), in characters, the end exclusive; then ``redacted``, the text with all of these
    replaced by labels such as [EMAIL], null for a null text.
    """
    span = F.struct("start", (F.col("start") + F.length("word")).alias("end"), F.col("word").alias("found"))
    terms = revealing_terms(docs, disclosure).groupBy("text_hash").agg(F.sort_array(F.collect_list(span)).alias("term"))
    rows = with_entities(docs.select("doc_id", "text", F.col("text").isNull().alias("no_text"), F.xxhash64("text").alias("text_hash")))
    found = rows.join(stored(terms, "revealing-terms"), "text_hash", "left").withColumn("term", F.coalesce("term", F.array().cast(SPANS)))
    clean = F.when(~F.col("no_text"), redacted(F.col("text"), merged([*PATTERNS, "term"])))
    return found.select("doc_id", "text_hash", *PATTERNS, "term", clean.alias("redacted"))


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with an array of spans for each kind of personal data, and null texts as empty ones."""
    own = [c for c in docs.columns if c != "text"]
    texts = docs.select(*own, F.coalesce("text", F.lit("")).alias("text"))
    matches = texts.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in PATTERNS.items()])
    return matches.select(*own, "text", *[spans_of(k).alias(k) for k in PATTERNS])


def words_in(text: Column) -> Column:
    """Array of (start, end, found) for all words of a text outside addresses."""
    return located(text, WORDS, F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), lambda match: ~match.contains("@"))


def words_of(texts: DataFrame) -> DataFrame:
    """(text_hash, start, word, term): all words of each text outside addresses, and in lower case."""
    words = texts.select("text_hash", F.explode(words_in(F.col("text"))).alias("w"))
    return words.select("text_hash", "w.start", F.col("w.found").alias("word"), F.lower("w.found").alias("term"))


def alike(rows: DataFrame, item: str) -> DataFrame:
    """(item, texts, n): a hash of the set of texts that hold each item, and how many they are."""
    return rows.groupBy(item).agg(F.bit_xor("text_hash").alias("texts"), F.count("*").alias("n"))


def revealing_terms(docs: DataFrame, disclosure: float) -> DataFrame:
    """(text_hash, start, word): terms at or above the disclosure threshold for an entity, wherever they stand.

    With an entity in a share p of the texts, a term reaches the threshold if at least
    p ^ (1 - disclosure) of its own texts hold the entity. That share is smoothed, as if the
    term stood in one text more that holds the entity with probability p: few texts are weak
    evidence, weighed against the size of the corpus. So each term has a largest number of
    texts, and those that exceed it among texts with personal data alone, as all common
    words do, are left out before the rest are counted over the whole corpus. A map of bits
    drops them where texts are read, and a list the most frequent of them for certain, so that
    few words are kept. Their places stay where they are until it is known which terms reveal.

    Entities that stand in the same texts have the same terms, and terms that do have the
    same entities. They are compared once for all, so long lists of either make few pairs.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    n_texts = texts.select("text_hash").distinct().count()
    entities = F.array_distinct(F.flatten(F.array(*[F.transform(k, lambda s: s["found"]) for k in PATTERNS])))
    holders = with_entities(texts).select("text_hash", "text", entities.alias("entities")).where(F.size("entities") > 0)
    holders = stored(holders.dropDuplicates(["text_hash"]), "texts-with-personal-data")

    entity = holders.select("text_hash", F.explode("entities").alias("entity"))
    entity = entity.join(alike(entity, "entity").where(F.col("n") < n_texts), "entity").select("text_hash", F.col("texts").alias("entity_texts"), F.col("n").alias("n_entity")).distinct()
    entity = stored(entity, "entities-by-their-texts")
    share = F.col("n_entity") / n_texts
    most = lambda both: (both + share) * F.pow(share, F.lit(disclosure - 1)) - 1

    different = F.array_distinct(F.transform(words_in(F.col("text")), lambda w: F.lower(w["found"])))
    term = stored(holders.select("text_hash", F.explode(different).alias("term")), "terms-beside-personal-data")
    terms = stored(alike(term, "term"), "texts-of-terms")
    hashed = F.xxhash64("term")
    # No entity reveals terms of more texts than if it stood in all of its own with them.
    few = terms.where(F.col("n") <= F.lit(entity.agg(F.max(most(F.col("n_entity")))).first()[0]))
    term = perhaps_in(term, few, hashed).join(few, "term").select("text_hash", "texts", "n").repartition("text_hash").distinct()
    pairs = term.join(entity, "text_hash").where(F.col("n") <= most(F.least("n", "n_entity")))
    pairs = pairs.groupBy("texts", "n", "entity_texts", "n_entity").agg(F.count("*").alias("both"))
    limits = pairs.groupBy("texts", "n").agg(F.max(most(F.col("both"))).alias("most")).where("n <= most")
    possible = stored(few.join(limits, ["texts", "n"]).select("term", "most"), "possibly-revealing-terms")

    common = terms.join(possible, "term", "left_anti").orderBy(F.desc("n"), "term").limit(COMMON_WORDS)
    common = stored(common.select(hashed.alias("hash")), "common-words")
    words = perhaps_in(words_of(texts), possible, hashed).withColumn("hash", hashed)
    places = stored(words.join(F.broadcast(common), "hash", "left_anti").drop("hash"), "places-of-terms")
    counts = places.select("text_hash", "term").distinct().groupBy("term").agg(F.count("*").alias("n"))
    rare = stored(counts.join(possible, "term").where("n <= most").select("term"), "revealing-words")
    return perhaps_in(places, rare, hashed).join(rare, "term").select("text_hash", "start", "word").distinct()


def merged(kinds: list[str]) -> Column:
    """Array of (start, end, label), sorted and apart, that covers the spans in the kinds' columns.

    Spans that overlap become one, with the label of the first.
    """
    labelled = lambda kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("label")))

    def joined(every: Column, reach: Column) -> Column:
        begins = F.filter(F.transform(every, lambda s, i: F.when(s["start"] >= F.coalesce(F.get(reach, i - 1), F.lit(0)), i)), lambda i: i.isNotNull())
        stretch = lambda firsts, i, n: F.struct(F.get(every, i)["start"].alias("start"), F.get(reach, F.coalesce(F.get(firsts, n + 1), F.size(every)) - 1).alias("end"),
                                                F.get(every, i)["label"].alias("label"))
        return computed_once(begins, lambda firsts: F.transform(firsts, lambda i, n: stretch(firsts, i, n)))

    sorted_spans = F.array_sort(F.concat(*[labelled(k) for k in kinds]))
    return computed_once(sorted_spans, lambda every: computed_once(
        running(F.transform(every, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), lambda reach: joined(every, reach)))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` - (start, end, label), sorted, apart - replaced by its label.

    Characters of four bytes each are found by their place, so the time grows with the text alone.
    """
    def pieces(wide: Column, every: Column) -> Column:
        cut = lambda start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")
        before = lambda i: F.coalesce(F.get(every, i - 1)["end"], F.lit(0))
        kept = F.transform(every, lambda s, i: F.concat(cut(before(i), s["start"]), s["label"]))
        return F.concat(F.array_join(kept, ""), cut(before(F.size(every)), F.octet_length(wide) / 4))

    changed = computed_once(F.encode(text, "UTF-32"), lambda wide: computed_once(spans, lambda every: pieces(wide, every)))
    return F.when(F.size(spans) == 0, text).otherwise(changed)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the number of its personal data of each kind and all spans."""
    found = personal_data(corpus_table(spark, tables, "documents"))
    base = F.array_join(F.concat(*[listed(k) for k in PATTERNS]), ",")
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS], F.sha2(F.encode(base, "UTF-8"), 256).alias("base_sha256"),
                        F.array_join(F.concat(*[listed(k) for k in [*PATTERNS, "term"]]), ",").alias("spans"), F.size("term").cast("long").alias("n_term"))
