"""Benchmark passages in documents, by a prefix-filtered set join.

A window of a benchmark item is the set of its word shingles. A document can only hold a
window if it holds the window's rarest shingle, so windows are looked up by that one
alone. Where it stands gives the only place where the window can begin; the window is
there if it fits between the document's ends and its first and last shingle, which cover
all of its words, stand where they must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, row_key
from motorpool.session import stored

WINDOW_WORDS = 10
#: What stands between words once A-Z is in lower case: ASCII but for digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS, -1), "")


def shingle(words: Column, at: Column, length: int) -> Column:
    """``length`` words from ``at`` on, joined by spaces; ``words`` is to be a column by itself."""
    return F.concat_ws(" ", *[F.get(words, at + i) for i in range(length)])


def shingles(words: Column, lengths: list[int]) -> Column:
    """Array of (pos, shingle) for all shingles of these lengths."""
    def of(length: int) -> Column:
        places = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.struct(at.alias("pos"), shingle(words, at, length).alias("shingle")))

    return F.flatten(F.array(*[of(length) for length in lengths]))


def benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id, window, size): each item's runs of ``window_words`` words, or all words of a shorter item."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window_words))
    starts = words.where(F.size("words") > 0).select("item_id", "words", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
    return starts.select("item_id", "size", F.slice("words", F.col("at") + 1, F.col("size")).alias("window")).distinct()


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in windows of benchmark items.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. Null and empty texts have no words and no hits. Items that repeat a text are
    all counted, items that share an item_id as one; a null item_id counts as an empty
    one. Rows that repeat a doc_id are each returned with their own counts.

    Returns doc_id, text_hash, n_words, n_hit (words inside an occurrence of a window) and items
    (sorted item ids, as strings).
    """
    half = (window_words + 1) // 2
    named = stored(benchmark_windows(items, window_words), "benchmark-windows")
    windows = named.select("window", "size", F.least("size", F.lit(half)).alias("length")).distinct()
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [half]  # half at most, all told
    each = windows.select("window", "size", "length", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("length"))).alias("at"))
    each = stored(each.withColumn("shingle", F.array_join(F.slice("window", F.col("at") + 1, F.col("length")), " ")), "benchmark-shingles")

    worded = docs.select(row_key().alias("row"), words_of(F.col("text")).alias("words"))
    found = worded.select("row", F.size("words").alias("n_words"), F.explode(shingles(F.col("words"), lengths)).alias("s"))
    found = found.select("row", "n_words", "s.pos", "s.shingle", F.xxhash64("s.shingle").alias("hash"))
    # Eight bytes a shingle let Spark broadcast a large benchmark; equal hashes are then compared as text.
    hashes = stored(each.select(F.xxhash64("shingle").alias("hash")).distinct(), "benchmark-hashes")
    found = found.join(hashes, "hash").drop("hash").join(each.select("shingle").distinct(), "shingle")
    seen = stored(found.distinct(), "benchmark-shingles-seen")

    counts = seen.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = each.join(counts, "shingle", "left").groupBy("window", "size", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("rare")).where("rare.n > 0")
    begin = F.col("pos") - F.col("rare.at")
    placed = seen.join(rarest.withColumn("shingle", F.col("rare.shingle")), "shingle").where(
        (begin >= 0) & (begin + F.col("size") <= F.col("n_words"))).select("row", "window", "size", "length", begin.alias("begin"))
    place = seen.select("row", "pos", "shingle")
    head = placed.select("*", F.col("begin").alias("pos"), F.array_join(F.slice("window", F.lit(1), F.col("length")), " ").alias("shingle"))
    tail = head.join(place, ["row", "pos", "shingle"], "left_semi").select(
        "row", "window", "size", "begin", (F.col("begin") + F.col("size") - F.col("length")).alias("pos"),
        F.array_join(F.slice("window", F.col("size") - F.col("length") + 1, F.col("length")), " ").alias("shingle"))
    hits = stored(tail.join(place, ["row", "pos", "shingle"], "left_semi").select("row", "window", "begin", (F.col("begin") + F.col("size")).alias("end")), "benchmark-hits")

    earlier = Window.partitionBy("row").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    stretches = hits.groupBy("row", "begin").agg(F.max("end").alias("end")).withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = stretches.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "covered"))).alias("n_hit"))
    matched = hits.select("row", "window").distinct().join(named, "window").groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    all_rows = docs.select(row_key().alias("row"), F.size(words_of(F.col("text"))).alias("n_words"))
    result = all_rows.join(covered.join(matched, "row"), "row", "left")
    return result.select("row.*", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of an item."""
    hit = stored(contamination(docs, items, window_words).where("n_hit > 0").select(F.struct("doc_id", "text_hash").alias("row")), "contaminated")
    marked = docs.select(F.struct(*docs.columns).alias("own"), row_key().alias("row"))
    return marked.join(hit, "row", "left_anti").select("own.*")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its words in benchmark windows and a digest of the items they are from."""
    found = contamination(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
