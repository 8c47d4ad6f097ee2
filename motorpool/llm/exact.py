"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.corpus import BLANK, corpus_table
from motorpool.session import stored

PREFIX_CHARS = 256


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANK}+", " ")


def exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS, digests: bool = False) -> DataFrame:
    """Each row of ``docs`` with the group of rows whose texts are equal but for white space.

    ``docs`` needs doc_id and text; other columns are ignored. A row can only have a
    copy if another row has its length, and of those, its hash of the first
    ``prefix_chars`` characters. Both are counted over all rows with map-side partial
    sums; the SHA-256 of the full text decides among the rows that are left.

    Returns doc_id, keep_id (the smallest doc_id of the group), group_size, kept and
    text_sha256, which is null for texts that needed no full hash unless ``digests`` asks
    for all of them. A null text equals an empty one. Rows that share the smallest doc_id of
    a group are all kept; a group with no doc_id at all has a null keep_id and is kept.
    """
    text = one_space(F.col("text"))
    sized = docs.select("doc_id", "text", F.length(text).alias("chars"),
                        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"))
    counts = sized.groupBy("chars", "prefix").agg(F.count("*").alias("n"))
    lengths = counts.groupBy("chars").agg(F.sum("n").alias("rows")).where("rows > 1")
    shared = stored(counts.join(lengths, "chars", "left_semi").where("n > 1").select("chars", "prefix"), "shared-prefixes")
    marked = sized.join(shared.withColumn("again", F.lit(True)), ["chars", "prefix"], "left")
    full = F.sha2(F.encode(one_space(F.col("text")), "UTF-8"), 256)
    hashed = stored(marked.select("doc_id", "chars", "prefix", "again",
                                  (full if digests else F.when(F.col("again"), full)).alias("text_sha256")), "content-hashes")
    key = ["chars", "prefix", "text_sha256"]
    groups = hashed.where("again").groupBy(key).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    found = hashed.join(groups, key, "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the digest of the text."""
    return exact_duplicates(corpus_table(spark, tables, "documents"), digests=True)


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
