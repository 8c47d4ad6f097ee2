"""From raw documents to training sequences.

Five stages, each over all that the one before has kept: documents without a language go,
lines that repeat earlier lines go, one document of each group of near duplicates stays,
documents with benchmark passages go, and the rest is packed into sequences.

    run(spark, "s3a://bucket/corpus")

reads ``documents`` and ``benchmark`` from the folder. Each stage is written below
``spark.checkpoint.dir`` before the next one reads it. The environment variable
TOKENIZER_DIR names the folder of the tokenizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm import decontamination, language, lines, packing, simhash
from motorpool.llm.corpus import corpus_table
from motorpool.session import stored


def languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language, which becomes their lang."""
    return language.with_languages(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document or line has but for a word."""
    left = lines.deduplicate_lines(docs).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return simhash.without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.without_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, laid out in sequences with the mixture of their sources."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("language identification", languages),
    ("line deduplication", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
