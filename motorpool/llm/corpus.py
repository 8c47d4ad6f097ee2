"""What the corpus operators share: reading tables, Arrow text as bytes."""

from __future__ import annotations

import ctypes
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.sources.tables import table_path

#: ASCII white space, as a character class for regular expressions.
BLANK = r"[\x20\x09-\x0D]"


PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


#: Texts sent to a Python worker at once. Spark's own number suits short rows; texts of some
#: kilobytes would take up whole partitions, on both sides.
TEXTS_PER_BATCH = 1000

#: Words of 64 bits in the map that keeps rows nobody asks for out of a shuffle.
MAP_WORDS = 1 << 18


def prepare_workers(spark: SparkSession) -> None:
    """Have this session pass rows to Python workers in batches that suit texts, if they are larger.

    Also lets Python workers on this machine import the package from where the driver did. On a
    cluster it is shipped with ``--py-files``. Every operator that may come first does this, as
    Spark starts further workers when their environment changes and keeps the old ones.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with the schema its files carry."""
    prepare_workers(spark)
    return spark.read.parquet(table_path(tables, name))


def row_key() -> Column:
    """What tells rows of (doc_id, text) apart, also where doc_id is null or repeats.

    Rows that share it are equal, so results joined by it are right for each of them.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def perhaps_in(rows: DataFrame, wanted: DataFrame, key: str | Column) -> DataFrame:
    """The ``rows`` whose ``key``, a hash, is among those ``wanted``, and a few others.

    A map of bits, of bounded size, is sent to all tasks, so that the join that follows need
    not move what all documents hold.
    """
    word, bit = F.pmod(F.shiftright(key, 6), F.lit(MAP_WORDS)), F.pmod(key, F.lit(64)).cast("int")
    bits = wanted.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("bit").alias("_bits"))
    return rows.join(F.broadcast(bits), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).select(*rows.columns)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them to Python text."""
    return column.cast(pa.binary()).to_pylist()


def hand_back_memory() -> None:
    """Give the system what this Python worker has freed.

    Arrow and the C library keep it otherwise, and Spark keeps the worker for later tasks.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
