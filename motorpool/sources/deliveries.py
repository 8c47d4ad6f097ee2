"""A table of current rows that deliveries are loaded into, with a log of what each one did.

Each delivery becomes a change file with its newest row per key, so a load writes no other
rows. Readers merge the change files with the last base, and ``merge_deliveries`` writes a new
base when there are many. A file counts from the moment it is committed: a load that was
stopped left nothing behind that is read, and is repeated as a whole.

    <store>/changes/version=<n>   rows of the n-th delivery
    <store>/base/version=<n>      current rows after it
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorpool.operators.versions import latest_version, version_order
from motorpool.sources.files import publish_version, versions

CHANGE = "row {row}, delivery_month date, received_rows bigint"


def _changes(spark: SparkSession, store: str, schema: StructType, after: int = 0) -> DataFrame:
    """Change files past number ``after``, each row with the number of its file in ``version``."""
    root = f"{store}/changes"
    paths = [f"{root}/version={n:010d}" for n in versions(spark, root) if n > after]
    described = CHANGE.format(row=schema.simpleString()) + ", version int"
    return spark.read.schema(described).option("basePath", root).parquet(*paths) if paths else spark.createDataFrame([], described)


def _parts(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """Rows of the last base and of the change files since: one or more per key."""
    merged = versions(spark, f"{store}/base")
    rows = _changes(spark, store, schema, merged[-1] if merged else 0).select("row.*")
    return rows.unionByName(spark.read.schema(schema).parquet(f"{store}/base/version={merged[-1]:010d}")) if merged else rows


def read_delivered(spark: SparkSession, store: str, schema: StructType, key: str, version_col: str) -> DataFrame:
    """The stored table: per ``key`` the row with the greatest ``version_col``, NULL being least."""
    return latest_version(_parts(spark, store, schema), [key], version_col)


def load_delivery(rows: DataFrame, store: str, key: str, version_col: str, month=None) -> None:
    """Load ``rows`` into the table at ``store``. To load them again leaves the table as it is."""
    newest = F.max(F.struct(version_order(version_col).alias("order"), F.struct(*rows.columns).alias("row")))
    received = rows.groupBy(key).agg(newest.alias("newest"), F.count("*").alias("received_rows"))
    changes = received.select("newest.row", F.lit(month).cast("date").alias("delivery_month"), "received_rows")
    publish_version(changes, f"{store}/changes")


def merge_deliveries(spark: SparkSession, store: str, schema: StructType, key: str, version_col: str) -> None:
    """Write the current rows as a new base, so that readers need fewer files."""
    last = versions(spark, f"{store}/changes")[-1:]
    # An unfinished base is left alone; the next delivery gives the next one its own number.
    if last and last[0] not in versions(spark, f"{store}/base", committed_only=False):
        read_delivered(spark, store, schema, key, version_col).write.parquet(f"{store}/base/version={last[0]:010d}")


def delivery_log(spark: SparkSession, store: str, schema: StructType, key: str = "id") -> DataFrame:
    """Per delivery: its rows, the keys it inserted and replaced, the rows ignored, and the table's rows afterwards.

    The first delivery with a key inserted it and later ones replaced it. That is found in one
    pass over the keys of all deliveries, so that no load has to compare its keys with the table's.
    """
    changes = _changes(spark, store, schema)
    inserted = changes.groupBy(f"row.{key}").agg(F.min("version").alias("version")).groupBy("version").agg(F.count("*").alias("inserted"))
    counts = changes.groupBy("version", "delivery_month").agg(F.sum("received_rows").alias("received_rows"), F.count("*").alias("keys"))
    counts = counts.join(inserted, "version", "left").withColumn("inserted_ids", F.coalesce("inserted", F.lit(0)))
    return counts.select(
        "delivery_month", "received_rows", "inserted_ids", (F.col("keys") - F.col("inserted_ids")).alias("replaced_ids"),
        (F.col("received_rows") - F.col("keys")).alias("ignored_rows"),
        F.sum("inserted_ids").over(Window.orderBy("version")).alias("stored_rows"))  # one row a delivery
