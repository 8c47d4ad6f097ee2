"""File sinks and stages: CSV and Parquet reports, typed stages, versioned stores.

* ``write_csv`` / ``read_csv`` keep NULLs, empty strings, full double precision and
  microsecond timestamps through a round trip.
* ``save_stage`` writes an intermediate table; ``stage_is_complete`` tells a
  committed stage (Spark's ``_SUCCESS`` marker) from one a stopped job left behind,
  and ``load_or_build_stage`` reuses a committed attempt or writes a new one.
* ``publish_version`` / ``read_current`` give an atomic report replace: each run
  writes a new version folder and readers take the newest committed one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorpool.operators.versions import latest_version
from motorpool.session import cut_lineage

# CSV options that make a round trip lossless: a NULL is written as an empty unquoted
# field, an empty string as "", surrounding spaces are kept, and timestamps keep
# microseconds and their offset.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "escapeQuotes": "true",
    "multiLine": "true",
}


# When read, a missing field takes a value that no text has, so that "" stays an empty string.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\ue000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as CSV, replacing earlier output at ``path``."""
    opts = dict(CSV_OPTIONS, header=str(header).lower())
    df.write.mode("overwrite").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """Read CSV written by ``write_csv``; with a schema nothing is inferred."""
    opts = dict(CSV_READ_OPTIONS, header=str(header).lower(), mode="FAILFAST")
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  only_touched_partitions: bool = False) -> None:
    """Write ``df`` as Parquet, replacing earlier output.

    With ``only_touched_partitions`` only the partitions present in ``df`` are
    replaced and the others stay as they are (dynamic partition overwrite).
    """
    if partition_by:
        # Cluster rows by partition value so each partition gets few files; adaptive
        # execution still splits a partition value that is too large for one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_touched_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet, optionally with a declared schema and a column order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def stage_is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def save_stage(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a stage and continue from the stored copy with the same schema."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def load_or_build_stage(spark: SparkSession, path: str, build, fmt: str = "parquet") -> DataFrame:
    """Reuse the committed stage under ``path``; otherwise build it with ``build()``.

    Each attempt is written as a numbered version under ``path``; an attempt that a
    stopped job left without its commit marker is ignored (and left in place), and
    the next attempt is written beside it.
    """
    done = current_version(spark, path)
    if done is None:
        df = build()
        publish_version(df, path, fmt)
        return read_current(spark, path, df.schema, fmt)
    return spark.read.format(fmt).load(done)


def versions(spark: SparkSession, root: str, committed_only: bool = True) -> list[int]:
    """Numbers of the version folders of a store, in order."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            try:
                number = int(name.split("=", 1)[1])
            except ValueError:
                continue
            if not committed_only or fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(number)
    return sorted(found)


def publish_version(df: DataFrame, root: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of the store at ``root`` and return its folder.

    Readers switch to the new version only once its commit marker exists, so a
    reader never sees a half-written report. Earlier versions stay in place.
    """
    spark = df.sparkSession
    # Number past every version folder, including one a failed run left uncommitted.
    existing = versions(spark, root, committed_only=False)
    number = (existing[-1] + 1) if existing else 1
    target = f"{root.rstrip('/')}/version={number:010d}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version of a store, or None."""
    committed = versions(spark, root)
    if not committed:
        return None
    return f"{root.rstrip('/')}/version={committed[-1]:010d}"


def read_current(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read the newest committed version of the store at ``root``."""
    target = current_version(spark, root)
    if target is None:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(target).select(*schema.fieldNames())


def upsert_latest(spark: SparkSession, store: str, incoming: DataFrame, key: str,
                  version_col: str, range_width: int = 1_000_000) -> None:
    """Merge ``incoming`` into the table at ``store``: per ``key`` the greatest version wins.

    The store is partitioned by ``key_range = floor(key / range_width)``; only the
    ranges present in ``incoming`` are read, merged and replaced, so a batch of new
    keys rewrites the recent ranges rather than the whole table. Merging the same
    batch twice leaves the store unchanged.
    """
    columns = [c for c in incoming.columns if c != "key_range"]
    batch = latest_version(incoming.select(*columns), [key], version_col).withColumn(
        "key_range", F.floor(F.col(key) / F.lit(range_width)))
    if path_exists(spark, store):
        ranges = batch.select("key_range").distinct()
        current = read_parquet(spark, store).join(F.broadcast(ranges), "key_range", "left_semi")
        merged = cut_lineage(latest_version(current.select(*columns, "key_range")
                                            .unionByName(batch), [key], version_col))
    else:
        merged = batch
    write_parquet(merged.select(*columns, "key_range"), store, partition_by=["key_range"],
                  only_touched_partitions=True)


def read_keyed(spark: SparkSession, store: str, columns: Sequence[str]) -> DataFrame:
    """The rows of a store written by ``upsert_latest``, without its range column."""
    return read_parquet(spark, store).select(*columns)


def replace_stored(df: DataFrame, path: str, arranged_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path``, a lasting address, by ``df``.

    With ``arranged_by`` the files hold ranges of these columns, in order, so that a filter
    on the first ones reads few of them. A range is cut where it is too large for one task.

    The new rows are first written beside it, to ``<path>-next``. A stop during the
    replacement leaves that committed copy, which ``read_stored`` then reads and the next
    replacement starts from, so that at every moment one whole table can be read.
    """
    following = save_stage(df, f"{path.rstrip('/')}-next")
    if arranged_by:
        following = following.repartitionByRange(*arranged_by).sortWithinPartitions(*arranged_by)
    following.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``replace_stored`` keeps at ``path``; no rows before the first one."""
    for place in (path, f"{path.rstrip('/')}-next"):
        if stage_is_complete(spark, place):
            return spark.read.schema(schema).parquet(place)
    return spark.createDataFrame([], schema)


def import_csv(spark: SparkSession, path: str, schema: StructType, bad_line: str = "bad_line") -> DataFrame:
    """Rows of CSV files in which some lines may be damaged.

    A line with as many fields as ``schema``, each empty or readable as its column's type, is
    a typed row whose ``bad_line`` is NULL. Any other line is kept as written in ``bad_line``,
    with NULL in all other columns. No line spans several.
    """
    options = {"header": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad_line,
               "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    lines = spark.read.schema(StructType([*schema.fields]).add(bad_line, "string")).options(**options).csv(path)
    good = F.col(bad_line).isNull()
    return lines.select(*[F.when(good, F.col(name)).alias(name) for name in schema.fieldNames()], bad_line)
