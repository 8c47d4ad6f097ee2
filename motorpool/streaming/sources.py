"""Streaming readers over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.sources.files import is_folder
from motorpool.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` of a folder of tables.

    A table kept as a folder of part files, ``<name>.parquet/``, is streamed from there.
    Otherwise ``file_glob`` selects the table's files among those in ``folder`` (by default
    ``<name>.parquet`` and ``<name>-*.parquet``).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob is None and is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    else:
        reader = reader.option("pathGlobFilter", file_glob or f"{{{name}.parquet,{name}-*.parquet}}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Start ``writer`` over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
