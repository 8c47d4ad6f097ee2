"""Current versions of re-delivered records, duplicate audits and merges.

All of these are hash aggregations keyed by the record id, with a map-side
partial step, so a key delivered very many times is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OLDEST = -(2 ** 63)


def version_order(version_col: str) -> Column:
    """Orderable version value; a NULL version counts as older than any other."""
    return F.coalesce(F.unix_micros(F.col(version_col)), F.lit(_OLDEST))


def latest_version(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col`` (NULL oldest).

    Ties are broken by the whole row, so the choice is deterministic; rows equal in
    key and version are expected to be copies.
    """
    cols = df.columns
    pick = F.max(F.struct(version_order(version_col).alias("_v"),
                          F.struct(*cols).alias("_row"))).alias("_m")
    return df.groupBy(*keys).agg(pick).select("_m._row.*").select(*cols)


def merge_latest(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 version_col: str) -> DataFrame:
    """Upsert ``incoming`` into ``current``: per key the greater version wins.

    Applying the same batch twice gives the same table.
    """
    return latest_version(current.unionByName(incoming), keys, version_col)


def duplicate_ids(df: DataFrame, key: str = "id", tracked: str = "status") -> DataFrame:
    """Keys delivered more than once: copies, distinct versions and whether ``tracked`` changed."""
    cols = df.columns
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"),
        F.countDistinct(F.struct(tracked)).alias("_tracked_values"))
    return (per_key.where(F.col("row_count") >= 2)
            .select(key, "row_count", "version_count",
                    (F.col("row_count") - F.col("version_count")).alias("exact_repeats"),
                    (F.col("_tracked_values") > 1).alias(f"{tracked}_changed")))
