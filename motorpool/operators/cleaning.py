"""Column-level cleaning: trimmed names, qualified names, typed columns, list filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip white space around column names; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def qualify_columns(df: DataFrame, suffix: str, columns: Iterable[str],
                    renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename ``columns`` to ``<name>_<suffix>`` and apply ``renames``, in one projection."""
    mapping = {c: f"{c}_{suffix}" for c in columns if c in df.columns}
    mapping.update({k: v for k, v in (renames or {}).items() if k in df.columns})
    return df.withColumnsRenamed(mapping)


def cast_columns(df: DataFrame, types: Mapping[str, str], patterns: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns by a name-to-type map; values that do not parse become NULL.

    ``patterns`` may name, for a type, the only texts that are read as it.
    """
    def cast(name: str, kind: str):
        text = F.col(name)
        return (F.when(text.rlike(patterns[kind]), text) if patterns and kind in patterns else text).try_cast(kind)

    return df.withColumns({c: cast(c, t) for c, t in types.items() if c in df.columns})


def filter_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` exactly equals one of ``values``; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))
