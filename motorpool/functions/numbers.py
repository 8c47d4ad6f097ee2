"""Numeric expressions: exact sums, percent change, shares, rounding and formatting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.timing import col_

# Money is summed as a wide decimal so totals do not depend on summation order.
MONEY_SUM_TYPE = "decimal(38,18)"


def exact_money_sum(c) -> Column:
    """Order-independent sum of a double money column, returned as a double."""
    return F.sum(col_(c).cast(MONEY_SUM_TYPE)).cast("double")


def percent_change(current, previous) -> Column:
    """(current - previous) / previous x 100; NULL when previous is NULL or 0."""
    cur, prev = col_(current), col_(previous)
    return F.try_divide(cur - prev, prev) * F.lit(100)


def percent_shares(groups: Mapping[str, Iterable[str]], total: str) -> dict[str, Column]:
    """Each group of columns as a percent of ``total``; NULL when the total is 0."""
    out = {}
    for name, members in groups.items():
        members = list(members)
        part = F.col(members[0])
        for m in members[1:]:
            part = part + F.col(m)
        out[name] = F.try_divide(part, F.col(total)) * F.lit(100)
    return out


def round_columns(df: DataFrame, columns: Iterable[str], scale: int = 4) -> DataFrame:
    """Round columns half-up to ``scale`` places in one projection."""
    return df.withColumns({c: F.round(F.col(c), scale) for c in columns})


def format_columns(df: DataFrame, columns: Iterable[str], decimals: int = 0) -> DataFrame:
    """Format numbers as text with ``decimals`` places, half-even, with thousands commas."""
    return df.withColumns({c: F.format_number(F.col(c), decimals) for c in columns})
