"""Revenue trends over calendar time: trailing averages, running totals, a linear forecast.

Each works on monthly or daily totals (at most a few hundred rows per year), so
the ordered windows here never see raw sale rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions.numbers import exact_money_sum
from motorpool.operators.growth import monthly_totals


def calendar_months(monthly: DataFrame, month_col: str = "month_only") -> DataFrame:
    """Every calendar month from the first to the last month of ``monthly``."""
    bounds = monthly.agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                         .alias(month_col))


def trailing_average(sales: DataFrame, months: int = 3) -> DataFrame:
    """Monthly revenue with the mean of this and the ``months - 1`` previous calendar months.

    Rows without a sale date are left out. Months without sales are filled with 0,
    so the window counts calendar months; at the start it averages fewer months.
    """
    monthly = monthly_totals(sales.where(F.col("sale_date").isNotNull()))
    present = monthly.withColumn("_present", F.lit(True))
    filled = (calendar_months(monthly).join(present, "month_only", "left")
              .withColumn("revenue_sum", F.when(F.col("_present").isNull(), F.lit(0.0))
                          .otherwise(F.col("revenue_sum"))))
    w = Window.orderBy("month_only").rowsBetween(-(months - 1), Window.currentRow)
    return filled.select("month_only", "revenue_sum",
                         F.avg("revenue_sum").over(w).alias(f"avg_{months}m"))


def running_total_by_year(sales: DataFrame) -> DataFrame:
    """Daily revenue with its running total within the calendar year (NULL days add 0)."""
    daily = (sales.where(F.col("sale_date").isNotNull()).groupBy("sale_date")
             .agg(exact_money_sum("revenue").alias("day_revenue")))
    w = (Window.partitionBy(F.year("sale_date")).orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("sale_date", "day_revenue",
                        F.sum(F.coalesce(F.col("day_revenue"), F.lit(0.0))).over(w)
                        .alias("ytd_revenue"))


def linear_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares line through monthly revenue, extended ``horizon`` months ahead.

    x counts months since the first month with a non-NULL total, leaving out the
    NULL month; with a single month the slope is 0. The fit is one aggregation of
    five sums over the monthly totals.
    """
    monthly = monthly_totals(sales).where(
        F.col("month_only").isNotNull() & F.col("revenue_sum").isNotNull())
    first = F.min("month_only").over(Window.partitionBy())
    pts = monthly.select("month_only", F.col("revenue_sum").alias("y"), first.alias("_first"))
    pts = pts.withColumn("x", F.months_between("month_only", "_first").cast("double"))
    fit = pts.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                  F.sum(F.col("x") * F.col("x")).alias("sxx"),
                  F.sum(F.col("x") * F.col("y")).alias("sxy"),
                  F.max("month_only").alias("_last"), F.min("_first").alias("_first"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom == 0, F.lit(0.0)).otherwise(
        (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    line = fit.where(F.col("n") > 0).select(
        "_first", "_last", slope.alias("b"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("a"))
    ahead = line.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    month = F.add_months(F.col("_last"), F.col("_k"))
    x = F.months_between(month, F.col("_first")).cast("double")
    return ahead.select(month.alias("month_only"), (F.col("a") + F.col("b") * x).alias("forecast"))
