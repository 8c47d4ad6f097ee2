"""Month-over-month revenue growth.

The monthly totals are computed first (partial and final hash aggregation), so
the ordered window that takes the previous month runs over one row per group
and month, never over the sale rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.functions.numbers import exact_money_sum, percent_change
from motorpool.functions.timing import month_start


def monthly_totals(sales: DataFrame, date_col: str = "sale_date", value_col: str = "revenue",
                   by: Sequence[str] = (), month_col: str = "month_only",
                   total_col: str = "revenue_sum") -> DataFrame:
    """Sum ``value_col`` per calendar month of ``date_col`` (and ``by``); a NULL date is one month."""
    return (sales.groupBy(*by, month_start(date_col).alias(month_col))
            .agg(exact_money_sum(value_col).alias(total_col)))


def previous_value(df: DataFrame, value_col: str, order_by: str, by: Sequence[str] = (),
                   out_col: str = "previous_month_revenue") -> DataFrame:
    """Value of the previous row in ``order_by`` order within ``by``; NULL for the first.

    NULL ordering values sort first.
    """
    w = Window.partitionBy(*by).orderBy(F.col(order_by).asc_nulls_first())
    return df.withColumn(out_col, F.lag(value_col, 1).over(w))


def growth_from_totals(monthly: DataFrame, by: Sequence[str] = (), month_col: str = "month_only",
                       total_col: str = "revenue_sum",
                       prev_col: str = "previous_month_revenue",
                       growth_col: str = "growth_rate") -> DataFrame:
    """Previous present month and percent growth over a table of monthly totals."""
    with_prev = previous_value(monthly, total_col, month_col, by, prev_col)
    return (with_prev
            .withColumn(growth_col, percent_change(total_col, prev_col))
            .select(*by, month_col, total_col, prev_col, growth_col))


def revenue_growth(sales: DataFrame, by: Sequence[str] = (), date_col: str = "sale_date",
                   value_col: str = "revenue") -> DataFrame:
    """Monthly revenue, the previous present month's revenue and growth in percent.

    Gaps are not filled: the previous month is the previous month with sales.
    Growth is NULL for the first month and when the previous total is NULL or 0.
    """
    return growth_from_totals(monthly_totals(sales, date_col, value_col, by), by)


# Growth as one statement over a named relation: the window takes the previous month
# straight from the monthly sums.
SINGLE_STATEMENT_SQL = """
SELECT *, 100 * try_divide(revenue_sum - previous_month_revenue, previous_month_revenue) AS growth_rate
FROM (
  SELECT CAST(trunc(sale_date, 'MM') AS DATE) AS month_only,
         CAST(sum(CAST(revenue AS DECIMAL(38,18))) AS DOUBLE) AS revenue_sum,
         lag(CAST(sum(CAST(revenue AS DECIMAL(38,18))) AS DOUBLE)) OVER (ORDER BY trunc(sale_date, 'MM') NULLS FIRST)
           AS previous_month_revenue
  FROM {relation}
  GROUP BY trunc(sale_date, 'MM'))
"""


def revenue_growth_single_statement(spark: SparkSession, sales: DataFrame, relation: str) -> DataFrame:
    """Growth as a single SQL statement over ``sales``, registered under the name ``relation``."""
    sales.createOrReplaceTempView(relation)
    return spark.sql(SINGLE_STATEMENT_SQL.format(relation=f"`{relation}`"))


def revenue_growth_staged(spark: SparkSession, sales: DataFrame, prefix: str) -> DataFrame:
    """Growth in steps that SQL users can query: each step reads the view of the one before.

    The views are ``{prefix}_monthly`` (month, total_revenue) and ``{prefix}_previous``,
    which adds previous_month_revenue.
    """
    monthly_totals(sales, month_col="month", total_col="total_revenue").createOrReplaceTempView(f"{prefix}_monthly")
    previous_value(spark.table(f"{prefix}_monthly"), "total_revenue", "month").createOrReplaceTempView(f"{prefix}_previous")
    return spark.table(f"{prefix}_previous").withColumn("growth_rate", percent_change("total_revenue", "previous_month_revenue"))


def revenue_share(sales: DataFrame, by: Sequence[str] = ("location_id",),
                  date_col: str = "sale_date", value_col: str = "revenue") -> DataFrame:
    """Monthly revenue per group and its share of the month's total across groups.

    The share window runs over the monthly totals (one row per group and month),
    not over sale rows. The share is NULL when the month's total is 0 or NULL.
    """
    monthly = monthly_totals(sales, date_col, value_col, by)
    w = Window.partitionBy("month_only")
    return (monthly.withColumn("month_total", F.sum("revenue_sum").over(w))
            .withColumn("share", F.try_divide(F.col("revenue_sum"), F.col("month_total")))
            .select("month_only", *by, "revenue_sum", "month_total", "share"))
