"""What vehicles earn and cost by their age in months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions.numbers import MONEY_SUM_TYPE
from motorpool.functions.timing import MICROS_PER_HOUR, micros_between
from motorpool.operators.timeline import current_intervals
from motorpool.operators.versions import latest_version

FIRST_SALE_DATE = "2000-01-01"  # earlier dates are placeholders
WORKSHOP_STATUSES = ("PANELSHOP", "MAINTENANCE")


def month_number(c) -> Column:
    """Months since year 0 of a date or timestamp."""
    return F.year(c) * 12 + F.month(c)


def dated_sales(sales: DataFrame) -> DataFrame:
    """Current version of each sale that has a real date."""
    return latest_version(sales, ["sale_id"], "recorded_at").where(F.col("sale_date") >= F.lit(FIRST_SALE_DATE).cast("date"))


def revenue_by_vehicle_age(vehicles: DataFrame, sales: DataFrame, history: DataFrame) -> DataFrame:
    """Vehicles, revenue and workshop hours per month of vehicle age, over the months with sales.

    A vehicle counts from the month it was created until that of its deletion. It adds one
    vehicle at the first age counted and takes one off after the last, so no row is made per
    vehicle and month. Sales and hours are summed per vehicle and month before they meet it.
    """
    sold = dated_sales(sales)
    opened, closed = map(F.lit, sold.agg(month_number(F.min("sale_date")), month_number(F.max("sale_date"))).first())
    created = month_number("created_at")
    lives = vehicles.select(
        "vehicle_id", created.alias("created"), F.greatest(created, opened).alias("from"),
        F.least(month_number("deleted_at"), closed).alias("upto")
    ).where(opened.isNotNull() & (F.col("from") <= F.col("upto")))

    revenue = sold.groupBy("vehicle_id", month_number("sale_date").alias("month")).agg(F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue"))
    micros = micros_between("start_time", "end_time")
    repaired = current_intervals(history).where(F.col("status").isin(*WORKSHOP_STATUSES) & (micros >= 0))
    repaired = repaired.groupBy("vehicle_id", month_number("start_time").alias("month")).agg(F.sum(micros).alias("micros"))
    sums = revenue.unionByName(repaired, allowMissingColumns=True).join(lives, "vehicle_id").where(F.col("month").between(F.col("from"), F.col("upto")))

    change = lambda month, by: F.struct((month - F.col("created")).alias("age_months"), F.lit(by).alias("change"))
    counted = lives.select(F.inline(F.array(change(F.col("from"), 1), change(F.col("upto") + 1, -1))))
    found = counted.unionByName(sums.select((F.col("month") - F.col("created")).alias("age_months"), "revenue", "micros"), allowMissingColumns=True)
    per_age = found.groupBy("age_months").agg(F.sum("change").alias("change"), F.sum("revenue").cast("double").alias("revenue"), F.sum("micros").alias("micros"))
    # Ages at which no vehicle begins or ends to count have vehicles too.
    ages = per_age.agg(F.explode(F.sequence(F.min("age_months"), F.max("age_months"))).alias("age_months"))
    vehicle_months = F.sum("change").over(Window.orderBy("age_months"))  # one row an age
    return ages.join(per_age, "age_months", "left").select(
        "age_months", vehicle_months.alias("vehicle_months"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        (F.coalesce("micros", F.lit(0)) / F.lit(float(MICROS_PER_HOUR))).alias("workshop_hours")
    ).where("vehicle_months > 0").withColumn("revenue_per_month", F.col("revenue") / F.col("vehicle_months"))
