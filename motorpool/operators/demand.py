"""Daily sales expected at each location, with a test on days that have passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.lifetime import dated_sales

HORIZON_DAYS = 28
LEARNED_DAYS = 56


def demand_forecast(sales: DataFrame, horizon: int = HORIZON_DAYS, learned: int = LEARNED_DAYS) -> DataFrame:
    """Actual and expected sales per location for the last ``horizon`` days and the next ones.

    Expected is the location's mean of the ``learned`` days before the forecast, times what all
    locations together sell on that weekday against their mean. One location's weekdays are
    few and noisy, while the level differs by location. The passed days are forecast from
    what was sold before them.
    """
    sold = dated_sales(sales).where(F.col("location_id").isNotNull())
    daily = sold.groupBy("location_id", F.col("sale_date").alias("day")).agg(F.count("*").alias("sales"))
    last = F.lit(sold.agg(F.max("sale_date")).first()[0]).cast("date")
    past = F.date_sub(last, horizon)
    # Each forecast has an origin, the last day that it learns from.
    seen = daily.select("*", F.explode(F.array(past, last)).alias("origin")).where(
        (F.col("day") <= F.col("origin")) & (F.col("day") > F.date_sub("origin", learned)))
    levels = seen.groupBy("location_id", "origin").agg((F.sum("sales") / learned).alias("level"))
    weekdays = seen.groupBy("origin", F.weekday("day").alias("weekday")).agg(F.sum("sales").alias("sales"))
    share = F.col("sales") / F.sum("sales").over(Window.partitionBy("origin"))  # seven rows an origin
    factors = weekdays.select("origin", "weekday", (share * 7).alias("factor"))

    passed = F.col("day") <= last
    wanted = daily.select("location_id").distinct().select("location_id", F.explode(F.sequence(F.date_add(past, 1), F.date_add(last, horizon))).alias("day"))
    wanted = wanted.withColumns({"origin": F.when(passed, past).otherwise(last), "weekday": F.weekday("day")})
    return (wanted.join(levels, ["location_id", "origin"], "left").join(factors, ["origin", "weekday"], "left").join(daily, ["location_id", "day"], "left")
            .select("location_id", "day", F.when(passed, F.coalesce("sales", F.lit(0))).alias("actual_sales"),
                    F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)).alias("expected_sales")))
