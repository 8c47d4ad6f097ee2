"""How reports look back: revenue as known at each month-end, and hours by the state of their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions.numbers import MONEY_SUM_TYPE
from motorpool.functions.timing import SECONDS_PER_HOUR, day_of, month_start, whole_seconds_between
from motorpool.operators.utilization import listed_vehicles
from motorpool.operators.versions import version_order
from motorpool.session import stored


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """Each month's sales and revenue as known at every month-end on which records had arrived.

    A sale enters the month of its record at one close, and leaves it at the close that knows a
    later record. These changes are summed per month and close and then over closes, so no
    close reads the records that earlier ones have counted.
    """
    newest = F.max(F.struct("recorded_at", "sale_date", "revenue")).alias("row")
    known = sales.groupBy("sale_id", month_start("recorded_at").alias("close_month")).agg(newest)
    replaced = F.lead("close_month").over(Window.partitionBy("sale_id").orderBy("close_month"))
    money = F.col("row.revenue").cast(MONEY_SUM_TYPE)
    known = known.select("close_month", replaced.alias("replaced"), month_start("row.sale_date").alias("month_only"), money.alias("revenue"))
    change = lambda close, sign: F.struct(F.col(close).alias("close_month"), F.lit(sign).alias("sign"))
    both = known.select("month_only", "revenue", F.explode(F.array(change("close_month", 1), change("replaced", -1))).alias("c")).where("c.close_month is not null")
    changes = stored(both.groupBy("month_only", "c.close_month").agg(
        F.sum("c.sign").alias("sales"), F.sum(F.when(F.col("revenue").isNotNull(), F.col("c.sign"))).alias("priced"),
        F.sum(F.when(F.col("c.sign") > 0, F.col("revenue")).otherwise(-F.col("revenue"))).alias("revenue")), "monthly-changes")
    month = Window.partitionBy("month_only").orderBy("close_month")
    total = lambda name: F.coalesce(F.sum(name).over(month.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)).alias(name)
    states = changes.select("month_only", F.col("close_month").alias("since"), F.lead("close_month").over(month).alias("until"), total("sales"), total("priced"), total("revenue"))
    closes = changes.select("close_month").distinct()  # one row a month
    held = closes.join(states, (F.col("since") <= F.col("close_month")) & (F.col("until").isNull() | (F.col("close_month") < F.col("until"))))
    return held.where("sales > 0").select("close_month", "month_only", "sales", F.when(F.col("priced") > 0, F.col("revenue").cast("double")).alias("revenue_sum"))


def hours_by_record_state(history: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The hours of each report day, split by what the records behind them are.

    Copies of a row are counted, one of them as itself and the others as repeated. A row is
    superseded if its id has a later update, else deleted or current. No row is lost, so
    the four add up to the reported hours.
    """
    seconds = whole_seconds_between("start_time", "end_time")
    rows = history.groupBy("id", "updated_at", "vehicle_id", "deleted_at", day_of("created_at").alias("created_date"), seconds.alias("seconds")).agg(F.count("*").alias("copies"))
    rows = stored(rows, "history-versions")
    latest = rows.groupBy("id").agg(F.max(version_order("updated_at")).alias("latest"))
    counted = rows.join(latest, "id").join(listed_vehicles(vehicles, columns=("vehicle_id",)), "vehicle_id")
    state = F.when(version_order("updated_at") < F.col("latest"), "superseded").when(F.col("deleted_at").isNotNull(), "deleted").otherwise("current")
    hours = lambda value, name: (F.coalesce(F.sum(value), F.lit(0)) / F.lit(SECONDS_PER_HOUR)).alias(f"{name}_hours")
    own = lambda name: hours(F.when(state == name, F.col("seconds")), name)
    return counted.groupBy("created_date").agg(
        hours(F.col("seconds") * F.col("copies"), "reported"), own("current"), own("deleted"), own("superseded"),
        hours(F.col("seconds") * (F.col("copies") - 1), "repeated"))
