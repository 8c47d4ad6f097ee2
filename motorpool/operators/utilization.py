"""Vehicle utilization from status intervals.

Durations are whole epoch seconds (``end - start`` after flooring each bound to
its second) and are summed as integers, so totals are exact and independent of
how rows are partitioned; hours are derived once at the end.

Scale: each report joins the few vehicle and location columns it needs and then
aggregates once. Spark broadcasts these tables while they are small by bytes; beyond
that it shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions.numbers import (
    exact_money_sum, format_columns, percent_shares, round_columns,
)
from motorpool.functions.timing import (
    MICROS_PER_HOUR, SECONDS_PER_HOUR, day_of, month_start, whole_seconds_between,
)
from motorpool.vocabulary import (
    DRIVE_STATUSES, IDLE_STATUSES, LISTED_STATUSES, OPS_STATUSES, RATIO_GROUPS,
    RENT_STATUSES, REPORT_COLUMNS, REPORT_KEYS, STATUS_HOURS_COLUMNS,
)

TOTAL_SECS = "_secs_total"

# Status groups of the grouped-hours reports: output column -> statuses.
GROUP_COLUMNS = (
    ("rent", RENT_STATUSES),
    ("idle", IDLE_STATUSES),
    ("ops", OPS_STATUSES),
    ("drive", DRIVE_STATUSES),
)


def _secs_col(hours_col: str) -> str:
    return f"_secs_{hours_col}"


def status_second_sums(status: Column, seconds: Column,
                       status_columns=STATUS_HOURS_COLUMNS) -> list[Column]:
    """Sum of all seconds, and of the seconds of each listed status, as aggregates."""
    aggs = [F.sum(seconds).alias(TOTAL_SECS)]
    for name, hours_col in status_columns:
        aggs.append(F.sum(F.when(status == F.lit(name), seconds)).alias(_secs_col(hours_col)))
    return aggs


def group_second_sums(status: Column, seconds: Column, groups=GROUP_COLUMNS,
                      total: str = "_g_total") -> list[Column]:
    """Sum of all seconds and of the seconds of each status group, as aggregates."""
    aggs = [F.sum(seconds).alias(total)]
    for name, members in groups:
        aggs.append(F.sum(F.when(status.isin(list(members)), seconds)).alias(f"_g_{name}"))
    return aggs


def _second_columns(status_columns=STATUS_HOURS_COLUMNS) -> list[str]:
    return [TOTAL_SECS] + [_secs_col(c) for _, c in status_columns]


def listed_vehicles(vehicles: DataFrame, statuses: Sequence[str] = LISTED_STATUSES,
                    columns: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """Vehicles whose current status exactly equals a listed status (case and spaces count)."""
    return vehicles.where(F.col("status").isin(list(statuses))).select(*columns)


def finish_utilization(sums: DataFrame, keys: Sequence[str] = REPORT_KEYS,
                       status_columns=STATUS_HOURS_COLUMNS, ratio_groups=RATIO_GROUPS,
                       decimals: int = 0) -> DataFrame:
    """Hours and ratio columns from per-group sums of seconds.

    Empty sums become 0, hours are rounded half-up to 4 places, and the ratios are
    computed from the rounded hours and formatted with ``decimals`` places.
    """
    hours = {"available_utilization_hours": TOTAL_SECS}
    hours.update({c: _secs_col(c) for _, c in status_columns})
    hourly = sums.select(*keys, *[
        (F.coalesce(F.col(src), F.lit(0)) / F.lit(float(SECONDS_PER_HOUR))).alias(dst)
        for dst, src in hours.items()])
    hourly = round_columns(hourly, list(hours))
    by_status = dict(status_columns)
    groups = {name: [by_status[s] for s in members] for name, members in ratio_groups}
    shared = hourly.withColumns(percent_shares(groups, "available_utilization_hours"))
    return format_columns(shared, list(groups), decimals).select(
        *keys, *hours, *groups)


def daily_utilization(history: DataFrame, vehicles: DataFrame, locations: DataFrame,
                      statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """Daily hours per vehicle and interval location by status, with four ratios.

    One row per UTC date of the history ``created_at``, vehicle id, name, plate and
    location name. Only vehicles whose current status is listed take part, so
    history without a vehicle drops out; repeated, deleted, overlapping and
    negative intervals all count.
    """
    secs = whole_seconds_between("start_time", "end_time")
    veh = listed_vehicles(vehicles, statuses, ("vehicle_id", "vehicle_name", "license_plate_number"))
    loc = locations.select("location_id", "location_name")
    rows = (history.join(veh, "vehicle_id").join(loc, "location_id", "left")
            .select(day_of("created_at").alias("created_date"), "vehicle_id", "vehicle_name",
                    "license_plate_number", "location_name", "status", secs.alias("_secs")))
    sums = rows.groupBy(*REPORT_KEYS).agg(*status_second_sums(F.col("status"), F.col("_secs")))
    return finish_utilization(sums)


def utilization_from_enriched(enriched: DataFrame,
                              statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """The daily utilization report from an enriched history stage."""
    secs = whole_seconds_between("start_time_vehicle_history", "end_time_vehicle_history")
    rows = (enriched.where(F.col("status_vehicle").isin(list(statuses)))
            .withColumn("created_date", day_of("created_at_vehicle_history")))
    sums = rows.groupBy(*REPORT_KEYS).agg(
        *status_second_sums(F.col("status_vehicle_history"), secs))
    return finish_utilization(sums).select(*REPORT_COLUMNS)


def status_hours_long(history: DataFrame, vehicles: DataFrame,
                      statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """Hours and row count per day, vehicle and history status exactly as written."""
    secs = whole_seconds_between("start_time", "end_time")
    keys = [day_of("created_at").alias("created_date"), "vehicle_id", "status"]
    sums = (history.join(listed_vehicles(vehicles, statuses), "vehicle_id").groupBy(*keys)
            .agg(F.sum(secs).alias("_secs"), F.count(F.lit(1)).alias("rows")))
    return sums.select("created_date", "vehicle_id", "status",
                       (F.coalesce(F.col("_secs"), F.lit(0)) / F.lit(float(SECONDS_PER_HOUR)))
                       .alias("hours"), "rows")


def _group_hours(prefix: str = "_g_", total_out: str = "total_hours") -> list[Column]:
    cols = [(F.coalesce(F.col(f"{prefix}total"), F.lit(0)) / F.lit(float(SECONDS_PER_HOUR)))
            .alias(total_out)]
    for name, _ in GROUP_COLUMNS:
        cols.append((F.coalesce(F.col(f"{prefix}{name}"), F.lit(0))
                     / F.lit(float(SECONDS_PER_HOUR))).alias(f"{name}_hours"))
    return cols


def utilization_by_location_day(history: DataFrame, vehicles: DataFrame, locations: DataFrame,
                                statuses: Sequence[str] = LISTED_STATUSES,
                                period: str | None = None,
                                period_col: str = "created_date") -> DataFrame:
    """Hours by status group per location name and day, with the distinct vehicle count.

    ``period`` ("week", "month", ...) groups by the start of that period of the
    created date instead of the day itself.
    """
    secs = whole_seconds_between("start_time", "end_time")
    day = day_of("created_at")
    if period is not None:
        day = F.to_date(F.date_trunc(period, day))
    rows = (history.join(listed_vehicles(vehicles, statuses), "vehicle_id")
            .join(locations.select("location_id", "location_name"), "location_id", "left"))
    agg = rows.groupBy(day.alias("created_date"), "location_name").agg(
        *group_second_sums(F.col("status"), secs),
        F.countDistinct("vehicle_id").alias("vehicles"))
    return agg.select(F.col("created_date").alias(period_col), "location_name", *_group_hours(),
                      "vehicles").select(
        period_col, "location_name", "total_hours", "rent_hours", "idle_hours",
        "ops_hours", "drive_hours", "vehicles")


def _monthly_rent(history: DataFrame, vehicles: DataFrame, statuses: Sequence[str]) -> DataFrame:
    secs = whole_seconds_between("start_time", "end_time")
    keys = ["vehicle_id", month_start("created_at").alias("month_start")]
    aggs = [F.sum(secs).alias("_total"),
            F.sum(F.when(F.col("status").isin(list(RENT_STATUSES)), secs)).alias("_rent")]
    return history.join(listed_vehicles(vehicles, statuses), "vehicle_id").groupBy(*keys).agg(*aggs)


def utilization_monthly_by_vehicle(history: DataFrame, vehicles: DataFrame,
                                   statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """Monthly total and rented hours per vehicle with the unrounded rent share in percent."""
    m = _monthly_rent(history, vehicles, statuses)
    total = F.coalesce(F.col("_total"), F.lit(0)) / F.lit(float(SECONDS_PER_HOUR))
    rent = F.coalesce(F.col("_rent"), F.lit(0)) / F.lit(float(SECONDS_PER_HOUR))
    out = m.select("vehicle_id", "month_start", total.alias("total_hours"),
                   rent.alias("rent_hours"))
    return out.withColumn("utilization_pct",
                          F.try_divide(F.col("rent_hours") * F.lit(100), F.col("total_hours")))


def top_vehicles_by_rent_hours(history: DataFrame, vehicles: DataFrame, k: int = 10,
                               statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """The ``k`` vehicles with the most rented hours in each month, ties to the smaller id.

    The ranking filter lets Spark keep only the top ``k`` per month on each map
    task before the shuffle (a partial window group limit), so a month's
    ranking never gathers all its vehicles in one task.
    """
    secs = whole_seconds_between("start_time", "end_time")
    rented = (history.where(F.col("status").isin(list(RENT_STATUSES)))
              .where(F.col("created_at").isNotNull()))
    keys = [month_start("created_at").alias("month_start"), "vehicle_id"]
    rent = (rented.join(listed_vehicles(vehicles, statuses), "vehicle_id").groupBy(*keys)
            .agg(F.sum(secs).alias("_rent")))
    rent = rent.where(F.col("_rent").isNotNull())
    w = Window.partitionBy("month_start").orderBy(F.col("_rent").desc(), F.col("vehicle_id").asc())
    return (rent.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month_start", F.col("rank").cast("int").alias("rank"), "vehicle_id",
                    (F.col("_rent") / F.lit(float(SECONDS_PER_HOUR))).alias("rent_hours")))


def utilization_split_at_midnight(history: DataFrame, vehicles: DataFrame,
                                  statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """Calendar-day hours per vehicle and status group, intervals cut at UTC midnight.

    Each interval is expanded into the days it covers (a bounded generate, no
    shuffle) with its exact overlap in microseconds, then summed per day.
    """
    valid = (history.where(F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time")))
             .join(listed_vehicles(vehicles, statuses), "vehicle_id"))
    last_day = F.to_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND"))
    days = valid.select(
        "vehicle_id", "status", "start_time", "end_time",
        F.explode(F.sequence(F.to_date("start_time"), last_day)).alias("day"))
    day_start = F.to_timestamp(F.col("day"))
    day_end = F.to_timestamp(F.date_add(F.col("day"), 1))
    overlap = (F.unix_micros(F.least(F.col("end_time"), day_end))
               - F.unix_micros(F.greatest(F.col("start_time"), day_start)))
    parts = days.select("day", "vehicle_id", "status", overlap.alias("_us")).where(F.col("_us") > 0)
    agg = parts.groupBy("day", "vehicle_id").agg(*group_second_sums(F.col("status"), F.col("_us")))
    scale = F.lit(float(MICROS_PER_HOUR))
    cols = [(F.coalesce(F.col("_g_total"), F.lit(0)) / scale).alias("total_hours")]
    cols += [(F.coalesce(F.col(f"_g_{n}"), F.lit(0)) / scale).alias(f"{n}_hours")
             for n, _ in GROUP_COLUMNS]
    return agg.select("day", "vehicle_id", *cols).select(
        "day", "vehicle_id", "total_hours", "rent_hours", "idle_hours", "ops_hours",
        "drive_hours")


def revenue_per_rent_hour(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue per rented hour for each vehicle.

    Both sides are aggregated to one row per vehicle and month before the full
    outer join, so the join never sees raw rows.
    """
    s = (sales.where(F.col("vehicle_id").isNotNull() & F.col("sale_date").isNotNull()
                     & F.col("revenue").isNotNull())
         .groupBy("vehicle_id", month_start("sale_date").alias("month_start"))
         .agg(exact_money_sum("revenue").alias("_revenue")))
    secs = whole_seconds_between("start_time", "end_time")
    h = (history.where(F.col("status").isin(list(RENT_STATUSES)))
         .groupBy("vehicle_id", month_start("created_at").alias("month_start"))
         .agg(F.sum(secs).alias("_secs")))
    j = s.join(h, ["vehicle_id", "month_start"], "full")
    revenue = F.coalesce(F.col("_revenue"), F.lit(0.0))
    hours = F.coalesce(F.col("_secs"), F.lit(0)) / F.lit(float(SECONDS_PER_HOUR))
    return j.select("vehicle_id", "month_start", revenue.alias("revenue"),
                    hours.alias("rent_hours")).withColumn(
        "revenue_per_hour", F.try_divide(F.col("revenue"), F.col("rent_hours")))
