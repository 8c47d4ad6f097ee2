"""Data-quality checks: quarantine splits, daily quality counts and reference audits.

Checks against the vehicle and location tables join their id sets alone, which Spark
broadcasts while they are small. Audits of missing references sum history by the join
key first, so that the join sees one row for each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.timing import day_of, micros_between
from motorpool.vocabulary import LISTED_STATUSES

DAY_MICROS = 86_400_000_000


def known_ids(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL ids of a reference table with a marker column."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def unlisted(status: Column, statuses: Sequence[str] = LISTED_STATUSES) -> Column:
    """True when the status is NULL or not exactly a listed status."""
    return status.isNull() | ~status.isin(list(statuses))


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]],
                   columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``); together they are the input."""
    tagged = df.withColumn("reason", first_broken_rule(rules))
    valid = tagged.where(F.col("reason").isNull()).select(*columns)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*columns, "reason")
    return valid, quarantined


def history_rules(known_vehicle: Column, statuses: Sequence[str] = LISTED_STATUSES):
    """Quarantine rules for history rows, in the order they are checked."""
    return [
        ("no_vehicle", known_vehicle.isNull()),
        ("bad_status", unlisted(F.col("status"), statuses)),
        ("negative", F.col("end_time") < F.col("start_time")),
        ("no_created_at", F.col("created_at").isNull()),
    ]


def quarantine_history(history: DataFrame, vehicles: DataFrame,
                       statuses: Sequence[str] = LISTED_STATUSES):
    """Split history into valid rows and rows with the first rule each breaks."""
    cols = history.columns
    known = known_ids(vehicles, "vehicle_id", "_known_vehicle")
    flagged = history.join(known, "vehicle_id", "left")
    return split_by_rules(flagged, history_rules(F.col("_known_vehicle"), statuses), cols)


SALES_RULES_PLACEHOLDER_BEFORE = "2000-01-01"


def quarantine_sales(sales: DataFrame, placeholder_before: str = SALES_RULES_PLACEHOLDER_BEFORE):
    """Split sale records into valid rows and rows with the first rule each breaks."""
    rules = [
        ("no_date", F.col("sale_date").isNull()),
        ("placeholder_date", F.col("sale_date") < F.lit(placeholder_before).cast("date")),
        ("no_revenue", F.col("revenue").isNull()),
    ]
    return split_by_rules(sales, rules, sales.columns)


def history_quality_daily(history: DataFrame, vehicles: DataFrame, locations: DataFrame,
                          statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """Per UTC day of ``created_at``: row counts of each quality problem."""
    length = micros_between("start_time", "end_time")
    flags = {
        "open_rows": F.col("end_time").isNull(),
        "negative_rows": F.col("end_time") < F.col("start_time"),
        "over_24h_rows": length > F.lit(DAY_MICROS),
        "unlisted_status_rows": unlisted(F.col("status"), statuses),
        "deleted_rows": F.col("deleted_at").isNotNull(),
        "late_rows": micros_between("start_time", "created_at") > F.lit(DAY_MICROS),
    }
    known_v = known_ids(vehicles, "vehicle_id", "_kv")
    known_l = known_ids(locations, "location_id", "_kl")
    rows = history.join(known_v, "vehicle_id", "left").join(known_l, "location_id", "left")
    counted = [F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in flags.items()]
    return rows.groupBy(day_of("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("total_rows"), *counted[:3],
        F.count(F.when(F.col("_kv").isNull(), F.lit(1))).alias("orphan_rows"),
        F.count(F.when(F.col("_kl").isNull(), F.lit(1))).alias("unknown_location_rows"),
        *counted[3:])


def orphan_vehicles(history: DataFrame, vehicles: DataFrame) -> DataFrame:
    """History vehicle ids with no vehicle row, with row counts and first/last start."""
    pre = history.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"))
    return pre.join(vehicles.select("vehicle_id"), "vehicle_id", "left_anti")


def unmatched_locations(history: DataFrame, locations: DataFrame) -> DataFrame:
    """History location ids (NULL included) that match no location row."""
    pairs = history.groupBy("location_id", "vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    missing = pairs.join(locations.select("location_id"), "location_id", "left_anti")
    return missing.groupBy("location_id").agg(F.sum("_n").alias("row_count"),
                                              F.count("vehicle_id").alias("vehicle_count"))


def status_vocabulary(vehicles: DataFrame, history: DataFrame,
                      statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """Every status spelling per source with counts and exact/normalised vocabulary matches."""
    counts = (vehicles.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
              .withColumn("source", F.lit("vehicles"))
              .unionByName(history.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
                           .withColumn("source", F.lit("vehicle_history"))))
    listed = list(statuses)
    normalized = F.upper(strip_space(F.col("status")))
    return counts.select(
        "source", "status", "row_count",
        F.coalesce(F.col("status").isin(listed), F.lit(False)).alias("exact_listed"),
        normalized.alias("normalized_status"),
        F.coalesce(normalized.isin(listed), F.lit(False)).alias("normalized_listed"))


def plate_conflicts(vehicles: DataFrame) -> DataFrame:
    """Plates held by two or more vehicles once case, white space and hyphens are ignored."""
    key = F.upper(F.regexp_replace(F.col("license_plate_number"), r"(?U)[\s\-]", ""))
    keyed = vehicles.select(key.alias("plate_key"), "vehicle_id").where(
        F.col("plate_key").isNotNull() & (F.col("plate_key") != ""))
    ids = keyed.where(F.col("vehicle_id").isNotNull()).distinct()
    return (ids.groupBy("plate_key")
            .agg(F.count(F.lit(1)).alias("vehicle_count"),
                 F.array_sort(F.collect_list("vehicle_id")).alias("vehicle_ids"))
            .where(F.col("vehicle_count") >= 2))
