"""Behaviour clusters of vehicles from their monthly mix of rented, idle and operations hours.

Features come from two aggregations (per vehicle and month, then per vehicle);
clustering uses Spark ML's distributed k-means, so no step gathers the fleet in
one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.functions.timing import month_start, whole_seconds_between
from motorpool.operators.utilization import listed_vehicles
from motorpool.vocabulary import IDLE_STATUSES, LISTED_STATUSES, OPS_STATUSES, RENT_STATUSES

FEATURES = ("rent_share", "idle_share", "ops_share")


def _share(c: str):
    return F.coalesce(F.col(c), F.lit(0)) / F.col("_t")


def monthly_mix(history: DataFrame, vehicles: DataFrame,
                statuses: Sequence[str] = LISTED_STATUSES) -> DataFrame:
    """Per vehicle: months with recorded hours and the mean monthly share of each group."""
    secs = F.greatest(whole_seconds_between("start_time", "end_time"), F.lit(0))
    per_month = (history.where(F.col("created_at").isNotNull())
                 .groupBy("vehicle_id", month_start("created_at").alias("month"))
                 .agg(F.sum(secs).alias("_t"),
                      F.sum(F.when(F.col("status").isin(list(RENT_STATUSES)), secs)).alias("_r"),
                      F.sum(F.when(F.col("status").isin(list(IDLE_STATUSES)), secs)).alias("_i"),
                      F.sum(F.when(F.col("status").isin(list(OPS_STATUSES)), secs)).alias("_o"))
                 .where(F.col("_t") > 0))
    per_month = per_month.join(listed_vehicles(vehicles, statuses), "vehicle_id")
    return (per_month.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("months"), F.avg(_share("_r")).alias("rent_share"),
                 F.avg(_share("_i")).alias("idle_share"), F.avg(_share("_o")).alias("ops_share")))


def cluster_vehicles(mix: DataFrame, k: int = 4, seed: int = 17, max_iter: int = 40) -> DataFrame:
    """Assign each vehicle to one of ``k`` k-means clusters of its hour-share vector."""
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(mix)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="cluster").fit(assembled)
    return (model.transform(assembled)
            .select("vehicle_id", F.col("cluster").cast("int").alias("cluster"), "months",
                    *FEATURES))
