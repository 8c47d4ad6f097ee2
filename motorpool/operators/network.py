"""Connected groups of a network, by contracting it to stars.

Each round has two steps. First every node hands the least node around it to its larger
neighbours, then to its smaller ones. Distances shrink by a constant factor at least, so
long chains take few rounds, and both steps are joins on sums per node, which Spark can
split where one node has very many links. Rounds end when no link changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.session import stored


def components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component_id) for each node of a link to another, with the least reachable node.

    Links are undirected; those with a NULL end or from a node to itself are left out.
    """
    a, b = F.col(src), F.col(dst)
    stars = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    before = _summary(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (stars.select(F.col("low").alias("node"), F.col("node").alias("larger")).join(least, "node")
                  .select(F.col("larger").alias("node"), F.col("least").alias("low")).distinct())
        lowest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = stored(smaller.unionByName(lowest.withColumnRenamed("least", "low")).where("node != low").distinct(), "links")
        after = _summary(stars)
        if after == before:
            break
        before = after
    labels = stars.withColumnRenamed("low", "component_id")
    return labels.unionByName(labels.select(F.col("component_id").alias("node"), "component_id").distinct())


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    sums = links.select(F.xxhash64("node", "low").alias("h"))
    return tuple(sums.agg(F.count("*"), F.sum(F.col("h").cast("decimal(20,0)")), F.bit_xor("h")).first())


def connected_groups(links: DataFrame, src: str = "from_location_id",
                     dst: str = "to_location_id", node: str = "location_id") -> DataFrame:
    """(node, component_id, component_size) where component_id is the least reachable node."""
    labels = components(links, src, dst)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component_id")
            .select(F.col("node").alias(node), "component_id", "component_size"))
