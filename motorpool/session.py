"""Session-level helpers: time zone, shared work folders and lineage cuts.

Jobs pin the session time zone to UTC because every date in the reports is a
UTC calendar date. Intermediate tables and report stores that a job creates on
its own go under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Evaluate dates and timestamps of this session in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """Root folder for tables the library writes for itself.

    Taken from ``spark.checkpoint.dir``; the library never invents a
    machine-local location, so a session without the setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder all executors share"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_folder(spark)}/motorpool/{label}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder under the shared root where a report stays, for each run to replace it."""
    return f"{shared_folder(spark)}/motorpool/reports/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used by iterative jobs so that the plan does not grow with the number of
    iterations; a reliable checkpoint survives the loss of executors.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    The copy cuts the lineage and survives lost executors. Spark also knows its size, so
    a join with a small copy becomes a broadcast without a hint.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
