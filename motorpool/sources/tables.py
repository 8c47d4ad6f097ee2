"""Declared schemas of the fleet tables and readers for a folder of Parquet tables.

Reading with a declared schema keeps types fixed whatever the files hold and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorpool.sources.schema import flat_schema

VEHICLE_HISTORY_SCHEMA = flat_schema(
    "id bigint, vehicle_id bigint, location_id bigint, status string, "
    "start_time timestamp, end_time timestamp, created_at timestamp, "
    "updated_at timestamp, deleted_at timestamp"
)

VEHICLES_SCHEMA = flat_schema(
    "vehicle_id bigint, vehicle_name string, license_plate_number string, status string, "
    "location_id bigint, created_at timestamp, updated_at timestamp, deleted_at timestamp"
)

LOCATIONS_SCHEMA = flat_schema(
    "location_id bigint, location_name string, latitude double, longitude double, "
    "created_at timestamp, updated_at timestamp, deleted_at timestamp"
)

SALE_RECORDS_SCHEMA = flat_schema(
    "sale_id bigint, sale_date date, revenue double, vehicle_id bigint, "
    "location_id bigint, recorded_at timestamp"
)

FLEET_PAGES_SCHEMA = flat_schema(
    "page_id bigint, url string, fetched_at timestamp, html string"
)

SCHEMAS = {
    "vehicle_history": VEHICLE_HISTORY_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "sale_records": SALE_RECORDS_SCHEMA,
    "fleet_pages": FLEET_PAGES_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir/name.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "vehicle_history")


def vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "vehicles")


def locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "locations")


def sale_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sale_records")


def fleet_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fleet_pages")
