"""History joined to its vehicle and its interval location, with qualified names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motorpool.operators.cleaning import qualify_columns, trim_column_names

AUDIT = ("created_at", "updated_at", "deleted_at")

ENRICHED_COLUMNS = (
    "location_id", "vehicle_id", "vehicle_name", "license_plate_number", "status_vehicle",
    "location_id_vehicle", "created_at_vehicle", "updated_at_vehicle", "deleted_at_vehicle",
    "history_id", "status_vehicle_history", "start_time_vehicle_history",
    "end_time_vehicle_history", "created_at_vehicle_history", "updated_at_vehicle_history",
    "deleted_at_vehicle_history", "location_name", "latitude", "longitude",
    "created_at_location", "updated_at_location", "deleted_at_location",
)


def enrich_history(history: DataFrame, vehicles: DataFrame, locations: DataFrame, within: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Every history row with its vehicle's and its location's columns.

    History rows without a vehicle or location keep NULLs there; repeated keys on
    the dimension side multiply rows. The vehicle's own location becomes
    ``location_id_vehicle`` so that ``location_id`` is the history row's. With ``within``, rows
    match only if these columns are equal too. ``keep`` names further history columns to return.
    """
    v = qualify_columns(trim_column_names(vehicles), "vehicle", ("status", "location_id") + AUDIT)
    h = qualify_columns(trim_column_names(history), "vehicle_history",
                        ("status", "start_time", "end_time") + AUDIT, {"id": "history_id"})
    loc = qualify_columns(trim_column_names(locations), "location", AUDIT)
    joined = h.join(v, [*within, "vehicle_id"], "left").join(loc, [*within, "location_id"], "left")
    return joined.select(*within, *keep, *ENRICHED_COLUMNS)
