"""Small hand-built fleet tables for tests."""

from motorpool.sources.tables import (
    LOCATIONS_SCHEMA, SALE_RECORDS_SCHEMA, VEHICLE_HISTORY_SCHEMA, VEHICLES_SCHEMA,
)


def _cast(df, schema):
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _frame(spark, schema, rows):
    text = ", ".join(f"{f.name} string" for f in schema.fields)
    cells = [tuple(None if v is None else str(v) for v in r) for r in rows]
    return _cast(spark.createDataFrame(cells, text), schema)


def history_frame(spark, rows):
    """rows: (id, vehicle_id, location_id, status, start, end, created, updated, deleted)."""
    return _frame(spark, VEHICLE_HISTORY_SCHEMA, rows)


def vehicles_frame(spark, rows):
    """rows: (vehicle_id, name, plate, status, location_id, created, updated, deleted)."""
    return _frame(spark, VEHICLES_SCHEMA, rows)


def locations_frame(spark, rows):
    """rows: (location_id, name, lat, lon, created, updated, deleted)."""
    return _frame(spark, LOCATIONS_SCHEMA, rows)


def sales_frame(spark, rows):
    """rows: (sale_id, sale_date, revenue, vehicle_id, location_id, recorded_at)."""
    return _frame(spark, SALE_RECORDS_SCHEMA, rows)


def rows(df, order=None):
    """Collected rows as plain tuples, sorted for comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
