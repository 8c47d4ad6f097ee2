"""Flat schemas written as ``"name type, name type"`` with Spark SQL type names."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "array<string>": ArrayType(StringType()),
    "array<bigint>": ArrayType(LongType()),
}


def flat_schema(spec: str) -> StructType:
    """A nullable flat ``StructType`` from ``"name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip(), _TYPES[type_name.strip()], True))
    return StructType(fields)
