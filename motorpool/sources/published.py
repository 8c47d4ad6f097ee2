"""Sales stored as the tables that web pages define: their names, columns and types."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from motorpool.sources.files import read_stored, replace_stored

DECIMAL = re.compile(r"DECIMAL\((\d+),(\d+)\)")
# Types of columns that no stored value fills; others are text.
EMPTY_TYPES = {"BIGINT": "bigint", "DATE": "date", "TIMESTAMP": "timestamp", "FLOAT": "double", "DOUBLE": "double", "NUMERIC": "double"}
TEXT_TYPES = ("VARCHAR", "CHAR", "TEXT", "STRING")
FIT_SCHEMA = "table_name string, position int, column_name string, data_type string, filled_rows bigint, unfit_rows bigint"


def latest_definitions(schemas: DataFrame, pages: DataFrame) -> list[list[Row]]:
    """Columns of each table name, in order, from the page fetched last among those that name it.

    ``schemas`` has a row per page and column. Names differ only by more than case, and a
    column that repeats an earlier name is left out. What is returned is as long as the
    definitions of the different tables.
    """
    named = schemas.join(pages.select("page_id", "fetched_at"), "page_id").withColumn("name", F.lower("table_name"))
    last = named.groupBy("name").agg(F.max(F.struct("fetched_at", "page_id")).alias("last")).select("name", "last.page_id")
    tables: dict[str, dict[str, Row]] = {}
    for row in named.join(last, ["name", "page_id"]).orderBy("name", "position").collect():
        tables.setdefault(row["name"], {}).setdefault(row["column_name"].lower(), row)
    return [list(columns.values()) for columns in tables.values()]


def as_published(value: Column | None, own: DataType | None, data_type: str | None) -> Column:
    """``value`` in the published type, NULL if that cannot hold it.

    INT holds 32-bit integers and DECIMAL(p,s) numbers of p digits after rounding half up. A
    text type holds the value's text, and any other type the value as it is.
    """
    kind = data_type or ""
    decimal = DECIMAL.fullmatch(kind)
    if decimal and int(decimal[2]) <= int(decimal[1]) <= 38:
        target = kind.lower()
    elif kind == "INT":
        target = "int"
    elif value is None:
        return F.lit(None).cast(EMPTY_TYPES.get(kind, "string"))
    else:
        return value.cast("string") if kind.startswith(TEXT_TYPES) else value
    if value is None:
        return F.lit(None).cast(target)
    if not isinstance(own, NumericType):
        return value.cast("string").try_cast(target)
    held = value.try_cast(target)
    return F.when(held == value, held) if target == "int" else held


def store_published_tables(rows: DataFrame, definitions: list[list[Row]], store: str) -> DataFrame:
    """Store ``rows`` once per definition below ``store`` and report which values did not fit.

    Each stored table replaces its earlier copy and is a view under its published name.
    """
    spark = rows.sparkSession
    fields = {field.name.lower(): field for field in rows.schema}
    given = rows.agg(*[F.count(F.col(field.name)).alias(name) for name, field in fields.items()]).first()
    report = []
    for columns in definitions:
        sources = [fields.get(column["column_name"].lower()) for column in columns]
        table = rows.select(*[
            as_published(source and F.col(source.name), source and source.dataType, column["data_type"]).alias(column["column_name"])
            for column, source in zip(columns, sources)])
        name = columns[0]["table_name"]
        path = f"{store}/{quote(name.lower(), safe='')}"
        replace_stored(table, path)
        table = read_stored(spark, path, table.schema)
        table.createOrReplaceTempView("`" + name.replace("`", "``") + "`")
        numbered = table.toDF(*map(str, range(len(columns))))
        filled = numbered.agg(*[F.count(place) for place in numbered.columns]).first()
        report += [(name, column["position"], column["column_name"], column["data_type"], held, (given[source.name.lower()] if source else 0) - (held if source else 0))
                   for column, source, held in zip(columns, sources, filled)]
    return spark.createDataFrame(report, FIT_SCHEMA)
