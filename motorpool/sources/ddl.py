"""Table and column names read from schema statements with regular expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First table created, case-sensitive keywords, Unicode word characters.
TABLE_NAME = r"(?U)CREATE\s+TABLE\s+(\w+)"
# Column-name candidates: whole words of two or more word characters starting a-z.
COLUMN_CANDIDATE = r"(?U)\b([a-z]\w+)\b"
# Text with closed parentheses, as deep as regular expressions without recursion are told to look.
NESTING = 12
NESTED = r"\([^()]*+\)"
for _ in range(NESTING - 1):
    NESTED = rf"\((?:[^()]++|{NESTED})*+\)"
# Table name, column list and its closing parenthesis, which is empty if it is missing.
STATEMENT = (r"(?isU)\bCREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([^\s(]+)\s*"
             rf"\(((?:[^()]++|{NESTED})*+)(\)?)")
LIST_ITEM = rf"((?:[^(),]++|{NESTED})++)"
# Column name, type and the type's arguments.
COLUMN = r"(?s)^\s*([^\s(]+)(?:\s+([^\s(]+)\s*(\([^()]*\))?)?"
# First words of list items that define no column.
CONSTRAINTS = ("PRIMARY", "FOREIGN", "UNIQUE", "CHECK", "CONSTRAINT")


def ddl_table_names(df: DataFrame, text_col: str = "text", key: str = "page_id") -> DataFrame:
    """(key, table_name); NULL when the text is NULL or has no CREATE TABLE."""
    name = F.nullif(F.regexp_extract(F.col(text_col), TABLE_NAME, 1), F.lit(""))
    return df.select(key, name.alias("table_name"))


def ddl_columns(df: DataFrame, text_col: str = "text", key: str = "page_id") -> DataFrame:
    """(key, position, column_name) for each candidate in order, from 0."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(COLUMN_CANDIDATE), 1)
    return (df.where(F.col(text_col).isNotNull())
            .select(key, F.posexplode(found).alias("position", "column_name"))
            .select(key, F.col("position").cast("int").alias("position"), "column_name"))


def table_schema(df: DataFrame, text_col: str = "text", key: str = "page_id") -> DataFrame:
    """(key, position, table_name, column_name, data_type) of the first CREATE TABLE of a text.

    Positions count columns from 0. data_type is in upper case, with its arguments and
    without white space, and NULL if the column has none. Texts that are NULL, have no such
    statement or do not close its list give no rows.
    """
    text = F.col(text_col)

    def column(item: Column) -> Column:
        name, kind, arguments = (F.regexp_extract(item, COLUMN, i) for i in (1, 2, 3))
        kind = F.concat(F.upper(kind), F.regexp_replace(arguments, r"\s", ""))
        return F.struct(name.alias("column_name"), F.nullif(kind, F.lit("")).alias("data_type"))

    items = F.regexp_extract_all(F.regexp_extract(text, STATEMENT, 2), F.lit(LIST_ITEM), 1)
    columns = F.filter(F.transform(items, column), lambda c: (c["column_name"] != "") & ~F.upper(
        c["column_name"]).isin(*CONSTRAINTS))
    return (df.where(F.regexp_extract(text, STATEMENT, 3) == ")")
            .select(key, F.regexp_extract(text, STATEMENT, 1).alias("table_name"),
                    F.posexplode(columns).alias("position", "c"))
            .select(key, "position", "table_name", "c.column_name", "c.data_type"))
