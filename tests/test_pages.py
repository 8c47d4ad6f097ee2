"""Page extraction checked against a tokenizer-based reading of the same pages."""

import pytest
from motorpool.sources import ddl
from motorpool.sources.tables import fleet_pages


def _decode(text, entities):
    for entity, char in entities:
        text = text.replace(entity, char)
    return text


@pytest.fixture(scope="module", params=["tables", "odd"])
def page_table(request, spark, tables_dir, odd_dir):
    return fleet_pages(spark, tables_dir if request.param == "tables" else odd_dir)


def test_ddl_names(spark):
    # Made-up schema statements for the test.
    texts = [(1, "CREATE TABLE Sales (sale_id INT, sale_date DATE, x INT, Fare INT)"),
             (2, "create table lower (a_b int)"), (3, None),
             (4, "CREATE  TABLE\nVentes_été (montant_ttc DECIMAL)")]
    df = spark.createDataFrame(texts, "page_id bigint, text string")
    names = {r.page_id: r.table_name for r in ddl.ddl_table_names(df).collect()}
    assert names == {1: "Sales", 2: None, 3: None, 4: "Ventes_été"}
    cols = [(r.page_id, r.position, r.column_name)
            for r in ddl.ddl_columns(df).orderBy("page_id", "position").collect()]
    assert cols == [(1, 0, "sale_id"), (1, 1, "sale_date"), (2, 0, "create"), (2, 1, "table"),
                    (2, 2, "lower"), (2, 3, "a_b"), (2, 4, "int"), (4, 0, "montant_ttc")]


def test_table_schema(spark):
    # Made-up schema statements for the test.
    texts = [(1, "create table\n sales (Id int primary key, Paid decimal (10, 2) not null,\n x, "
                 "check (x in (1, 2)), Unique(Id), day Date)"),
             (2, "CREATE TABLE cut (a INT, b DECIMAL(3"), (3, None), (4, "no statement"), (5, "")]
    found = ddl.table_schema(spark.createDataFrame(texts, "page_id bigint, text string"))
    assert [tuple(r) for r in found.orderBy("position").collect()] == [
        (1, 0, "sales", "Id", "INT"), (1, 1, "sales", "Paid", "DECIMAL(10,2)"),
        (1, 2, "sales", "x", None), (1, 3, "sales", "day", "DATE")]


def test_table_schema_with_deeply_nested_parentheses(spark):
    check = "(" * 9 + "b > 0" + ")" * 9
    texts = [(1, f"CREATE TABLE t (a INT, b DECIMAL(5, 2) CHECK {check}, c DATE)")]
    found = ddl.table_schema(spark.createDataFrame(texts, "page_id bigint, text string")).orderBy("position").collect()
    assert [(r["column_name"], r["data_type"]) for r in found] == [("a", "INT"), ("b", "DECIMAL(5,2)"), ("c", "DATE")]
