"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math

import duckdb

TABLES = ("vehicle_history", "vehicles", "locations", "sale_records", "fleet_pages")


def duck(sf_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ in ("NaTType", "NAType"):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is not None else v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_pandas(pdf, cols):
    return [tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, pdf):
    cols, left = rows_of_spark(spark_df)
    missing = [c for c in cols if c not in pdf.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    right = rows_of_pandas(pdf, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs DuckDB {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {b}")
