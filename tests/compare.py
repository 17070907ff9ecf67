"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import decimal
import math

import duckdb

from tillhouse.sources.tables import SCHEMAS


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key), df.columns


def sql_rows(con, sql: str, columns: list[str]):
    res = con.execute(sql)
    names = [c[0] for c in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql: str):
    got, cols = spark_rows(df)
    want = sql_rows(con, sql, cols)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        a, b = set(got), set(want)
        raise AssertionError(f"spark only {list(a - b)[:3]}; sql only {list(b - a)[:3]}")
