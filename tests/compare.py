"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from marketlens.sources.tables import PIPELINE_TABLES, table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PIPELINE_TABLES:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}") if value == value else "nan"
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(spark_df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in spark_df.collect()]


def sql_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same(spark_df, base_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = sql_rows(base_dir, sql)
    got = rows_of(spark_df)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if not ordered:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
