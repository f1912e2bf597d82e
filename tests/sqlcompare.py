"""Compare a DataFrame with DuckDB's answer to a SQL definitions statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["series_catalog", "sheet_rows", "index_sources", "index_responses", "index_archive", "kpi_history"]


def duckdb_over(tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same_rows(df, con, sql: str) -> int:
    columns = df.columns
    spark_rows = rows_of([r.asDict() for r in df.collect()], columns)
    duck_rows = rows_of(con.sql(sql).to_arrow_table().to_pylist(), columns)
    only_spark = set(spark_rows) - set(duck_rows)
    only_duck = set(duck_rows) - set(spark_rows)
    assert spark_rows == duck_rows, (
        f"{len(spark_rows)} vs {len(duck_rows)} rows; only in Spark {sorted(only_spark, key=repr)[:3]}; "
        f"only in SQL {sorted(only_duck, key=repr)[:3]}"
    )
    return len(spark_rows)
