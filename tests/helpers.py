"""Comparison helpers for the tests: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from staylens.sources.schemas import TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str, extra: dict | None = None) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    for name, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.timedelta):
        return ("td", v.days * 86400 * 1_000_000 + v.seconds * 1_000_000 + v.microseconds)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql, places: int = 6, columns: list[str] | None = None):
    """Spark and DuckDB results hold the same multiset of rows (floats to ``places``)."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    if columns is not None:
        assert names == columns, (names, columns)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalise(spark_rows(spark_df), places)
    exp = normalise(expected, places)
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    for g, e in zip(got, exp):
        assert g == e, f"first difference:\n spark {g}\n sql   {e}"
