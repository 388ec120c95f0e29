"""Helpers shared by the tests: DuckDB views over the tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "plant",
    "defect_type",
    "sticker_type",
    "inspector",
    "report_request",
    "equipment_detailed_view",
    "equipment_defect",
    "inspection",
    "inspection_step",
    "image",
    "inspection_image_link",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalized_rows(con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    """The Spark result equals the DuckDB reference query, as multisets of rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n spark: {a}\n  duck: {b}"
