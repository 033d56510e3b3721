"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("release_session_log", "session_payload", "source_channel_map")


# DuckDB result types and the Spark types a job must produce for them.
SPARK_TYPE = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
}


def duckdb_result(sql: str, folder: str, types: list | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    if types is not None:
        types.extend(str(t) for t in rel.types)
    return rel.df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.12g}")
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, sql: str, folder: str):
    """The Spark DataFrame and the DuckDB statement return the same multiset of rows."""
    got = spark_df.toPandas()
    types: list = []
    want = duckdb_result(sql, folder, types)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert spark_types == [SPARK_TYPE.get(t, t) for t in types], (spark_types, types)
    g, w = rows_of(got, got.columns), rows_of(want, want.columns)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
