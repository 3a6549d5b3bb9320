"""Run result SQL in DuckDB over the Parquet tables and compare multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["event_messages", "account_transactions", "content_stats", "consumer_offsets"]


def duckdb_rows(folder: str, sql: str, columns: list[str], timestamps: set[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    select = ", ".join(f"epoch_us({c})" if c in timestamps else c for c in columns)
    rows = con.execute(f"SELECT {select} FROM ({sql}) q").fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[Counter, list[str], set[str]]:
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    cols = [F.unix_micros(F.col(c)).alias(c) if c in ts else F.col(c) for c in df.columns]
    rows = df.select(cols).collect()
    return Counter(tuple(_norm(v) for v in r) for r in rows), df.columns, ts


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def assert_same(df: DataFrame, folder: str, sql: str) -> int:
    got, cols, ts = spark_rows(df)
    want = duckdb_rows(folder, sql, cols, ts)
    assert got == want, (sum((got - want).values()), sum((want - got).values()))
    return sum(got.values())
