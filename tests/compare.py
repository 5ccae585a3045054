"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duckdb_rows(data_dir: str, sql: str, timestamp_cols: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    if timestamp_cols:
        repl = ", ".join(f'epoch_us("{c}") AS "{c}"' for c in timestamp_cols)
        sql = f"SELECT * REPLACE ({repl}) FROM ({sql})"
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[tuple], list[str]]:
    ts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    cols = [F.unix_micros(F.col(f"`{c}`")).alias(c) if c in ts else F.col(f"`{c}`") for c in df.columns]
    return [tuple(r) for r in df.select(*cols).collect()], ts


def _norm(v, digits=11):
    """Floats compare to ``digits`` significant digits: sums may run in any order."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df: DataFrame, data_dir: str, sql: str, ordered: bool = False):
    got, ts = spark_rows(df)
    want = duckdb_rows(data_dir, sql, ts)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = as_multiset(got), as_multiset(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"differs: spark-only {extra} duckdb-only {missing}")
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
