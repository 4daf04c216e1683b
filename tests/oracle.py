"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = Counter(_norm(tuple(r)) for r in spark_df.collect())
    want = Counter(_norm(tuple(r)) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
