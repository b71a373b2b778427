"""Shared checks: DuckDB views over the test tables and comparison of row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

RAW_TABLES = ("listen_log", "log_lines", "song_records", "song_files", "prior_users",
              "load_ledger", "past_plays", "server_requests", "song_searches")


def duck(source_dir: str):
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _coarse(v):
    if isinstance(v, float) and not math.isnan(v):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, source_dir: str):
    """Equal multisets of rows; floats agree to a relative 1e-9 (sums of doubles depend
    on the order in which each engine adds them)."""
    got = sorted(normalized(tuple(r) for r in spark_df.collect()),
                 key=lambda r: repr(_coarse(r)))
    want = sorted(normalized(duck(source_dir).execute(sql).fetchall()),
                  key=lambda r: repr(_coarse(r)))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
