"""Result comparison helpers: Spark rows against DuckDB reference rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from fleetwise.sources.schemas import SCHEMAS


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row multisets match (floats with tolerance), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: [str(x) for x in r])
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: [str(x) for x in r])
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    unmatched = []
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return f"column count {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    unmatched.append((ra, re_))
                    break
            elif va != ve:
                unmatched.append((ra, re_))
                break
    if unmatched:
        return f"{len(unmatched)} rows differ, e.g. {unmatched[:3]}"
    return None
