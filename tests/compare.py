"""Comparing a Spark result with rows from another engine, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

SOURCE_TABLES = ("sellout_rows", "inventory_rows", "scrape_log", "report_config", "site_sizes",
                 "client_ids", "provider_ids", "report_ids")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the source tables registered as views."""
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, int):
        return float(v) if digits is not None else v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def same_bag(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """Equal as bags of rows, numbers within ``rel`` relative; returns (ok, first difference)."""
    a, b = normalise(left), normalise(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}; first {a[:3]} vs {b[:3]}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(p, q, rel) for p, q in zip(x, y)):
            return False, f"{x} != {y}"
    return True, ""
