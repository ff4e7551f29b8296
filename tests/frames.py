"""Helpers the tests share: DuckDB views over a table folder and row-set comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["txn_seed", "txn_raw", "txn_landed", "accounts", "geo_zones", "batch_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, "") if v is None else (1, f"{v:.4g}") if isinstance(v, float) else (2, repr(v))
        for v in row
    )


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row multisets; doubles within ``rel`` relative error, NaN equal to NaN."""
    a = sorted((tuple(_norm(v, 17) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v, 17) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        ca, cb = Counter(map(_sort_key, a)), Counter(map(_sort_key, b))
        return False, (
            f"{len(a)} vs {len(b)} rows; only left: {list((ca - cb).elements())[:5]}; "
            f"only right: {list((cb - ca).elements())[:5]}"
        )
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return True, ""
