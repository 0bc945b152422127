"""Shared test helpers: DuckDB reference runs and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "receipt_lines",
    "product_catalog",
    "category_tree",
    "stores",
    "shoppers",
    "card_forms",
    "inbound_files",
]


def data_dir(name: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("~",)
    return ("s", v)


def _exact_key(row):
    return repr(tuple(("f",) if isinstance(v, tuple) and v[:1] == ("f",) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("f",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("l",):
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=lambda r: (_exact_key(r), repr(r)))


def assert_same_rows(spark_rows, expected_rows):
    got, want = normalise(spark_rows), normalise(expected_rows)
    same = len(got) == len(want) and all(
        len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )
    if not same:
        missing = [r for r in want if not any(_close_row(r, g) for g in got)][:5]
        extra = [r for r in got if not any(_close_row(r, w) for w in want)][:5]
        raise AssertionError(
            f"rows differ: {len(got)} got vs {len(want)} expected\n"
            f"missing: {missing}\nunexpected: {extra}"
        )


def _close_row(a, b) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
