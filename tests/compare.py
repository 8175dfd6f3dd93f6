"""Order-insensitive comparison of a Spark result with a DuckDB result.

Used by the tests: both sides are turned into multisets of normalised rows
(arrays as tuples, maps as sorted pairs, timestamps as naive UTC, bytes as
hex) and compared column by column in the Spark result's column order.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = []
    for r in rel.fetchall():
        row = []
        for i in idx:
            v = r[i]
            if isinstance(v, list) and v and isinstance(v[0], dict) and set(v[0]) == {"key", "value"}:
                v = {e["key"]: e["value"] for e in v}
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def register_views(con, root: str, names: Iterable[str]) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> tuple[int, list, list]:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return len(only_a) + len(only_b), only_a[:limit], only_b[:limit]
