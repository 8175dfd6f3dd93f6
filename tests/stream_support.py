"""Helpers for the stream tests: cut a change feed into several files in ``seq`` order."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq


def split_feed(source: str, folder: str, cuts: int) -> list[str]:
    """Write ``source``'s rows, sorted by ``seq``, as ``cuts`` files ``change_events-<i>.parquet``.

    Files are written one after another, so their modification times follow
    ``seq`` and a file stream reads them in that order.
    """
    t = pq.read_table(source).sort_by("seq")
    n = t.num_rows
    paths = []
    for i in range(cuts):
        lo, hi = n * i // cuts, n * (i + 1) // cuts
        path = os.path.join(folder, f"change_events-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths
