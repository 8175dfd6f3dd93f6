"""Tree walks and replacement chains against brute-force Python."""

from __future__ import annotations

import os

import pytest

from contentlake.operators import hierarchy
from contentlake.plans import catalog, pages
from contentlake.sources.tables import read_tables
from tests.conftest import data_root


def _brute_breadcrumbs(parent):
    out = {}
    for pid in parent:
        path, cur, seen, status = [pid], pid, {pid}, "ok"
        while True:
            p = parent[cur]
            if p in (None, 0):
                break
            if p not in parent:
                status = "orphan"
                break
            if p in seen:
                status = "cycle"
                break
            seen.add(p)
            path.append(p)
            cur = p
        out[pid] = (None, None, "cycle") if status == "cycle" else (list(reversed(path)), len(path) - 1, status)
    return out


def _brute_subtree(parent, live):
    crumbs = _brute_breadcrumbs(parent)
    desc = {p: [] for p in parent}
    for pid, (path, _, status) in crumbs.items():
        if status == "cycle":
            continue
        for depth_below, anc in enumerate(reversed(path[:-1]), start=1):
            desc[anc].append((pid, depth_below))
    out = {}
    for pid in parent:
        if crumbs[pid][2] == "cycle":
            out[pid] = (None, None, None)
        else:
            d = desc[pid]
            out[pid] = (len(d), sum(1 for x, _ in d if live[x]), max([k for _, k in d], default=0))
    return out


def _pages(spark, rows):
    # Made-up page tree: a chain, a parent cycle with a page below it, and an orphan.
    return spark.createDataFrame(rows, "id long, parent long, published int, deleted int, hidemenu int, "
                                       "menuindex int")


@pytest.mark.parametrize("snapshot", ["handmade", "sf0.001", "odd"])
def test_breadcrumbs_and_subtrees(spark, snapshot):
    if snapshot == "handmade":
        rows = [(1, 0, 1, 0, 0, 1), (2, 1, 1, 0, 0, 1), (3, 2, 0, 0, 0, 2), (4, 2, 1, 1, 0, 3),
                (10, 11, 1, 0, 0, 1), (11, 10, 1, 0, 0, 1), (12, 11, 1, 0, 0, 1), (20, 99, 1, 0, 0, 1),
                (21, 20, 1, 0, 0, 1), (30, None, 1, 0, 0, 1)]
        df = _pages(spark, rows)
    else:
        root = os.path.join(data_root(), snapshot)
        if not os.path.isdir(root):
            pytest.skip("no such snapshot")
        df = read_tables(spark, root, ("site_content",))["site_content"]
    rows = df.select("id", "parent", "published", "deleted").collect()
    parent = {r.id: r.parent for r in rows}
    live = {r.id: r.published == 1 and r.deleted == 0 for r in rows}
    got = {r.id: (r.path, r.depth, r.status) for r in hierarchy.breadcrumbs(df).collect()}
    assert got == _brute_breadcrumbs(parent)
    sub = {r.id: (r.descendants, r.live_descendants, r.max_depth) for r in hierarchy.subtree_sizes(df).collect()}
    assert sub == _brute_subtree(parent, live)


def test_replacement_chains_match_brute_force(spark):
    root = os.path.join(data_root(), "sf0.01")
    t = read_tables(spark, root, catalog.CATALOG_TABLES)
    cat = catalog.page_catalog(t).select("id", "alias", "replace_alias").collect()
    key = lambda s: None if s is None else s.strip(" ").lower()
    by_alias = {}
    for r in cat:
        by_alias.setdefault(key(r.alias), []).append(r.id)
    replacers = {r.id: [] for r in cat}
    for r in cat:
        k = key(r.replace_alias)
        if k:
            for target in by_alias.get(k, []):
                replacers[target].append(r.id)
    want = {}
    for r in cat:
        cur, seen, hops = r.id, {r.id}, 0
        while True:
            reps = replacers[cur]
            if not reps:
                want[r.id] = (cur, hops, "ok")
                break
            if len(reps) > 1:
                want[r.id] = (None, hops, "ambiguous")
                break
            nxt = reps[0]
            if nxt in seen:
                want[r.id] = (None, None, "cycle")
                break
            seen.add(nxt)
            cur, hops = nxt, hops + 1
    got = {r.page_id: (r.final_id, r.hops, r.status) for r in pages.resolve_replacements(t).collect()}
    assert got == want
