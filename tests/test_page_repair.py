"""Repaired pages against a plain version, and a second repair that changes nothing."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from contentlake.plans import page_repair
from contentlake.plans.migration import MIGRATION_TABLES, migrate_pages
from contentlake.sources.tables import read_tables
from tests.conftest import data_root


def plain_repair(site, tmplvars, values):
    """(parent, kept UID, attributes) of every page, page by page."""
    parent = {r["id"]: r["parent"] for r in site}
    fixed = {i: p if p in parent else 0 for i, p in parent.items()}
    for start in parent:
        path, at = [], start
        while at in parent and at not in path:
            path.append(at)
            at = parent[at]
        if at in path:
            fixed[min(path[path.index(at):])] = 0
    names = {}
    for r in tmplvars:
        names[r["name"]] = max(r["id"], names.get(r["name"], 0))
    newest = {}
    for r in sorted(values, key=lambda r: r["id"]):
        newest[r["contentid"], r["tmplvarid"]] = r["value"]
    out, seen = {}, set()
    for i in sorted(parent):
        own = {n: newest[i, t] for n, t in names.items() if (i, t) in newest}
        uid = (own.pop("PageUID", None) or "").strip(" ").lower()
        valid = bool(re.fullmatch("0x[0-9a-f]{32}", uid)) and uid not in seen
        seen.add(uid)
        out[i] = (fixed[i], uid if valid else None, own)
    return out


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_repair_of_a_site(spark, tmp_path, snapshot):
    tables = read_tables(spark, os.path.join(data_root(), snapshot), MIGRATION_TABLES + ("document_groups", "documentgroup_names"))
    # A made-up loop of three pages, and one page that is its own parent.
    a, b, c, d = (r["id"] for r in tables["site_content"].select("id").orderBy("id").limit(4).collect())
    looped = F.create_map(*[F.lit(x) for x in (a, b, b, c, c, a, d, d)])
    tables["site_content"] = tables["site_content"].withColumn("parent", F.coalesce(looped[F.col("id")], "parent"))
    pages = page_repair.write_repaired_pages(tables, str(tmp_path))
    found = {r["id"]: r for r in pages.collect()}
    want = plain_repair(*(tables[n].collect() for n in ("site_content", "site_tmplvars", "site_tmplvar_contentvalues")))
    assert {i: (r["parent"], r["kept_uid"], r["attributes"]) for i, r in found.items()} == want
    uids = [r["uid"] for r in found.values()]
    assert len(set(uids)) == len(uids) and all(re.fullmatch("0x[0-9a-f]{32}", u) for u in uids)

    written = {n: spark.read.parquet(str(tmp_path / n)) for n in ("site_content", "site_tmplvar_contentvalues", "document_groups")}
    again, after, report = page_repair.repair_pages({**tables, **written})
    assert report.count() == 0
    assert {r["id"]: (r["parent"], r["uid"], r["attributes"]) for r in again.collect()} == {i: (r["parent"], r["uid"], r["attributes"]) for i, r in found.items()}
    for name, table in written.items():
        assert sorted(map(repr, after[name].collect())) == sorted(map(repr, table.collect())), name
    reasons = {r["reason"] for r in migrate_pages({**tables, **written}).dropped.select("reason").distinct().collect()}
    assert not reasons & {"repeated_attribute", "missing_uid", "invalid_uid", "duplicate_uid"}
