"""Page creation and update from definitions, on the smallest snapshot with made-up definitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from contentlake.plans import page_edits
from contentlake.plans.catalog import CATALOG_TABLES, pages_with_attributes
from contentlake.sources.tables import read_tables
from tests.conftest import data_root

TABLES = CATALOG_TABLES + ("document_groups", "documentgroup_names")


def _defn(alias, parent, uid=None, name="Made-up page"):
    return (alias, parent, 3, True, name, "d", "i", '{"widget_type":"Text"}', uid, None, None)


def _tables(spark):
    return read_tables(spark, os.path.join(data_root(), "sf0.001"), TABLES)


def test_create_inherits_along_batch_chains(spark):
    t = _tables(spark)
    counts = t["site_content"].groupBy(F.lower(F.trim("alias")).alias("k")).count().where("count = 1")
    parent = (t["site_content"].join(counts, F.lower(F.trim("alias")) == F.col("k"))
              .where("published = 1 AND template > 0").orderBy("id").first())
    groups = sorted(r.document_group for r in
                    t["document_groups"].where(F.col("document") == parent.id).select("document_group").distinct().collect())
    defs = spark.createDataFrame([
        _defn("new-a", parent.alias), _defn("new-b", "NEW-A "), _defn("new-c", "new-b"),
        _defn(parent.alias, "new-a"), _defn("loop-1", "loop-2"), _defn("loop-2", "loop-1"),
        _defn("new-f", "no-such-page"), _defn("new-a", "new-f"), _defn(None, "new-a"),
    ], page_edits.PAGE_DEFINITION)
    out = page_edits.create_pages(t, defs)
    created = {r.alias: r for r in out["created"].collect()}
    assert set(created) == {"new-a", "new-b", "new-c", "new-f"}
    a, b, c, f = (created[x] for x in ("new-a", "new-b", "new-c", "new-f"))
    assert a.parent == parent.id and b.parent == a.id and c.parent == b.id
    for r in (a, b, c):
        assert (r.published, r.template) == (parent.published, parent.template)
    assert (f.parent, f.published, f.template) == (0, 0, 1)
    reasons = {(r.alias, r.reason) for r in out["rejected"].collect()}
    assert reasons == {(parent.alias, "alias_exists"), ("loop-1", "parent_cycle"), ("loop-2", "parent_cycle"),
                       ("new-a", "alias_repeated"), (None, "missing_alias")}
    links = out["document_groups"]
    for r in (a, b, c):
        got = sorted(x.document_group for x in links.where(F.col("document") == r.id).collect())
        assert got == groups
    assert out["site_content"].count() == t["site_content"].count() + 4
    ids = [r.id for r in out["site_content"].select("id").collect()]
    assert len(ids) == len(set(ids))


def test_update_matches_by_uid_and_undeletes(spark):
    t = _tables(spark)
    p = pages_with_attributes(t, ["id", "deleted"]).where(F.col("uid").rlike("^0x[0-9a-f]{32}$"))
    target = p.orderBy(F.col("deleted").desc(), "id").first()
    defs = spark.createDataFrame([
        (None, None, 9, False, "Renamed", None, None, None, "  " + target.uid.upper(), "", None),
        (None, None, 1, True, "Nobody", None, None, None, "0x" + "f" * 32, None, None),
    ], page_edits.PAGE_DEFINITION)
    out = page_edits.update_pages(t, defs)
    row = out["site_content"].where(F.col("id") == target.id).first()
    assert (row.pagetitle, row.menuindex, row.hidemenu, row.deleted) == ("Renamed", 9, 1, 0)
    assert [r.reason for r in out["rejected"].collect()] == ["not_found"]
    assert out["site_content"].count() == t["site_content"].count()


def test_delete_pages_soft_and_hard(spark):
    t = _tables(spark)
    counts = t["site_content"].groupBy(F.lower(F.trim("alias")).alias("k")).count().where("count = 1")
    victim = (t["site_content"].join(counts, F.lower(F.trim("alias")) == F.col("k"))
              .join(t["document_groups"].select(F.col("document").alias("id")).distinct(), "id")
              .join(t["site_tmplvar_contentvalues"].select(F.col("contentid").alias("id")).distinct(), "id")
              .orderBy("id").first())
    from contentlake.plans import pages
    sel = spark.createDataFrame([(victim.alias.upper(),), ("no-such-page",)], "selector string")
    soft = pages.delete_pages(t, sel)["site_content"]
    assert soft.where(F.col("id") == victim.id).first().deleted == 1
    assert soft.count() == t["site_content"].count()
    hard = pages.delete_pages(t, sel, hard=True)
    assert hard["site_content"].where(F.col("id") == victim.id).count() == 0
    assert hard["site_tmplvar_contentvalues"].where(F.col("contentid") == victim.id).count() == 0
    assert hard["document_groups"].where(F.col("document") == victim.id).count() == 0
    assert hard["site_content"].count() == t["site_content"].count() - 1
