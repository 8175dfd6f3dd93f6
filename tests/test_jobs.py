"""Persisting jobs: second runs add nothing, recomputations are stable, inputs are never written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contentlake import jobs
from contentlake.plans import access
from tests.conftest import data_root


def test_migration_second_run_adds_nothing(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    target = str(tmp_path / "out")
    first = jobs.write_migration(spark, root, target)
    second = jobs.write_migration(spark, root, target)
    assert first > 0 and second == 0
    table = spark.read.parquet(f"{target}/platform_page")
    assert table.count() == first == table.select("oid").distinct().count()
    reasons = {r.reason for r in spark.read.parquet(f"{target}/dropped_pages").select("reason").distinct().collect()}
    assert "missing_uid" in reasons


def test_privacy_flags_are_stable_when_rerun(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "flags")
    jobs.write_privacy_flags(spark, root, out)
    groups = spark.read.parquet(f"{out}/documentgroup_names")
    pages = spark.read.parquet(f"{out}/site_content")
    links = spark.read.parquet(os.path.join(root, "document_groups.parquet"))
    assert access.group_privacy_flags(groups).where("stale").count() == 0
    assert access.page_privacy_flags(pages, links, groups).where("stale").count() == 0


def test_role_deletion_is_idempotent(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    roles = spark.createDataFrame([("web", 1), ("mgr", 2)], "realm string, id bigint")
    jobs.write_role_deletion(spark, root, roles, str(tmp_path / "a"))
    tables = {n: spark.read.parquet(str(tmp_path / "a" / n)) for n in ("cms_roles", "role_members",
                                                                      "documentgroup_names")}
    again = access.delete_roles(tables, roles)
    for n, df in again.items():
        assert df.count() == tables[n].count()
    grants = tables["documentgroup_names"].select(F.explode("grants").alias("g"))
    assert grants.where(((F.col("g.realm") == "web") & (F.col("g.role") == 1))
                        | ((F.col("g.realm") == "mgr") & (F.col("g.role") == 2))).count() == 0


def test_every_writer_writes_its_tables(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    roles = spark.createDataFrame([("web", 1)], "realm string, id bigint")
    add = spark.createDataFrame([("web", 2, 3)], "realm string, role bigint, member bigint")
    remove = spark.createDataFrame([("web", 3)], "realm string, role bigint")
    selected = spark.read.parquet(os.path.join(root, "platform_users.parquet")).where("locale IS NULL")
    runs = {
        "catalog": lambda t: jobs.write_page_catalog(spark, root, t),
        "rewritten": lambda t: jobs.write_rewritten_pages(spark, root, t),
        "completed": lambda t: jobs.write_completed_pages(spark, root, t),
        "memberships": lambda t: jobs.write_membership_changes(spark, root, add, remove, t),
        "from_cms": lambda t: jobs.write_sync_from_cms(spark, root, t),
        "to_cms": lambda t: jobs.write_sync_to_cms(spark, root, t),
        "deleted_accounts": lambda t: jobs.write_cms_user_deletion(spark, root, selected, t),
        "roles": lambda t: jobs.write_role_deletion(spark, root, roles, t),
    }
    for name, run in runs.items():
        paths = run(str(tmp_path / name))
        assert paths
        for path in paths.values():
            spark.read.parquet(path).count()


def test_snapshot_load_writes_typed_tables_and_quarantine(spark, tmp_path):
    from pyspark.sql import functions as F
    from contentlake import schemas
    from contentlake.plans import snapshot
    root = os.path.join(data_root(), "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_root(), "sf0.001")
    names = ["site_content", "role_members", "cms_users"]
    report = {r.table_name: r for r in snapshot.load_snapshot(spark, root, names, str(tmp_path / "snap")).collect()}
    for n in names:
        typed = spark.read.parquet(str(tmp_path / "snap" / "tables" / n))
        assert typed.count() == report[n].rows
        bad = spark.read.parquet(str(tmp_path / "snap" / "quarantine" / n))
        found = {r.reason: r["count"] for r in bad.select(F.explode("reasons").alias("reason")).groupBy("reason").count().collect()}
        assert found.pop("missing_value", 0) == typed.where(" or ".join(
            f"{c} is null" for c in schemas.REQUIRED[n] if c not in schemas.KEYS[n])).count()
        assert found == {k: v for k, v in (("null_key", report[n].null_keys), ("repeated_key", report[n].repeated_keys),
                                           ("dangling_reference", report[n].dangling)) if v}
