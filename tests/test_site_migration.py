"""The whole migration equals its single jobs, goes on after a stop, and changes nothing when run again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from contentlake.plans import migration, site_migration, snapshot, users
from contentlake.sources.tables import read_tables
from tests.conftest import data_root


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("empty_store", [False, True])
def test_migration_of_a_site(spark, tmp_path, monkeypatch, empty_store):
    tables = read_tables(spark, os.path.join(data_root(), "sf0.001"), site_migration.SITE_TABLES)
    if empty_store:
        tables["platform_users"] = tables["platform_users"].limit(0)
    out = str(tmp_path / "site")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(site_migration, "write_migrated_pages", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            site_migration.migrate_site(spark, tables, out)
    with monkeypatch.context() as m:  # finished steps aren't run again
        m.setattr(site_migration, "import_users", stop)
        m.setattr(site_migration, "upgrade_tables", stop)
        pages, report = site_migration.migrate_site(spark, tables, out)
    found = rows(pages)

    upgraded = {n: t.drop("__changed") for n, t in snapshot.upgrade_tables(tables)[0].items()}
    seeded = users.import_users(tables["cms_users"], tables["platform_users"])
    store = seeded.withColumn("credentials", F.array()) if empty_store else tables["platform_users"]
    single = migration.migrate_pages({**tables, **upgraded, "platform_users": store})
    assert found and found == rows(single.pages.select(pages.columns))
    assert {r["step"]: r["rows_changed"] for r in report.collect()}["seed_users"] == seeded.count()
    assert (seeded.count() > 0) == empty_store

    assert rows(site_migration.migrate_site(spark, tables, out)[0]) == found
    left = {**tables, **{n: spark.read.parquet(f"{out}/upgrade/{n}") for n in upgraded}, "platform_users": spark.read.parquet(f"{out}/seed_users/platform_users")}
    again, report = site_migration.migrate_site(spark, left, str(tmp_path / "again"))
    assert rows(again) == found
    assert {r["rows_changed"] for r in report.where("step != 'move_pages'").collect()} == {0}


def test_more_pages_meet_their_bodies_in_more_tasks(spark, monkeypatch):
    tables = read_tables(spark, os.path.join(data_root(), "sf0.001"), site_migration.SITE_TABLES)
    few = migration.migrate_pages(tables).pages
    monkeypatch.setattr(migration, "PAGES_A_TASK", 10)
    many = migration.migrate_pages(tables).pages
    assert many.rdd.getNumPartitions() == -(-tables["site_content"].count() // 10) > 8
    assert rows(many) == rows(few)
