"""Jobs that must change nothing when run again on their own output."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from contentlake.plans import migration, snapshot
from contentlake.sources.tables import read_tables
from tests.compare import spark_rows
from tests.conftest import data_root


def _root():
    root = os.path.join(data_root(), "odd")
    return root if os.path.isdir(root) else os.path.join(data_root(), "sf0.001")


def test_upgrade_twice_changes_nothing(spark, tmp_path):
    root = _root()
    first = {r.table_name: r.rows_changed for r in
             snapshot.write_upgrade(spark, root, str(tmp_path / "once")).collect()}
    assert sum(first.values()) > 0
    tables = read_tables(spark, root, snapshot.UPGRADE_TABLES)
    for n in ("site_content", "site_tmplvar_contentvalues", "cms_users"):
        tables[n] = spark.read.parquet(str(tmp_path / "once" / n))
    _, report = snapshot.upgrade_tables(tables)
    assert {r.table_name: r.rows_changed for r in report.collect()} == {n: 0 for n in first}


def test_remap_twice_gives_the_same_rows(spark):
    t = read_tables(spark, _root(), ("site_tmplvar_contentvalues", "site_tmplvars", "platform_apps"))
    once = migration.remap_app_aliases(t["site_tmplvar_contentvalues"], t["site_tmplvars"], t["platform_apps"])
    values = t["site_tmplvar_contentvalues"].join(once.select("id", F.col("value").alias("__new")), "id", "left") \
        .withColumn("value", F.coalesce("__new", "value")).drop("__new")
    twice = migration.remap_app_aliases(values, t["site_tmplvars"], t["platform_apps"])
    assert sorted(spark_rows(once.select("id", "value"))) == sorted(spark_rows(twice.select("id", "value")))
    assert twice.where("matched").count() == 0
