"""Export of every app's pages as definition files, which another site can install."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.uids import clean_uid
from contentlake.plans.catalog import CATALOG_TABLES, pages_with_attributes
from contentlake.plans.pages import pages_for_app
from contentlake.session import materialize, scratch_path
from contentlake.sources.files import PAGE_FILE, write_page_definitions
from contentlake.sources.tables import read_tables


def page_definitions(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The definitions of all pages that apps own, and the pages left out.

    The first table has ``app_oid`` and the fields of a definition file
    (``sources.files.PAGE_FILE``), keyed by UID. The second has ``page_id``,
    ``app_oid`` and ``reason``: ``invalid_uid``, or ``duplicate_uid`` for a page
    whose UID a page with a lower id has.
    """
    owned = pages_for_app(tables).select("app_oid", F.col("page_id").alias("id"))
    uids = pages_with_attributes(tables, ["id", "parent"]).select("id", "parent", clean_uid(F.col("uid")).alias("uid"), "replace_alias")
    owned = materialize(owned.join(uids, "id"))
    first = owned.where("uid is not null").groupBy("uid").agg(F.min("id").alias("first"))
    owned = owned.join(first, "uid", "left")
    reason = F.when(F.col("uid").isNull(), "invalid_uid").when(F.col("id") != F.col("first"), "duplicate_uid")
    rejected = owned.withColumn("reason", reason).where("reason is not null").select(F.col("id").alias("page_id"), "app_oid", "reason")

    pages = tables["site_content"].select("id", "alias", "pagetitle", "description", "introtext", "content", "menuindex", "hidemenu")
    parents = tables["site_content"].select(F.col("id").alias("parent"), F.col("alias").alias("parent_alias"))
    kept = owned.where(F.col("id") == F.col("first")).join(pages, "id").join(parents, "parent", "left")
    return kept.select(
        "app_oid", F.col("uid").alias("id"), F.col("alias").alias("alias_with_namespace"), F.col("parent_alias").alias("menu_parent_page_alias"),
        F.col("menuindex").cast("string").alias("menu_index"), (~F.coalesce(F.col("hidemenu") == 1, F.lit(False))).alias("menu_visible"),
        F.col("pagetitle").alias("name"), "description", F.col("introtext").alias("intro"),
        F.when(F.col("replace_alias") != "", F.col("replace_alias")).alias("replaces_page_alias"),
        F.col("content").alias("contents")).select("app_oid", *PAGE_FILE.fieldNames()), rejected


def export_page_definitions(tables: dict[str, DataFrame], target: str) -> tuple[DataFrame, DataFrame]:
    """Write the definition files below ``target``; returns what ``page_definitions`` does."""
    definitions, rejected = page_definitions(tables)
    write_page_definitions(definitions, target)
    return definitions, rejected


def run_export_page_definitions(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, CATALOG_TABLES + ("platform_apps",))
    return export_page_definitions(tables, scratch_path(spark, "page-definitions"))[0]
