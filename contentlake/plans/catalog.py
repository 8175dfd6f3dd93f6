"""Page catalog: pages with their metadata attributes, UIDs and references.

The site stores page metadata (UID, owning app, replaced alias, auto-update
flag, default menu position) as attribute-value rows. These jobs pivot them
once and derive the per-page facts the migration, lookups and reports share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import name_key
from contentlake.functions.uids import bytes_to_uid, clean_uid, uid_to_bytes
from contentlake.operators.attributes import (PAGE_ATTRIBUTES, attribute_map,
                                              name_dictionary, pivot_attributes)
from contentlake.sources.tables import read_tables

CATALOG_TABLES = ("site_content", "site_tmplvars", "site_tmplvar_contentvalues")

_ATTR_COLS = list(PAGE_ATTRIBUTES.values())


def page_attributes(tables: dict[str, DataFrame]) -> DataFrame:
    """Per page id: the five metadata attributes (NULL when missing or repeated) and ``tv_fault``."""
    piv = pivot_attributes(tables["site_tmplvar_contentvalues"], tables["site_tmplvars"])
    fault = F.greatest(*[F.col(f"{c}__rows") >= 2 for c in _ATTR_COLS])
    return piv.select(F.col("contentid").alias("id"), *_ATTR_COLS, fault.alias("tv_fault"))


def pages_with_attributes(tables: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """site_content columns (all, or ``columns``) joined with the pivoted attributes.

    Attribute rows of unknown pages fall away in the left join; pages without
    attributes get NULLs and ``tv_fault`` false.
    """
    pages = tables["site_content"]
    if columns is not None:
        pages = pages.select(*columns)
    attrs = page_attributes(tables)
    joined = pages.join(attrs, "id", "left")
    return joined.withColumn("tv_fault", F.coalesce("tv_fault", F.lit(False)))


def do_update_flag(value):
    """The auto-update flag: false for '0' or '', true otherwise (also when absent)."""
    return F.when(value.isin("0", ""), F.lit(False)).otherwise(F.lit(True))


def page_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide, typed row per page.

    ``parent`` 0 becomes NULL, ``menu_visible`` is false only for
    ``hidemenu = 1``, ``intro`` comes from ``introtext`` and ``do_update``
    defaults to true. Attribute values are verbatim.
    """
    p = pages_with_attributes(tables)
    return p.select(
        "id",
        F.when(F.col("parent") != 0, F.col("parent")).alias("parent"),
        "alias",
        F.col("pagetitle").alias("title"),
        F.col("introtext").alias("intro"),
        "content",
        "template",
        F.col("menuindex").alias("menu_index"),
        (~F.coalesce(F.col("hidemenu") == 1, F.lit(False))).alias("menu_visible"),
        "published",
        "deleted",
        "uid",
        "app_uid",
        "replace_alias",
        do_update_flag(F.col("do_update")).alias("do_update"),
        "default_position",
        "tv_fault",
    )


def run_page_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The page catalog of the snapshot at ``root``."""
    return page_catalog(read_tables(spark, root, CATALOG_TABLES))


def tv_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Attribute names resolved to one id each, with value, page and repeat counts."""
    d = name_dictionary(tables["site_tmplvars"])
    per_page = (tables["site_tmplvar_contentvalues"]
                .groupBy("tmplvarid", "contentid").agg(F.count("*").alias("n")))
    per_id = (per_page.groupBy("tmplvarid")
              .agg(F.sum("n").alias("value_rows"),
                   F.count("*").alias("pages"),
                   F.count_if(F.col("n") >= 2).alias("repeated_pages")))
    out = d.join(per_id.withColumnRenamed("tmplvarid", "tmplvar_id"), "tmplvar_id", "left")
    return out.select(
        "name", "tmplvar_id", "shadowed_ids",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("value_rows", "pages", "repeated_pages")])


def run_tv_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return tv_dictionary(read_tables(spark, root, ("site_tmplvars", "site_tmplvar_contentvalues")))


def run_attach_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute of every page as a map, with repeated names listed."""
    t = read_tables(spark, root, CATALOG_TABLES)
    return attribute_map(t["site_content"], t["site_tmplvar_contentvalues"], t["site_tmplvars"])


# ---------------------------------------------------------------- UIDs and aliases

def page_uids(tables: dict[str, DataFrame]) -> DataFrame:
    """``id, uid``: each page's single PageUID value, trimmed and lower-cased, when valid."""
    return pages_with_attributes(tables, ["id"]).select("id", clean_uid(F.col("uid")).alias("uid"))


def alias_index(pages: DataFrame) -> DataFrame:
    """Per normalised alias (trimmed, lower case, non-empty): page count, lowest id and its UID.

    ``pages`` needs ``id, alias, uid``. ``only_uid`` is the UID when exactly
    one page carries the alias; ``first_uid`` the UID of the lowest id.
    """
    keyed = pages.select("id", "uid", name_key(F.col("alias")).alias("alias_key"))
    return (keyed.where(F.col("alias_key").isNotNull() & (F.col("alias_key") != ""))
            .groupBy("alias_key")
            .agg(F.count("*").alias("carriers"),
                 F.min("id").alias("first_id"),
                 F.min_by("uid", "id").alias("first_uid"))
            .withColumn("only_uid", F.when(F.col("carriers") == 1, F.col("first_uid"))))


def reference_key(alias: Column) -> Column:
    """The key by which ``alias_index`` is searched for a page's reference; the page has the column ``id``.

    A missing reference gets a key that no alias has, another one for each
    page, so that pages without references don't all meet in one task.
    """
    key = name_key(alias)
    return F.when(key != "", key).otherwise(F.concat(F.lit(" "), F.col("id").cast("string")))


def remap_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Parent id, replaced alias and default-parent alias of each page as target UIDs.

    References resolve against every page, deleted ones included. A replaced
    alias carried by several pages is unresolved; a default-parent alias
    carried by several takes the lowest page id.
    """
    p = pages_with_attributes(tables, ["id", "parent", "alias"]).select(
        "id", "parent", "alias", clean_uid(F.col("uid")).alias("uid"),
        "replace_alias", "default_position")
    idx = alias_index(p)
    by_id = p.select(F.col("id").alias("pid"), F.col("uid").alias("parent_uid"))
    rep = idx.select(F.col("alias_key").alias("rk"), F.col("only_uid").alias("replace_uid"))
    dfl = idx.select(F.col("alias_key").alias("dk"), F.col("first_uid").alias("default_parent_uid"))
    out = (p.withColumn("rk", reference_key(F.col("replace_alias")))
           .withColumn("dk", reference_key(F.substring_index(F.col("default_position"), ":", 1)))
           .join(by_id, (F.col("parent") == F.col("pid")) & (F.col("parent") > 0), "left")
           .join(rep, "rk", "left")
           .join(dfl, "dk", "left"))
    return out.select("id", "parent_uid", "replace_uid", "default_parent_uid")


def run_remap_references(spark: SparkSession, root: str) -> DataFrame:
    return remap_references(read_tables(spark, root, CATALOG_TABLES))


def split_position(position):
    """(parent alias, menu index) of a stored ``alias:index`` position.

    The alias is the text before the first colon (the whole text without
    one); the index is the text after the last colon when it is all digits.
    """
    alias = F.substring_index(position, ":", 1)
    tail = F.substring_index(position, ":", -1)
    index = F.when((F.instr(position, ":") > 0) & tail.rlike("^[0-9]+$"), tail.try_cast("int"))
    return alias, index


def menu_positions(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored default positions split, and each page's current ``parent_alias:index``."""
    p = pages_with_attributes(tables, ["id", "parent", "alias", "menuindex"])
    alias, index = split_position(F.col("default_position"))
    parents = tables["site_content"].select(F.col("id").alias("pid"), F.col("alias").alias("palias"))
    return (p.join(parents, (F.col("parent") == F.col("pid")) & (F.col("parent") > 0), "left")
            .select("id", "default_position",
                    alias.alias("default_parent_alias"),
                    index.alias("default_menu_index"),
                    F.concat(F.col("palias"), F.lit(":"), F.col("menuindex").cast("string"))
                    .alias("current_position")))


def run_menu_positions(spark: SparkSession, root: str) -> DataFrame:
    return menu_positions(read_tables(spark, root, CATALOG_TABLES))


def convert_legacy_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Legacy page columns in their new types: UID bytes, timestamps, 50-character names, visibility."""
    p = pages_with_attributes(tables, ["id", "pagetitle", "createdon", "editedon", "hidemenu"])
    raw = F.when(F.col("uid").rlike("^(?i)0x[0-9a-f]{32}$"), uid_to_bytes(F.lower(F.trim("uid"))))
    return (p.withColumn("uid_bytes", raw)
            .select("id", "uid_bytes",
                    bytes_to_uid(F.col("uid_bytes")).alias("uid_hex"),
                    F.left(F.col("pagetitle"), F.lit(50)).alias("name"),
                    F.timestamp_seconds("createdon").alias("created_on"),
                    F.timestamp_seconds("editedon").alias("modified_on"),
                    F.when(F.col("hidemenu") == 1, 0).otherwise(1).alias("menu_visible")))


def run_convert_legacy_columns(spark: SparkSession, root: str) -> DataFrame:
    return convert_legacy_columns(read_tables(spark, root, CATALOG_TABLES))


def duplicate_page_uids(tables: dict[str, DataFrame]) -> DataFrame:
    """UIDs carried by two or more pages, their pages ascending and the lowest id as winner.

    A page counts once even when its UID is stored in several rows.
    """
    vals = tables["site_tmplvar_contentvalues"]
    d = name_dictionary(tables["site_tmplvars"]).where(F.col("name") == "PageUID")
    uid_rows = (vals.join(d.select(F.col("tmplvar_id").alias("tmplvarid")), "tmplvarid")
                .join(tables["site_content"].select(F.col("id").alias("contentid")), "contentid", "left_semi")
                .select(F.col("contentid").alias("page"), clean_uid(F.col("value")).alias("uid"))
                .where(F.col("uid").isNotNull()).distinct())
    return (uid_rows.groupBy("uid")
            .agg(F.array_sort(F.collect_list("page")).alias("pages"), F.min("page").alias("winner"))
            .where(F.size("pages") >= 2))


def run_duplicate_page_uids(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_page_uids(read_tables(spark, root, CATALOG_TABLES))
