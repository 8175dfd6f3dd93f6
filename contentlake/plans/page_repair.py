"""Repair of a legacy site's page tree, UIDs, attributes and group links, before its migration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.uids import clean_uid
from contentlake.operators.attributes import attribute_map, name_dictionary
from contentlake.operators.groups import connected_groups
from contentlake.operators.hierarchy import walk_to_end
from contentlake.operators.ids import append_ids, max_value
from contentlake.plans.access import page_privacy_flags
from contentlake.plans.page_edits import attribute_rows
from contentlake.plans.pages import fresh_uids
from contentlake.session import materialize, scratch_path
from contentlake.sources.sinks import write_table
from contentlake.sources.tables import read_tables

UID_ATTRIBUTE = "PageUID"
REPAIR_TABLES = ("site_content", "site_tmplvars", "site_tmplvar_contentvalues", "document_groups", "documentgroup_names")


def loop_heads(steps: DataFrame) -> DataFrame:
    """The lowest node ``id`` of every loop among ``steps`` (``id``, ``nxt``), each of which leads to another.

    After as many steps as there are nodes, a walk is inside of its loop
    wherever it began; doubling the steps gets there in few rounds.
    """
    far = materialize(steps.select("id", "nxt"))
    for _ in range(math.ceil(math.log2(max(far.count(), 1)))):
        far = materialize(far.join(far.select(F.col("id").alias("nxt"), F.col("nxt").alias("then")), "nxt").select("id", F.col("then").alias("nxt")))
    inside = far.select(F.col("nxt").alias("id")).distinct()
    loops = connected_groups(steps.join(inside, "id").select(F.col("id").alias("a"), F.col("nxt").alias("b")))
    return loops.select(F.col("group").alias("id")).distinct()


def repaired_parents(pages: DataFrame) -> DataFrame:
    """``id, parent, repair``: 0 instead of a parent that is no page, and for the lowest page of each loop of parents."""
    known = pages.select(F.col("id").alias("nxt"))
    linked = materialize(pages.select("id", "parent").join(known, F.col("parent") == F.col("nxt"), "left"))
    looped = walk_to_end(linked.select("id", "nxt", F.lit("ok").alias("end"))).where("status = 'cycle'").select("id")
    heads = loop_heads(linked.join(looped, "id")).withColumn("head", F.lit(True))
    repair = F.when(F.col("head"), "parent_loop").when(F.col("nxt").isNull() & (F.col("parent") != 0), "missing_parent")
    return (linked.join(heads, "id", "left").withColumn("repair", repair)
            .select("id", F.when(F.col("repair").isNull(), F.col("parent")).otherwise(0).alias("parent"), "repair"))


def newest(rows: DataFrame, keys: list[str], last: bool = True) -> DataFrame:
    """Of the rows that share ``keys`` the one with the highest ``id``, or with the lowest."""
    pick = (F.max if last else F.min)("id").alias("id")
    return rows.join(rows.groupBy(*keys).agg(pick).select("id"), "id", "left_semi")


def repair_pages(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Returns the repaired pages, the site's tables after the repair, and the repairs counted by kind.

    One row per page: ``id``, ``parent``, ``kept_uid`` (the stored UID if it is
    valid and no page with a lower id has it), ``uid`` (that or a new one, the
    same on every run) and ``attributes``, a map of all others. Of an
    attribute stored twice the newest row counts; rows of unknown pages go.
    Repairing the repaired tables changes nothing.
    """
    site, values, links = (tables[n] for n in ("site_content", "site_tmplvar_contentvalues", "document_groups"))
    ids = site.select("id")
    parents = materialize(repaired_parents(site))
    owned = values.join(ids.withColumnRenamed("id", "contentid"), "contentid", "left_semi")
    attributes = materialize(newest(owned, ["contentid", "tmplvarid"]).select(values.columns))

    pages = attribute_map(site, attributes, tables["site_tmplvars"]).select(
        "id", clean_uid(F.try_element_at("attributes", F.lit(UID_ATTRIBUTE))).alias("stored"),
        F.map_filter("attributes", lambda name, _: name != UID_ATTRIBUTE).alias("attributes"))
    pages = materialize(pages)
    kept = pages.where("stored is not null").groupBy(F.col("stored").alias("kept_uid")).agg(F.min("id").alias("id"))
    kept = materialize(kept)
    new = fresh_uids(ids.join(kept, "id", "left_anti"), ["id"], "repaired-page", kept.select("kept_uid"))
    repaired = materialize(pages.join(parents, "id").join(kept, "id", "left").join(new, "id", "left")
                           .select("id", "parent", "repair", "kept_uid", F.coalesce("kept_uid", "uid").alias("uid"), "attributes"))

    # Each page's UID takes the place of the stored one, or gets a row of its own.
    uid_id = name_dictionary(tables["site_tmplvars"]).where(F.col("name") == UID_ATTRIBUTE).select(F.col("tmplvar_id").alias("tmplvarid"))
    uids = attribute_rows(repaired.select("id", "uid"), tables["site_tmplvars"], {"uid": "uid"})
    places = attributes.join(uid_id, "tmplvarid", "left_semi").select("contentid", "id")
    uids = materialize(uids.join(places, "contentid", "left"))
    added = append_ids(uids.where("id is null").drop("id"), ["contentid"], max_value(values, "id"), "id")
    rows = (attributes.join(uid_id, "tmplvarid", "left_anti").select(values.columns)
            .unionByName(uids.where("id is not null").select(values.columns)).unionByName(added.select(values.columns)))

    known_links = links.join(ids.withColumnRenamed("id", "document"), "document", "left_semi")
    new_links = materialize(newest(known_links, ["document_group", "document"], last=False).select(links.columns))
    moved = site.drop("parent").join(repaired.select("id", "parent"), "id")
    flags = page_privacy_flags(moved, new_links, tables["documentgroup_names"]).select("id", "privateweb", "privatemgr")
    after = {"site_content": moved.drop("privateweb", "privatemgr").join(flags, "id").select(site.columns),
             "site_tmplvar_contentvalues": rows, "document_groups": new_links}

    def counted(df: DataFrame, kind: str) -> DataFrame:
        return df.agg(F.lit(kind).alias("kind"), F.count("*").alias("rows"))

    report = (repaired.where("repair is not null").groupBy(F.col("repair").alias("kind")).agg(F.count("*").alias("rows"))
              .unionByName(counted(repaired.where("kept_uid is null"), "new_uid"))
              .unionByName(counted(values.join(attributes, "id", "left_anti"), "dropped_attribute"))
              .unionByName(counted(links.join(new_links, "id", "left_anti"), "dropped_link"))).where("rows > 0")
    return repaired.drop("repair"), after, report


def write_repaired_pages(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the site's repaired tables and the ``report`` below ``target``; returns the repaired pages."""
    pages, after, report = repair_pages(tables)
    for name, table in {**after, "report": report}.items():
        write_table(table, f"{target}/{name}", "overwrite")
    return pages


def run_repair_pages(spark: SparkSession, root: str) -> DataFrame:
    return write_repaired_pages(read_tables(spark, root, REPAIR_TABLES), scratch_path(spark, "repaired-site"))
