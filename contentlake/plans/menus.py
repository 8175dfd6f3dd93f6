"""Comparison of a site's menus in two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.operators.hierarchy import rank_within, walk_to_end
from contentlake.session import materialize
from contentlake.sources.tables import read_tables


def menu_entries(pages: DataFrame) -> DataFrame:
    """``root_id, page_id, parent, menuindex`` of every page in a menu, at any depth.

    A page is shown if it is published, not deleted and not hidden, and so
    are all pages above it up to a root (parent 0). Roots are no entries.
    """
    shown = pages.where((F.col("published") == 1) & (F.col("deleted") == 0) & ~F.coalesce(F.col("hidemenu") == 1, F.lit(False)))
    shown = materialize(shown.select("id", "parent", "menuindex"))
    below = shown.where("parent != 0").join(shown.select(F.col("id").alias("nxt")), F.col("parent") == F.col("nxt"), "left")
    steps = (below.select("id", "nxt", F.when(F.col("nxt").isNull(), "cut off").alias("end"))
             .unionByName(shown.where("parent = 0").select("id", F.lit(None).cast("long").alias("nxt"), F.lit("ok").alias("end"))))
    tops = walk_to_end(steps).where((F.col("status") == "ok") & (F.col("final") != F.col("id")))
    return tops.select("id", F.col("final").alias("root_id")).join(shown, "id").select(
        "root_id", F.col("id").alias("page_id"), "parent", "menuindex")


def menu_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Entries that were ``added``, ``removed`` or ``moved`` between two page tables, per root page.

    An entry moved if it has another parent, or the same one but another rank
    among the entries that have this parent in both menus; so adding or
    removing a neighbour moves nothing. A page that went to another root's
    menu is removed from one and added to the other.
    """
    new = menu_entries(now).withColumnsRenamed({"parent": "parent_after", "menuindex": "index_after"})
    old = menu_entries(before).withColumnsRenamed({"parent": "parent_before", "menuindex": "index_before"})
    both = materialize(new.join(old, ["root_id", "page_id"], "full"))
    stayed = both.where(F.col("parent_after") == F.col("parent_before")).select(
        "root_id", "page_id", F.col("parent_after").alias("parent"), "index_before", "index_after")
    ranked = rank_within(stayed, ["root_id", "parent"], [F.col("index_before").asc_nulls_first(), F.col("page_id")], "rank_before")
    ranked = rank_within(ranked, ["root_id", "parent"], [F.col("index_after").asc_nulls_first(), F.col("page_id")], "rank_after")
    reordered = ranked.where("rank_before != rank_after").select("root_id", "page_id", F.lit(True).alias("reordered"))
    change = (F.when(F.col("parent_before").isNull(), "added").when(F.col("parent_after").isNull(), "removed")
              .when((F.col("parent_before") != F.col("parent_after")) | F.col("reordered"), "moved"))
    return (both.join(reordered, ["root_id", "page_id"], "left").withColumn("change", change).where("change is not null")
            .select("root_id", "page_id", "change", "parent_before", "parent_after"))


def run_menu_changes(spark: SparkSession, root: str) -> DataFrame:
    """The effect of the changes since the earlier snapshot on navigation."""
    t = read_tables(spark, root, ("site_content", "site_content_before"))
    return menu_changes(t["site_content"], t["site_content_before"])
