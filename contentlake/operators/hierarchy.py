"""Walks along parent pointers and replacement chains.

Every node has at most one successor (its parent, or the single page that
replaces it), so a walk either stops at a terminal node or runs into a cycle.
Walks are resolved for all nodes at once by pointer doubling: each round a
node jumps to the node its current target had reached, so chains of length
``n`` resolve in about ``log2(n)`` rounds of one self-join each, with no
limit on the chain length.

Cycle detection is exact: a walk of length ``L`` resolves within
``ceil(log2(L)) + 1`` rounds, and a walk that terminates visits each node at
most once, so after that many rounds for ``L`` = the number of nodes every
node still open lies on or leads into a cycle.

Each round's state is checkpointed to the shared checkpoint folder, which
cuts the lineage of the loop and lets a lost executor recompute one round
instead of the whole walk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.session import materialize


def _settled(state: DataFrame) -> bool:
    """True when no open node can still resolve: none is open, or none has a resolved successor.

    One aggregate over the state joined to the resolved nodes answers both.
    """
    resolved = state.where(F.col("status").isNotNull()).select(F.col("id").alias("__r"))
    probe = (state.where(F.col("status").isNull()).select("nxt")
             .join(resolved, F.col("nxt") == F.col("__r"), "left")
             .agg(F.count("*").alias("open"), F.count("__r").alias("movable"))
             .first())
    return probe["open"] == 0 or probe["movable"] == 0


def walk_to_end(steps: DataFrame) -> DataFrame:
    """Resolve walks without recording paths.

    ``steps`` has ``id`` (long), ``nxt`` (the successor, NULL when the walk
    stops at this node) and ``end`` (the status when it stops: for example
    ``ok``, or ``ambiguous`` when the node has no single successor).
    Returns ``id, final, hops, status``: ``final`` is the node where the walk
    stopped (NULL unless the status is ``ok``), ``hops`` the number of edges
    followed, and ``status`` the stopping node's ``end`` or ``cycle`` (with
    NULL ``hops``).

    A walk of length ``L`` resolves within ``ceil(log2(L)) + 1`` rounds and
    no terminating walk is longer than the number of nodes, so nodes still
    open after that many rounds lie on or lead into a cycle. The loop also
    stops early once no open node's immediate successor is resolved: from
    then on none can resolve. Each round is one join and one checkpoint.
    """
    base = steps.select("id", "nxt", "end")
    state = base.select(
        "id", "nxt",
        F.col("nxt").alias("jump"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("long").alias("hops"),
        F.when(F.col("nxt").isNull() & (F.col("end") == "ok"), F.col("id")).alias("final"),
        F.when(F.col("nxt").isNull(), F.col("end")).alias("status"))
    state = materialize(state)
    total = state.count()
    bound = max(1, math.ceil(math.log2(total + 1))) + 1
    for _ in range(bound):
        if _settled(state):
            break
        # One join over all nodes: resolved nodes have no jump and pass through unchanged,
        # so the partitioning stays that of one join instead of growing with a union.
        tgt = state.select(F.col("id").alias("__t"), F.col("jump").alias("__tj"), F.col("hops").alias("__th"),
                           F.col("final").alias("__tf"), F.col("status").alias("__ts"))
        j = state.join(tgt, F.col("jump") == F.col("__t"), "left")
        is_open = F.col("status").isNull()
        state = materialize(j.select(
            "id", "nxt",
            F.when(is_open & F.col("__ts").isNull(), F.col("__tj")).alias("jump"),
            F.when(is_open, F.col("hops") + F.col("__th")).otherwise(F.col("hops")).alias("hops"),
            F.when(is_open, F.col("__tf")).otherwise(F.col("final")).alias("final"),
            F.when(is_open, F.col("__ts")).otherwise(F.col("status")).alias("status")))
    cyc = F.col("status").isNull()
    return state.select("id", "final",
                        F.when(cyc, F.lit(None)).otherwise(F.col("hops")).cast("int").alias("hops"),
                        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"))


def walk_paths(steps: DataFrame) -> DataFrame:
    """Resolve walks and record the nodes visited.

    Same input as ``walk_to_end``. Returns ``id, path, status`` where
    ``path`` lists the nodes after ``id`` in walk order, ending with the
    stopping node; for ``cycle`` rows it is cut just before the first repeated
    node, so it holds the nodes that lead into the cycle and the cycle itself.
    Meant for trees, whose paths are short; replacement chains of unknown
    length use ``walk_to_end``.
    """
    empty = F.array().cast("array<bigint>")
    state = steps.select(
        "id",
        F.col("nxt").alias("jump"),
        F.when(F.col("nxt").isNull(), empty).otherwise(F.array(F.col("nxt"))).alias("path"),
        F.when(F.col("nxt").isNull(), F.col("end"))
        .when(F.col("nxt") == F.col("id"), F.lit("cycle")).alias("status"))
    state = materialize(state)
    total = state.count()
    bound = max(1, math.ceil(math.log2(total + 1))) + 1
    for _ in range(bound):
        if state.where(F.col("status").isNull()).isEmpty():
            break
        tgt = state.select(F.col("id").alias("__t"), F.col("jump").alias("__tj"),
                           F.col("path").alias("__tp"), F.col("status").alias("__ts"))
        j = state.join(tgt, F.col("jump") == F.col("__t"), "left")
        is_open = F.col("status").isNull()
        newpath = F.concat(F.col("path"), F.col("__tp"))
        looped = F.array_contains(newpath, F.col("id")) | (F.size(F.array_distinct(newpath)) < F.size(newpath))
        state = materialize(j.select(
            "id",
            F.when(is_open & F.col("__ts").isNull(), F.col("__tj")).alias("jump"),
            F.when(is_open, newpath).otherwise(F.col("path")).alias("path"),
            F.when(~is_open, F.col("status"))
            .when(looped | (F.col("__ts") == "cycle"), F.lit("cycle"))
            .otherwise(F.col("__ts")).alias("status")))
    state = state.withColumn("status", F.coalesce(F.col("status"), F.lit("cycle")))
    at = F.array_position(F.col("path"), F.col("id"))
    cut = F.when(at > 0, F.slice(F.col("path"), F.lit(1), at - 1)).otherwise(F.col("path"))
    trimmed = F.when(F.col("status") == "cycle", _dedupe_prefix(cut)).otherwise(F.col("path"))
    return state.select("id", trimmed.alias("path"), "status")


def _dedupe_prefix(path):
    """The prefix of ``path`` before the first element that repeats an earlier one."""
    firsts = F.transform(path, lambda x, i: F.array_position(path, x) - 1 == i)
    stop = F.array_position(firsts, F.lit(False))
    return F.when(stop == 0, path).otherwise(F.slice(path, 1, stop - 1))


def parent_steps(pages: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """Walk steps up the page tree: parent 0 or NULL ends ``ok``, a missing parent ends ``orphan``."""
    ids = pages.select(F.col(id_col).alias("__pid")).distinct()
    p = pages.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).distinct()
    j = p.join(ids, F.col("parent") == F.col("__pid"), "left")
    root = F.col("parent").isNull() | (F.col("parent") == 0)
    return j.select(
        "id",
        F.when(~root & F.col("__pid").isNotNull(), F.col("parent")).alias("nxt"),
        F.when(root, F.lit("ok")).when(F.col("__pid").isNull(), F.lit("orphan")).alias("end"))


def breadcrumbs(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Ancestor path of every page from the topmost ancestor down to the page itself.

    ``status`` is ``ok``, ``orphan`` (an ancestor's parent is not a page; the
    missing id is not listed) or ``cycle`` (path and depth NULL).
    """
    w = walked if walked is not None else walk_paths(parent_steps(pages))
    path = F.concat(F.reverse(F.col("path")), F.array(F.col("id")))
    cyc = F.col("status") == "cycle"
    return w.select("id",
                    F.when(~cyc, path).alias("path"),
                    F.when(~cyc, F.size("path")).cast("int").alias("depth"),
                    "status")


def subtree_sizes(pages: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Descendants, live descendants and the depth below every page.

    Counts come from exploding each page's ancestor list with the distance
    to each ancestor and aggregating per ancestor (partial aggregation keeps a
    large subtree from landing in one task). Pages on or below a parent cycle
    get NULLs and are not counted for anyone.
    """
    w = walked if walked is not None else walk_paths(parent_steps(pages))
    live = pages.select(F.col("id"), ((F.col("published") == 1) & (F.col("deleted") == 0)).alias("live"))
    anc = (w.where(F.col("status") != "cycle").join(live, "id")
           .select("live", F.posexplode("path").alias("pos", "ancestor")))
    per = (anc.groupBy("ancestor")
           .agg(F.count("*").alias("descendants"),
                F.count_if(F.col("live")).alias("live_descendants"),
                F.max(F.col("pos") + 1).alias("max_depth")))
    j = w.select("id", "status").join(per, F.col("id") == F.col("ancestor"), "left")
    ok = F.col("status") != "cycle"
    return j.select("id",
                    F.when(ok, F.coalesce("descendants", F.lit(0))).cast("long").alias("descendants"),
                    F.when(ok, F.coalesce("live_descendants", F.lit(0))).cast("long").alias("live_descendants"),
                    F.when(ok, F.coalesce("max_depth", F.lit(0))).cast("int").alias("max_depth"))


def rank_within(df: DataFrame, group: list[str], order: list, name: str = "position") -> DataFrame:
    """1-based rank of each row inside its group by ``order``.

    Ranks come from one range-partitioned global numbering minus the
    group's first number, so a group holding a large share of the rows is
    spread over many tasks instead of one window partition.
    """
    from contentlake.operators.ids import append_ids
    numbered = append_ids(df, [F.col(g) for g in group] + list(order), 0, "__gpos")
    first = numbered.groupBy(*group).agg(F.min("__gpos").alias("__first"))
    return (numbered.join(first, group)
            .withColumn(name, (F.col("__gpos") - F.col("__first") + 1).cast("int"))
            .drop("__gpos", "__first"))


def menu_tree(pages: DataFrame, max_depth: int = 4, include_hidden: bool = False) -> DataFrame:
    """Menu entries below each shown root page (parent 0) down to ``max_depth``.

    A page is shown when published, not deleted and (unless
    ``include_hidden``) not hidden; a page not shown hides its subtree.
    ``position`` ranks shown siblings by menu index then id, and
    ``sort_path`` lists positions from depth 1 down, so sorting by it gives
    menu order. Built level by level: one join per depth.
    """
    shown = (F.col("published") == 1) & (F.col("deleted") == 0)
    if not include_hidden:
        shown = shown & ~F.coalesce(F.col("hidemenu") == 1, F.lit(False))
    visible = pages.where(shown).select("id", "parent", "menuindex").where(F.col("parent").isNotNull())
    ranked = rank_within(visible, ["parent"], [F.col("menuindex").asc_nulls_first(), F.col("id")])
    ranked = materialize(ranked.select("id", "parent", "position"))
    roots = visible.where(F.col("parent") == 0).select(F.col("id").alias("root_id")).distinct()
    level = (ranked.join(roots, F.col("parent") == F.col("root_id"))
             .select("root_id", F.col("id").alias("page_id"), F.col("parent").alias("parent_id"),
                     F.lit(1).alias("depth"), F.array(F.col("position")).alias("sort_path"),
                     "position"))
    out = level
    for d in range(2, max_depth + 1):
        nxt = ranked.select(F.col("id").alias("__c"), F.col("parent").alias("__p"), F.col("position").alias("__pos"))
        level = (level.join(nxt, F.col("page_id") == F.col("__p"))
                 .select("root_id", F.col("__c").alias("page_id"), F.col("page_id").alias("parent_id"),
                         F.lit(d).alias("depth"),
                         F.concat(F.col("sort_path"), F.array(F.col("__pos"))).alias("sort_path"),
                         F.col("__pos").alias("position")))
        out = out.unionByName(level)
    return out.select("root_id", "page_id", "parent_id", F.col("depth").cast("int").alias("depth"),
                      F.col("position").cast("int").alias("position"), "sort_path")


def orphaned_subtrees(pages: DataFrame) -> DataFrame:
    """Pages cut off from a live root: below a missing parent or below a deleted page.

    One row per such page: ``reason`` is ``missing_parent`` when its chain
    ends at a page id that does not exist (``missing_parent`` holds that id),
    else ``deleted_ancestor``; ``deleted_ancestor`` is the nearest deleted
    page above it (NULL if none); ``descendants`` its subtree size. Pages on
    or below a parent cycle are left out. The parent walk runs once for the
    paths and the subtree sizes.
    """
    walked = materialize(walk_paths(parent_steps(pages)))
    crumbs = breadcrumbs(pages, walked).where(F.col("status") != "cycle")
    sizes = subtree_sizes(pages, walked).select("id", "descendants")
    dead = pages.where(F.col("deleted") == 1).select(F.col("id").alias("anc")).distinct()
    above = (crumbs.select("id", F.posexplode("path").alias("pos", "anc")).where(F.col("anc") != F.col("id"))
             .join(dead, "anc")
             .groupBy("id").agg(F.max_by("anc", "pos").alias("deleted_ancestor")))
    tops = pages.select(F.col("id").alias("__top"), F.col("parent").alias("__top_parent"))
    x = (crumbs.withColumn("__top", F.col("path")[0]).join(tops, "__top", "left")
         .join(above, "id", "left").join(sizes, "id", "left"))
    orphan = F.col("status") == "orphan"
    return (x.where(orphan | F.col("deleted_ancestor").isNotNull())
            .select("id", F.when(orphan, F.lit("missing_parent")).otherwise(F.lit("deleted_ancestor")).alias("reason"),
                    F.when(orphan, F.col("__top_parent")).alias("missing_parent"), "deleted_ancestor",
                    "descendants"))
