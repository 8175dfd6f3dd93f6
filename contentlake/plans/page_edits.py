"""Creating and updating pages from page definitions, as whole tables of requests.

A definition carries a page's alias (with its app namespace), the alias of
its menu parent, its menu index and visibility, title, description, intro,
body, and its metadata attributes (UID, app UID, replaced alias). Creation
rejects aliases that already exist, takes the parent by alias (an unknown
parent gives the root) and inherits the parent's published flag, template
and document groups; it writes page, attribute and group rows and sets the
new pages' privacy flags. Updates match pages by UID, overwrite fields and
attributes, re-parent and undelete, leaving template, published flag and
groups alone.

Definitions whose parent is defined in the same batch are created level by
level, parents first, so a child finds its parent among the pages.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentlake.functions.text import name_key
from contentlake.functions.uids import clean_uid
from contentlake.operators.attributes import PAGE_ATTRIBUTES, name_dictionary
from contentlake.operators.hierarchy import walk_paths
from contentlake.operators.ids import append_ids, max_value
from contentlake.plans.access import page_privacy_flags
from contentlake.plans.catalog import pages_with_attributes
from contentlake.schemas import DOCUMENT_GROUPS, SITE_CONTENT, SITE_TMPLVAR_CONTENTVALUES
from contentlake.session import materialize

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()

PAGE_DEFINITION = T.StructType([T.StructField(n, t) for n, t in (
    ("alias", S), ("parent_alias", S), ("menu_index", I), ("menu_visible", B), ("name", S),
    ("description", S), ("intro", S), ("contents", S), ("uid", S), ("app_uid", S), ("replace_alias", S))])

# Definition fields that may be long.
DEFINITION_TEXTS = ("name", "description", "intro", "contents")

# Definition fields stored as page attributes, by attribute column name.
DEFINITION_ATTRIBUTES = {"uid": "uid", "app_uid": "app_uid", "replace_alias": "replace_alias"}


def _attribute_ids(tmplvars: DataFrame) -> DataFrame:
    """``column, tmplvarid`` of the page attributes (highest id per stored name)."""
    names = F.create_map(*[F.lit(x) for kv in PAGE_ATTRIBUTES.items() for x in kv])
    return (name_dictionary(tmplvars).where(F.col("name").isin(list(PAGE_ATTRIBUTES)))
            .select(names[F.col("name")].alias("column"), F.col("tmplvar_id").alias("tmplvarid")))


def attribute_rows(rows: DataFrame, tmplvars: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``contentid, tmplvarid, value`` for the given columns of ``rows`` (``id`` plus those columns)."""
    stacked = rows.select(
        F.col("id").alias("contentid"),
        F.explode(F.array(*[F.struct(F.lit(attr).alias("column"), F.col(src).alias("value"))
                            for src, attr in columns.items()])).alias("a"))
    stacked = stacked.select("contentid", "a.column", "a.value").where(F.col("value").isNotNull())
    return stacked.join(F.broadcast(_attribute_ids(tmplvars)), "column").select("contentid", "tmplvarid", "value")


def batch_parents(defs: DataFrame) -> DataFrame:
    """Each definition's parent inside the batch and its topmost ancestor there.

    Returns ``def_no, parent_def`` (NULL when the parent alias names no
    definition of the batch), ``top_def`` (the ancestor whose parent is
    outside the batch; itself when ``parent_def`` is NULL) and ``status``
    (``ok``, or ``cycle`` for definitions on or below a parent cycle).
    Parent pointers are walked with pointer doubling.
    """
    d = defs.select("def_no", name_key(F.col("alias")).alias("__k"), name_key(F.col("parent_alias")).alias("__pk"))
    by_alias = d.groupBy("__k").agg(F.min("def_no").alias("parent_def"))
    steps = (d.join(by_alias.withColumnRenamed("__k", "__pk"), "__pk", "left")
             .select(F.col("def_no").alias("id"),
                     F.when(F.col("parent_def") != F.col("def_no"), F.col("parent_def")).alias("nxt"),
                     F.when(F.col("parent_def") == F.col("def_no"), F.lit("cycle")).otherwise(F.lit("ok")).alias("end")))
    steps = materialize(steps)
    w = walk_paths(steps)
    return (w.join(steps.select(F.col("id"), F.col("nxt").alias("parent_def")), "id")
            .select(F.col("id").alias("def_no"), "parent_def",
                    F.when(F.col("status") == "ok", F.coalesce(F.try_element_at(F.col("path"), F.lit(-1)), F.col("id")))
                    .alias("top_def"), "status"))


def create_pages(tables: dict[str, DataFrame], definitions: DataFrame, root_id: int = 0,
                 default_template: int = 1) -> dict[str, DataFrame]:
    """Create pages from definitions.

    Rejected (with ``reason``): a missing alias, an alias that a page or an
    earlier definition already has, or a parent cycle within the batch. A
    definition whose parent is another definition of the batch goes under
    that new page and, like its parent, inherits what the topmost such
    ancestor inherits from its own parent. Returns the new ``site_content``,
    ``site_tmplvar_contentvalues`` and ``document_groups`` tables, the
    ``created`` page rows and ``rejected``.
    """
    from contentlake.plans.pages import inherit_from_parent
    defs = append_ids(definitions.select(*PAGE_DEFINITION.fieldNames()),
                      [name_key(F.col("alias")).asc_nulls_first(), F.col("name").asc_nulls_first(),
                       F.col("contents").asc_nulls_first(), F.col("parent_alias").asc_nulls_first()], 0, "def_no")
    # Texts are kept aside until each new page is complete, so they move only once more.
    texts = defs.select("def_no", *DEFINITION_TEXTS)
    short = defs.drop(*DEFINITION_TEXTS)
    k = name_key(F.col("alias"))
    existing = tables["site_content"].select(name_key(F.col("alias")).alias("__k")).distinct()
    first = short.groupBy(k.alias("__k")).agg(F.min("def_no").alias("__first"))
    x = (short.withColumn("__k", k).join(first, "__k", "left")
         .join(existing.withColumn("__taken", F.lit(True)), "__k", "left"))
    reason = (F.when(F.col("__k").isNull() | (F.col("__k") == ""), F.lit("missing_alias"))
              .when(F.col("__taken"), F.lit("alias_exists"))
              .when(F.col("def_no") != F.col("__first"), F.lit("alias_repeated")))
    x = materialize(x.withColumn("reason", reason))
    valid = x.where(F.col("reason").isNull()).select("def_no", "alias", "parent_alias")
    tree = batch_parents(valid)
    x = x.join(tree, "def_no", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("status") == "cycle", F.lit("parent_cycle"))))
    x = materialize(x)
    rejected = x.where(F.col("reason").isNotNull()).join(texts, "def_no").select(*PAGE_DEFINITION.fieldNames(), "reason")
    ok = x.where(F.col("reason").isNull())

    pages, values, links = tables["site_content"], tables["site_tmplvar_contentvalues"], tables["document_groups"]
    start = max_value(pages, "id")
    ids = append_ids(ok.select("def_no"), ["def_no"], start, "id")
    tops = ok.where(F.col("top_def") == F.col("def_no")).select("def_no", F.col("parent_alias").alias("request_alias"))
    inherited = inherit_from_parent({"site_content": pages, "document_groups": links}, tops,
                                    root_id, default_template, keep=["def_no"])
    inherited = inherited.select(F.col("def_no").alias("top_def"), F.col("parent_id").alias("__outer_parent"),
                                 "published", "template", "groups")
    parent_ids = ids.select(F.col("def_no").alias("parent_def"), F.col("id").alias("__inner_parent"))
    numbered = materialize(
        ok.join(ids, "def_no").join(inherited, "top_def").join(parent_ids, "parent_def", "left")
        .withColumn("parent_id", F.coalesce("__inner_parent", "__outer_parent")))

    attr = attribute_rows(numbered, tables["site_tmplvars"], DEFINITION_ATTRIBUTES)
    attr = append_ids(attr, ["contentid", "tmplvarid"], max_value(values, "id"), "id")
    group_rows = numbered.select(F.col("id").alias("document"), F.explode("groups").alias("document_group"))
    group_rows = append_ids(group_rows, ["document", "document_group"], max_value(links, "id"), "id")
    new_links = group_rows.select(*DOCUMENT_GROUPS.fieldNames())

    new_ids = numbered.select("id", F.lit(0).alias("privateweb"), F.lit(0).alias("privatemgr"))
    flags = page_privacy_flags(new_ids, new_links, tables["documentgroup_names"]).select("id", "privateweb", "privatemgr")
    now = F.unix_seconds(F.current_timestamp())
    created = numbered.join(flags, "id").join(texts, "def_no").select(
        "id", F.col("parent_id").alias("parent"), "alias", F.col("name").alias("pagetitle"), "description",
        F.col("intro").alias("introtext"), F.col("contents").alias("content"), "template",
        F.coalesce("menu_index", F.lit(0)).alias("menuindex"),
        F.when(F.coalesce("menu_visible", F.lit(True)), 0).otherwise(1).alias("hidemenu"),
        "published", F.lit(0).alias("deleted"), "privateweb", "privatemgr",
        now.alias("createdon"), F.lit(0).cast("long").alias("editedon"),
        F.lit(0).cast("long").alias("createdby"), F.lit(0).cast("long").alias("editedby"))
    created = created.select(*[F.col(f.name).cast(f.dataType) for f in SITE_CONTENT])
    return {"site_content": pages.unionByName(created),
            "site_tmplvar_contentvalues": values.unionByName(attr.select(*SITE_TMPLVAR_CONTENTVALUES.fieldNames())),
            "document_groups": links.unionByName(new_links),
            "created": created, "rejected": rejected}


UPDATED_FIELDS = {"name": "pagetitle", "description": "description", "intro": "introtext",
                  "contents": "content", "menu_index": "menuindex", "alias": "alias"}


def update_pages(tables: dict[str, DataFrame], definitions: DataFrame) -> dict[str, DataFrame]:
    """Update the pages whose UID a definition names.

    The UID compares trimmed and case-insensitively; a UID carried by no page
    or by several is rejected. Fields and attributes are overwritten (a NULL
    field keeps the stored value), the page moves under the page with the
    parent alias (an unknown parent keeps the current one) and is undeleted.
    Returns the new ``site_content`` and ``site_tmplvar_contentvalues``, the
    ``updated`` page rows and ``rejected``.
    """
    fields = PAGE_DEFINITION.fieldNames()
    defs = definitions.select(*[F.col(c).alias(f"d_{c}") for c in fields]).withColumn(
        "__uid", clean_uid(F.col("d_uid")))
    catalog = pages_with_attributes(tables, ["id"]).select("id", clean_uid(F.col("uid")).alias("__uid"))
    owners = catalog.where(F.col("__uid").isNotNull()).groupBy("__uid").agg(
        F.count("*").alias("__n"), F.min("id").alias("__page"))
    repeats = defs.groupBy("__uid").agg(F.count("*").alias("__defs"))
    j = defs.join(repeats, "__uid", "left").join(owners, "__uid", "left")
    reason = (F.when(F.col("__uid").isNull(), F.lit("invalid_uid"))
              .when(F.col("__defs") > 1, F.lit("repeated_uid"))
              .when(F.col("__n").isNull(), F.lit("not_found"))
              .when(F.col("__n") > 1, F.lit("ambiguous")))
    j = j.withColumn("reason", reason)
    rejected = j.where(F.col("reason").isNotNull()).select(*[F.col(f"d_{c}").alias(c) for c in fields], "reason")
    ok = j.where(F.col("reason").isNull()).select(F.col("__page").alias("__id"), *[f"d_{c}" for c in fields])

    pages = tables["site_content"]
    parents = (pages.select(name_key(F.col("alias")).alias("__pk"), F.col("id").alias("__pid"))
               .groupBy("__pk").agg(F.count("*").alias("__pn"), F.min("__pid").alias("__pid"))
               .where(F.col("__pn") == 1).drop("__pn"))
    ok = ok.join(parents, name_key(F.col("d_parent_alias")) == F.col("__pk"), "left")
    upd = pages.join(ok, F.col("id") == F.col("__id"), "left")
    hit = F.col("__id").isNotNull()
    sel = []
    for f in SITE_CONTENT:
        c = f.name
        src = next((d for d, s in UPDATED_FIELDS.items() if s == c), None)
        if src is not None:
            sel.append(F.when(hit, F.coalesce(F.col(f"d_{src}").cast(f.dataType), F.col(c)))
                       .otherwise(F.col(c)).alias(c))
        elif c == "hidemenu":
            sel.append(F.when(hit & F.col("d_menu_visible").isNotNull(),
                              F.when(F.col("d_menu_visible"), 0).otherwise(1)).otherwise(F.col(c)).alias(c))
        elif c == "parent":
            sel.append(F.when(hit, F.coalesce(F.col("__pid"), F.col(c))).otherwise(F.col(c)).alias(c))
        elif c == "deleted":
            sel.append(F.when(hit, F.lit(0)).otherwise(F.col(c)).alias(c))
        elif c == "editedon":
            sel.append(F.when(hit, F.unix_seconds(F.current_timestamp())).otherwise(F.col(c)).alias(c))
        else:
            sel.append(F.col(c))
    new_pages = upd.select(*sel)

    values = tables["site_tmplvar_contentvalues"]
    new_attr = attribute_rows(ok.withColumnRenamed("__id", "id"), tables["site_tmplvars"],
                               {"d_app_uid": "app_uid", "d_replace_alias": "replace_alias"})
    keys = new_attr.select("contentid", "tmplvarid").distinct()
    kept = values.join(keys, ["contentid", "tmplvarid"], "left_anti")
    new_attr = append_ids(new_attr, ["contentid", "tmplvarid"], max_value(values, "id"), "id")
    new_values = kept.unionByName(new_attr.select(*SITE_TMPLVAR_CONTENTVALUES.fieldNames()))
    updated = new_pages.join(ok.select(F.col("__id").alias("id")), "id", "left_semi")
    return {"site_content": new_pages, "site_tmplvar_contentvalues": new_values, "updated": updated,
            "rejected": rejected}
