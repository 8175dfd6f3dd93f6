"""Installing a new release of the apps' pages on a site.

A release holds the definitions of all pages that apps own. Pages match by
UID. New ones are created, known ones updated, and pages that the release
dropped are deleted, except for pages whose own flag turns updates off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import name_key
from contentlake.functions.uids import clean_uid
from contentlake.operators.hierarchy import walk_to_end
from contentlake.operators.ids import append_ids, max_value
from contentlake.plans.catalog import do_update_flag, pages_with_attributes
from contentlake.plans.page_edits import attribute_rows
from contentlake.plans.pages import pages_for_app
from contentlake.session import materialize
from contentlake.sources.sinks import write_table

# What a new page takes from its parent, and its values at the root. Privacy flags follow from the groups, which are the parent's too.
INHERITED = {"published": 0, "template": 1, "privateweb": 0, "privatemgr": 0}


def plan_install(tables: dict[str, DataFrame], release: DataFrame) -> DataFrame:
    """What happens to each page of the release and of the site's apps.

    ``release`` has the columns of ``page_export.page_definitions``, one row per
    UID. Returns ``uid, id`` (of the page, new ones get
    new numbers), ``action`` (``create``, ``update``, ``delete``, ``keep`` or
    ``reject``), ``reason`` of a rejection (``alias_on_site``, or
    ``alias_repeated`` if a new page with a lower UID has the alias), and ``parent``
    and ``parent_alias`` of created and updated pages: the only page that has the
    parent's alias after the install, NULL for the root.

    Of site pages that share a UID the lowest id is the page; the others, and
    pages without a valid UID, only hold their aliases.
    """
    site = materialize(pages_with_attributes(tables, ["id", "alias"]).select(
        "id", name_key(F.col("alias")).alias("k"), clean_uid(F.col("uid")).alias("uid"), do_update_flag(F.col("do_update")).alias("updates")))
    known = site.where("uid is not null").groupBy("uid").agg(F.min("id").alias("id"), F.min_by("updates", "id").alias("updates"))
    owned = pages_for_app(tables).select(F.col("page_id").alias("id"), F.lit(True).alias("owned")).distinct()
    defined = release.select(F.col("id").alias("uid"), name_key(F.col("alias_with_namespace")).alias("k"),
                             name_key(F.col("menu_parent_page_alias")).alias("parent_alias"), F.lit(True).alias("released"))
    pages = materialize(defined.join(known, "uid", "full").join(owned, "id", "left").where("released or owned"))

    new = F.col("id").isNull()
    taken = site.where("k != ''").select("k", F.lit(True).alias("taken")).distinct()
    first = pages.where(new & (F.col("k") != "")).groupBy("k").agg(F.min("uid").alias("first"))
    reason = F.when(new & F.col("taken"), "alias_on_site").when(new & (F.col("uid") != F.col("first")), "alias_repeated")
    action = (F.when(F.col("reason").isNotNull(), "reject").when(new, "create").when(~F.col("updates"), "keep")
              .when(F.col("released"), "update").otherwise("delete"))
    pages = pages.join(taken, "k", "left").join(first, "k", "left").withColumn("reason", reason).withColumn("action", action)
    pages = materialize(pages.select("uid", "id", "k", "parent_alias", "action", "reason"))

    # Attributes and group links may be left of pages that are gone; a new page must not come upon them.
    last = max(max_value(site, "id"), max_value(tables["site_tmplvar_contentvalues"], "contentid"), max_value(tables["document_groups"], "document"))
    numbered = append_ids(pages.where("action = 'create'").select("uid"), ["uid"], last, "new_id")
    pages = materialize(pages.join(numbered, "uid", "left").withColumn("id", F.coalesce("id", "new_id")).drop("new_id"))
    written = pages.where("action in ('create', 'update')")
    aliases = site.select("id", "k").join(written, "id", "left_anti").unionByName(written.select("id", "k"))
    parents = (aliases.where("k != ''").groupBy(F.col("k").alias("parent_alias")).agg(F.count("*").alias("n"), F.min("id").alias("parent"))
               .where("n = 1").drop("n"))
    placed = written.select("uid", "parent_alias").join(parents, "parent_alias")
    return materialize(pages.drop("k", "parent_alias").join(placed, "uid", "left"))


def inherited_from(plan: DataFrame, last_id: int) -> DataFrame:
    """``id, heir_of``: the site page that each new page inherits from, over new pages between them.

    NULL for new pages below the root and in or below a loop of new pages. Ids above ``last_id`` are new.
    """
    new = plan.where("action = 'create'").select("id", "parent")
    ends = walk_to_end(new.select("id", F.when(F.col("parent") > last_id, F.col("parent")).alias("nxt"), F.lit("ok").alias("end")))
    return ends.select("id", "final").join(new.select(F.col("id").alias("final"), F.col("parent").alias("heir_of")), "final", "left").drop("final")


def install_pages(tables: dict[str, DataFrame], release: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Install a release: the plan with each page's ``published`` flag afterwards, and the site's new tables.

    Updated pages are overwritten, moved and undeleted, and keep their
    published flag, template and document groups. New pages take these from
    their parent, at the root they are unpublished and have no groups.
    Dropped pages are marked as deleted. Page columns that the site's table
    lacks are left out.
    """
    site, values, links = (tables[n] for n in ("site_content", "site_tmplvar_contentvalues", "document_groups"))
    plan = plan_install(tables, release)
    heirs = materialize(inherited_from(plan, max_value(site, "id")))
    definitions = release.select(F.col("id").alias("uid"), F.struct(*[c for c in release.columns if c != "id"]).alias("page"))
    edits = plan.where("action in ('create', 'update', 'delete')").select("uid", F.col("id").alias("edited"), "action", F.col("parent").alias("new_parent"))
    edits = edits.join(definitions, "uid", "left")

    now = F.unix_seconds(F.current_timestamp())
    written = {"parent": F.coalesce("new_parent", F.lit(0)), "alias": F.col("page.alias_with_namespace"), "pagetitle": F.col("page.name"),
               "description": F.col("page.description"), "introtext": F.col("page.intro"), "content": F.col("page.contents"),
               "menuindex": F.coalesce(F.col("page.menu_index").try_cast("int"), F.lit(0)), "hidemenu": F.when(F.col("page.menu_visible"), 0).otherwise(1),
               "deleted": F.lit(0), "editedon": now}
    action = F.col("action")
    removed = {"deleted": F.lit(1)}

    def edited(name: str) -> Column:
        return (F.when(action == "update", written.get(name, F.col(name))).when(action == "delete", removed.get(name, F.col(name)))
                .otherwise(F.col(name)))

    stored = (site.join(edits.where("action != 'create'"), F.col("id") == F.col("edited"), "left")
              .select([edited(f.name).cast(f.dataType).alias(f.name) for f in site.schema]))

    inherited = [c for c in INHERITED if c in site.columns]
    above = site.select(F.col("id").alias("heir_of"), F.struct(*inherited).alias("above"))
    first = {**written, "id": F.col("edited"), "createdon": now, **{c: F.coalesce(f"above.{c}", F.lit(INHERITED[c])) for c in inherited}}
    created = (edits.where("action = 'create'").join(heirs, F.col("edited") == F.col("id")).drop("id").join(above, "heir_of", "left")
               .select([first.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in site.schema]))
    pages = materialize(stored.unionByName(created))

    # Attributes of the release take the places of the stored ones; only new pages get a UID.
    owned = edits.where("action != 'delete'").select(
        F.col("edited").alias("id"), F.when(action == "create", F.col("uid")).alias("uid"), F.col("page.app_oid").alias("app_uid"),
        F.coalesce("page.replaces_page_alias", F.lit("")).alias("replace_alias"))
    rows = attribute_rows(owned, tables["site_tmplvars"], {c: c for c in ("uid", "app_uid", "replace_alias")})
    places = values.groupBy("contentid", "tmplvarid").agg(F.min("id").alias("id"))
    rows = materialize(rows.join(places, ["contentid", "tmplvarid"], "left").where("id is not null or value != ''"))
    added = append_ids(rows.where("id is null").drop("id"), ["contentid", "tmplvarid"], max_value(values, "id"))
    attributes = (values.join(rows, ["contentid", "tmplvarid"], "left_anti").select(values.columns)
                  .unionByName(rows.where("id is not null").select(values.columns)).unionByName(added.select(values.columns)))

    groups = links.select(F.col("document").alias("heir_of"), "document_group").distinct()
    shared = heirs.join(groups, "heir_of").select(F.col("id").alias("document"), "document_group")
    shared = append_ids(shared, ["document", "document_group"], max_value(links, "id"))

    published = pages.select("id", "published")
    return plan.join(published, "id", "left"), {
        "site_content": pages, "site_tmplvar_contentvalues": attributes, "document_groups": links.unionByName(shared.select(links.columns))}


def write_installed_pages(tables: dict[str, DataFrame], release: DataFrame, target: str) -> DataFrame:
    """Install a release and write the site's new tables and the ``rejected`` pages below ``target``; returns the plan."""
    plan, after = install_pages(tables, release)
    rejected = plan.where("action = 'reject'").select("uid", "reason")
    for name, table in {**after, "rejected": rejected}.items():
        write_table(table, f"{target}/{name}", "overwrite")
    return plan
