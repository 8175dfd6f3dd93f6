"""Migration of the legacy page tables into the platform's page table.

The legacy site keeps pages as attribute-value rows keyed by integer ids; the
platform keys pages by 128-bit UID and refers to parents, replaced pages,
templates and users by UID. ``migrate_pages`` builds the 20-column platform
page table in one pass of joins, after resolving every reference against all
legacy pages (excluded ones included), and reports the pages it leaves out.

The body rewrites and app-alias remap that bring a legacy snapshot up to date
before the migration are ``rewrite_content``, ``remap_app_aliases`` and
``upgrade_tables``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import (LEGACY_BODY_RULES, Rule, apply_rules,
                                        escape_markup, name_key, route_content)
from contentlake.functions.uids import ZERO_UID, clean_uid
from contentlake.operators.attributes import name_dictionary
from contentlake.plans.catalog import (CATALOG_TABLES, alias_index, do_update_flag,
                                       pages_with_attributes, reference_key, split_position)
from contentlake.session import materialize
from contentlake.sources.tables import read_tables

# Layout file markers in template bodies and the platform template each one
# becomes, in the order they are tested.
TEMPLATE_RULES: tuple[tuple[str, str], ...] = (
    ("desk.shell.html", "0x11aa0000000000000000000000000001"),
    ("desk.shell.mobile.html", "0x11aa0000000000000000000000000002"),
    ("grid.classic.html", "0x11aa0000000000000000000000000003"),
    ("admin.panel.html", "0x11aa0000000000000000000000000004"),
    ("droid.touch.html", "0x11aa0000000000000000000000000005"),
    ("embed.frame.html", "0x11aa0000000000000000000000000006"),
)

# Page titles that are service pages of the old site and are not migrated.
EXCLUDED_TITLES = ("index", "login", "service", "not-found")

# Apps whose pages the platform ships itself.
EXCLUDED_APPS = ("base.Core", "base.ActionTest", "base.CmsBridge")

# Bodies replaced by alias: the login page gets the platform's login widget,
# the not-found page loses its body.
BODY_OVERRIDES: tuple[tuple[str, str | None], ...] = (
    ("login", '{"widget_type":"LoginPrompt"}'),
    ("not-found", None),
)


#: Pages whose bodies meet in one task, about; more pages make more tasks than the session's shuffle partitions.
PAGES_A_TASK = 50_000


@dataclass(frozen=True)
class MigrationOptions:
    excluded_titles: Sequence[str] = EXCLUDED_TITLES
    excluded_apps: Sequence[str] = EXCLUDED_APPS
    body_overrides: Sequence[tuple[str, str | None]] = BODY_OVERRIDES
    template_rules: Sequence[tuple[str, str]] = TEMPLATE_RULES
    extra: dict = field(default_factory=dict)


def classify_rules(text: Column, rules: Sequence[tuple[str, str]], case_insensitive: bool = True) -> Column:
    """Value of the first rule whose marker occurs in the text; NULL when none does."""
    probe = F.lower(text) if case_insensitive else text
    out = None
    for marker, value in rules:
        m = marker.lower() if case_insensitive else marker
        cond = probe.contains(m)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def classify_templates(tables: dict[str, DataFrame],
                       rules: Sequence[tuple[str, str]] = TEMPLATE_RULES) -> DataFrame:
    """Target template UID of each layout template, with the number of pages using it."""
    t = tables["site_templates"]
    counts = tables["site_content"].groupBy(F.col("template").alias("id")).agg(F.count("*").alias("pages"))
    return (t.join(counts, "id", "left")
            .select("id", "templatename",
                    classify_rules(F.col("content"), rules).alias("template_oid"),
                    F.coalesce("pages", F.lit(0)).cast("long").alias("pages")))


def run_classify_templates(spark: SparkSession, root: str) -> DataFrame:
    return classify_templates(read_tables(spark, root, ("site_templates", "site_content")))


def manager_oids(cms_users: DataFrame, platform_users: DataFrame) -> DataFrame:
    """``mgr_id, oid``: manager account id -> platform user oid, matched by username.

    Names compare trimmed and case-insensitively; several platform users with
    the name give the smallest oid.
    """
    mgr = (cms_users.where(F.col("realm") == "mgr")
           .select(F.col("id").alias("mgr_id"), name_key(F.col("username")).alias("k")).distinct())
    plat = (platform_users.select(name_key(F.col("username")).alias("k"), F.lower("oid").alias("oid"))
            .groupBy("k").agg(F.min("oid").alias("oid")))
    return mgr.join(plat, "k").groupBy("mgr_id").agg(F.min("oid").alias("oid"))


def map_audit_users(pages: DataFrame, cms_users: DataFrame, platform_users: DataFrame,
                    columns: Sequence[tuple[str, str]] = (("createdby", "created_by_user_oid"),
                                                          ("editedby", "modified_by_user_oid"))
                    ) -> DataFrame:
    """Add platform user oids for manager id columns; no match gives the all-zero UID."""
    m = manager_oids(cms_users, platform_users)
    out = pages
    for src, dst in columns:
        lk = m.select(F.col("mgr_id").alias(f"{dst}__id"), F.col("oid").alias(dst))
        out = (out.join(lk, F.col(src) == F.col(f"{dst}__id"), "left")
               .withColumn(dst, F.coalesce(F.col(dst), F.lit(ZERO_UID)))
               .drop(f"{dst}__id"))
    return out


def run_map_audit_users(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("site_content", "cms_users", "platform_users"))
    pages = t["site_content"].select("id", "createdby", "editedby")
    return map_audit_users(pages, t["cms_users"], t["platform_users"]).select(
        "id", "created_by_user_oid", "modified_by_user_oid")


@dataclass
class MigrationResult:
    pages: DataFrame
    dropped: DataFrame


def template_targets(templates: DataFrame, rules: Sequence[tuple[str, str]] = TEMPLATE_RULES) -> DataFrame:
    """``id, template_oid`` of every layout template by the first marker rule its body matches."""
    return templates.select("id", classify_rules(F.col("content"), rules).alias("template_oid"))


def migration_plan(tables: dict[str, DataFrame], options: MigrationOptions = MigrationOptions()) -> DataFrame:
    """One narrow row per legacy page: its UID, resolved references and why it is dropped, if it is.

    Page bodies and long texts are left out, so the attribute pivot and the
    reference joins run over a small table that is built once and
    checkpointed; ``winner`` marks the lowest id among kept pages sharing a UID.
    """
    attrs = pages_with_attributes(tables, ["id", "parent", "alias", "pagetitle", "template"])
    base = materialize(attrs.select(
        "id", "parent", "alias", "template", "uid", "app_uid", "replace_alias", "do_update", "default_position",
        "tv_fault", F.coalesce(F.lower(F.col("pagetitle")).isin(list(options.excluded_titles)), F.lit(False))
        .alias("excluded_title")))

    excluded_oids = (tables["platform_apps"].where(F.col("app_alias").isin(list(options.excluded_apps)))
                     .select(F.lower("oid").alias("x_oid")).distinct())
    ref = base.select("id", "alias", clean_uid(F.col("uid")).alias("uid"))
    idx = alias_index(ref)
    parent_lk = ref.select(F.col("id").alias("__pid"), F.col("uid").alias("parent_oid"))
    rep_lk = idx.select(F.col("alias_key").alias("__rk"), F.col("only_uid").alias("replace_page_oid"))
    dfl_lk = idx.select(F.col("alias_key").alias("__dk"), F.col("first_uid").alias("default_menu_parent_oid"))
    templates = template_targets(tables["site_templates"], options.template_rules).select(
        F.col("id").alias("__tid"), F.col("template_oid").alias("page_template_oid"))

    app = F.col("app_uid")
    app_is_uid = app.rlike("^0[xX][0-9a-fA-F]{32}$")
    x = (base.withColumn("__rk", reference_key(F.col("replace_alias")))
         .withColumn("__dk", reference_key(F.substring_index(F.col("default_position"), ":", 1)))
         .join(parent_lk, (F.col("parent") == F.col("__pid")) & (F.col("parent") > 0), "left")
         .join(rep_lk, "__rk", "left")
         .join(dfl_lk, "__dk", "left")
         .join(templates, F.col("template") == F.col("__tid"), "left")
         .join(excluded_oids, F.lower(app) == F.col("x_oid"), "left"))
    reason = (F.when(F.col("excluded_title"), F.lit("excluded_title"))
              .when(F.col("tv_fault"), F.lit("repeated_attribute"))  # a repeated UID reads as NULL
              .when(F.col("uid").isNull(), F.lit("missing_uid"))
              .when(~F.col("uid").rlike("^0[xX][0-9a-fA-F]{32}$"), F.lit("invalid_uid"))
              .when(app.isNotNull() & (app != "") & ~app_is_uid, F.lit("invalid_app"))
              .when(F.col("x_oid").isNotNull(), F.lit("excluded_app")))
    _, dmi = split_position(F.col("default_position"))
    plan = x.select("id", F.lower("uid").alias("oid"), reason.alias("reason"),
                    F.when(app_is_uid, F.lower(app)).alias("app_oid"), "replace_page_oid",
                    F.when(do_update_flag(F.col("do_update")), 1).otherwise(0).alias("auto_update_with_app"),
                    "parent_oid", "page_template_oid", "default_menu_parent_oid",
                    dmi.alias("default_menu_index"))
    plan = materialize(plan)
    winners = (plan.where(F.col("reason").isNull()).groupBy("oid").agg(F.min("id").alias("__win")))
    return (plan.join(winners, "oid", "left")
            .withColumn("reason", F.coalesce(F.col("reason"),
                                             F.when(F.col("id") != F.col("__win"), F.lit("duplicate_uid"))))
            .withColumn("winner", F.col("reason").isNull()).drop("__win"))


def migrate_pages(tables: dict[str, DataFrame], options: MigrationOptions = MigrationOptions()
                  ) -> MigrationResult:
    """Legacy pages as platform page rows keyed by UID, plus the dropped pages with a reason.

    A page is dropped when its title is a service title, its UID is missing
    or not ``0x`` + 32 hex digits, a metadata attribute is stored twice, its
    app value is non-empty and not a UID or is an excluded app, or a lower id
    carries the same UID. References resolve against all pages first. Page
    bodies are joined once, to the kept pages only.
    """
    plan = materialize(migration_plan(tables, options))
    kept = plan.where("winner").drop("reason", "winner")
    body = F.col("content")
    for alias, new in options.body_overrides:
        body = F.when(F.lower(F.col("alias")) == alias, F.lit(new)).otherwise(body)
    pages = tables["site_content"].select(
        "id", "pagetitle", "description", "introtext", "alias", "menuindex", "hidemenu", "content",
        "createdon", "editedon", "createdby", "editedby", "published")
    # Users are looked up for ids alone: an editor of many pages brings no page bodies into one task.
    editors = pages.select("id", F.col("createdby").alias("__creator"), F.col("editedby").alias("__editor")).distinct()
    kept = map_audit_users(kept.join(editors, "id"), tables["cms_users"], tables["platform_users"],
                           (("__creator", "created_by_user_oid"), ("__editor", "modified_by_user_oid")))
    pages = pages.withColumn("__page", F.struct("id", "createdby", "editedby"))
    kept = kept.withColumn("__page", F.struct("id", F.col("__creator").alias("createdby"), F.col("__editor").alias("editedby"))).drop("id")
    tasks = -(-plan.count() // PAGES_A_TASK)
    if tasks > int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        pages, kept = pages.repartition(tasks, "__page"), kept.repartition(tasks, "__page")
    j = pages.join(kept, "__page")
    out = j.select(
        "oid",
        F.left(F.col("pagetitle"), F.lit(50)).alias("name"),
        "description",
        F.col("introtext").alias("intro"),
        "alias",
        F.col("menuindex").alias("menu_index"),
        F.when(F.col("hidemenu") == 1, 0).otherwise(1).alias("menu_visible"),
        body.alias("content"),
        "app_oid", "replace_page_oid", "auto_update_with_app",
        F.timestamp_seconds("createdon").alias("created_on"),
        F.timestamp_seconds("editedon").alias("modified_on"),
        "created_by_user_oid", "modified_by_user_oid", "parent_oid", "page_template_oid", "published",
        "default_menu_parent_oid", "default_menu_index")
    dropped = plan.where(~F.col("winner")).select("id", "oid", "reason")
    return MigrationResult(pages=out, dropped=dropped)


MIGRATION_TABLES = CATALOG_TABLES + ("site_templates", "cms_users", "platform_users", "platform_apps")


def run_migrate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Platform page rows migrated from the snapshot at ``root``."""
    return migrate_pages(read_tables(spark, root, MIGRATION_TABLES)).pages


def write_migrated_pages(spark: SparkSession, tables: dict[str, DataFrame], target: str, dropped_target: str,
                         options: MigrationOptions = MigrationOptions()) -> int:
    """Append migrated pages whose oid is not yet in the page table at ``target``.

    Existing rows are never rewritten: only new oids are appended, so a
    second run adds nothing. The dropped pages with their reasons are written
    to ``dropped_target``. Returns the number of pages added.
    """
    from contentlake.schemas import PLATFORM_PAGE
    from contentlake.sources.sinks import path_exists, write_table

    result = migrate_pages(tables, options)
    new = result.pages
    if path_exists(spark, target):
        existing = spark.read.schema(PLATFORM_PAGE).parquet(target).select("oid")
        new = new.join(existing, "oid", "left_anti")
    added = new.select("oid").count()  # of the pages' keys alone, so that their bodies are moved once
    write_table(new.select(*[F.col(f.name).cast(f.dataType) for f in PLATFORM_PAGE]), target, "append")
    write_table(result.dropped, dropped_target, "overwrite")
    return added


# ---------------------------------------------------------------- body jobs

def rewrite_content(pages: DataFrame, rules: Sequence[Rule] = LEGACY_BODY_RULES,
                    column: str = "content") -> DataFrame:
    """Page bodies with the ordered legacy rewrite rules applied; ``changed`` marks edits."""
    new = apply_rules(F.col(column), rules)
    return (pages.withColumn("__new", new)
            .withColumn("changed", F.coalesce(F.col("__new") != F.col(column), F.lit(False)))
            .withColumn(column, F.col("__new")).drop("__new"))


def run_rewrite_content(spark: SparkSession, root: str) -> DataFrame:
    pages = read_tables(spark, root, ("site_content",))["site_content"].select("id", "content")
    return rewrite_content(pages)


def run_escape_markup(spark: SparkSession, root: str) -> DataFrame:
    pages = read_tables(spark, root, ("site_content",))["site_content"]
    body, n = escape_markup(F.col("content"))
    return pages.select("id", body.alias("content"), F.coalesce(n, F.lit(0)).cast("long").alias("escapes"))


def run_route_content(spark: SparkSession, root: str) -> DataFrame:
    pages = read_tables(spark, root, ("site_content",))["site_content"]
    kind, body = route_content(F.col("content"))
    return pages.select("id", kind.alias("kind"), body.alias("body"))


def remap_app_aliases(values: DataFrame, tmplvars: DataFrame, apps: DataFrame,
                      attribute: str = "PageAppUID", unmatched: str = "keep") -> DataFrame:
    """Attribute rows of the page-app attribute with legacy app aliases replaced by app UIDs.

    Aliases compare case-insensitively. ``unmatched="keep"`` leaves other
    values as they are, so a second run changes nothing; ``"null"`` clears them.
    """
    d = name_dictionary(tmplvars).where(F.col("name") == attribute).select(F.col("tmplvar_id").alias("tmplvarid"))
    lk = (apps.select(F.lower("app_alias").alias("__k"), F.lower("oid").alias("__oid"))
          .groupBy("__k").agg(F.min("__oid").alias("__oid")))
    rows = values.join(d, "tmplvarid", "left_semi")
    j = rows.join(lk, F.lower(F.col("value")) == F.col("__k"), "left")
    matched = F.col("__oid").isNotNull()
    fallback = F.col("value") if unmatched == "keep" else F.lit(None).cast("string")
    return j.select("id", "contentid", F.col("value").alias("old_value"),
                    F.when(matched, F.col("__oid")).otherwise(fallback).alias("value"),
                    matched.alias("matched"))


def run_remap_app_aliases(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("site_tmplvar_contentvalues", "site_tmplvars", "platform_apps"))
    return remap_app_aliases(t["site_tmplvar_contentvalues"], t["site_tmplvars"], t["platform_apps"])


def template_usage(tables: dict[str, DataFrame], rules: Sequence[tuple[str, str]] = TEMPLATE_RULES) -> DataFrame:
    """Per layout template: its migration target, its live pages and the apps owning them.

    Live pages are published and not deleted; ``apps`` lists the distinct
    aliases of their apps (single page-app value equal to an app's oid),
    sorted and comma-joined, NULL when none. Helps decide which layouts the
    migration can retire.
    """
    from contentlake.plans.catalog import pages_with_attributes
    targets = template_targets(tables["site_templates"], rules)
    p = pages_with_attributes(tables, ["id", "template", "published", "deleted"])
    live = p.where((F.col("published") == 1) & (F.col("deleted") == 0))
    counts = live.groupBy(F.col("template").alias("id")).agg(F.count("*").alias("live_pages"))
    apps = (tables["platform_apps"].select(F.lower(F.trim("oid")).alias("__k"), "app_alias")
            .groupBy("__k").agg(F.min("app_alias").alias("app_alias")))
    owned = (live.join(apps, F.lower(F.trim(F.col("app_uid"))) == F.col("__k"))
             .select(F.col("template").alias("id"), "app_alias").distinct()
             .groupBy("id").agg(F.array_join(F.array_sort(F.collect_list("app_alias")), ", ").alias("apps")))
    return (tables["site_templates"].select("id", "templatename")
            .join(targets, "id", "left").join(counts, "id", "left").join(owned, "id", "left")
            .select("id", "templatename", "template_oid",
                    F.coalesce("live_pages", F.lit(0)).cast("long").alias("live_pages"), "apps"))


def run_template_usage(spark: SparkSession, root: str) -> DataFrame:
    return template_usage(read_tables(spark, root, CATALOG_TABLES + ("site_templates", "platform_apps")))
