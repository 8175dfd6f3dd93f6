"""Page jobs: lookups, replacement chains, trees, aliases, UIDs, links and page completion.

A page may be replaced by another: page B replaces page A when B's
replace-alias attribute names A's alias. Lookups by selector optionally
follow replacements to the end of the chain. Saved and duplicated pages are
completed (UID, default menu position, namespaced alias) as the site's save
hooks do, but for whole tables of pages at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.functions.text import name_key, slugify
from contentlake.functions.uids import UID_PATTERN, clean_uid, derived_uid
from contentlake.operators import hierarchy
from contentlake.operators.attributes import PAGE_ATTRIBUTES, name_dictionary
from contentlake.plans.catalog import CATALOG_TABLES, pages_with_attributes
from contentlake.sources.tables import read_tables

# ---------------------------------------------------------------- replacements


def replacement_steps(tables: dict[str, DataFrame]) -> DataFrame:
    """Walk steps along replacements: each page's single replacer, or a fork.

    Replacers are counted per alias first, so an alias carried by many pages
    and named by many replacers never produces all pairs.
    """
    p = pages_with_attributes(tables, ["id", "alias"])
    rk = name_key(F.col("replace_alias"))
    per_alias = (p.where(rk.isNotNull() & (rk != "")).select(rk.alias("k"), F.col("id").alias("b"))
                 .groupBy("k").agg(F.count("*").alias("n"), F.min("b").alias("b")))
    j = p.select("id", name_key(F.col("alias")).alias("k")).join(per_alias, "k", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return j.select("id",
                    F.when(n == 1, F.col("b")).alias("nxt"),
                    F.when(n == 0, F.lit("ok")).when(n >= 2, F.lit("ambiguous")).alias("end"))


def resolve_replacements(tables: dict[str, DataFrame]) -> DataFrame:
    """Every page mapped to the end of its replacement chain.

    ``status`` is ``ok``, ``ambiguous`` (two or more replacers at some step)
    or ``cycle`` (the chain revisits a page). ``hops`` counts the edges
    followed; it is NULL for cycles, whose walk never ends.
    """
    w = hierarchy.walk_to_end(replacement_steps(tables))
    return w.select(F.col("id").alias("page_id"), F.col("final").alias("final_id"), "hops", "status")


def run_resolve_replacements(spark: SparkSession, root: str) -> DataFrame:
    return resolve_replacements(read_tables(spark, root, CATALOG_TABLES))


# ---------------------------------------------------------------- lookups

def selector_kind(selector: Column) -> Column:
    """``id`` for digits only, ``uid`` for ``0x`` + 32 hex digits (any case, trimmed), else ``alias``."""
    return (F.when(selector.rlike("^[0-9]+$"), F.lit("id"))
            .when(F.lower(F.trim(selector)).rlike(UID_PATTERN), F.lit("uid"))
            .otherwise(F.lit("alias")))


def page_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``kind, key, matches, page_id``: every page reachable by id, UID or alias, counted per key."""
    p = pages_with_attributes(tables, ["id", "alias"])
    keys = (p.select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("key"), "id")
            .unionByName(p.select(F.lit("uid").alias("kind"), F.lower(F.trim("uid")).alias("key"), "id"))
            .unionByName(p.select(F.lit("alias").alias("kind"), name_key(F.col("alias")).alias("key"), "id")))
    return (keys.where(F.col("key").isNotNull())
            .groupBy("kind", "key").agg(F.count("*").alias("matches"), F.min("id").alias("page_id")))


def lookup_pages(tables: dict[str, DataFrame], selectors: DataFrame, follow: Sequence[bool] = (False, True),
                 selector_col: str = "selector") -> DataFrame:
    """Resolve selectors to pages: one row per distinct (selector, follow).

    Digits are ids (compared exactly); UIDs and aliases compare trimmed and
    case-insensitively; deleted pages are found. ``status`` is ``ok``,
    ``not_found`` or ``ambiguous``. With ``follow`` an ``ok`` page is
    replaced by the end of its replacement chain, and a chain fault gives
    that chain's status.
    """
    s = selectors.select(F.col(selector_col).alias("selector")).where(F.col("selector").isNotNull()).distinct()
    kind = selector_kind(F.col("selector"))
    key = F.when(kind == "id", F.regexp_replace(F.col("selector"), "^0+(?=[0-9])", "")) \
        .otherwise(F.lower(F.trim(F.col("selector"))))
    req = s.select("selector", kind.alias("kind"), key.alias("key"))
    found = req.join(page_keys(tables), ["kind", "key"], "left")
    n = F.coalesce(F.col("matches"), F.lit(0))
    base = found.select("selector", "kind",
                        F.when(n == 1, F.col("page_id")).alias("page_id"),
                        F.when(n == 0, F.lit("not_found")).when(n == 1, F.lit("ok"))
                        .otherwise(F.lit("ambiguous")).alias("status"))
    out = None
    for f in follow:
        if not f:
            part = base.withColumn("follow", F.lit(False))
        else:
            chains = resolve_replacements(tables).select(
                F.col("page_id").alias("__p"), F.col("final_id").alias("__f"), F.col("status").alias("__cs"))
            j = base.join(chains, F.col("page_id") == F.col("__p"), "left")
            ok = F.col("status") == "ok"
            part = j.select("selector", "kind",
                            F.when(ok, F.col("__f")).otherwise(F.col("page_id")).alias("page_id"),
                            F.when(ok, F.col("__cs")).otherwise(F.col("status")).alias("status"),
                            F.lit(True).alias("follow"))
        out = part if out is None else out.unionByName(part)
    return out.select("selector", "follow", "kind", "page_id", "status")


def pages_for_app(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-deleted pages owned by each app (single page-app value equal to the app's oid)."""
    p = pages_with_attributes(tables, ["id", "alias", "pagetitle", "deleted"])
    live = p.where((F.col("deleted") == 0) | F.col("deleted").isNull())
    apps = tables["platform_apps"].select(F.lower(F.trim("oid")).alias("app_oid"), "app_alias")
    return (live.join(apps, F.lower(F.trim(F.col("app_uid"))) == F.col("app_oid"))
            .select("app_oid", "app_alias", F.col("id").alias("page_id"), "alias",
                    F.col("pagetitle").alias("title")))


def run_pages_for_app(spark: SparkSession, root: str) -> DataFrame:
    return pages_for_app(read_tables(spark, root, CATALOG_TABLES + ("platform_apps",)))


# ---------------------------------------------------------------- trees

def run_breadcrumbs(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.breadcrumbs(read_tables(spark, root, ("site_content",))["site_content"])


def run_subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.subtree_sizes(read_tables(spark, root, ("site_content",))["site_content"])


def run_orphaned_subtrees(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.orphaned_subtrees(read_tables(spark, root, ("site_content",))["site_content"])


def run_menu_tree(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.menu_tree(read_tables(spark, root, ("site_content",))["site_content"], 4, False)


# ---------------------------------------------------------------- UIDs and aliases

def fresh_uids(rows: DataFrame, key: Sequence[str], salt: str, taken: DataFrame, name: str = "uid") -> DataFrame:
    """Deterministic new UIDs for ``rows``, distinct from every UID in ``taken`` and from each other.

    The UID is derived from the salt and the key, so reruns and retried
    tasks agree. A derived UID that collides with a taken one (or another new
    one) is derived again with the next salt; collisions are astronomically
    rare, so the check is one anti-join that is almost always empty.
    """
    used = taken.select(F.col(taken.columns[0]).alias("__u")).where(F.col("__u").isNotNull()).distinct()
    cur = rows.withColumn(name, derived_uid(salt, *[F.col(k) for k in key]))
    for r in count(1):
        dup_new = cur.groupBy(name).agg(F.count("*").alias("__n")).where(F.col("__n") > 1).select(
            F.col(name).alias("__u"))
        bad = used.unionByName(dup_new)
        clash = cur.join(bad, F.col(name) == F.col("__u"), "left_semi")
        if clash.isEmpty():
            return cur
        cur = (cur.join(bad, F.col(name) == F.col("__u"), "left")
               .withColumn(name, F.when(F.col("__u").isNotNull(),
                                        derived_uid(f"{salt}#{r}", *[F.col(k) for k in key]))
                           .otherwise(F.col(name))).drop("__u"))


def stored_uids(tables: dict[str, DataFrame]) -> DataFrame:
    """Every clean UID stored in the page-UID attribute (one column ``uid``)."""
    d = name_dictionary(tables["site_tmplvars"]).where(F.col("name") == "PageUID")
    vals = tables["site_tmplvar_contentvalues"]
    return (vals.join(d.select(F.col("tmplvar_id").alias("tmplvarid")), "tmplvarid")
            .select(clean_uid(F.col("value")).alias("uid")).where(F.col("uid").isNotNull()).distinct())


def assign_uids(tables: dict[str, DataFrame], salt: str = "page-uid") -> DataFrame:
    """Every page's UID: its valid single UID (lower case), or a new deterministic one."""
    p = pages_with_attributes(tables, ["id"]).select("id", clean_uid(F.col("uid")).alias("kept"))
    kept = p.where(F.col("kept").isNotNull())
    need = p.where(F.col("kept").isNull()).select("id")
    new = fresh_uids(need, ["id"], salt, stored_uids(tables))
    return (kept.select("id", F.col("kept").alias("uid"), F.lit(False).alias("assigned"))
            .unionByName(new.select("id", "uid", F.lit(True).alias("assigned"))))


def run_assign_uids(spark: SparkSession, root: str) -> DataFrame:
    return assign_uids(read_tables(spark, root, CATALOG_TABLES))


def app_aliases(apps: DataFrame) -> DataFrame:
    """``__app_key, __app_alias``: lower-case oid -> lower-case app alias (one per oid)."""
    return (apps.select(F.lower(F.trim("oid")).alias("__app_key"), F.lower("app_alias").alias("__app_alias"))
            .groupBy("__app_key").agg(F.min("__app_alias").alias("__app_alias")))


def namespaced_alias(slug: Column, app_alias: Column) -> Column:
    """The slug prefixed by ``app_alias.`` when it has no namespace (no dot) and the app is known."""
    return (F.when(slug.contains(".") | app_alias.isNull() | (slug == ""), slug)
            .otherwise(F.concat(app_alias, F.lit("."), slug)))


def assign_aliases(tables: dict[str, DataFrame]) -> DataFrame:
    """Slugs from page titles, prefixed by the page's app alias unless already namespaced."""
    p = pages_with_attributes(tables, ["id", "pagetitle"]).where(F.col("pagetitle").isNotNull())
    j = p.join(app_aliases(tables["platform_apps"]), F.lower(F.trim(F.col("app_uid"))) == F.col("__app_key"), "left")
    slug = slugify(F.col("pagetitle"))
    return j.select("id", slug.alias("slug"), namespaced_alias(slug, F.col("__app_alias")).alias("alias"))


def run_assign_aliases(spark: SparkSession, root: str) -> DataFrame:
    return assign_aliases(read_tables(spark, root, CATALOG_TABLES + ("platform_apps",)))


def link_table(tables: dict[str, DataFrame], refs: DataFrame, site_url: str, base_path: str,
               ref_col: str = "ref") -> DataFrame:
    """URLs of page selectors and file paths.

    External URLs pass through; a path under ``base_path`` loses it and one
    leading slash and is appended to the site; a selector that resolves to
    exactly one page gives ``site + alias + '.html'``; anything else gives the
    site's not-found page.
    """
    r = refs.select(F.col(ref_col).alias("ref"))
    external = F.col("ref").rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    under_base = F.col("ref").startswith(base_path)
    rest = F.regexp_replace(F.substr(F.col("ref"), F.lit(len(base_path) + 1), F.lit(1 << 30)), "^/", "")
    looked = lookup_pages(tables, r.where(~external & ~under_base).select(F.col("ref").alias("selector")), (False,))
    aliases = tables["site_content"].select(F.col("id").alias("__id"), F.col("alias").alias("__alias"))
    page_url = (looked.join(aliases, F.col("page_id") == F.col("__id"), "left")
                .select(F.col("selector").alias("__sel"),
                        F.when(F.col("status") == "ok", F.concat(F.lit(site_url), F.col("__alias"), F.lit(".html")))
                        .otherwise(F.lit(site_url + "not-found.html")).alias("__url")))
    j = r.join(page_url, F.col("ref") == F.col("__sel"), "left")
    url = (F.when(external, F.col("ref"))
           .when(under_base, F.concat(F.lit(site_url), rest))
           .otherwise(F.col("__url")))
    return j.select("ref", url.alias("url"))


# ---------------------------------------------------------------- saved and duplicated pages

def page_events(events: DataFrame, op: str) -> DataFrame:
    """Distinct ``page_id`` of valid page events with ``op`` (payload parsed, id present)."""
    from contentlake.plans.events import parse_events
    e = parse_events(events).where((F.col("entity") == "page") & (F.col("op") == op) & F.col("valid"))
    return e.select(F.col("page_id").alias("id")).where(F.col("id").isNotNull()).distinct()


def _completion_base(tables: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """The pages of ``ids`` with their attributes and their parents'; the attributes of other pages aren't pivoted."""
    site = tables["site_content"].select("id", "parent", "alias", "pagetitle", "menuindex")
    targets = site.join(ids, "id", "left_semi")
    named = targets.select(F.explode(F.array("id", "parent")).alias("id")).distinct()
    values = tables["site_tmplvar_contentvalues"].join(named.select(F.col("id").alias("contentid")), "contentid", "left_semi")
    p = pages_with_attributes({**tables, "site_content": site.join(named, "id", "left_semi"), "site_tmplvar_contentvalues": values})
    parents = p.select(F.col("id").alias("__pid"), F.col("alias").alias("__palias"), F.col("app_uid").alias("__papp"))
    return (p.join(ids, "id", "left_semi")
            .join(parents, (F.col("parent") == F.col("__pid")) & (F.col("parent") > 0), "left"))


def _nonempty(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c)


def complete_saved_pages(tables: dict[str, DataFrame], saved: DataFrame, salt: str = "saved-page") -> DataFrame:
    """Saved pages completed: app inherited from the parent, UID and default position filled,
    alias slugged and namespaced by the app. A stored alias that has its app's namespace
    already stays as it is, so completing pages again changes nothing.
    """
    b = _completion_base(tables, saved)
    app = F.coalesce(_nonempty(F.col("app_uid")), _nonempty(F.col("__papp")))
    b = b.withColumn("__app", app).withColumn("__own_uid", clean_uid(F.col("uid")))
    b = b.join(app_aliases(tables["platform_apps"]), F.lower(F.trim(F.col("__app"))) == F.col("__app_key"), "left")
    need = b.where(F.col("__own_uid").isNull()).select("id")
    new = fresh_uids(need, ["id"], salt, stored_uids(tables)).select(F.col("id").alias("__nid"), F.col("uid").alias("__new"))
    b = b.join(new, F.col("id") == F.col("__nid"), "left")
    position = F.when(F.col("parent") > 0, F.concat(F.col("__palias"), F.lit(":"), F.col("menuindex").cast("string")))
    slug = slugify(F.coalesce(_nonempty(F.col("alias")), F.col("pagetitle")))
    return b.select("id",
                    F.coalesce(F.col("__own_uid"), F.col("__new")).alias("uid"),
                    F.col("__own_uid").isNull().alias("uid_filled"),
                    F.col("__app").alias("app_uid"),
                    F.coalesce(_nonempty(F.col("default_position")), position).alias("default_position"),
                    F.when(F.col("alias").startswith(F.concat("__app_alias", F.lit("."))), F.col("alias"))
                    .otherwise(namespaced_alias(slug, F.col("__app_alias"))).alias("alias"))


def complete_duplicates(tables: dict[str, DataFrame], copies: DataFrame, salt: str = "duplicate-page") -> DataFrame:
    """Duplicated pages completed: a fresh UID, a default position under an existing parent,
    and an alias made from the title when the copy has none.
    """
    b = _completion_base(tables, copies)
    app = F.coalesce(_nonempty(F.col("app_uid")), _nonempty(F.col("__papp")))
    b = b.join(app_aliases(tables["platform_apps"]), F.lower(F.trim(app)) == F.col("__app_key"), "left")
    b = fresh_uids(b, ["id"], salt, stored_uids(tables))
    position = F.when((F.col("parent") > 0) & F.col("__pid").isNotNull(),
                      F.concat(F.col("__palias"), F.lit(":"), F.col("menuindex").cast("string")))
    slug = slugify(F.col("pagetitle"))
    alias = F.coalesce(_nonempty(F.col("alias")), namespaced_alias(slug, F.col("__app_alias")))
    return b.select("id", "uid", position.alias("default_position"), alias.alias("alias"))


PAGE_EVENT_TABLES = CATALOG_TABLES + ("platform_apps", "change_events")


def run_complete_saved_pages(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, PAGE_EVENT_TABLES)
    return complete_saved_pages(t, page_events(t["change_events"], "save"))


def run_complete_duplicates(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, PAGE_EVENT_TABLES)
    return complete_duplicates(t, page_events(t["change_events"], "duplicate"))


# ---------------------------------------------------------------- inheritance and templates

def inherit_from_parent(tables: dict[str, DataFrame], requests: DataFrame, root_id: int = 0,
                        default_template: int = 1, alias_col: str = "request_alias",
                        keep: Sequence[str] = ()) -> DataFrame:
    """New pages take their parent by alias and inherit published, template and document groups.

    The parent is the single page carrying the alias (trimmed,
    case-insensitive); none or several give the root, which passes
    ``published = 0``, the default template and no groups. A parent template
    of 0 also falls back to the default.
    """
    pages = tables["site_content"]
    by_alias = (pages.select(name_key(F.col("alias")).alias("__k"), "id", "published", "template")
                .where(F.col("__k").isNotNull())
                .groupBy("__k").agg(F.count("*").alias("__n"), F.min("id").alias("__id"),
                                    F.min_by("published", "id").alias("__pub"),
                                    F.min_by("template", "id").alias("__tpl")))
    single = by_alias.where(F.col("__n") == 1)
    groups = (tables["document_groups"].groupBy(F.col("document").alias("__gid"))
              .agg(F.array_sort(F.collect_set("document_group")).alias("__groups")))
    r = requests.select(F.col(alias_col).alias("request_alias"), *keep)
    j = (r.join(single, name_key(F.col("request_alias")) == F.col("__k"), "left")
         .join(groups, F.col("__id") == F.col("__gid"), "left"))
    found = F.col("__id").isNotNull()
    tpl = F.when(found & (F.col("__tpl") != 0), F.col("__tpl")).otherwise(F.lit(default_template))
    empty = F.array().cast("array<bigint>")
    return j.select("request_alias", *keep,
                    F.when(found, F.col("__id")).otherwise(F.lit(root_id)).cast("long").alias("parent_id"),
                    F.when(found, F.col("__pub")).otherwise(F.lit(0)).cast("int").alias("published"),
                    tpl.cast("long").alias("template"),
                    F.when(found, F.coalesce(F.col("__groups"), empty)).otherwise(empty).alias("groups"))


# Layout file markers offered as new templates: the six migrated layouts and two print layouts.
CANDIDATE_MARKERS = (
    "desk.shell.html", "desk.shell.mobile.html", "grid.classic.html", "admin.panel.html",
    "droid.touch.html", "embed.frame.html", "lean.view.html", "print.view.html",
)


def register_templates(tables: dict[str, DataFrame], markers: Sequence[str] = CANDIDATE_MARKERS) -> DataFrame:
    """New layout templates for markers no stored body contains, each linked to the page attributes.

    Which markers occur is computed per template body against the literal
    marker list (no join between bodies and markers). New template ids
    follow the current maximum in marker order.
    """
    from contentlake.operators.ids import max_value
    spark = tables["site_templates"].sparkSession
    cand = spark.createDataFrame([(m, i) for i, m in enumerate(markers)], "marker string, ord int")
    arr = F.array(*[F.lit(m) for m in markers])
    present = (tables["site_templates"]
               .select(F.explode(F.filter(arr, lambda m: F.col("content").contains(m))).alias("marker"))
               .distinct())
    new = cand.join(present, "marker", "left_anti")
    start = max_value(tables["site_templates"], "id")
    # New ids follow the current maximum in marker order. The window runs over
    # the candidate list, a literal of a few entries, never over data rows.
    new = new.withColumn("template_id", (F.lit(start) + F.dense_rank().over(Window.orderBy("ord"))).cast("long"))
    names = F.array(*[F.lit(n) for n in PAGE_ATTRIBUTES])
    links = new.select("marker", "template_id", F.explode(names).alias("name"))
    attrs = name_dictionary(tables["site_tmplvars"]).select("name", "tmplvar_id")
    return links.join(attrs, "name").select("marker", "tmplvar_id", "template_id")


def run_register_templates(spark: SparkSession, root: str) -> DataFrame:
    return register_templates(read_tables(spark, root, ("site_templates", "site_tmplvars")))


def delete_pages(tables: dict[str, DataFrame], selectors: DataFrame, hard: bool = False) -> dict[str, DataFrame]:
    """Delete the pages that selectors resolve to (``ok`` only, replacements not followed).

    Soft mode sets ``deleted = 1``; hard mode removes the pages with their
    attribute rows and document-group links.
    """
    hits = (lookup_pages(tables, selectors, (False,)).where(F.col("status") == "ok")
            .select(F.col("page_id").alias("__gone")).distinct())
    pages = tables["site_content"]
    if not hard:
        j = pages.join(hits, F.col("id") == F.col("__gone"), "left")
        return {"site_content": j.withColumn("deleted", F.when(F.col("__gone").isNotNull(), F.lit(1))
                                             .otherwise(F.col("deleted"))).drop("__gone")}
    return {
        "site_content": pages.join(hits, F.col("id") == F.col("__gone"), "left_anti"),
        "site_tmplvar_contentvalues": tables["site_tmplvar_contentvalues"].join(
            hits, F.col("contentid") == F.col("__gone"), "left_anti"),
        "document_groups": tables["document_groups"].join(hits, F.col("document") == F.col("__gone"), "left_anti"),
    }


# ---------------------------------------------------------------- edits, filters and listings

def publish_roots(pages: DataFrame) -> DataFrame:
    """Unpublished top-level pages become published and visible in menus; nothing is inserted.

    Returns ``id, published, hidemenu, updated``; a rerun updates nothing more.
    """
    from contentlake.operators.changes import update_where
    cond = (F.col("parent") == 0) & (F.col("published") == 0)
    out = update_where(pages, cond, {"published": 1, "hidemenu": 0}, "updated")
    return out.select("id", "published", "hidemenu", "updated")


def run_update_where(spark: SparkSession, root: str) -> DataFrame:
    return publish_roots(read_tables(spark, root, ("site_content",))["site_content"])


# Apps whose pages the platform ships itself and that are left out of migrations.
SYSTEM_APPS = ("base.Core", "base.ActionTest", "base.CmsBridge")


def exclude_app_pages(tables: dict[str, DataFrame], apps: Sequence[str] = SYSTEM_APPS,
                      keep_null: bool = True) -> DataFrame:
    """Pages whose app (single page-app value, lower-cased) is not one of the given apps' oids.

    ``keep_null`` keeps pages without an app value (missing or repeated).
    The excluded oids are a small table joined by an anti-join.
    """
    from contentlake.operators.relations import exclude_values
    p = pages_with_attributes(tables, ["id"]).select("id", F.lower(F.col("app_uid")).alias("app_uid"))
    oids = tables["platform_apps"].where(F.col("app_alias").isin(list(apps))).select(F.lower("oid").alias("oid"))
    return exclude_values(p, F.col("app_uid"), oids, keep_null)


def run_exclude_values(spark: SparkSession, root: str) -> DataFrame:
    return exclude_app_pages(read_tables(spark, root, CATALOG_TABLES + ("platform_apps",)))


def filter_pages(pages: DataFrame, title_contains: str | None = None, published: int | None = None,
                 templates: Sequence[int] | None = None) -> DataFrame:
    """Pages meeting every given condition; an absent condition is skipped, NULL fails one.

    The title filter is a case-insensitive substring test.
    """
    from contentlake.operators.relations import contains_ci, filter_rows
    conds = [
        contains_ci(F.col("pagetitle"), title_contains) if title_contains is not None else None,
        (F.col("published") == published) if published is not None else None,
        F.col("template").isin(list(templates)) if templates is not None else None,
    ]
    return filter_rows(pages, conds, "and").select("id", "pagetitle")


def run_filter_rows(spark: SparkSession, root: str) -> DataFrame:
    pages = read_tables(spark, root, ("site_content",))["site_content"]
    return filter_pages(pages, title_contains="ros", published=1, templates=(1, 2, 3))


def _sort_keys() -> list[Column]:
    return [F.col("parent").asc_nulls_first(), F.col("menuindex").asc_nulls_first()]


def page_list(pages: DataFrame, offset: int, limit: int | None) -> DataFrame:
    """One page of the page list ordered by parent, menu index and id: ``id, position``."""
    from contentlake.operators.relations import paginate
    return paginate(pages.select("id", "parent", "menuindex"), _sort_keys(), ["id"], offset, limit) \
        .select("id", "position")


def run_paginate(spark: SparkSession, root: str) -> DataFrame:
    return page_list(read_tables(spark, root, ("site_content",))["site_content"], offset=100, limit=50)


def template_by_name(requests: DataFrame, templates: DataFrame, fallback: int = 1) -> DataFrame:
    """Template id of each ``id, requested`` name: the match when exactly one template has that
    exact name, else ``fallback``.
    """
    from contentlake.operators.relations import lookup_or_default
    out = lookup_or_default(requests.select("id", "requested"), F.col("requested"), templates,
                            F.col("templatename"), "id", fallback, "template_id")
    return out.select("id", "requested", F.col("template_id").cast("long").alias("template_id"),
                      "fallback_used")


def replacement_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per app: its non-deleted pages, how many another page replaces, and chain faults among them.

    ``replaced`` counts pages whose chain ends at another page, ``ambiguous``
    and ``cycles`` those whose chain forks or loops. Apps without pages get
    zeros.
    """
    owned = pages_for_app(tables).select("app_oid", "page_id")
    chains = resolve_replacements(tables).select("page_id", "hops", "status")
    per_app = (owned.join(chains, "page_id", "left")
               .groupBy("app_oid")
               .agg(F.count("*").alias("pages"),
                    F.count_if((F.col("status") == "ok") & (F.col("hops") > 0)).alias("replaced"),
                    F.count_if(F.col("status") == "ambiguous").alias("ambiguous"),
                    F.count_if(F.col("status") == "cycle").alias("cycles")))
    apps = tables["platform_apps"].select(F.lower(F.trim("oid")).alias("app_oid"), "app_alias")
    return (apps.join(per_app, "app_oid", "left")
            .select("app_oid", "app_alias",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("pages", "replaced", "ambiguous", "cycles")]))


def run_replacement_report(spark: SparkSession, root: str) -> DataFrame:
    return replacement_report(read_tables(spark, root, CATALOG_TABLES + ("platform_apps",)))
