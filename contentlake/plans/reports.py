"""Reports over roles, accounts, platform users and pages.

Each report aggregates every to-many path on its own (members, groups,
credentials, roles, account ids) and joins the aggregates back, so one path
never multiplies another's counts. Lists are sorted by code point and emitted
as text or arrays so results compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import name_key
from contentlake.operators.relations import contains_ci, filter_rows
from contentlake.plans.access import accounts, grant_rows, page_privacy_flags, role_groups, user_accounts, user_groups
from contentlake.plans.catalog import pages_with_attributes
from contentlake.sources.tables import read_tables


def _joined_or_null(col, sep: str):
    return F.when(F.size(col) > 0, F.array_join(col, sep))


def unified_users(cms_users: DataFrame) -> DataFrame:
    """Accounts of both realms with a profile, with ``ismanager`` and realm-specific id columns."""
    u = cms_users.where(F.col("profile").isNotNull())
    mgr = F.col("realm") == "mgr"
    return u.select("realm", "id", "username", F.col("profile.fullname").alias("fullname"),
                    F.col("profile.email").alias("email"),
                    F.when(mgr, 1).otherwise(0).alias("ismanager"),
                    F.when(mgr, F.col("id")).alias("manager_id"),
                    F.when(F.col("realm") == "web", F.col("id")).alias("webuser_id"))


def run_unified_users(spark: SparkSession, root: str) -> DataFrame:
    return unified_users(read_tables(spark, root, ("cms_users",))["cms_users"])


def _text_filters(**texts: str | None) -> list:
    """Conditions that columns contain the given texts, without case; None where no text is given."""
    return [None if text is None else contains_ci(F.col(column), text) for column, text in texts.items()]


def role_report(roles: DataFrame, role_members: DataFrame, cms_users: DataFrame, groups: DataFrame,
                name: str | None = None, member: str | None = None, documentgroup_id: int | None = None) -> DataFrame:
    """Per role: its distinct member names, their number and the names of the groups it is granted.

    Filters that are set must all hold: ``name`` is a part of the role's name,
    ``member`` of a member's, and the role has a grant to ``documentgroup_id``.
    """
    roles = filter_rows(roles, _text_filters(name=name))
    if member is not None:
        named = filter_rows(accounts(cms_users), _text_filters(username=member)).select("realm", F.col("id").alias("member"))
        named = role_members.join(named, ["realm", "member"], "left_semi")
        roles = roles.join(named.select("realm", F.col("role").alias("id")), ["realm", "id"], "left_semi")
    if documentgroup_id is not None:
        granted = role_groups(groups).where(F.col("documentgroup_id") == documentgroup_id)
        roles = roles.join(granted.select("realm", F.col("role").alias("id")), ["realm", "id"], "left_semi")
    acc = accounts(cms_users).select("realm", F.col("id").alias("member"), "username")
    mem = (role_members.select("realm", "role", "member").distinct().join(acc, ["realm", "member"])
           .groupBy("realm", F.col("role").alias("id"))
           .agg(F.array_sort(F.collect_set("username")).alias("__m")))
    names = groups.select(F.col("id").alias("documentgroup_id"), F.col("name").alias("gname"))
    grp = (role_groups(groups).join(names, "documentgroup_id")
           .groupBy("realm", F.col("role").alias("id"))
           .agg(F.array_sort(F.collect_set("gname")).alias("__g")))
    r = roles.select("realm", "id", "name").distinct()
    j = r.join(mem, ["realm", "id"], "left").join(grp, ["realm", "id"], "left")
    return j.select("realm", "id", "name",
                    _joined_or_null(F.col("__m"), ", ").alias("members"),
                    F.coalesce(F.size("__m"), F.lit(0)).cast("long").alias("member_count"),
                    _joined_or_null(F.col("__g"), ", ").alias("page_groups"))


def run_role_report(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("cms_roles", "role_members", "cms_users", "documentgroup_names"))
    return role_report(t["cms_roles"], t["role_members"], t["cms_users"], t["documentgroup_names"])


def role_details(roles: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    """Each grant of an existing role with the number of distinct pages linked to the granted group."""
    g = grant_rows(groups)
    r = roles.select("realm", F.col("id").alias("role"), F.col("name").alias("role_name")).distinct()
    names = groups.select(F.col("id").alias("documentgroup_id"), F.col("name").alias("group_name"))
    pages = (links.groupBy(F.col("document_group").alias("documentgroup_id"))
             .agg(F.count_distinct("document").alias("pages")))
    j = g.join(r, ["realm", "role"]).join(names, "documentgroup_id", "left").join(pages, "documentgroup_id", "left")
    return j.select("realm", F.col("role").alias("role_id"), "role_name", "documentgroup_id", "grant_pos",
                    "grant_id", "group_name", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"))


def run_role_details(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("cms_roles", "documentgroup_names", "document_groups"))
    return role_details(t["cms_roles"], t["documentgroup_names"], t["document_groups"])


def role_group_names(groups: DataFrame) -> DataFrame:
    """``realm, role, __g``: the sorted distinct names of the groups each role is granted."""
    names = groups.select(F.col("id").alias("documentgroup_id"), F.col("name").alias("gname"))
    return (role_groups(groups).join(names, "documentgroup_id")
            .groupBy("realm", "role").agg(F.array_sort(F.collect_set("gname")).alias("__g")))


def user_details(cms_users: DataFrame, role_members: DataFrame, roles: DataFrame, groups: DataFrame) -> DataFrame:
    """Each membership of an existing account with the role name and the groups the role reaches."""
    acc = accounts(cms_users).select("realm", F.col("id").alias("member"), "username")
    mem = role_members.select("realm", "member", "role").distinct().join(acc, ["realm", "member"])
    r = roles.select("realm", F.col("id").alias("role"), F.col("name").alias("role_name")).distinct()
    j = mem.join(r, ["realm", "role"], "left").join(role_group_names(groups), ["realm", "role"], "left")
    return j.select("realm", F.col("member").alias("account_id"), "username", F.col("role").alias("role_id"),
                    "role_name", _joined_or_null(F.col("__g"), ", ").alias("page_groups"))


def run_user_details(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("cms_users", "role_members", "cms_roles", "documentgroup_names"))
    return user_details(t["cms_users"], t["role_members"], t["cms_roles"], t["documentgroup_names"])


def filter_users(platform_users: DataFrame, cms_users: DataFrame, role_members: DataFrame, groups: DataFrame,
                 username: str | None = None, first_name: str | None = None, last_name: str | None = None,
                 web_role: int | None = None, mgr_role: int | None = None, documentgroup_id: int | None = None) -> DataFrame:
    """The platform users that pass all filters that are set, for the user report.

    Names contain the given texts; roles are held by an account of the user in
    that realm; the document group is reached through a role of either realm.
    """
    users = filter_rows(platform_users, _text_filters(username=username, first_name=first_name, last_name=last_name))
    users = users.withColumn("__oid", F.lower("oid"))
    for realm, role in (("web", web_role), ("mgr", mgr_role)):
        if role is not None:
            members = role_members.where((F.col("realm") == realm) & (F.col("role") == role)).select("realm", F.col("member").alias("id"))
            held = user_accounts(platform_users, cms_users).join(members, ["realm", "id"], "left_semi")
            users = users.join(held.select(F.col("oid").alias("__oid")), "__oid", "left_semi")
    if documentgroup_id is not None:
        reached = user_groups(platform_users, cms_users, role_members, groups).where(F.col("documentgroup_id") == documentgroup_id)
        users = users.join(reached.select(F.col("oid").alias("__oid")), "__oid", "left_semi")
    return users.select(*platform_users.columns)


def user_report(platform_users: DataFrame, cms_users: DataFrame, role_members: DataFrame, roles: DataFrame) -> DataFrame:
    """Per platform user: profile columns, manager flag, credentials, and roles and account ids per realm."""
    pu = platform_users.withColumn("name_key", name_key(F.col("username")))
    acc = (cms_users.select("realm", "id", "username", F.col("profile").isNotNull().alias("has_profile"))
           .distinct().withColumn("name_key", name_key(F.col("username"))))
    matched = pu.select(F.col("oid").alias("__oid"), "name_key").join(acc, "name_key")
    mgr_flag = (matched.where("has_profile")
                .groupBy("__oid").agg(F.min(F.when(F.col("realm") == "mgr", 1).otherwise(0)).alias("ismanager")))
    ids = (matched.groupBy("__oid")
           .agg(F.array_sort(F.collect_set(F.when(F.col("realm") == "web", F.col("id")))).alias("web_ids"),
                F.array_sort(F.collect_set(F.when(F.col("realm") == "mgr", F.col("id")))).alias("mgr_ids")))
    r = roles.select("realm", F.col("id").alias("role"), F.col("name").alias("role_name")).distinct()
    reached = (matched.select("__oid", "realm", F.col("id").alias("member")).distinct()
               .join(role_members.select("realm", "member", "role").distinct(), ["realm", "member"])
               .join(r, ["realm", "role"]))
    role_names = (reached.groupBy("__oid")
                  .agg(F.array_sort(F.collect_set(F.when(F.col("realm") == "web", F.col("role_name")))).alias("__wr"),
                       F.array_sort(F.collect_set(F.when(F.col("realm") == "mgr", F.col("role_name")))).alias("__mr")))
    cred_names = F.filter(F.transform("credentials", lambda c: c["name"]), lambda n: n.isNotNull())
    base = pu.select(F.col("oid").alias("__oid"), "oid", "username", "first_name", "last_name", "email", "locale",
                     F.size(cred_names).cast("long").alias("credential_count"),
                     F.array_sort(F.array_distinct(cred_names)).alias("__cn"))
    empty = F.array().cast("array<bigint>")
    j = (base.join(mgr_flag, "__oid", "left").join(ids, "__oid", "left").join(role_names, "__oid", "left"))
    return j.select("oid", "username", "first_name", "last_name", "email", "locale",
                    F.col("ismanager").cast("int").alias("ismanager"),
                    F.coalesce("credential_count", F.lit(0)).cast("long").alias("credential_count"),
                    _joined_or_null(F.col("__cn"), ", ").alias("credential_names"),
                    _joined_or_null(F.col("__wr"), ", ").alias("web_roles"),
                    _joined_or_null(F.col("__mr"), ", ").alias("mgr_roles"),
                    F.coalesce("web_ids", empty).alias("web_ids"),
                    F.coalesce("mgr_ids", empty).alias("mgr_ids"))


def run_user_report(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "cms_users", "role_members", "cms_roles"))
    return user_report(t["platform_users"], t["cms_users"], t["role_members"], t["cms_roles"])


def list_distinct_groups(platform_users: DataFrame, cms_users: DataFrame, role_members: DataFrame,
                         groups: DataFrame, sep: str = ",") -> DataFrame:
    """Per platform user, the distinct names of the document groups reachable through its accounts' roles."""
    from contentlake.plans.access import user_groups
    ug = user_groups(platform_users, cms_users, role_members, groups)
    names = groups.select(F.col("id").alias("documentgroup_id"), F.col("name").alias("gname"))
    per = (ug.join(names, "documentgroup_id").groupBy("oid")
           .agg(F.array_sort(F.collect_set("gname")).alias("__g")))
    allu = platform_users.select(F.lower("oid").alias("oid"))
    return allu.join(per, "oid", "left").select("oid", _joined_or_null(F.col("__g"), sep).alias("groups"))


def run_list_distinct_related(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "cms_users", "role_members", "documentgroup_names"))
    return list_distinct_groups(t["platform_users"], t["cms_users"], t["role_members"], t["documentgroup_names"])


def run_count_related(spark: SparkSession, root: str) -> DataFrame:
    """Members per role: memberships with a member (repeats included) and distinct members."""
    from contentlake.operators.relations import count_related
    t = read_tables(spark, root, ("cms_roles", "role_members"))
    roles = t["cms_roles"].select("realm", "id").distinct()
    return count_related(roles, ["realm", "id"], t["role_members"], ["realm", "role"], "member",
                         "memberships", "distinct_members")


def run_min_related(spark: SparkSession, root: str) -> DataFrame:
    """Per platform user, the minimum manager flag over the accounts holding its name."""
    from contentlake.operators.relations import min_related
    t = read_tables(spark, root, ("platform_users", "cms_users"))
    pu = t["platform_users"].select("oid", name_key(F.col("username")).alias("k"))
    acc = t["cms_users"].select(name_key(F.col("username")).alias("k"), "realm")
    flag = F.when(F.col("realm") == "mgr", 1).otherwise(0)
    return min_related(pu, ["k"], acc, ["k"], flag, "ismanager").select(
        "oid", F.col("ismanager").cast("int").alias("ismanager"))


def page_report(tables: dict[str, DataFrame], title: str | None = None, alias: str | None = None,
                content: str | None = None, parent: int | None = None, app: str | None = None,
                privateweb: int | None = None, privatemgr: int | None = None) -> DataFrame:
    """Live pages with parent title, app alias and recomputed privacy flags, ranked by parent and menu index.

    Filters that are set must all hold: parts of the title, alias or body, the
    parent's id, the app's oid, and the recomputed flags. Those on stored
    columns reach the scan of the page table.
    """
    from contentlake.operators.relations import sort_rows
    site = filter_rows(tables["site_content"], [
        F.col("deleted") == 0, *_text_filters(pagetitle=title, alias=alias, content=content),
        None if parent is None else F.col("parent") == parent])
    p = pages_with_attributes({**tables, "site_content": site}, ["id", "parent", "pagetitle", "menuindex"])
    if app is not None:
        p = p.where(F.lower("app_uid") == app.lower())
    parents = tables["site_content"].select(F.col("id").alias("__pid"), F.col("pagetitle").alias("parent_label"))
    apps = (tables["platform_apps"].select(F.lower("oid").alias("__aoid"), F.col("app_alias").alias("__alias"))
            .groupBy("__aoid").agg(F.min("__alias").alias("app_alias")))
    flags = page_privacy_flags(tables["site_content"], tables["document_groups"],
                               tables["documentgroup_names"]).select("id", "privateweb", "privatemgr")
    j = (p.join(parents, F.col("parent") == F.col("__pid"), "left")
         .join(apps, F.lower(F.col("app_uid")) == F.col("__aoid"), "left")
         .join(flags, "id", "left"))
    j = filter_rows(j, [None if flag is None else F.col(name) == flag for name, flag in (("privateweb", privateweb), ("privatemgr", privatemgr))])
    rows = j.select("id", "pagetitle", "parent_label", "app_alias", "privateweb", "privatemgr", "parent", "menuindex")
    ranked = sort_rows(rows, [F.col("parent").asc_nulls_first(), F.col("menuindex").asc_nulls_first()], ["id"])
    return ranked.select("id", "pagetitle", "parent_label", "app_alias", "privateweb", "privatemgr", "position")


def run_page_report(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("site_content", "site_tmplvars", "site_tmplvar_contentvalues",
                                  "platform_apps", "document_groups", "documentgroup_names"))
    return page_report(t)


def join_related_pages(tables: dict[str, DataFrame]) -> DataFrame:
    """Each page with its parent's title, its template's name and its app's alias, one row per page."""
    from contentlake.operators.relations import join_related
    p = pages_with_attributes(tables, ["id", "parent", "template"])
    p = join_related(p, tables["site_content"], ["parent"], ["id"], {"parent_title": "pagetitle"})
    p = join_related(p, tables["site_templates"], ["template"], ["id"], {"template_name": "templatename"})
    apps = tables["platform_apps"].select(F.lower("oid").alias("k"), "app_alias")
    p = p.withColumn("__ak", F.lower(F.col("app_uid")))
    p = join_related(p, apps, ["__ak"], ["k"], {"app_alias": "app_alias"})
    return p.select("id", "parent_title", "template_name", "app_alias")


def run_join_related(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("site_content", "site_templates", "site_tmplvars",
                                  "site_tmplvar_contentvalues", "platform_apps"))
    return join_related_pages(t)


def run_list_related(spark: SparkSession, root: str) -> DataFrame:
    """Each page's child aliases (repeats kept, sorted) and its number of children."""
    from contentlake.operators.relations import list_related
    pages = read_tables(spark, root, ("site_content",))["site_content"]
    children = pages.where("parent != 0")  # 0 is no page, but the parent of all root pages
    out = list_related(pages.select("id"), ["id"], children, ["parent"], "alias", "children",
                       count_name="child_count")
    return out.select("id", "children", "child_count")


def run_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One page per normalised alias: the lowest id, and how many pages share the alias."""
    pages = read_tables(spark, root, ("site_content",))["site_content"]
    k = name_key(F.col("alias"))
    return (pages.select("id", k.alias("alias_key")).where(F.col("alias_key").isNotNull() & (F.col("alias_key") != ""))
            .groupBy("alias_key").agg(F.min("id").alias("page_id"), F.count("*").alias("copies")))


def run_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    from contentlake.operators.relations import distinct_keys
    links = read_tables(spark, root, ("document_groups",))["document_groups"]
    return distinct_keys(links, ["document", "document_group"], "links")


def run_sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pages ranked by parent, menu index (NULLs first) and id."""
    from contentlake.operators.relations import sort_rows
    pages = read_tables(spark, root, ("site_content",))["site_content"].select("id", "parent", "menuindex")
    return sort_rows(pages, [F.col("parent").asc_nulls_first(), F.col("menuindex").asc_nulls_first()],
                     ["id"]).select("id", "position")


def run_validate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pages missing an alias or title, or sharing an alias with another page."""
    from contentlake.operators.relations import validate_rows
    pages = read_tables(spark, root, ("site_content",))["site_content"]
    return validate_rows(pages, "id", ["alias", "pagetitle"], name_key(F.col("alias")))


def shared_group(groups: DataFrame) -> int | None:
    """The lowest document group that roles of both realms are granted; None if there is none."""
    both = role_groups(groups).groupBy("documentgroup_id").agg(F.count_distinct("realm").alias("realms")).where("realms = 2")
    return both.agg(F.min("documentgroup_id")).first()[0]


def run_filter_reports(spark: SparkSession, root: str) -> DataFrame:
    """What the three reports keep: private pages by title, and the roles and users of a group that both realms share."""
    t = read_tables(spark, root, ("site_content", "site_tmplvars", "site_tmplvar_contentvalues", "platform_apps", "document_groups",
                                  "documentgroup_names", "cms_roles", "role_members", "cms_users", "platform_users"))
    users, accounts_, members, roles, groups = (t[n] for n in ("platform_users", "cms_users", "role_members", "cms_roles", "documentgroup_names"))
    kept = page_report(t, title="ros", privateweb=1).select(F.lit("page").alias("report"), F.col("id").cast("string").alias("ref"))
    group = shared_group(groups)
    if group is None:
        return kept
    role_rows = role_report(roles, members, accounts_, groups, documentgroup_id=group)
    user_rows = user_report(filter_users(users, accounts_, members, groups, documentgroup_id=group), accounts_, members, roles)
    return (kept.unionByName(role_rows.select(F.lit("role").alias("report"), F.concat_ws(":", "realm", "id").alias("ref")))
            .unionByName(user_rows.select(F.lit("user").alias("report"), F.lower("oid").alias("ref"))))
