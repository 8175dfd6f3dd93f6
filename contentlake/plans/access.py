"""Access analytics: who reaches which document groups and pages.

Accounts live in two realms (``web`` and ``mgr``) whose ids overlap, so every
join between accounts, memberships, roles and grants is on ``(realm, id)``.
A platform user holds the accounts whose username equals theirs, compared
trimmed and case-insensitively. Grants are stored inside each document group
as a list of ``(id, realm, role)``.

Privacy depends on grants, not on members: a document group is private in a
realm when it has a grant of that realm, and a page is private when one of
its groups is. The batch jobs always recompute from the grants, so stale
stored flags are repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import name_key
from contentlake.session import materialize
from contentlake.sources.tables import read_tables

REALMS = ("web", "mgr")

# Parts into which the pages of a document group are dealt when they are counted.
GROUP_PARTS = 16


def grant_rows(groups: DataFrame) -> DataFrame:
    """One row per grant element: ``documentgroup_id, grant_pos`` (1-based), ``grant_id, realm, role``."""
    return groups.select(F.col("id").alias("documentgroup_id"),
                         F.posexplode("grants").alias("__pos", "g")).select(
        "documentgroup_id", (F.col("__pos") + 1).cast("int").alias("grant_pos"),
        F.col("g.id").alias("grant_id"), F.col("g.realm").alias("realm"), F.col("g.role").alias("role"))


def _has_grant(realm: str, extra):
    return lambda g: (g["realm"] == realm) & extra(g)


def group_privacy_flags(groups: DataFrame) -> DataFrame:
    """Recomputed private flags of each document group, and whether the stored ones are stale.

    A group is private in a realm when it holds a grant of that realm with a
    role; grant ids and whether the role exists play no part.
    """
    web = F.exists("grants", _has_grant("web", lambda g: g["role"].isNotNull())).cast("int")
    mgr = F.exists("grants", _has_grant("mgr", lambda g: g["role"].isNotNull())).cast("int")
    g = groups.select("id", "name", F.coalesce(web, F.lit(0)).alias("private_webgroup"),
                      F.coalesce(mgr, F.lit(0)).alias("private_memgroup"),
                      F.col("private_webgroup").alias("__sw"), F.col("private_memgroup").alias("__sm"))
    stale = (~F.col("private_webgroup").eqNullSafe(F.col("__sw"))) | (~F.col("private_memgroup").eqNullSafe(F.col("__sm")))
    return g.withColumn("stale", stale).drop("__sw", "__sm")


def run_group_privacy_flags(spark: SparkSession, root: str) -> DataFrame:
    return group_privacy_flags(read_tables(spark, root, ("documentgroup_names",))["documentgroup_names"])


def page_group_flags(groups: DataFrame) -> DataFrame:
    """Groups that make their pages private: ``document_group, web, mgr`` for groups with a live grant id."""
    web = F.exists("grants", _has_grant("web", lambda g: g["id"] > 0))
    mgr = F.exists("grants", _has_grant("mgr", lambda g: g["id"] > 0))
    return (groups.select(F.col("id").alias("document_group"),
                          F.coalesce(web, F.lit(False)).cast("int").alias("web"),
                          F.coalesce(mgr, F.lit(False)).cast("int").alias("mgr"))
            .where((F.col("web") == 1) | (F.col("mgr") == 1)))


def page_privacy_flags(pages: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Recomputed ``privateweb`` and ``privatemgr`` of every page, with ``stale`` against the stored flags.

    Only grants with an id above 0 count; the role may be NULL or unknown.
    Repeated links change nothing and links to unknown groups are ignored.
    """
    flagged = page_group_flags(groups)
    per_page = (links.select("document", "document_group").join(flagged, "document_group")
                .groupBy(F.col("document").alias("id"))
                .agg(F.max("web").alias("__w"), F.max("mgr").alias("__m")))
    j = pages.select("id", "privateweb", "privatemgr").join(per_page, "id", "left")
    w = F.coalesce(F.col("__w"), F.lit(0))
    m = F.coalesce(F.col("__m"), F.lit(0))
    stale = (~w.eqNullSafe(F.col("privateweb"))) | (~m.eqNullSafe(F.col("privatemgr")))
    return j.select("id", w.alias("privateweb"), m.alias("privatemgr"), stale.alias("stale"))


def run_page_privacy_flags(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("site_content", "document_groups", "documentgroup_names"))
    return page_privacy_flags(t["site_content"], t["document_groups"], t["documentgroup_names"])


# ---------------------------------------------------------------- reach through roles

def accounts(cms_users: DataFrame) -> DataFrame:
    """Distinct accounts ``realm, id, username, name_key`` (stored copies collapse)."""
    return (cms_users.select("realm", "id", "username").distinct()
            .withColumn("name_key", name_key(F.col("username"))))


def user_accounts(platform_users: DataFrame, cms_users: DataFrame) -> DataFrame:
    """``oid`` (lower case) with the ``realm, id`` of every account holding the user's name."""
    pu = platform_users.select(F.lower("oid").alias("oid"), name_key(F.col("username")).alias("name_key"))
    return pu.join(accounts(cms_users).select("realm", "id", "name_key"), "name_key").select("oid", "realm", "id")


def role_groups(groups: DataFrame) -> DataFrame:
    """Distinct ``realm, role, documentgroup_id`` of grants that have a role."""
    g = grant_rows(groups)
    return g.where(F.col("role").isNotNull()).select("realm", "role", "documentgroup_id").distinct()


def account_groups(role_members: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct ``realm, member, documentgroup_id``: groups each account reaches through its roles."""
    m = role_members.select("realm", "role", "member").distinct()
    return m.join(role_groups(groups), ["realm", "role"]).select("realm", "member", "documentgroup_id").distinct()


def user_groups(platform_users: DataFrame, cms_users: DataFrame, role_members: DataFrame,
                groups: DataFrame) -> DataFrame:
    """Distinct ``oid, realm, documentgroup_id`` reached by each platform user."""
    ua = user_accounts(platform_users, cms_users)
    ag = account_groups(role_members, groups).withColumnRenamed("member", "id")
    return ua.join(ag, ["realm", "id"]).select("oid", "realm", "documentgroup_id").distinct()


def users_with_access(platform_users: DataFrame, cms_users: DataFrame, role_members: DataFrame,
                      groups: DataFrame) -> DataFrame:
    """Per (document group, platform user) reached in any realm, the sorted realms giving access."""
    ug = user_groups(platform_users, cms_users, role_members, groups)
    return (ug.groupBy("documentgroup_id", "oid")
            .agg(F.array_sort(F.collect_set("realm")).alias("realms")))


def run_users_with_access(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "cms_users", "role_members", "documentgroup_names"))
    return users_with_access(t["platform_users"], t["cms_users"], t["role_members"], t["documentgroup_names"])


def user_page_access(platform_users: DataFrame, cms_users: DataFrame, role_members: DataFrame,
                     groups: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """Per platform user, the number of document groups and live pages their roles reach.

    Users who reach the same groups share one count. A page counts under the
    first of its groups that such a set holds, so it is never counted twice
    and pages that agree up to that group are counted as one row. Groups held
    by many sets come first, as fewer different groups can precede them.
    """
    ug = user_groups(platform_users, cms_users, role_members, groups).select("oid", "documentgroup_id").distinct()
    sets = materialize(ug.groupBy("oid").agg(F.array_sort(F.collect_list("documentgroup_id")).alias("gset")))
    held = materialize(sets.select("gset").distinct()).select("gset", F.explode("gset").alias("document_group"))
    reached = held.groupBy("document_group").agg((-F.count("*")).alias("order"))
    live = pages.where((F.col("deleted") == 0) | F.col("deleted").isNull()).select(F.col("id").alias("document"))
    page_groups = (links.select("document_group", "document").join(reached, "document_group").join(live.distinct(), "document")
                   .groupBy("document").agg(F.array_sort(F.collect_set(F.struct("order", "document_group"))).alias("pset"))
                   .groupBy("pset").agg(F.count("*").alias("n")))
    firsts = (page_groups.select("n", F.col("pset.document_group").alias("pset"), F.posexplode("pset.document_group").alias("pos", "document_group"))
              .groupBy("document_group", F.slice("pset", F.lit(1), F.col("pos")).alias("before")).agg(F.sum("n").alias("n"))
              .withColumn("part", F.pmod(F.hash("before"), F.lit(GROUP_PARTS))))
    # A group that many users reach meets its pages in several tasks.
    spread = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    set_pages = (spread.join(firsts, ["document_group", "part"]).where(~F.arrays_overlap("gset", "before"))
                 .groupBy("gset").agg(F.sum("n").alias("pages")))
    per_user = (sets.join(set_pages, "gset", "left")
                .select("oid", F.size("gset").cast("long").alias("groups"),
                        F.coalesce("pages", F.lit(0)).cast("long").alias("pages")))
    allu = platform_users.select(F.lower("oid").alias("oid"))
    return (allu.join(per_user, "oid", "left")
            .select("oid", F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
                    F.coalesce("pages", F.lit(0)).cast("long").alias("pages")))


def run_user_page_access(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "cms_users", "role_members", "documentgroup_names",
                                  "document_groups", "site_content"))
    return user_page_access(t["platform_users"], t["cms_users"], t["role_members"],
                            t["documentgroup_names"], t["document_groups"], t["site_content"])


# ---------------------------------------------------------------- role and membership changes

def _drop_grants(groups: DataFrame, gone: DataFrame) -> DataFrame:
    """Document groups with the grants of the ``gone`` roles (``realm, id``) removed, order kept.

    Grants are exploded with their position, anti-joined with the deleted
    roles and gathered back per group, so neither side has to fit in memory.
    """
    g = groups.select("id", F.posexplode_outer("grants").alias("__pos", "__g"))
    dead = gone.select(F.col("realm").alias("__r"), F.col("id").alias("__role")).distinct()
    kept = (g.join(dead, (F.col("__g.realm") == F.col("__r")) & (F.col("__g.role") == F.col("__role")), "left_anti"))
    regrouped = (kept.groupBy("id")
                 .agg(F.array_sort(F.collect_list(F.when(F.col("__g").isNotNull(),
                                                         F.struct("__pos", "__g")))).alias("__l")))
    new_grants = F.transform(F.col("__l"), lambda e: e["__g"])
    others = [c for c in groups.columns if c not in ("id", "grants")]
    return (groups.select("id", *others).join(regrouped, "id", "left")
            .select("id", *others, F.coalesce(new_grants, F.array().cast(groups.schema["grants"].dataType))
                    .alias("grants"))
            .select(*groups.columns))


# Which role dependants go with a deleted role, per realm: web memberships
# cascade, manager memberships stay; grants of either realm go.
MEMBERSHIPS_CASCADE = {"web": True, "mgr": False}


def delete_roles(tables: dict[str, DataFrame], roles: DataFrame,
                 memberships_cascade: dict[str, bool] = MEMBERSHIPS_CASCADE) -> dict[str, DataFrame]:
    """Delete roles (``realm, id``) with their dependants along cascading relations.

    Returns the remaining ``cms_roles``, ``role_members`` (memberships of a
    realm whose relation does not cascade stay, unchanged) and
    ``documentgroup_names`` without the deleted roles' grants. Deleting the
    same roles again changes nothing.
    """
    gone = roles.select("realm", "id").distinct()
    cascading = [r for r, c in memberships_cascade.items() if c]
    dead_members = gone.where(F.col("realm").isin(cascading)).select("realm", F.col("id").alias("role"))
    return {
        "cms_roles": tables["cms_roles"].join(gone, ["realm", "id"], "left_anti"),
        "role_members": tables["role_members"].join(dead_members, ["realm", "role"], "left_anti"),
        "documentgroup_names": _drop_grants(tables["documentgroup_names"], gone),
    }


def change_memberships(tables: dict[str, DataFrame], add: DataFrame, remove: DataFrame) -> dict[str, DataFrame]:
    """Add and remove role memberships in bulk.

    ``add`` holds ``realm, role, member``: applied only when the account and
    the role exist in that same realm and the membership is new; each new
    membership gets an id above every id in use. ``remove`` rows delete every
    membership matching all of their columns. Returns ``role_members`` and
    ``rejected`` (adds whose account or role is not in the realm).
    """
    from contentlake.operators.changes import change_links
    acc = tables["cms_users"].select("realm", F.col("id").alias("member")).distinct()
    roles = tables["cms_roles"].select("realm", F.col("id").alias("role")).distinct()
    req = add.select("realm", "role", "member")
    eligible = req.join(acc, ["realm", "member"], "left_semi").join(roles, ["realm", "role"], "left_semi")
    out = change_links(tables["role_members"], req, remove, eligible, ["realm", "role", "member"])
    return {"role_members": out["links"], "rejected": out["rejected"]}


def accounts_reaching_groups(cms_users: DataFrame, role_members: DataFrame, groups: DataFrame,
                             group_ids: DataFrame) -> DataFrame:
    """Accounts (``realm, id, username``) holding a role granted one of ``group_ids`` (``id``), once each.

    The path account -> membership -> grant is reduced to distinct keys at
    each hop and applied with semi-joins, so an account in many such roles
    is never repeated.
    """
    roles = (role_groups(groups).join(group_ids.select(F.col("id").alias("documentgroup_id")).distinct(),
                                      "documentgroup_id", "left_semi")
             .select("realm", "role").distinct())
    members = (role_members.select("realm", "role", F.col("member").alias("id"))
               .join(roles, ["realm", "role"], "left_semi").select("realm", "id").distinct())
    return (cms_users.select("realm", "id", "username").distinct()
            .join(members, ["realm", "id"], "left_semi"))


def stale_privacy_report(pages: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Pages whose stored privacy flag in a realm disagrees with the one the grants give.

    One row per (page, realm) that is stale: the stored and recomputed flag
    and ``granting_groups``, the sorted ids of the page's document groups
    holding a grant with an id above 0 in that realm (empty when the page
    should be public). Links to unknown pages are ignored.
    """
    flagged = page_group_flags(groups)
    linked = (links.select("document", "document_group").distinct()
              .join(flagged, "document_group")
              .join(pages.select(F.col("id").alias("document")), "document", "left_semi"))
    per_realm = (linked.select("document", "document_group",
                               F.explode(F.array(F.when(F.col("web") == 1, F.lit("web")),
                                                 F.when(F.col("mgr") == 1, F.lit("mgr")))).alias("realm"))
                 .where(F.col("realm").isNotNull())
                 .groupBy(F.col("document").alias("id"), "realm")
                 .agg(F.array_sort(F.collect_set("document_group")).alias("granting_groups")))
    stored = pages.select("id", F.explode(F.array(
        F.struct(F.lit("web").alias("realm"), F.col("privateweb").alias("stored")),
        F.struct(F.lit("mgr").alias("realm"), F.col("privatemgr").alias("stored")))).alias("s")).select(
        "id", "s.realm", "s.stored")
    empty = F.array().cast("array<bigint>")
    j = stored.join(per_realm, ["id", "realm"], "left")
    recomputed = F.when(F.col("granting_groups").isNotNull(), 1).otherwise(0)
    return (j.withColumn("recomputed", recomputed)
            .where(~F.col("stored").eqNullSafe(F.col("recomputed")))
            .select("id", "realm", "stored", "recomputed",
                    F.coalesce("granting_groups", empty).alias("granting_groups")))


def run_stale_privacy_report(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("site_content", "document_groups", "documentgroup_names"))
    return stale_privacy_report(t["site_content"], t["document_groups"], t["documentgroup_names"])
