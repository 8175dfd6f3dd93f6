"""Comparisons of two snapshots, and of the platform's users with the site's accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import name_key
from contentlake.plans.access import role_groups, user_groups
from contentlake.sources.tables import read_tables


def access_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Per user (``oid``) whose reached document groups differ, those ``gained`` and ``lost``.

    Both tables have ``oid`` and ``documentgroup_id``; repeated rows change nothing.
    """
    tagged = now.select("oid", "documentgroup_id", F.lit(1).alias("step")).unionByName(
        before.select("oid", "documentgroup_id", F.lit(-1).alias("step")))
    moved = (tagged.groupBy("oid", "documentgroup_id").agg(F.max("step").alias("last"), F.min("step").alias("first"))
             .where(F.col("last") == F.col("first")))  # in one of the snapshots only
    ids = lambda step: F.array_sort(F.collect_list(F.when(F.col("last") == step, F.col("documentgroup_id"))))
    return moved.groupBy("oid").agg(ids(1).alias("gained"), ids(-1).alias("lost"))


def run_access_changes(spark: SparkSession, root: str) -> DataFrame:
    """The effect of role, grant and membership changes since the earlier snapshot."""
    t = read_tables(spark, root, ("platform_users", "cms_users", "role_members", "documentgroup_names",
                                  "platform_users_before", "role_members_before", "documentgroup_names_before"))
    now = user_groups(t["platform_users"], t["cms_users"], t["role_members"], t["documentgroup_names"])
    # The earlier memberships carry the account's name of that time.
    users = t["platform_users_before"].select(F.lower("oid").alias("oid"), name_key(F.col("username")).alias("name_key"))
    roles = t["role_members_before"].select(name_key(F.col("username")).alias("name_key"), "realm", "role").distinct()
    before = users.join(roles, "name_key").join(role_groups(t["documentgroup_names_before"]), ["realm", "role"])
    return access_changes(now, before)


def audit_user_stores(platform_users: DataFrame, cms_users: DataFrame) -> DataFrame:
    """Per name in either store: how many users and accounts have it, and whether their full names or emails differ.

    Both flags are NULL for a name that one store lacks; missing values are left out of the comparison.
    """
    full = F.concat_ws(" ", F.coalesce("first_name", F.lit("")), F.coalesce("last_name", F.lit("")))
    rows = (platform_users.select(name_key(F.col("username")).alias("username"), F.lit("platform").alias("store"),
                                  F.trim(full).alias("fullname"), name_key(F.col("email")).alias("email"))
            .unionByName(cms_users.select(name_key(F.col("username")).alias("username"), F.col("realm").alias("store"),
                                          F.trim("profile.fullname").alias("fullname"), name_key(F.col("profile.email")).alias("email")))
            .where(F.col("username") != ""))
    own = F.col("store") == "platform"
    values = lambda column, where: F.array_sort(F.collect_set(F.when(where & (F.col(column) != ""), F.col(column))))
    count = lambda store: F.count_if(F.col("store") == store)
    sets = rows.groupBy("username").agg(
        count("platform").alias("platform_count"), count("web").alias("web_count"), count("mgr").alias("mgr_count"),
        (values("fullname", own) != values("fullname", ~own)).alias("fullname_differs"),
        (values("email", own) != values("email", ~own)).alias("email_differs"))
    in_both = (F.col("platform_count") > 0) & (F.col("web_count") + F.col("mgr_count") > 0)
    return sets.withColumns({c: F.when(in_both, F.col(c)) for c in ("fullname_differs", "email_differs")})


def run_audit_user_stores(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "cms_users"))
    return audit_user_stores(t["platform_users"], t["cms_users"])
