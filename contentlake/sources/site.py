"""The nested account, role, group and user tables of a live site, built from its flat relations.

A live site stores one row per setting, grant or credential, and keeps web and
manager accounts apart. Lists are built per owner before they are joined, so
no join multiplies rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relations of each realm, with the columns that are read.
REALM_RELATIONS = {
    "accounts": ("id", "username"),
    "profiles": ("account", "fullname", "email"),
    "settings": ("account", "setting_name", "setting_value"),
    "roles": ("id", "name"),
    "memberships": ("id", "role", "member"),
    "grants": ("id", "role", "documentgroup"),
}


def both_realms(realms: Mapping[str, Mapping[str, DataFrame]], relation: str) -> DataFrame:
    """One relation of all realms, with ``realm``."""
    out = None
    for realm, relations in realms.items():
        rows = relations[relation].select(F.lit(realm).alias("realm"), *REALM_RELATIONS[relation])
        out = rows if out is None else out.unionByName(rows)
    return out


def attach_list(owners: DataFrame, rows: DataFrame, keys: list[str], item: Column, name: str) -> DataFrame:
    """``owners`` with ``name``: the sorted list of ``item`` over ``rows`` of the same ``keys``, repeats kept, empty if there are none."""
    lists = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias(name))
    empty = F.array().cast(lists.schema[name].dataType)
    return owners.join(lists, keys, "left").withColumn(name, F.coalesce(name, empty))


def assemble_accounts(realms: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """``cms_users``: accounts with their profile (NULL without a profile row) and settings.

    Profiles and settings of unknown accounts are ignored; of several
    profiles of one account the least is used.
    """
    accounts = both_realms(realms, "accounts").dropDuplicates(["realm", "id"])
    profiles = both_realms(realms, "profiles").groupBy("realm", F.col("account").alias("id")).agg(
        F.min(F.struct("fullname", "email")).alias("profile"))
    settings = both_realms(realms, "settings").withColumnRenamed("account", "id")
    return (attach_list(accounts.join(profiles, ["realm", "id"], "left"), settings, ["realm", "id"],
                        F.struct("setting_name", "setting_value"), "settings")
            .select("id", "realm", "username", "profile", "settings"))


def assemble_document_groups(groups: DataFrame, realms: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """``documentgroup_names``: document groups with the grants that roles of both realms have on them."""
    grants = both_realms(realms, "grants").withColumn("group", F.col("documentgroup"))
    own = groups.withColumn("group", F.col("id"))
    return attach_list(own, grants, ["group"], F.struct("id", "realm", "role"), "grants").select(
        "id", "name", "private_memgroup", "private_webgroup", "grants")


def assemble_platform_users(users: DataFrame, credentials: DataFrame) -> DataFrame:
    """``platform_users`` with their credentials, which name their user by ``user_oid``."""
    own = credentials.withColumnRenamed("user_oid", "oid")
    return attach_list(users, own, ["oid"], F.struct("id", "name", "connection", "is_private"), "credentials").select(
        "oid", "username", "first_name", "last_name", "locale", "email", "credentials")


def assemble_site_tables(realms: Mapping[str, Mapping[str, DataFrame]], groups: DataFrame, users: DataFrame,
                         credentials: DataFrame) -> dict[str, DataFrame]:
    """All nested tables of a site by name; ``realms`` has the ``REALM_RELATIONS`` of each realm (``web``, ``mgr``)."""
    return {
        "cms_users": assemble_accounts(realms),
        "cms_roles": both_realms(realms, "roles").select("id", "realm", "name"),
        "role_members": both_realms(realms, "memberships").select("id", "realm", "role", "member"),
        "documentgroup_names": assemble_document_groups(groups, realms),
        "platform_users": assemble_platform_users(users, credentials),
    }
