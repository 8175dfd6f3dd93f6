"""Jobs that persist their results: read a snapshot, run a job, write its tables.

Each writer puts its outputs under a target folder, one table per name, and
never over an input: ``sources.sinks.write_table`` refuses paths inside the
snapshot. Outputs that replace a snapshot table are complete new tables, so
the snapshot stays as it was and a rerun starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlake.plans import access, catalog, migration, pages, user_sync
from contentlake.sources.sinks import write_table
from contentlake.sources.tables import read_tables


def write_outputs(outputs: dict[str, DataFrame], target: str, inputs: list[str]) -> dict[str, str]:
    """Write each named table to ``target/<name>`` (overwriting earlier outputs there)."""
    paths = {}
    for name, df in outputs.items():
        paths[name] = write_table(df, f"{target.rstrip('/')}/{name}", "overwrite", inputs=inputs)
    return paths


def write_page_catalog(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """The wide page catalog as a table."""
    return write_outputs({"page_catalog": catalog.run_page_catalog(spark, root)}, target, [root])


def write_migration(spark: SparkSession, root: str, target: str) -> int:
    """Migrated pages appended to ``target/platform_page`` (new oids only), dropped pages listed."""
    tables = read_tables(spark, root, migration.MIGRATION_TABLES)
    return migration.write_migrated_pages(spark, tables, f"{target}/platform_page", f"{target}/dropped_pages")


def write_rewritten_pages(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """The page table with the legacy body rewrites applied."""
    pages_t = read_tables(spark, root, ("site_content",))["site_content"]
    rewritten = migration.rewrite_content(pages_t).drop("changed")
    return write_outputs({"site_content": rewritten}, target, [root])


def write_privacy_flags(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Document groups and pages with their privacy flags recomputed from the grants."""
    t = read_tables(spark, root, ("site_content", "document_groups", "documentgroup_names"))
    groups = t["documentgroup_names"]
    gflags = access.group_privacy_flags(groups).select("id", "private_webgroup", "private_memgroup")
    new_groups = groups.drop("private_webgroup", "private_memgroup").join(gflags, "id").select(*groups.columns)
    pflags = access.page_privacy_flags(t["site_content"], t["document_groups"], groups).select(
        "id", "privateweb", "privatemgr")
    new_pages = t["site_content"].drop("privateweb", "privatemgr").join(pflags, "id").select(
        *t["site_content"].columns)
    return write_outputs({"documentgroup_names": new_groups, "site_content": new_pages}, target, [root])


def write_completed_pages(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Pages named in save events, completed, as updated page rows and page-attribute rows."""
    from pyspark.sql import functions as F
    from contentlake.plans.page_edits import attribute_rows
    t = read_tables(spark, root, pages.PAGE_EVENT_TABLES)
    done = pages.complete_saved_pages(t, pages.page_events(t["change_events"], "save"))
    site = t["site_content"]
    new_alias = done.select("id", F.col("alias").alias("__alias"))
    updated_pages = (site.join(new_alias, "id", "left")
                     .withColumn("alias", F.coalesce("__alias", "alias")).drop("__alias"))
    attrs = attribute_rows(done, t["site_tmplvars"], {"uid": "uid", "app_uid": "app_uid",
                                                        "default_position": "default_position"})
    values = t["site_tmplvar_contentvalues"]
    keys = attrs.select("contentid", "tmplvarid").distinct()
    from contentlake.operators.ids import append_ids, max_value
    fresh = append_ids(attrs, ["contentid", "tmplvarid"], max_value(values, "id"), "id")
    new_values = values.join(keys, ["contentid", "tmplvarid"], "left_anti").unionByName(
        fresh.select(*values.columns))
    return write_outputs({"site_content": updated_pages, "site_tmplvar_contentvalues": new_values}, target, [root])


def write_role_deletion(spark: SparkSession, root: str, roles: DataFrame, target: str) -> dict[str, str]:
    """Roles, memberships and document groups after deleting ``roles`` (``realm, id``)."""
    t = read_tables(spark, root, ("cms_roles", "role_members", "documentgroup_names"))
    return write_outputs(access.delete_roles(t, roles), target, [root])


def write_membership_changes(spark: SparkSession, root: str, add: DataFrame, remove: DataFrame,
                             target: str) -> dict[str, str]:
    """The new membership table and the rejected adds."""
    t = read_tables(spark, root, ("role_members", "cms_users", "cms_roles"))
    return write_outputs(access.change_memberships(t, add, remove), target, [root])


def write_sync_from_cms(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """The platform user table after the account events, and the quarantined account events."""
    t = read_tables(spark, root, ("platform_users", "change_events"))
    users = user_sync.sync_users_from_cms(t["platform_users"], t["change_events"])
    bad = user_sync.quarantined_events(t["change_events"], "cms_user")
    return write_outputs({"platform_users": users, "quarantine": bad}, target, [root])


def write_sync_to_cms(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Both realms' account tables, the rejected platform changes and the updated platform users."""
    from pyspark.sql import functions as F
    t = read_tables(spark, root, ("platform_users", "cms_users", "change_events"))
    out = user_sync.sync_users_to_cms(t["platform_users"], t["cms_users"], t["change_events"])
    acc = out["accounts"]
    return write_outputs({"web_accounts": acc.where(F.col("realm") == "web"),
                          "mgr_accounts": acc.where(F.col("realm") == "mgr"),
                          "rejected": out["rejected"], "platform_users": out["platform_users"]}, target, [root])


def write_cms_user_deletion(spark: SparkSession, root: str, selected: DataFrame, target: str) -> dict[str, str]:
    """Remaining accounts and memberships after deleting the accounts of ``selected`` platform users."""
    t = read_tables(spark, root, ("cms_users", "role_members"))
    return write_outputs(user_sync.delete_cms_users(t["cms_users"], t["role_members"], selected), target, [root])


__all__ = ["write_outputs", "write_page_catalog", "write_migration", "write_rewritten_pages",
           "write_privacy_flags", "write_completed_pages", "write_role_deletion", "write_membership_changes",
           "write_sync_from_cms", "write_sync_to_cms", "write_cms_user_deletion"]
