"""The whole move of a legacy site as one chain of jobs that can stop and go on.

Every step writes its tables to a folder of its own and then a report, which
marks it as finished. A run that finds a step's report reads the step's tables
instead of making them again, so a stopped migration goes on where it was, and
running a finished one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.plans.catalog import CATALOG_TABLES
from contentlake.plans.migration import MigrationOptions, write_migrated_pages
from contentlake.plans.snapshot import upgrade_tables
from contentlake.plans.users import import_users
from contentlake.schemas import PLATFORM_PAGE, PLATFORM_USERS
from contentlake.session import scratch_path
from contentlake.sources.sinks import path_exists, write_table
from contentlake.sources.tables import read_tables

SITE_TABLES = CATALOG_TABLES + ("site_templates", "platform_apps", "cms_users", "platform_users")
REPORT = "step string, table_name string, rows_read long, rows_changed long"

Step = Callable[[dict[str, DataFrame], str], DataFrame]


def seed_users(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Platform users from manager accounts, if there are none yet."""
    users = tables["platform_users"]
    seeded = import_users(tables["cms_users"], users)
    columns = [F.col(f.name) if f.name in seeded.columns else F.array().cast(f.dataType).alias(f.name) for f in PLATFORM_USERS]
    write_table(users.unionByName(seeded.select(columns)), f"{out}/platform_users", "overwrite")
    return users.sparkSession.createDataFrame([("platform_users", tables["cms_users"].count(), seeded.count())], "table_name string, rows_read long, rows_changed long")


def upgrade(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Rewritten page bodies, app UIDs instead of aliases, and the managers' editor setting."""
    upgraded, report = upgrade_tables(tables)
    for name, table in upgraded.items():
        write_table(table.select(tables[name].columns), f"{out}/{name}", "overwrite")
    return report


def move_pages(options: MigrationOptions, pages: str) -> Step:
    """Pages as rows of the page table at ``pages``; those left out are listed with a reason."""
    def step(tables: dict[str, DataFrame], out: str) -> DataFrame:
        added = write_migrated_pages(next(iter(tables.values())).sparkSession, tables, pages, f"{out}/dropped_pages", options)
        return tables["site_content"].agg(F.lit("platform_page").alias("table_name"), F.count("*").alias("rows_read"), F.lit(added).alias("rows_changed"))
    return step


def migrate_site(spark: SparkSession, tables: dict[str, DataFrame], out: str, options: MigrationOptions = MigrationOptions()) -> tuple[DataFrame, DataFrame]:
    """Seed platform users, upgrade the old tables and move all pages, each on the tables that the step before left.

    The given tables stay as they are. Below ``out``, ``seed_users``,
    ``upgrade`` and ``move_pages`` hold what the steps wrote, and
    ``platform_page`` the new page table, to which pages with new UIDs are
    added. Returns that table and the report: for each step and table the rows
    read and changed.
    """
    tables, reports = dict(tables), []
    steps: list[tuple[str, Step, tuple[str, ...]]] = [
        ("seed_users", seed_users, ("platform_users",)),
        ("upgrade", upgrade, ("site_content", "site_tmplvar_contentvalues", "cms_users")),
        ("move_pages", move_pages(options, f"{out}/platform_page"), ()),
    ]
    for name, step, written in steps:
        folder, report = f"{out}/{name}", f"{out}/{name}/report"
        if not path_exists(spark, f"{report}/_SUCCESS"):
            write_table(step(tables, folder).select(F.lit(name).alias("step"), "table_name", "rows_read", F.col("rows_changed").cast("long")), report, "overwrite")
        for table in written:
            tables[table] = spark.read.schema(tables[table].schema).parquet(f"{folder}/{table}")
        reports.append(report)
    return spark.read.schema(PLATFORM_PAGE).parquet(f"{out}/platform_page"), spark.read.schema(REPORT).parquet(*reports)


def run_migrate_site(spark: SparkSession, root: str) -> DataFrame:
    return migrate_site(spark, read_tables(spark, root, SITE_TABLES), scratch_path(spark, "site"))[0]
