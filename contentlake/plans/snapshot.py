"""Snapshot jobs: typed loading with validation, upgrades of legacy tables, persisted tables.

A snapshot is a folder of tables read with their declared schemas. Jobs
write their results to new locations and never over an input, so a failed
run leaves the inputs as they were and a rerun starts from the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import Rule
from contentlake.plans.catalog import CATALOG_TABLES, page_catalog
from contentlake.schemas import KEYS, REQUIRED, SCHEMAS
from contentlake.session import scratch_path
from contentlake.sources.sinks import write_table
from contentlake.sources.tables import read_tables

# ---------------------------------------------------------------- loading and validation

# The main reference of each table whose target must exist: (column, target table, target column),
# matched within the realm when the table has one.
REFERENCES: dict[str, tuple[str, str, str]] = {
    "site_content": ("parent", "site_content", "id"),
    "site_tmplvar_contentvalues": ("contentid", "site_content", "id"),
    "document_groups": ("document", "site_content", "id"),
    "role_members": ("member", "cms_users", "id"),
}


def _mark_dangling(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``name`` with ``__dang``: whether the main reference finds no target (parent 0 is the root, not a reference).

    The references without a target are found among the distinct ones, so only these few are joined with the whole rows.
    """
    if name not in REFERENCES:
        return tables[name].withColumn("__dang", F.lit(False))
    col, target, tcol = REFERENCES[name]
    df = tables[name]
    realm = ["realm"] if "realm" in df.columns and "realm" in tables[target].columns else []
    tk = tables[target].select(*realm, F.col(tcol).alias(col))
    refs = df.select(*realm, col).where(F.col(col).isNotNull()).distinct()
    if name == "site_content":
        refs = refs.where(F.col(col) > 0)
    lost = refs.join(tk, [*realm, col], "left_anti").withColumn("__dang", F.lit(True))
    return df.join(lost, [*realm, col], "left").select(*df.columns, F.coalesce("__dang", F.lit(False)).alias("__dang"))


def _key_faults(df: DataFrame, key: list[str]) -> tuple[Column, DataFrame]:
    """(NULL-key test, rows whose non-NULL key occurs more than once with that count)."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    counts = (df.where(~null_key).groupBy(*key).agg(F.count("*").alias("__n")).where(F.col("__n") > 1))
    return null_key, counts


def validate_table(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One-row report of a table: rows, NULL keys, rows with a repeated key, dangling references."""
    df = tables[name]
    key = KEYS[name]
    null_key, reps = _key_faults(df, key)
    tag = F.lit(name).alias("table_name")
    base = df.agg(tag, F.count("*").alias("rows"), F.count_if(null_key).alias("null_keys"))
    rep = reps.agg(tag, F.coalesce(F.sum("__n"), F.lit(0)).alias("repeated_keys"))
    dang = _mark_dangling(name, tables).agg(tag, F.count_if("__dang").alias("dangling"))
    # Three one-row aggregates joined on the table name.
    return (base.join(rep, "table_name").join(dang, "table_name")
            .select("table_name",
                    *[F.col(c).cast("long").alias(c) for c in ("rows", "null_keys", "repeated_keys", "dangling")]))


def load_snapshot(spark: SparkSession, root: str, names: list[str] | None = None,
                  target: str | None = None) -> DataFrame:
    """Read every table with its declared schema and report its validation counts.

    With ``target`` the typed tables are written under ``target/tables`` and
    rows failing validation (NULL key, missing required value, repeated key
    or dangling reference, with all their ``reasons``) under ``target/quarantine``.
    """
    names = names or list(SCHEMAS)
    tables = read_tables(spark, root, names)
    report = reduce(DataFrame.unionByName, [validate_table(n, tables) for n in names])
    if target:
        for n in names:
            write_table(tables[n], f"{target}/tables/{n}", "overwrite", inputs=[root])
            write_table(quarantine_rows(n, tables), f"{target}/quarantine/{n}", "overwrite", inputs=[root])
    return report


def quarantine_rows(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of a table that fail validation, each once with all its ``reasons``."""
    key, columns = KEYS[name], tables[name].columns
    null_key, reps = _key_faults(tables[name], key)
    x = _mark_dangling(name, tables).join(reps.select(*key, F.lit(True).alias("__rep")), key, "left")
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name] if c not in key], F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(null_key, "null_key"), F.when(missing, "missing_value"), F.when(F.col("__rep"), "repeated_key"),
        F.when(F.col("__dang"), "dangling_reference")))
    return x.withColumn("reasons", reasons).where(F.size("reasons") > 0).select(*columns, "reasons")


def run_load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return load_snapshot(spark, root)


# ---------------------------------------------------------------- upgrades

EDITOR_SETTING = ("which_editor", "JsonEditor")


def set_setting(settings: Column, name: str, value: str) -> Column:
    """Settings with every element named ``name`` set to ``value``, or one appended if none."""
    has = F.exists(settings, lambda s: s["setting_name"] == F.lit(name))
    updated = F.transform(settings, lambda s: F.when(s["setting_name"] == F.lit(name),
                                                     F.struct(s["setting_name"].alias("setting_name"),
                                                              F.lit(value).alias("setting_value")))
                          .otherwise(s))
    appended = F.concat(F.coalesce(settings, F.array()),
                        F.array(F.struct(F.lit(name).alias("setting_name"), F.lit(value).alias("setting_value"))))
    return F.when(has, updated).otherwise(appended)


def upgrade_tables(tables: dict[str, DataFrame], rules: tuple[Rule, ...] | None = None
                   ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bring a legacy snapshot up to date.

    Page bodies get the legacy rewrite rules, legacy app aliases in the
    page-app attribute become app UIDs (unmatched values kept), and every
    manager account gets the JSON editor setting. Returns the three upgraded
    tables and a report ``table_name, rows_read, rows_changed``. A second run
    changes nothing.
    """
    from contentlake.functions.text import LEGACY_BODY_RULES, apply_rules
    from contentlake.plans.migration import remap_app_aliases

    pages = tables["site_content"]
    new_body = apply_rules(F.col("content"), rules or LEGACY_BODY_RULES)
    pages_x = pages.withColumn("__changed", ~new_body.eqNullSafe(F.col("content"))).withColumn("content", new_body)

    values = tables["site_tmplvar_contentvalues"]
    remapped = remap_app_aliases(values, tables["site_tmplvars"], tables["platform_apps"]).select(
        F.col("id").alias("__rid"), F.col("value").alias("__new"))
    values_x = (values.join(remapped, F.col("id") == F.col("__rid"), "left")
                .withColumn("__changed", F.col("__rid").isNotNull() & ~F.col("__new").eqNullSafe(F.col("value")))
                .withColumn("value", F.when(F.col("__rid").isNotNull(), F.col("__new")).otherwise(F.col("value")))
                .drop("__rid", "__new"))

    users = tables["cms_users"]
    name, value = EDITOR_SETTING
    new_settings = F.when(F.col("realm") == "mgr", set_setting(F.col("settings"), name, value)) \
        .otherwise(F.col("settings"))
    users_x = (users.withColumn("__changed", ~new_settings.eqNullSafe(F.col("settings")))
               .withColumn("settings", new_settings))

    out = {"site_content": pages_x, "site_tmplvar_contentvalues": values_x, "cms_users": users_x}
    report = reduce(DataFrame.unionByName, [
        df.agg(F.lit(n).alias("table_name"), F.count("*").alias("rows_read"),
               F.count_if(F.col("__changed")).alias("rows_changed"))
        for n, df in out.items()])
    return {n: df.drop("__changed") for n, df in out.items()}, report


UPGRADE_TABLES = ("site_content", "site_tmplvars", "site_tmplvar_contentvalues", "platform_apps", "cms_users")


UPGRADE_SCRIPT = "legacy body rewrites, app alias remap, JSON editor for managers"


def upgrade_log_rows(report: DataFrame, script: str = UPGRADE_SCRIPT) -> DataFrame:
    """Migration log rows for an upgrade report: one applied migration per upgraded table."""
    from contentlake.sources.files import MIGRATION_LOG
    return report.select(
        F.concat(F.lit("upgrade_"), F.col("table_name")).alias("migration_name"),
        F.localtimestamp().alias("up_datetime"), F.lit(script).alias("up_script"),
        F.format_string("%d of %d rows changed", F.col("rows_changed"), F.col("rows_read")).alias("up_result"),
        F.lit(0).alias("is_down"), F.lit(None).cast("timestamp_ntz").alias("down_datetime"),
        F.lit(None).cast("string").alias("down_script"), F.lit(None).cast("string").alias("down_result"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in MIGRATION_LOG])


def write_upgrade(spark: SparkSession, root: str, target: str, log: str | None = None) -> DataFrame:
    """Upgrade the snapshot at ``root`` and write the three upgraded tables under ``target``.

    With ``log`` the run is appended to the migration log table there.
    """
    tables = read_tables(spark, root, UPGRADE_TABLES)
    upgraded, report = upgrade_tables(tables)
    for n, df in upgraded.items():
        write_table(df, f"{target}/{n}", "overwrite", inputs=[root])
    report = report.cache()
    if log:
        write_table(upgrade_log_rows(report), log, "append", inputs=[root])
    return report


def run_migration_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Upgrade the snapshot into a fresh folder, log the run and report the migration log."""
    from contentlake.sources.files import MIGRATION_LOG, migration_log_report
    base = scratch_path(spark, "upgrade")
    write_upgrade(spark, root, f"{base}/tables", log=f"{base}/migration_log")
    return migration_log_report(spark.read.schema(MIGRATION_LOG).parquet(f"{base}/migration_log"))


def run_upgrade_tables(spark: SparkSession, root: str) -> DataFrame:
    return upgrade_tables(read_tables(spark, root, UPGRADE_TABLES))[1]


# ---------------------------------------------------------------- persisted tables

def write_and_read(df: DataFrame, target: str, inputs: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``target`` (overwrite) and return the table read back with the same schema."""
    write_table(df, target, "overwrite", inputs=inputs)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def run_write_table(spark: SparkSession, root: str) -> DataFrame:
    """Persist the page catalog in a fresh folder of the checkpoint area and read it back."""
    catalog = page_catalog(read_tables(spark, root, CATALOG_TABLES))
    back = write_and_read(catalog, scratch_path(spark, "page_catalog"), inputs=[root])
    return back.select("id", "tv_fault")
