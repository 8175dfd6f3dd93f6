"""Platform users and site accounts brought into agreement from their tables alone.

The event-driven syncs keep both stores in step; after missed events, or before
a migration, this job repairs them as whole tables. Accounts and users match
by name: the username trimmed of spaces, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.locales import language_to_locale, locale_to_language
from contentlake.functions.text import compose_label, name_key, split_last_space, trim_spaces
from contentlake.functions.uids import derived_uid
from contentlake.operators.ids import append_ids, max_value
from contentlake.plans.user_sync import REALM_LANGUAGE_SETTING, fill_email
from contentlake.plans.users import last_setting
from contentlake.schemas import CMS_USERS, PLATFORM_USERS
from contentlake.session import materialize, scratch_path
from contentlake.sources.sinks import write_table
from contentlake.sources.tables import read_tables


def _by_realm(of: dict[str, Column]) -> Column:
    """The value for the row's realm."""
    return F.when(F.col("realm") == "mgr", of["mgr"]).otherwise(of["web"])


def _with_setting(name: str, value: Column) -> Column:
    """The account's settings with ``value`` in the last element of that name, or in a new one."""
    settings = F.coalesce("settings", F.array().cast(CMS_USERS["settings"].dataType))
    new = F.struct(F.lit(name).alias("setting_name"), value.alias("setting_value"))
    places = F.filter(F.sequence(F.lit(0), F.size(settings)), lambda i: F.get(settings, i)["setting_name"] == name)
    last = F.try_element_at(places, F.lit(-1))
    return (F.when(value.isNull(), F.col("settings")).when(last.isNull(), F.concat(settings, F.array(new)))
            .otherwise(F.transform(settings, lambda s, i: F.when(i == last, new).otherwise(s))))


def missing_users(users: DataFrame, accounts: DataFrame, salt: str = "reconciled-user") -> DataFrame:
    """A platform user for each account name that has none, made from its manager account or else its web account.

    Both tables have the name as ``k``. Of several accounts of a realm the one with the lowest id counts.
    """
    # Managers come first: false sorts before true.
    rank = F.struct(F.col("realm") != "mgr", "id")
    language = _by_realm({r: last_setting(F.col("settings"), s)["setting_value"] for r, s in REALM_LANGUAGE_SETTING.items()})
    source = (accounts.where("k != ''").select("k", rank.alias("rank"), F.struct(
        trim_spaces(F.col("username")).alias("username"), "profile", language.alias("language")).alias("account"))
        .groupBy("k").agg(F.min_by("account", "rank").alias("account")).select("k", "account.*"))
    first, last = split_last_space(F.col("profile.fullname"))
    values = {"oid": derived_uid(salt, F.col("k")), "username": F.col("username"), "first_name": first, "last_name": last,
              "locale": language_to_locale(F.col("language")), "email": F.col("profile.email"), "credentials": F.array()}
    return source.join(users.select("k").distinct(), "k", "left_anti").select(
        *[values[f.name].cast(f.dataType).alias(f.name) for f in PLATFORM_USERS], "k")


def reconcile_users(platform_users: DataFrame, cms_users: DataFrame) -> dict[str, DataFrame]:
    """Both stores in agreement: the new ``platform_users`` and ``cms_users``, and a ``report``.

    Names that only accounts have get a platform user. Then the platform's
    values win: each user's full name, email (if not empty) and language (if
    its locale has one) are written to all accounts of the name. Where managers
    have the name, web accounts go; a name without any account gets a web
    account. Of users who share a name only the one with the lowest oid acts.
    Rows without a name stay as they are, and copies of an account (same realm
    and id) count once. A second run changes nothing. The report has the rows
    ``created``, ``updated`` and ``deleted`` per ``store``.
    """
    users = platform_users.select(*PLATFORM_USERS.fieldNames(), name_key(F.col("username")).alias("k"))
    accounts = cms_users.dropDuplicates(["realm", "id"]).select(*CMS_USERS.fieldNames(), name_key(F.col("username")).alias("k"))
    accounts = materialize(accounts)
    added = materialize(missing_users(users, accounts))
    users = users.unionByName(added)

    acting = users.where("k != ''").groupBy("k").agg(F.min_by(F.struct(
        compose_label(F.col("first_name"), F.col("last_name")).alias("fullname"),
        F.when(F.col("email") != "", F.col("email")).alias("email"),
        locale_to_language(F.col("locale")).alias("language"), trim_spaces(F.col("username")).alias("username")), "oid").alias("user"))
    realms = accounts.where("k != ''").groupBy("k").agg(F.max(F.col("realm") == "mgr").alias("managed"))
    names = materialize(acting.join(realms, "k", "left"))

    profile = F.struct(F.col("user.fullname").alias("fullname"), F.coalesce("user.email", "profile.email").alias("email"))
    settings = _by_realm({r: _with_setting(s, F.col("user.language")) for r, s in REALM_LANGUAGE_SETTING.items()})
    known = F.col("user").isNotNull()
    after = accounts.join(names, "k", "left").select(
        "id", "realm", "username", F.when(known, profile).otherwise(F.col("profile")).alias("profile"),
        F.when(known, settings).otherwise(F.col("settings")).alias("settings"),
        F.when(known & F.col("managed") & (F.col("realm") == "web"), "deleted")
        .when(known & ~(profile.eqNullSafe(F.col("profile")) & settings.eqNullSafe(F.col("settings"))), "updated").alias("change"))
    after = materialize(after)

    language = F.array(F.struct(F.lit(REALM_LANGUAGE_SETTING["web"]).alias("setting_name"), F.col("user.language").alias("setting_value")))
    created = names.where("managed is null").select(
        F.lit("web").alias("realm"), "user.username",
        F.struct("user.fullname", F.coalesce("user.email", fill_email(F.col("k"))).alias("email")).alias("profile"),
        F.when(F.col("user.language").isNotNull(), language).otherwise(F.array()).cast(CMS_USERS["settings"].dataType).alias("settings"), "k")
    created = append_ids(created, ["k"], max_value(accounts.where("realm = 'web'"), "id"))

    kept = after.where("change is null or change = 'updated'").select(*CMS_USERS.fieldNames())
    changes = (after.where("change is not null").select(F.col("realm").alias("store"), "change")
               .unionByName(created.select(F.lit("web").alias("store"), F.lit("created").alias("change")))
               .unionByName(added.select(F.lit("platform").alias("store"), F.lit("created").alias("change"))))
    report = changes.groupBy("store", "change").agg(F.count("*").alias("rows"))
    return {"platform_users": users.drop("k"), "cms_users": kept.unionByName(created.select(kept.columns)), "report": report}


def write_reconciled_users(tables: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write what ``reconcile_users`` returns below ``target`` and read it back."""
    spark = tables["cms_users"].sparkSession
    after = reconcile_users(tables["platform_users"], tables["cms_users"])
    for name, table in after.items():
        write_table(table, f"{target}/{name}", "overwrite")
    return {name: spark.read.schema(table.schema).parquet(f"{target}/{name}") for name, table in after.items()}


def user_list(platform_users: DataFrame, cms_users: DataFrame) -> DataFrame:
    """Users and accounts in one list: ``store`` (``platform``, ``mgr`` or ``web``), the name, full name and email."""
    name = name_key(F.col("username")).alias("username")
    return (platform_users.select(F.lit("platform").alias("store"), name, compose_label(F.col("first_name"), F.col("last_name")).alias("fullname"), "email")
            .unionByName(cms_users.select(F.col("realm").alias("store"), name, "profile.fullname", "profile.email")))


def run_reconcile_users(spark: SparkSession, root: str) -> DataFrame:
    after = write_reconciled_users(read_tables(spark, root, ("platform_users", "cms_users")), scratch_path(spark, "reconciled-users"))
    return user_list(after["platform_users"], after["cms_users"])
