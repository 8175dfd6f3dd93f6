"""User-store jobs: names, labels, locales, settings, lookups and seeding.

The site keeps accounts in two realms (``web`` and ``mgr``); the business
platform keeps its own user store, matched to accounts by username compared
trimmed and case-insensitively. These jobs clean and reconcile the stores as
whole tables: every expression is a built-in Spark function, and the only
shuffles are the joins and aggregations on name keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.locales import (LANGUAGE_TO_LOCALE, language_code, language_to_locale,
                                           locale_to_language)
from contentlake.functions.text import (compose_label, fill_pattern, name_key, split_first_space,
                                        split_last_space, trim_spaces)
from contentlake.functions.uids import ZERO_UID, derived_uid
from contentlake.operators.changes import backfill_where_exists
from contentlake.sources.tables import read_tables

# ---------------------------------------------------------------- names and labels


def split_names(cms_users: DataFrame) -> DataFrame:
    """Full names of accounts with a profile, split at the last and at the first space."""
    u = cms_users.where(F.col("profile").isNotNull())
    fl, ll = split_last_space(F.col("profile.fullname"))
    ff, lf = split_first_space(F.col("profile.fullname"))
    return u.select("realm", "id", fl.alias("first_last"), ll.alias("last_last"),
                    ff.alias("first_first"), lf.alias("last_first"))


def run_split_names(spark: SparkSession, root: str) -> DataFrame:
    return split_names(read_tables(spark, root, ("cms_users",))["cms_users"])


def compose_labels(platform_users: DataFrame, role_members: DataFrame, roles: DataFrame,
                   cms_users: DataFrame) -> DataFrame:
    """Display labels: a platform user's full name, and ``role name + username`` of each membership.

    Membership labels need a known role and a known account in the
    membership's realm; parts are space-joined with NULLs skipped and trimmed.
    """
    users = platform_users.select(F.lit("user").alias("kind"), F.col("oid").alias("ref"),
                                  compose_label(F.col("first_name"), F.col("last_name")).alias("label"))
    r = roles.select("realm", F.col("id").alias("role"), F.col("name").alias("__role_name")).distinct()
    r = r.groupBy("realm", "role").agg(F.min("__role_name").alias("__role_name"))
    acc = (cms_users.select("realm", F.col("id").alias("member"), F.col("username").alias("__user"))
           .groupBy("realm", "member").agg(F.min("__user").alias("__user")))
    links = (role_members.select("id", "realm", "role", "member")
             .join(r, ["realm", "role"]).join(acc, ["realm", "member"])
             .select(F.lit("link").alias("kind"), F.col("id").cast("string").alias("ref"),
                     compose_label(F.col("__role_name"), F.col("__user")).alias("label")))
    return users.unionByName(links)


def run_compose_labels(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "role_members", "cms_roles", "cms_users"))
    return compose_labels(t["platform_users"], t["role_members"], t["cms_roles"], t["cms_users"])


# ---------------------------------------------------------------- locales and settings

LANGUAGE_SETTINGS = ("language", "manager_language")


def normalize_locales(cms_users: DataFrame, platform_users: DataFrame,
                      mapping: Mapping[str, str] = LANGUAGE_TO_LOCALE,
                      default_locale: str = "en_US", language_suffix: str = "-utf8") -> DataFrame:
    """Language settings mapped to locales, and platform locales mapped back to languages.

    ``kind = 'language'``: one row per language or manager-language element
    of an account's settings (``ref`` is ``realm:id``); an unmapped value
    gives ``default_locale``. ``kind = 'locale'``: one row per platform user
    with a locale (``ref`` is the oid); the language is back-mapped with
    ``language_suffix`` appended, NULL when unmapped. ``code`` is the locale's
    text before the first ``_``.
    """
    inverse = {v: k for k, v in mapping.items()}
    s = (cms_users.select("realm", "id", F.explode("settings").alias("s"))
         .where(F.col("s.setting_name").isin(*LANGUAGE_SETTINGS)))
    loc = language_to_locale(F.col("s.setting_value"), default_locale, dict(mapping))
    langs = s.select(F.lit("language").alias("kind"),
                     F.concat_ws(":", "realm", F.col("id").cast("string")).alias("ref"),
                     F.col("s.setting_value").alias("value"), loc.alias("locale"),
                     F.col("s.setting_value").alias("language"), language_code(loc).alias("code"))
    p = platform_users.where(F.col("locale").isNotNull())
    locs = p.select(F.lit("locale").alias("kind"), F.col("oid").alias("ref"), F.col("locale").alias("value"),
                    F.col("locale").alias("locale"),
                    locale_to_language(F.col("locale"), language_suffix, inverse).alias("language"),
                    language_code(F.col("locale")).alias("code"))
    return langs.unionByName(locs)


def run_normalize_locales(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("cms_users", "platform_users"))
    return normalize_locales(t["cms_users"], t["platform_users"])


def last_setting(settings: Column, name: str) -> Column:
    """The element of a settings list with this exact name that comes last (NULL if none)."""
    return F.try_element_at(F.filter(settings, lambda s: s["setting_name"] == F.lit(name)), F.lit(-1))


# Settings read for every account and their values when the account stores none.
DEFAULT_SETTINGS: dict[str, str] = {
    "language": "english",
    "manager_language": "english",
    "which_editor": "none",
}


def effective_settings(cms_users: DataFrame, defaults: Mapping[str, str] = DEFAULT_SETTINGS) -> DataFrame:
    """Each account's stored settings overlaid on the defaults, one row per account and default name.

    The stored value wins even when empty; with repeats the last element
    wins. Names without a default are not read. The overlay is evaluated per
    row with array functions, so it needs no shuffle.
    """
    names = list(defaults)
    entries = F.array(*[
        F.struct(F.lit(n).alias("setting_name"),
                 last_setting(F.col("settings"), n)["setting_value"].alias("stored"),
                 last_setting(F.col("settings"), n).isNotNull().alias("found"),
                 F.lit(defaults[n]).alias("default"))
        for n in names])
    x = cms_users.select("realm", "id", F.inline(entries))
    return x.select("realm", "id", "setting_name",
                    F.when(F.col("found"), F.col("stored")).otherwise(F.col("default")).alias("value"),
                    (~F.col("found")).alias("is_default"))


def run_effective_settings(spark: SparkSession, root: str) -> DataFrame:
    return effective_settings(read_tables(spark, root, ("cms_users",))["cms_users"])


# ---------------------------------------------------------------- emails and locales

EMAIL_PATTERN = "[#firstname#].[#lastname#]+[#username#]@example.invalid"


def fill_from_pattern(platform_users: DataFrame, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Emails of platform users; NULL or empty ones are filled from the pattern."""
    filled = fill_pattern(pattern, [("username", F.col("username")), ("firstname", F.col("first_name")),
                                    ("lastname", F.col("last_name"))])
    empty = F.col("email").isNull() | (F.col("email") == "")
    return platform_users.select("oid", F.when(empty, filled).otherwise(F.col("email")).alias("email"),
                                 empty.alias("filled"))


def run_fill_from_pattern(spark: SparkSession, root: str) -> DataFrame:
    return fill_from_pattern(read_tables(spark, root, ("platform_users",))["platform_users"])


def backfill_locales(platform_users: DataFrame, cms_users: DataFrame, value: str = "en_US") -> DataFrame:
    """NULL platform locales set to ``value`` where the username also names a CMS account."""
    out = backfill_where_exists(platform_users, "locale", value, name_key(F.col("username")),
                                [(cms_users, name_key(F.col("username")))], "filled")
    return out.select("oid", "locale", "filled")


def run_backfill_where_exists(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "cms_users"))
    return backfill_locales(t["platform_users"], t["cms_users"])


# ---------------------------------------------------------------- account names

NEW_USER_NAME = "New User"


def requested_name(username: Column) -> Column:
    """A saved username trimmed of spaces; empty or NULL becomes ``New User``."""
    t = trim_spaces(username)
    return F.when(t.isNull() | (t == ""), F.lit(NEW_USER_NAME)).otherwise(t)


def username_conflicts(cms_users: DataFrame) -> DataFrame:
    """Each account read as a save request: whether its name is taken in the other realm.

    Names compare case-insensitively after trimming. Per name key the realms
    holding it are aggregated once (partial aggregation keeps a common name
    from landing in one task), then joined back.
    """
    req = cms_users.select("realm", "id", requested_name(F.col("username")).alias("requested_name"))
    req = req.withColumn("__k", F.lower(F.col("requested_name")))
    realms = req.groupBy("__k").agg(F.min("realm").alias("__lo"), F.max("realm").alias("__hi"))
    j = req.join(realms, "__k")
    conflict = (F.col("__lo") != F.col("realm")) | (F.col("__hi") != F.col("realm"))
    return j.select("realm", "id", "requested_name", conflict.alias("conflict"))


def run_username_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return username_conflicts(read_tables(spark, root, ("cms_users",))["cms_users"])


def lookup_usernames(requests: DataFrame, cms_users: DataFrame) -> DataFrame:
    """Existence test and id lookup of ``username, realm`` requests among the accounts.

    Names compare trimmed and case-insensitively within the realm. One row
    per distinct request: ``matches``, ``account_id`` when exactly one account
    matches, and ``status`` ``ok``, ``not_found`` or ``ambiguous``.
    """
    from contentlake.operators.relations import lookup_unique
    req = requests.select("username", "realm").distinct()
    acc = cms_users.select("realm", "id", "username").distinct()
    acc = acc.select(F.concat_ws("\u0000", "realm", name_key(F.col("username"))).alias("__key"), "id")
    out = lookup_unique(req, F.concat_ws("\u0000", "realm", name_key(F.col("username"))),
                        acc, F.col("__key"), "id", "account_id")
    return out.select("username", "realm", "matches", "account_id", "status")


# ---------------------------------------------------------------- seeding the platform store

def import_users(cms_users: DataFrame, platform_users: DataFrame | None = None,
                 default_locale: str = "en_US", salt: str = "imported-user") -> DataFrame:
    """Platform users seeded from manager accounts with a profile, as a first install does.

    Runs only when the platform store is empty: with existing platform users
    it returns no rows. Names split at the first space; the locale comes from
    the last manager-language setting (unmapped or absent: ``default_locale``);
    audit columns hold the all-zero UID; the oid is derived from the account,
    so a rerun gives the same oid.
    """
    if platform_users is not None and not platform_users.isEmpty():
        return cms_users.sparkSession.createDataFrame(
            [], "oid string, username string, first_name string, last_name string, locale string, "
                "email string, created_by_user_oid string")
    m = cms_users.where((F.col("realm") == "mgr") & F.col("profile").isNotNull())
    first, last = split_first_space(F.col("profile.fullname"))
    lang = last_setting(F.col("settings"), "manager_language")["setting_value"]
    return m.select(derived_uid(salt, F.col("realm"), F.col("id")).alias("oid"), "username",
                    first.alias("first_name"), last.alias("last_name"),
                    language_to_locale(lang, default_locale).alias("locale"),
                    F.col("profile.email").alias("email"),
                    F.lit(ZERO_UID).alias("created_by_user_oid"))


def run_import_users(spark: SparkSession, root: str) -> DataFrame:
    """Seed from the snapshot's manager accounts, treating the platform store as empty."""
    return import_users(read_tables(spark, root, ("cms_users",))["cms_users"])


def add_platform_users(platform_users: DataFrame, rows: DataFrame, order: list[Column]) -> DataFrame:
    """Append platform users whose username is new; existing users win, then the first row in ``order``.

    Usernames compare trimmed and case-insensitively. Returns ``oid,
    username, email, added``; new users have no names or locale and empty
    credentials. Running it again on its own output adds nothing.
    """
    from contentlake.operators.changes import insert_ignore
    from contentlake.schemas import PLATFORM_USERS
    new_rows = rows.select(
        *[F.col(c) if c in rows.columns else F.lit(None).cast(PLATFORM_USERS[c].dataType).alias(c)
          for c in platform_users.columns if c != "credentials"],
        F.array().cast(PLATFORM_USERS["credentials"].dataType).alias("credentials"),
        *[o.alias(f"__o{i}") for i, o in enumerate(order)])
    out = insert_ignore(platform_users, new_rows, [name_key(F.col("username"))],
                        [f"__o{i}" for i in range(len(order))], added_flag="added")
    return out.select("oid", "username", "email", "added")
