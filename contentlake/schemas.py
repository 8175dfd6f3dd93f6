"""Declared schemas of the site tables.

Tables are read with these schemas, never inferred, so a drifting source fails
loudly instead of silently changing a type. ``KEYS`` names each table's key
columns; account and role ids overlap between the realms, so those tables are
keyed by ``(realm, id)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITE_CONTENT = _struct(
    ("id", L), ("parent", L), ("alias", S), ("pagetitle", S), ("description", S),
    ("introtext", S), ("content", S), ("template", L), ("menuindex", I),
    ("hidemenu", I), ("published", I), ("deleted", I), ("privateweb", I),
    ("privatemgr", I), ("createdon", L), ("editedon", L), ("createdby", L),
    ("editedby", L),
)

SITE_TMPLVARS = _struct(
    ("id", L), ("name", S), ("caption", S), ("type", S), ("default_text", S)
)

SITE_TMPLVAR_CONTENTVALUES = _struct(
    ("id", L), ("tmplvarid", L), ("contentid", L), ("value", S)
)

SITE_TEMPLATES = _struct(
    ("id", L), ("templatename", S), ("description", S), ("content", S)
)

PLATFORM_APPS = _struct(("oid", S), ("app_alias", S), ("name", S))

CMS_ROLES = _struct(("id", L), ("realm", S), ("name", S))

GRANT = _struct(("id", L), ("realm", S), ("role", L))

DOCUMENTGROUP_NAMES = _struct(
    ("id", L), ("name", S), ("private_memgroup", I), ("private_webgroup", I),
    ("grants", T.ArrayType(GRANT, True)),
)

DOCUMENT_GROUPS = _struct(("id", L), ("document_group", L), ("document", L))

PROFILE = _struct(("fullname", S), ("email", S))
SETTING = _struct(("setting_name", S), ("setting_value", S))

CMS_USERS = _struct(
    ("id", L), ("realm", S), ("username", S), ("profile", PROFILE),
    ("settings", T.ArrayType(SETTING, True)),
)

ROLE_MEMBERS = _struct(("id", L), ("realm", S), ("role", L), ("member", L))

CREDENTIAL = _struct(("id", L), ("name", S), ("connection", S), ("is_private", I))

PLATFORM_USERS = _struct(
    ("oid", S), ("username", S), ("first_name", S), ("last_name", S),
    ("locale", S), ("email", S), ("credentials", T.ArrayType(CREDENTIAL, True)),
)

CHANGE_EVENTS = _struct(
    ("seq", L), ("occurred_at", T.TimestampType()), ("entity", S), ("op", S),
    ("entity_key", S), ("payload", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "site_content": SITE_CONTENT,
    "site_tmplvars": SITE_TMPLVARS,
    "site_tmplvar_contentvalues": SITE_TMPLVAR_CONTENTVALUES,
    "site_templates": SITE_TEMPLATES,
    "platform_apps": PLATFORM_APPS,
    "cms_roles": CMS_ROLES,
    "documentgroup_names": DOCUMENTGROUP_NAMES,
    "document_groups": DOCUMENT_GROUPS,
    "cms_users": CMS_USERS,
    "role_members": ROLE_MEMBERS,
    "platform_users": PLATFORM_USERS,
    "change_events": CHANGE_EVENTS,
}

KEYS: dict[str, list[str]] = {
    "site_content": ["id"],
    "site_tmplvars": ["id"],
    "site_tmplvar_contentvalues": ["id"],
    "site_templates": ["id"],
    "platform_apps": ["oid"],
    "cms_roles": ["realm", "id"],
    "documentgroup_names": ["id"],
    "document_groups": ["id"],
    "cms_users": ["realm", "id"],
    "role_members": ["id"],
    "platform_users": ["oid"],
    "change_events": ["seq"],
}

# Columns that must never be NULL in a valid snapshot.
REQUIRED: dict[str, list[str]] = {
    "site_content": ["id", "parent", "template", "menuindex", "published", "deleted",
                     "privateweb", "privatemgr", "createdon", "editedon",
                     "createdby", "editedby"],
    "site_tmplvars": ["id", "name", "caption", "type"],
    "site_tmplvar_contentvalues": ["id", "tmplvarid", "contentid", "value"],
    "site_templates": ["id", "templatename", "description", "content"],
    "platform_apps": ["oid", "app_alias", "name"],
    "cms_roles": ["id", "realm", "name"],
    "documentgroup_names": ["id", "name", "private_memgroup", "private_webgroup", "grants"],
    "document_groups": ["id", "document_group", "document"],
    "cms_users": ["id", "realm", "username", "settings"],
    "role_members": ["id", "realm", "role", "member"],
    "platform_users": ["oid", "username", "first_name", "last_name", "credentials"],
    "change_events": ["seq", "occurred_at", "entity", "op", "entity_key", "payload"],
}

# Platform page table written by the migration, keyed by oid.
PLATFORM_PAGE = _struct(
    ("oid", S), ("name", S), ("description", S), ("intro", S), ("alias", S),
    ("menu_index", I), ("menu_visible", I), ("content", S), ("app_oid", S),
    ("replace_page_oid", S), ("auto_update_with_app", I),
    ("created_on", T.TimestampType()), ("modified_on", T.TimestampType()),
    ("created_by_user_oid", S), ("modified_by_user_oid", S), ("parent_oid", S),
    ("page_template_oid", S), ("published", I), ("default_menu_parent_oid", S),
    ("default_menu_index", I),
)
