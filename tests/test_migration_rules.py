"""Migration rules on a small made-up site."""

from __future__ import annotations

from contentlake.plans import migration
from contentlake.schemas import (CMS_USERS, PLATFORM_APPS, PLATFORM_USERS, SITE_CONTENT, SITE_TEMPLATES,
                                 SITE_TMPLVAR_CONTENTVALUES, SITE_TMPLVARS)


def _uid(n):
    return "0x" + f"{n:032x}"


def _page(pid, parent, alias, title, content="c", hidemenu=0):
    return (pid, parent, alias, title, "d", "i", content, 1, 5, hidemenu, 1, 0, 0, 0, 0, 60, 7, 0)


def test_migration_rules(spark):
    core = _uid(0xC0)
    pages = [
        _page(1, 0, "home", "Home"),
        _page(2, 1, "login", "Sign in", content="old login body"),
        _page(3, 1, "svc", "SERVICE"),                 # service title, dropped
        _page(4, 3, "child", "Child", hidemenu=None),  # parent dropped but still resolves
        _page(5, 1, "dup", "Dup A"),
        _page(6, 1, "dup2", "Dup B"),                  # same UID as 5, higher id: dropped
        _page(7, 1, "legacy", "Legacy app"),           # app value not a UID: dropped
        _page(8, 1, "core", "Core page"),              # excluded app: dropped
        _page(9, 1, "not-found", "Missing", content="gone"),
        _page(10, 1, "nouid", "No uid"),               # no UID: dropped
        _page(11, 1, "padded", "Padded uid"),          # UID padded with a space: invalid
        _page(12, 1, "twice", "Two uids"),             # two UIDs: dropped for that, not for having none
    ]
    tv = [(1, "PageUID", "c", "t", None), (2, "PageAppUID", "c", "t", None),
          (3, "PageReplaceAlias", "c", "t", None), (4, "PageDoUpdate", "c", "t", None),
          (5, "PageDefaultParentAlias", "c", "t", None)]
    vals = [(i, 1, p, "0x" + f"{p:032X}") for i, p in enumerate([1, 2, 3, 4, 5, 7, 8, 9], start=1)]
    vals += [(30, 1, 11, " " + _uid(11)), (31, 1, 12, _uid(12)), (32, 1, 12, _uid(13))]
    vals += [(20, 1, 6, _uid(5)), (21, 2, 7, "legacy.app"), (22, 2, 8, core),
             (23, 3, 4, "SVC "), (24, 4, 2, "0"), (25, 4, 4, ""), (26, 4, 5, "true"),
             (27, 5, 4, "home:3"), (28, 5, 2, "svc")]
    apps = [(core, "base.Core", "Core")]
    templates = [(1, "Layout 01", "", "<html>[[desk.shell.html]]</html>")]
    users = [(7, "mgr", "Admin", {"fullname": "A", "email": None}, [])]
    platform = [(_uid(0xAD), "admin ", "A", "B", None, None, [])]
    t = {
        "site_content": spark.createDataFrame(pages, SITE_CONTENT),
        "site_tmplvars": spark.createDataFrame(tv, SITE_TMPLVARS),
        "site_tmplvar_contentvalues": spark.createDataFrame(vals, SITE_TMPLVAR_CONTENTVALUES),
        "platform_apps": spark.createDataFrame(apps, PLATFORM_APPS),
        "site_templates": spark.createDataFrame(templates, SITE_TEMPLATES),
        "cms_users": spark.createDataFrame(users, CMS_USERS),
        "platform_users": spark.createDataFrame(platform, PLATFORM_USERS),
    }
    result = migration.migrate_pages(t)
    got = {r.alias: r for r in result.pages.collect()}
    assert set(got) == {"home", "login", "child", "dup", "not-found"}
    assert got["login"].content == '{"widget_type":"LoginPrompt"}' and got["not-found"].content is None
    assert got["child"].parent_oid == _uid(3) and got["child"].replace_page_oid == _uid(3)
    assert got["child"].default_menu_parent_oid == _uid(1) and got["child"].default_menu_index == 3
    assert got["login"].default_menu_parent_oid == _uid(3) and got["login"].default_menu_index is None
    assert got["child"].menu_visible == 1 and got["home"].parent_oid is None
    assert (got["login"].auto_update_with_app, got["child"].auto_update_with_app,
            got["dup"].auto_update_with_app, got["home"].auto_update_with_app) == (0, 0, 1, 1)
    assert got["home"].created_by_user_oid == _uid(0xAD) and got["home"].modified_by_user_oid == "0x" + "0" * 32
    assert got["home"].page_template_oid == "0x11aa0000000000000000000000000001"
    assert got["dup"].oid == _uid(5)
    reasons = {r.id: r.reason for r in result.dropped.collect()}
    assert reasons == {3: "excluded_title", 6: "duplicate_uid", 7: "invalid_app", 8: "excluded_app",
                       10: "missing_uid", 11: "invalid_uid", 12: "repeated_attribute"}
