"""A release installed on a small site made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from contentlake.plans.page_install import install_pages
from contentlake.schemas import DOCUMENT_GROUPS, PLATFORM_APPS, SITE_CONTENT, SITE_TMPLVAR_CONTENTVALUES, SITE_TMPLVARS

APP = "0x" + "a" * 32
RELEASE = ("app_oid string, id string, alias_with_namespace string, menu_parent_page_alias string, menu_index string, menu_visible boolean, "
           "name string, description string, intro string, replaces_page_alias string, contents string")


def uid(n: int) -> str:
    return f"0x{n:032x}"


def page(n, alias, parent=None, **more):
    row = dict(app_oid=APP, id=uid(n), alias_with_namespace=alias, menu_parent_page_alias=parent, menu_index="3", menu_visible=False,
               name=f"new {n}", description=None, intro=None, replaces_page_alias=None, contents="{}")
    return tuple({**row, **more}.values())


def stored(i, alias, published=1, deleted=0):
    row = dict(id=i, parent=0, alias=alias, pagetitle="old", template=7, published=published, deleted=deleted)
    return tuple(row.get(f.name, 0 if f.dataType.simpleString() in ("int", "bigint") else None) for f in SITE_CONTENT)


def test_install(spark):
    names = {1: "PageUID", 2: "PageAppUID", 3: "PageReplaceAlias", 4: "PageDoUpdate"}
    attributes = [(1, 1, 1, uid(1)), (2, 2, 1, APP), (3, 3, 1, "gone"),  # page 1, known
                  (4, 1, 2, uid(2)), (5, 2, 2, APP), (6, 4, 2, "0"),  # page 2 opted out
                  (7, 1, 3, uid(3)), (8, 2, 3, APP),  # page 3 is dropped
                  (9, 1, 4, uid(1)),  # page 4 only holds its alias
                  (10, 2, 90, APP)]  # left of a page that is gone
    tables = {
        "site_content": spark.createDataFrame([stored(1, "Home", deleted=1), stored(2, "own"), stored(3, "dropped"), stored(4, "held")], SITE_CONTENT),
        "site_tmplvars": spark.createDataFrame([(i, n, n, "text", None) for i, n in names.items()], SITE_TMPLVARS),
        "site_tmplvar_contentvalues": spark.createDataFrame(attributes, SITE_TMPLVAR_CONTENTVALUES),
        "platform_apps": spark.createDataFrame([(APP, "app", "App")], PLATFORM_APPS),
        "document_groups": spark.createDataFrame([(1, 50, 1), (2, 60, 1), (3, 50, 2)], DOCUMENT_GROUPS),
    }
    release = spark.createDataFrame([
        page(1, "start"), page(2, "other"),
        page(10, "child", " START "), page(11, "grandchild", "child"), page(12, "top"),
        page(13, "HELD "), page(14, "Top"), page(15, "a", "b"), page(16, "b", "a"), page(17, None, "")], RELEASE)
    plan, after = install_pages(tables, release)
    found = {int(r["uid"], 16): (r["action"], r["reason"], r["parent_alias"], r["published"]) for r in plan.collect()}
    assert found == {
        1: ("update", None, None, 1), 2: ("keep", None, None, 1), 3: ("delete", None, None, 1),
        10: ("create", None, "start", 1), 11: ("create", None, "child", 1), 12: ("create", None, None, 0),
        13: ("reject", "alias_on_site", None, None), 14: ("reject", "alias_repeated", None, None),
        15: ("create", None, "b", 0), 16: ("create", None, "a", 0), 17: ("create", None, None, 0)}

    ids = {int(r["uid"], 16): r["id"] for r in plan.where("id is not null").collect()}
    pages = {r["id"]: r for r in after["site_content"].collect()}
    assert len(pages) == 4 + 6 and min(ids[n] for n in (10, 11, 12, 15, 16, 17)) > 90
    assert [(pages[i]["alias"], pages[i]["deleted"], pages[i]["pagetitle"], pages[i]["template"]) for i in (1, 2, 3, 4)] == [
        ("start", 0, "new 1", 7), ("own", 0, "old", 7), ("dropped", 1, "old", 7), ("held", 0, "old", 7)]
    assert pages[ids[11]]["parent"] == ids[10] and pages[ids[10]]["parent"] == 1 and pages[ids[11]]["template"] == 7 and pages[ids[12]]["template"] == 1
    assert pages[ids[10]]["menuindex"] == 3 and pages[ids[10]]["hidemenu"] == 1

    values = {(r["contentid"], names[r["tmplvarid"]]): r["value"] for r in after["site_tmplvar_contentvalues"].collect()}
    assert values[1, "PageReplaceAlias"] == "" and values[1, "PageUID"] == uid(1) and values[ids[11], "PageUID"] == uid(11)
    assert values[ids[11], "PageAppUID"] == APP and (ids[11], "PageReplaceAlias") not in values and values[90, "PageAppUID"] == APP
    groups = {(r["document"], r["document_group"]) for r in after["document_groups"].collect()}
    assert groups == {(1, 50), (1, 60), (2, 50)} | {(ids[n], g) for n in (10, 11) for g in (50, 60)}

    # Installed again, the same release only finds pages to update; nothing but the time of the edit changes.
    again, same = install_pages({**tables, **after}, release)
    assert {r["action"] for r in again.where(~F.col("action").isin("reject", "keep")).collect()} == {"update"}
    for name, table in after.items():
        assert sorted(map(repr, same[name].drop("editedon").collect())) == sorted(map(repr, table.drop("editedon").collect())), name
