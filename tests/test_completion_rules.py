"""Completion of saved pages on a small made-up site."""

from __future__ import annotations

from pyspark.sql import functions as F

from contentlake.plans import pages
from contentlake.schemas import PLATFORM_APPS, SITE_CONTENT, SITE_TMPLVAR_CONTENTVALUES, SITE_TMPLVARS


def _page(pid, parent, alias, title, menuindex=4):
    return (pid, parent, alias, title, None, None, None, 1, menuindex, 0, 1, 0, 0, 0, 0, 0, 0, 0)


def test_saved_page_completion(spark):
    app = "0x" + "e" * 32
    site = [_page(1, 0, "shop", "Shop"), _page(2, 1, "", "Hello, World! 2"), _page(3, 0, "Top Page", "T"),
            _page(4, 1, "kept", "K"), _page(5, 1, "vendor.shop.done", "D")]
    tv = [(1, "PageUID", "c", "t", None), (2, "PageAppUID", "c", "t", None),
          (5, "PageDefaultParentAlias", "c", "t", None)]
    vals = [(1, 2, 1, app.upper().replace("0X", "0x")), (2, 1, 4, "0x" + "1" * 32), (3, 5, 4, "elsewhere:2")]
    t = {"site_content": spark.createDataFrame(site, SITE_CONTENT),
         "site_tmplvars": spark.createDataFrame(tv, SITE_TMPLVARS),
         "site_tmplvar_contentvalues": spark.createDataFrame(vals, SITE_TMPLVAR_CONTENTVALUES),
         "platform_apps": spark.createDataFrame([(app, "vendor.Shop", "Shop")], PLATFORM_APPS)}
    saved = spark.createDataFrame([(2,), (3,), (4,), (5,)], "id long")
    got = {r.id: r for r in pages.complete_saved_pages(t, saved).collect()}
    assert got[2].alias == "vendor.shop.hello-world-2"          # title slug, app inherited from parent
    assert got[2].default_position == "shop:4" and got[2].uid_filled
    assert got[3].alias == "top-page" and got[3].default_position is None and got[3].app_uid is None
    assert got[4].uid == "0x" + "1" * 32 and not got[4].uid_filled
    assert got[4].default_position == "elsewhere:2" and got[4].alias == "vendor.shop.kept"
    assert got[5].alias == "vendor.shop.done"                    # completed before
    uids = [r.uid for r in got.values()]
    assert len(set(uids)) == 4 and all(u.startswith("0x") and len(u) == 34 for u in uids)
    again = {r.id: r.uid for r in pages.complete_saved_pages(t, saved).where(F.col("uid_filled")).collect()}
    assert again == {i: got[i].uid for i in again}               # the same UIDs on every run


def test_duplicate_completion(spark):
    app = "0x" + "e" * 32
    stored = "0x" + "1" * 32
    site = [_page(1, 0, "shop", "Shop"), _page(2, 1, "copy", "Copy"), _page(3, 99, "", "Lost Copy"),
            _page(4, 1, None, "No Alias")]
    tv = [(1, "PageUID", "c", "t", None), (2, "PageAppUID", "c", "t", None)]
    vals = [(1, 1, 2, stored), (2, 2, 1, app)]
    t = {"site_content": spark.createDataFrame(site, SITE_CONTENT),
         "site_tmplvars": spark.createDataFrame(tv, SITE_TMPLVARS),
         "site_tmplvar_contentvalues": spark.createDataFrame(vals, SITE_TMPLVAR_CONTENTVALUES),
         "platform_apps": spark.createDataFrame([(app, "vendor.Shop", "Shop")], PLATFORM_APPS)}
    copies = spark.createDataFrame([(2,), (3,), (4,)], "id long")
    got = {r.id: r for r in pages.complete_duplicates(t, copies).collect()}
    assert got[2].uid != stored and got[2].alias == "copy" and got[2].default_position == "shop:4"
    assert got[3].default_position is None and got[3].alias == "lost-copy"     # parent 99 does not exist
    assert got[4].alias == "vendor.shop.no-alias"                               # app inherited from parent
    assert len({r.uid for r in got.values()} | {stored}) == 4
