"""Page selector rules on a small made-up site."""

from __future__ import annotations

from contentlake.plans import pages
from contentlake.schemas import SITE_CONTENT, SITE_TMPLVAR_CONTENTVALUES, SITE_TMPLVARS


def _page(pid, alias, deleted=0):
    return (pid, 0, alias, f"Page {pid}", None, None, None, 1, 1, 0, 1, deleted, 0, 0, 0, 0, 0, 0)


def test_selector_kinds_and_following(spark):
    site = [_page(1, "Home"), _page(2, "old"), _page(3, "new"), _page(4, "twin"), _page(5, "twin"),
            _page(6, "gone", deleted=1), _page(7, "fork-a"), _page(8, "fork-b"), _page(12, "forked")]
    tv = [(1, "PageUID", "c", "t", None), (3, "PageReplaceAlias", "c", "t", None)]
    uid = "0x" + "ab" * 16
    vals = [(1, 1, 3, uid.upper().replace("0X", "0x")), (2, 3, 3, "OLD "),
            (3, 3, 7, "forked"), (4, 3, 8, "forked")]
    t = {"site_content": spark.createDataFrame(site, SITE_CONTENT),
         "site_tmplvars": spark.createDataFrame(tv, SITE_TMPLVARS),
         "site_tmplvar_contentvalues": spark.createDataFrame(vals, SITE_TMPLVAR_CONTENTVALUES)}
    sel = spark.createDataFrame([(s,) for s in
                                 ["2", "002", " home ", "TWIN", f" {uid.upper().replace('0X', '0x')} ", "gone",
                                  "forked", "nothing", "12"]], "selector string")
    got = {(r.selector, r.follow): (r.kind, r.page_id, r.status) for r in pages.lookup_pages(t, sel).collect()}
    assert got[("2", False)] == ("id", 2, "ok") and got[("002", False)] == ("id", 2, "ok")
    assert got[("2", True)] == ("id", 3, "ok")           # page 3 replaces page 2
    assert got[(" home ", False)] == ("alias", 1, "ok")
    assert got[("TWIN", False)] == ("alias", None, "ambiguous")
    assert got[(f" {uid.upper().replace('0X', '0x')} ", False)] == ("uid", 3, "ok")
    assert got[("gone", False)] == ("alias", 6, "ok")     # deleted pages are found
    assert got[("forked", True)] == ("alias", None, "ambiguous")
    assert got[("12", True)] == ("id", None, "ambiguous")
    assert got[("nothing", True)] == ("alias", None, "not_found")
