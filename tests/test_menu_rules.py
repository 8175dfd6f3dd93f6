"""Menu tree rules on a small made-up tree."""

from __future__ import annotations

from contentlake.operators.hierarchy import menu_tree


def _page(pid, parent, menuindex, published=1, deleted=0, hidemenu=0):
    return (pid, parent, published, deleted, hidemenu, menuindex)


def test_menu_pruning_depth_and_order(spark):
    rows = [
        _page(1, 0, 0),
        _page(2, 1, 5), _page(3, 1, 1), _page(4, 1, 1),        # siblings ordered by menu index, then id
        _page(5, 2, 0), _page(6, 5, 0), _page(7, 6, 0), _page(8, 7, 0),  # chain below 2 beyond depth 4
        _page(9, 1, 9, hidemenu=1), _page(10, 9, 0),          # hidden page hides its subtree
        _page(11, 1, 8, published=0), _page(12, 11, 0),       # unpublished page hides its subtree
        _page(13, 1, 7, deleted=1),                           # deleted page is not shown
        _page(16, 0, 0, published=0), _page(17, 16, 0),       # so does a root that is not shown
        _page(18, 0, 0, deleted=1), _page(19, 18, 0), _page(20, 0, 0, hidemenu=1), _page(21, 20, 0),
        _page(14, 0, 0), _page(15, 14, None),                 # a second root; NULL menu index first
    ]
    df = spark.createDataFrame(rows, "id long, parent long, published int, deleted int, hidemenu int, "
                                     "menuindex int")
    got = {(r.root_id, r.page_id): (r.parent_id, r.depth, r.position, r.sort_path)
           for r in menu_tree(df, 4, False).collect()}
    assert got == {
        (1, 3): (1, 1, 1, [1]), (1, 4): (1, 1, 2, [2]), (1, 2): (1, 1, 3, [3]),
        (1, 5): (2, 2, 1, [3, 1]), (1, 6): (5, 3, 1, [3, 1, 1]), (1, 7): (6, 4, 1, [3, 1, 1, 1]),
        (14, 15): (14, 1, 1, [1]),
    }
    shown = {p for _, p in menu_tree(df, 2, True).select("root_id", "page_id").collect()}
    assert shown == {2, 3, 4, 5, 9, 10, 15, 21}
