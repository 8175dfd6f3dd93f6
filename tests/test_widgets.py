"""Widgets in odd bodies, all made up for the test."""

from __future__ import annotations

from contentlake.plans.widgets import widget_usage


def test_widgets_of_odd_bodies(spark):
    bodies = [
        '{"widget_type": "Panel", "rows": [{"widget_type": "Table"}, [{"object_alias": "b", "x": {"widget_type": "Table"}}]], "object_alias": "a"}',
        ' \n{"widget_type": "A", "widget_type": "B", "object_alias": 5, "n": 1e999, "long": ' + "9" * 5000 + "}\t",  # the last repeat counts
        '{"widget_type": "\\u00e9\\n", "text": "{\\"widget_type\\": \\"no\\"}"}',
        '{"widget_type": "\\ud800"}', '{"widget_type": ""}', "{}",
        "{'widget_type': 'A'}", '{"widget_type": NaN}', '{"widget_type": "A",}', '{"widget_type": "A"} x', '{"a":' * 200_000,  # not valid
        '[{"widget_type": "A"}]', "plain text", "", None]
    pages = spark.createDataFrame(list(enumerate(bodies)), "id long, content string")
    found, damaged = widget_usage(pages)
    assert sorted(map(tuple, found.collect())) == [
        (0, "a", "Panel", 1), (0, "a", "Table", 1), (0, "b", "Table", 1), (1, "", "B", 1), (2, "", "é\n", 1), (3, "", "?", 1)]
    assert sorted(r["page_id"] for r in damaged.collect()) == [6, 7, 8, 9, 10]
