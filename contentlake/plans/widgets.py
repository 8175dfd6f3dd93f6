"""Widgets in page bodies and the business objects that they show."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentlake.functions.text import WHITESPACE
from contentlake.session import materialize
from contentlake.sources.tables import read_tables


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


def count_widgets(body: str) -> Counter | None:
    """How often each (object alias, widget type) occurs in a body; None if it isn't one valid JSON object.

    A widget without an object of its own shows that of the nearest JSON object around it that has one.
    """
    try:
        page = json.loads(body, parse_int=len, parse_float=len, parse_constant=_no_constant)  # numbers don't matter
    except (ValueError, RecursionError):
        return None
    if not isinstance(page, dict):
        return None
    found, left = Counter(), [(page, "")]
    while left:
        node, around = left.pop()
        if isinstance(node, dict):
            own, widget = node.get("object_alias"), node.get("widget_type")
            around = own if isinstance(own, str) and own else around
            if isinstance(widget, str) and widget:
                # Half of a surrogate pair can't be stored; it becomes a question mark.
                found[tuple(x.encode("utf-8", "replace").decode() for x in (around, widget))] += 1
            node = node.values()
        left += [(x, around) for x in node if isinstance(x, (dict, list))]
    return found


WIDGETS = T.ArrayType(T.StructType([T.StructField("object_alias", T.StringType()), T.StructField("widget_type", T.StringType()),
                                    T.StructField("widgets", T.LongType())]))


@F.pandas_udf(WIDGETS)
def _widgets(bodies: pd.Series) -> pd.Series:
    counts = map(count_widgets, bodies)
    return pd.Series([None if c is None else [{"object_alias": o, "widget_type": w, "widgets": n} for (o, w), n in c.items()]
                      for c in counts], dtype=object)


def widget_usage(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The widgets of every page, and the pages (``page_id``) whose bodies begin like a JSON object but aren't valid.

    The first table has ``page_id, object_alias, widget_type, widgets``. Only
    bodies that begin with ``{`` are parsed. A body nested deeper than Python's
    parser reads, thousands of levels, is listed as not valid.
    """
    objects = pages.where(F.ltrim("content", F.lit(WHITESPACE)).startswith("{"))
    parsed = materialize(objects.select(F.col("id").alias("page_id"), _widgets("content").alias("found")))
    return parsed.select("page_id", F.inline("found")), parsed.where("found is null").select("page_id")


def run_widget_usage(spark: SparkSession, root: str) -> DataFrame:
    return widget_usage(read_tables(spark, root, ("site_content",))["site_content"])[0]
