"""Entity-attribute-value pivots.

Attribute values are stored one row per ``(contentid, tmplvarid, value)``,
with names in a separate dictionary. A name listed under several ids resolves
to its highest id; rows under the other ids are ignored. A page with two or
more rows for one attribute has a fault for that attribute: its value is
unknown, so it is NULL and the fault is reported.

The pivot is one ``groupBy(contentid)`` with partial aggregation, so a page
with many attributes never becomes a hot shuffle key, and the value table is
read once whatever the number of pivoted names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stored names of the five page-metadata attributes and the columns they become.
PAGE_ATTRIBUTES: dict[str, str] = {
    "PageUID": "uid",
    "PageAppUID": "app_uid",
    "PageReplaceAlias": "replace_alias",
    "PageDoUpdate": "do_update",
    "PageDefaultParentAlias": "default_position",
}


def name_dictionary(tmplvars: DataFrame) -> DataFrame:
    """One id per attribute name: the highest id wins, the others are shadowed.

    Returns ``name, tmplvar_id, shadowed_ids``.
    """
    return (tmplvars.where(F.col("name").isNotNull() & F.col("id").isNotNull())
            .groupBy("name")
            .agg(F.max("id").alias("tmplvar_id"),
                 (F.count("id") - 1).cast("long").alias("shadowed_ids")))


def resolved_values(values: DataFrame, tmplvars: DataFrame,
                    names: Mapping[str, str] | None = None) -> DataFrame:
    """Value rows under the winning id of each name, tagged with ``name``.

    With ``names`` only those stored names are kept and ``name`` holds the
    target column name. The dictionary side is tiny, so Spark broadcasts it.
    """
    d = name_dictionary(tmplvars)
    if names is not None:
        mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
        d = d.where(F.col("name").isin(list(names))).withColumn("name", mapping[F.col("name")])
    return (values.join(d.select(F.col("tmplvar_id").alias("tmplvarid"), "name"), "tmplvarid")
            .select("id", "contentid", "name", "value"))


def pivot_attributes(values: DataFrame, tmplvars: DataFrame,
                     names: Mapping[str, str] = PAGE_ATTRIBUTES) -> DataFrame:
    """Pivot named attributes to columns, one row per ``contentid`` that has any.

    For each target column ``c`` the result has ``c`` (the single value, or
    NULL when missing or repeated) and ``c__rows`` (the number of rows).
    """
    tagged = resolved_values(values, tmplvars, names)
    aggs = []
    for col in names.values():
        hit = F.col("name") == col
        aggs.append(F.count_if(hit).alias(f"{col}__rows"))
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"{col}__max"))
    g = tagged.groupBy("contentid").agg(*aggs)
    out = [F.col("contentid")]
    for col in names.values():
        out.append(F.when(F.col(f"{col}__rows") == 1, F.col(f"{col}__max")).alias(col))
        out.append(F.col(f"{col}__rows"))
    return g.select(*out)


def attribute_map(pages: DataFrame, values: DataFrame, tmplvars: DataFrame,
                  key: str = "id") -> DataFrame:
    """Every attribute of every page as one map column.

    Returns ``id, attributes, repeated_names``: names with exactly one row map
    to their verbatim value; names with two or more rows are left out of the
    map and listed, sorted, in ``repeated_names``. Rows of unknown pages or
    unknown ids are ignored; pages without attributes get an empty map and list.
    """
    tagged = resolved_values(values, tmplvars)
    per_name = (tagged.groupBy("contentid", "name")
                .agg(F.count("*").alias("n"), F.max("value").alias("value")))
    per_page = (per_name.groupBy("contentid")
                .agg(F.map_from_entries(F.collect_list(
                        F.when(F.col("n") == 1, F.struct("name", "value")))).alias("attributes"),
                     F.array_sort(F.collect_list(
                        F.when(F.col("n") >= 2, F.col("name")))).alias("repeated_names")))
    empty_map = F.create_map().cast("map<string,string>")
    empty_list = F.array().cast("array<string>")
    return (pages.select(F.col(key).alias("id"))
            .join(per_page.withColumnRenamed("contentid", "id"), "id", "left")
            .select("id",
                    F.coalesce("attributes", empty_map).alias("attributes"),
                    F.coalesce("repeated_names", empty_list).alias("repeated_names")))
