"""Generic relational operators over foreign-key paths.

A path ("hops") is a list of ``(table, left_key, right_key)`` steps with
explicit join keys; there is no query language. Each to-many path is
aggregated on its own before it is joined back, so two paths never multiply
each other's counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.operators.changes import first_per_key
from contentlake.operators.ids import append_ids


@dataclass(frozen=True)
class Hop:
    """One step of a path: rows of ``table`` whose ``right`` columns equal the current ``left`` columns."""

    table: DataFrame
    left: tuple[str, ...]
    right: tuple[str, ...]


def _join_cond(left_df_cols: Sequence[str], right_cols: Sequence[str], prefix: str):
    return [F.col(l) == F.col(f"{prefix}{r}") for l, r in zip(left_df_cols, right_cols)]


def join_related(df: DataFrame, table: DataFrame, left: Sequence[str], right: Sequence[str],
                 columns: Mapping[str, str]) -> DataFrame:
    """Add ``columns`` (new name -> column of ``table``) along a to-one relation.

    The related table is reduced to one row per key first (the lowest row),
    so the row count of ``df`` never changes.
    """
    pre = "__r_"
    dim = table.select(*[F.col(c).alias(f"{pre}{c}") for c in right],
                       *[F.col(src).alias(f"{pre}v_{dst}") for dst, src in columns.items()])
    dim = first_per_key(dim, [f"{pre}{c}" for c in right], [f"{pre}v_{d}" for d in columns])
    cond = None
    for c in _join_cond(left, right, pre):
        cond = c if cond is None else cond & c
    j = df.join(dim, cond, "left")
    return j.select(*[F.col(c) for c in df.columns],
                    *[F.col(f"{pre}v_{dst}").alias(dst) for dst in columns])


def path_keys(start: DataFrame, start_key: Sequence[str], hops: Sequence[Hop], carry: Sequence[str]) -> DataFrame:
    """Distinct (start key, carried columns of the last table) pairs reached along a path."""
    cur = start.select(*[F.col(c).alias(f"__s{i}") for i, c in enumerate(start_key)],
                       *[F.col(c) for c in hops[0].left]).distinct() if hops else None
    skeys = [f"__s{i}" for i in range(len(start_key))]
    for n, hop in enumerate(hops):
        nxt_cols = list(dict.fromkeys(
            list(hop.right)
            + (list(hops[n + 1].left) if n + 1 < len(hops) else list(carry))))
        t = hop.table.select(*nxt_cols).distinct()
        ren = t.select(*[F.col(c).alias(f"__h_{c}") for c in nxt_cols])
        cond = None
        for lc, rc in zip(hop.left, hop.right):
            c = F.col(lc) == F.col(f"__h_{rc}")
            cond = c if cond is None else cond & c
        keep = list(hops[n + 1].left) if n + 1 < len(hops) else list(carry)
        cur = (cur.join(ren, cond)
               .select(*skeys, *[F.col(f"__h_{c}").alias(c) for c in keep]).distinct())
    return cur.select(*[F.col(s).alias(c) for s, c in zip(skeys, start_key)], *carry)


def filter_related(df: DataFrame, key: Sequence[str], hops: Sequence[Hop], condition: Column | None = None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` with at least one related row along ``hops`` (meeting ``condition``), each once."""
    reached = path_keys(df, key, hops, list(carry) or list(hops[-1].right))
    if condition is not None:
        reached = reached.where(condition)
    return df.join(reached.select(*key).distinct(), list(key), "left_semi")


def list_related(df: DataFrame, key: Sequence[str], related: DataFrame, related_key: Sequence[str],
                 column: str, name: str, distinct: bool = False, sep: str | None = None,
                 count_name: str | None = None) -> DataFrame:
    """Sorted list (or ``sep``-joined text) of related values per row; NULL when there is none.

    NULL values are skipped; repeats are kept unless ``distinct``.
    ``count_name`` adds the number of related rows, NULL values included.
    """
    rk = [F.col(a).alias(b) for a, b in zip(related_key, key)]
    r = related.select(*rk, F.col(column).alias("__v"))
    agg = F.collect_set("__v") if distinct else F.collect_list("__v")
    aggs = [F.array_sort(agg).alias("__list")]
    if count_name:
        aggs.append(F.count("*").alias(count_name))
    g = r.groupBy(*key).agg(*aggs)
    val = F.when(F.size("__list") > 0, F.col("__list"))
    if sep is not None:
        val = F.array_join(val, sep)
    j = df.join(g, list(key), "left").withColumn(name, val).drop("__list")
    if count_name:
        j = j.withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("long"))
    return j


def count_related(df: DataFrame, key: Sequence[str], related: DataFrame, related_key: Sequence[str],
                  column: str, name: str, distinct_name: str | None = None) -> DataFrame:
    """Count of non-NULL related values per row (0 when none), optionally also distinct ones."""
    rk = [F.col(a).alias(b) for a, b in zip(related_key, key)]
    r = related.select(*rk, F.col(column).alias("__v"))
    aggs = [F.count("__v").alias(name)]
    if distinct_name:
        aggs.append(F.count_distinct("__v").alias(distinct_name))
    g = r.groupBy(*key).agg(*aggs)
    out = df.join(g, list(key), "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    if distinct_name:
        out = out.withColumn(distinct_name, F.coalesce(F.col(distinct_name), F.lit(0)).cast("long"))
    return out


def min_related(df: DataFrame, key: Sequence[str], related: DataFrame, related_key: Sequence[str],
                value: Column, name: str) -> DataFrame:
    """Minimum of a related value per row; NULL without related rows."""
    rk = [F.col(a).alias(b) for a, b in zip(related_key, key)]
    g = related.select(*rk, value.alias("__v")).groupBy(*key).agg(F.min("__v").alias(name))
    return df.join(g, list(key), "left")


def distinct_keys(df: DataFrame, columns: Sequence[str], count_name: str = "links") -> DataFrame:
    """Distinct key combinations after a fan-out, with the number of rows of each."""
    return df.groupBy(*columns).agg(F.count("*").alias(count_name))


def lookup_unique(requests: DataFrame, request_key: Column, table: DataFrame, table_key: Column,
                  id_col: str, id_name: str = "account_id") -> DataFrame:
    """Existence test and id lookup of request keys: ``matches``, the id when unique, and a status."""
    t = (table.select(table_key.alias("__k"), F.col(id_col).alias("__id"))
         .groupBy("__k").agg(F.count("*").alias("matches"), F.min("__id").alias("__id")))
    j = requests.withColumn("__k", request_key).join(t, "__k", "left")
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return (j.withColumn("matches", n)
            .withColumn(id_name, F.when(n == 1, F.col("__id")))
            .withColumn("status", F.when(n == 0, "not_found").when(n == 1, "ok").otherwise("ambiguous"))
            .drop("__k", "__id"))


def lookup_or_default(requests: DataFrame, request_key: Column, table: DataFrame, table_key: Column,
                      id_col: str, default: object, id_name: str) -> DataFrame:
    """The match's id when exactly one row matches; the default for none or several."""
    j = lookup_unique(requests, request_key, table, table_key, id_col, "__one")
    return (j.withColumn(id_name, F.coalesce(F.col("__one"), F.lit(default)))
            .withColumn("fallback_used", F.col("__one").isNull())
            .drop("__one", "matches", "status"))


def sort_rows(df: DataFrame, keys: Sequence[Column], tie_break: Sequence[str], position: str = "position") -> DataFrame:
    """Rows with their 1-based position in the order of ``keys`` then ``tie_break``.

    The position comes from a range-partitioned sort and per-partition
    offsets, so no single task holds the whole table.
    """
    order = list(keys) + [F.col(c).asc() for c in tie_break]
    return append_ids(df, order, 0, position)


def paginate(df: DataFrame, keys: Sequence[Column], tie_break: Sequence[str], offset: int,
             limit: int | None, position: str = "position") -> DataFrame:
    """One page of the sorted rows: positions ``offset + 1`` to ``offset + limit``, or all after ``offset`` without a limit.

    Positions are those of ``sort_rows``, so no task holds more rows for a deeper offset.
    """
    ranked = sort_rows(df, keys, tie_break, position).where(F.col(position) > offset)
    return ranked if limit is None else ranked.where(F.col(position) <= offset + limit)


def filter_rows(df: DataFrame, conditions: Sequence[Column | None], combine: str = "and") -> DataFrame:
    """Keep rows meeting the given conditions under AND or OR; absent (None) conditions are skipped.

    A NULL result fails a condition: in a filter NULL already acts as false under
    AND and OR, so the conditions stay plain and Spark pushes them to the scan.
    """
    conds = [c for c in conditions if c is not None]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if combine == "and" else (cond | c)
    return df.where(cond)


def contains_ci(col: Column, text: str) -> Column:
    """Case-insensitive substring test, the rule for text filters."""
    return F.lower(col).contains(text.lower())


def exclude_values(df: DataFrame, column: Column, values: DataFrame | Sequence[object],
                   keep_null: bool = True) -> DataFrame:
    """Rows whose value is not in ``values`` (a list or a one-column table), with an explicit NULL policy."""
    v = column
    if isinstance(values, DataFrame):
        vals = values.select(F.col(values.columns[0]).alias("__x")).distinct()
        j = df.withColumn("__v", v).join(vals, F.col("__v") == F.col("__x"), "left_anti")
        out = j.drop("__v")
        if not keep_null:
            out = out.where(v.isNotNull())
        return out
    cond = ~v.isin(list(values))
    cond = (v.isNull() | cond) if keep_null else (v.isNotNull() & cond)
    return df.where(cond)


def validate_rows(df: DataFrame, key: str, required: Sequence[str], unique: Column,
                  missing: Column | None = None) -> DataFrame:
    """Rows breaking a rule: ``missing`` lists required columns that are NULL or blank,
    ``repeated`` is true when another row shares the non-empty unique value.
    """
    blank = lambda c: F.col(c).isNull() | (F.trim(F.col(c)) == "")
    miss = F.filter(F.array(*[F.when(blank(c), F.lit(c)) for c in required]), lambda x: x.isNotNull())
    u = df.select(unique.alias("__u")).where(F.col("__u").isNotNull() & (F.col("__u") != ""))
    reps = u.groupBy("__u").agg(F.count("*").alias("__n")).where(F.col("__n") >= 2)
    j = df.withColumn("__u", unique).join(reps, "__u", "left")
    out = j.select(F.col(key), miss.alias("missing"), F.col("__n").isNotNull().alias("repeated"))
    return out.where((F.size("missing") > 0) | F.col("repeated"))
