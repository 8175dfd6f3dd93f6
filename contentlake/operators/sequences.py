"""Running values along an ordered sequence inside groups, safe for hot groups.

A window partitioned only by the group puts every row of a group in one
task, which fails when one group (one account, one entity) holds a large
share of the rows. Here the order column is cut into fixed-size buckets:
the window runs per (group, bucket), and what earlier buckets contribute is
carried in from a table with one row per (group, bucket). No task ever sees
more than one bucket of one group plus that small carry table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


def prior_agg(df: DataFrame, group: Sequence[str], order: str, value: Column, name: str,
              how: str = "max", inclusive: bool = False, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``name``: the ``how`` (``max`` or ``sum``) of ``value`` over the rows of the same group
    that come before this one in ``order`` (and this row too when ``inclusive``); NULL when
    there are none.

    ``order`` must be an integer column with distinct values inside a group.
    """
    if name in ("__v", "__b", "__local", "__bagg", "__before"):
        raise ValueError(f"{name} is a column name the helper uses itself")
    agg = {"max": F.max, "sum": F.sum}[how]
    g = list(group)
    x = df.withColumn("__v", value).withColumn("__b", F.floor(F.col(order) / bucket_size))
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*g, "__b").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    x = x.withColumn("__local", agg("__v").over(w))
    buckets = x.groupBy(*g, "__b").agg(agg("__v").alias("__bagg"))
    wb = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("__before", agg("__bagg").over(wb)).select(*g, "__b", "__before")
    out = x.join(carry, [*g, "__b"], "left")
    if how == "max":
        combined = F.greatest(F.col("__local"), F.col("__before"))
    else:
        both_null = F.col("__local").isNull() & F.col("__before").isNull()
        combined = F.when(~both_null, F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__before"), F.lit(0)))
    return out.withColumn(name, combined).drop("__v", "__b", "__local", "__before")


def prior_max(df: DataFrame, group: Sequence[str], order: str, value: Column, name: str,
              inclusive: bool = False, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """``prior_agg`` with ``max``: the largest earlier value in the group."""
    return prior_agg(df, group, order, value, name, "max", inclusive, bucket_size)
