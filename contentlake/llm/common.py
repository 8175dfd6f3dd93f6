"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contentlake.session import scratch_path

#: A key is hot if it holds more than this share of the rows; so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001

#: Rows handed to per-document functions at a time.
SLICE = 256


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then see the same rows however often tasks are repeated.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, fn: Callable[[list[dict]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """Apply ``fn`` to short lists of rows (as dicts); it returns the rows of the result, whose further keys are left out."""
    out = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = list(fn(batch.slice(at, SLICE).to_pylist()))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, out)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", counts: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` with ``lookup`` (one row per key) on ``key``; a hot key doesn't meet in one task.

    Hot keys are counted with partial sums. Their few lookup rows, at most
    ``1 / HOT_SHARE``, are broadcast; all other keys are joined by shuffle.
    ``rows`` is read several times and should be a stored table. ``counts``
    (``key``, ``count``) saves counting if the caller has done it.
    """
    least = max(10_000, int(rows.count() * HOT_SHARE))
    hot = (rows.groupBy(key).count() if counts is None else counts).filter(F.col("count") > least).select(key)
    hot = stored(hot, "hot-keys")
    if hot.isEmpty():
        return rows.join(lookup, key, how)
    few = stored(lookup.join(F.broadcast(hot), key, "left_semi"), "hot-lookup")
    return (rows.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(few), key, how)
            .unionByName(rows.join(F.broadcast(hot), key, "left_anti").join(lookup, key, how)))


def crc_of(column: str) -> Column:
    """CRC-32 of a value's text, which deals rows into folds alike on every run."""
    return F.crc32(F.col(column).cast("string").cast("binary"))
