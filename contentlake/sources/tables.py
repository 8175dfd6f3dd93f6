"""Typed readers for the site tables.

A snapshot is a folder of Parquet tables, one per logical name; a live site is
read over JDBC. Both return ``dict[str, DataFrame]`` keyed by logical name, so
jobs never depend on the physical prefix of the site's tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from contentlake.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, prefix: str = "",
               fmt: str = "parquet") -> DataFrame:
    """Read one table ``{root}/{prefix}{name}.{fmt}`` with its declared schema."""
    reader = spark.read.format(fmt)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(f"{root.rstrip('/')}/{prefix}{name}.{fmt}")


def read_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None,
                prefix: str = "", fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables of a snapshot folder by logical name."""
    return {n: read_table(spark, root, n, prefix, fmt) for n in (names or SCHEMAS)}


def read_jdbc_tables(spark: SparkSession, url: str, names: Iterable[str],
                     prefix: str = "", properties: dict[str, str] | None = None,
                     partition_column: str | None = "id", num_partitions: int = 64,
                     bounds: dict[str, tuple[int, int]] | None = None
                     ) -> dict[str, DataFrame]:
    """Read tables of a live database over JDBC.

    Tables with known ``bounds`` on ``partition_column`` are read in
    ``num_partitions`` parallel range queries; the others in one query, which
    suits the small dictionary tables. Flat columns only: nested snapshot
    columns (grants, profiles, settings) are built by the caller from the
    site's link tables.
    """
    props = dict(properties or {})
    out = {}
    for name in names:
        table = f"{prefix}{name}"
        if partition_column and bounds and name in bounds:
            lo, hi = bounds[name]
            out[name] = spark.read.jdbc(
                url, table, column=partition_column, lowerBound=lo, upperBound=hi,
                numPartitions=num_partitions, properties=props)
        else:
            out[name] = spark.read.jdbc(url, table, properties=props)
    return out
