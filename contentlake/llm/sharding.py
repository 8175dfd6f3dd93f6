"""Dealing documents into shards of nearly equal size, equal texts together.

Texts fall into ``ATOMS`` atomic groups by hash, so equal texts are always in
the same one, and the groups are ordered by their number. The smallest
capacity for which the ordered groups fit into the shards is found by binary
search, filling shards greedily to check each; the cuts are made there. Only
the groups' sizes reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.llm.common import documents, stored

SHARDS = 16
#: Atomic groups; also the most rows that the driver sees.
ATOMS = 1 << 16
#: Documents numbered by one task at a time, about.
NUMBERED = 100_000


def cut_at(sizes: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Where greedily filled shards of ``capacity`` begin, or None if the sizes don't fit."""
    total, cuts, at = np.concatenate([[0], np.cumsum(sizes)]), [], 0
    for _ in range(shards):
        cuts.append(at)
        at = int(np.searchsorted(total, total[at] + capacity, "right")) - 1
    return cuts if at == len(sizes) else None


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity that holds all ``sizes``, in order, in ``shards`` contiguous runs."""
    low, high = int(max(sizes.max(initial=0), -(-sizes.sum() // shards))), int(sizes.sum())
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if cut_at(sizes, mid, shards) else (mid + 1, high)
    return low


def assign_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each atomic group. One larger than an equal share has a shard of its own; the others are cut in order."""
    out, rest, first = np.zeros(len(sizes), np.int32), np.arange(len(sizes)), 0
    while shards - first > 1 and len(rest) > 1 and sizes[rest].max() * (shards - first) > sizes[rest].sum() * 1.02:
        large = rest[np.argmax(sizes[rest])]
        out[large], rest, first = first, rest[rest != large], first + 1
    cuts = cut_at(sizes[rest], smallest_capacity(sizes[rest], shards - first), shards - first)
    out[rest] = first + np.searchsorted(cuts, np.arange(len(rest)), "right") - 1
    return out


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot``, its number in the shard from 0.

    A null text counts as empty. Rows may repeat and ids may be null; each row
    has a slot of its own. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom")), "sizes")
    atoms = rows.groupBy("atom").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("atom").toPandas()
    shard_of = assign_shards(atoms["size"].to_numpy(np.int64), shards) if len(atoms) else np.empty(0, np.int32)
    # At most ATOMS rows, whatever the table's size.
    atoms = rows.sparkSession.createDataFrame(list(zip(atoms["atom"].tolist(), shard_of.tolist())), "atom int, shard int")
    # Documents are numbered within parts of a shard, dealt by id so that copies spread; parts follow one another.
    parts = max(1, int(rows.count() / shards / NUMBERED))
    rows = stored(rows.join(F.broadcast(atoms), "atom").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("number", number).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number")).cast("long").alias("slot")))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(documents(spark, folder))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
