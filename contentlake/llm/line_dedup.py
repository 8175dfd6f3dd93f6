"""Removal of lines that several documents share.

A line's key is the line without blanks at its ends and with A to Z in lower
case. A key of at least ``LEAST_CHARS`` characters belongs to the first
document that holds it, and goes from all others.

Which keys are known is kept in sorted runs of key hashes, as in a
log-structured merge tree: documents come in batches, in the order of their
ids; a batch's new keys are those that a merge anti-join finds in no run, and
they form a run of the lowest level. When a level has ``FANOUT`` runs, they are
merged into one run of the next. Runs are bucketed and sorted by key, so no
join with them moves them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from contentlake.llm.common import documents, join_lookup, map_rows, stored
from contentlake.session import scratch_path

#: Shorter keys stay wherever they are.
LEAST_CHARS = 10
#: Batches that a whole table is dealt into.
BATCHES = 4
#: Runs of a level that are merged into one of the next.
FANOUT = 3

_BLANKS = " \t\n\v\f\r"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> bytes | None:
    """128 bits of hash for a line's key; None if the key is too short to be compared."""
    key = line.strip(_BLANKS)
    if len(key) < LEAST_CHARS:
        return None
    return hashlib.blake2b(key.translate(_LOWER).encode("utf-8", "surrogatepass"), digest_size=16).digest()


class LineIndex:
    """The known line keys, each with the document that owns it, in levels of sorted runs.

    Runs are tables below the shared checkpoint folder; ``buckets`` defaults
    to the session's shuffle partitions, so batches meet them as they are dealt.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write_run(self, keys: DataFrame) -> DataFrame:
        name, path = f"line_run_{uuid.uuid4().hex}", scratch_path(self.spark, "line-run")
        (keys.repartition(self.buckets, "key").write.format("parquet").option("path", path)
         .bucketBy(self.buckets, "key").sortBy("key").saveAsTable(name))
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")  # only its name in the catalog; the files stay
        return run

    def add(self, lines: DataFrame) -> None:
        """Add a batch (``doc_id``, ``key``): the keys that no run has go to their smallest document of the batch."""
        fresh = lines.groupBy("key").agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run.select("key").hint("merge"), "key", "left_anti")
        self._place(self._write_run(fresh), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            merged = self._write_run(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def owners(self) -> DataFrame:
        """All known keys, each once, with their owners."""
        return reduce(DataFrame.unionByName, self.runs())


def dedup_lines(docs: DataFrame, index: LineIndex | None = None, batches: int = BATCHES, keep: Sequence[str] = ()) -> DataFrame:
    """Drop from each text the lines that another document owns.

    Returns ``doc_id``, the columns of ``keep``, ``text`` (lines joined by
    newline), ``n_lines`` before and ``n_dropped``, one row for each row of ``docs``. Lines repeated within
    their owner stay. A null or empty text is one empty line and gives an
    empty text. Rows that share a ``doc_id`` count as one document; rows with
    a null id own nothing, lose nothing and come back as they are. An index
    from an earlier call keeps its owners, so lines known from earlier tables go.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", *keep, "text")

    def keys(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            for key in {line_key(x) for x in (r["text"] or "").split("\n")} - {None}:
                yield {"doc_id": r["doc_id"], "key": key}

    lines = stored(map_rows(docs.filter("doc_id is not null").select("doc_id", "text"), keys, "doc_id long, key binary"), "line-keys")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    cuts = sorted(set(cuts))
    index = index or LineIndex(spark)
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = lines if low is None else lines.filter(F.col("doc_id") > low)
        index.add(batch if high is None else batch.filter(F.col("doc_id") <= high))

    # Only keys with a document besides their owner matter.
    foreign = join_lookup(lines, index.owners(), "key").filter("doc_id != owner")
    drops = foreign.groupBy("doc_id").agg(F.collect_set("key").alias("drop"))

    def rebuild(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            drop, all_lines = set(r["drop"] or ()), (r["text"] or "").split("\n")
            kept = [x for x in all_lines if line_key(x) not in drop] if drop else all_lines
            yield r | {"text": "\n".join(kept), "n_lines": len(all_lines), "n_dropped": len(all_lines) - len(kept)}

    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return map_rows(docs.join(drops, "doc_id", "left"), rebuild, StructType([*docs.schema, *counts]))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, how many go, and a digest of the text that stays."""
    kept = dedup_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
