"""Tables that a stream keeps between micro-batches as a base and changes to it.

A batch writes the rows of the keys it changed and nothing else, so its writes
don't grow with the table. Every ``MERGE_EVERY`` batches the changes are merged
into a new base. All of it is versioned by batch: a batch reads versions below
its own and writes its own, so a replayed batch overwrites only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.streaming.common import read_all, read_latest, version_path, versions, write_version

#: Batches between two bases.
MERGE_EVERY = 20


class KeyedTable:
    """A table under ``root``, changed by key; before the first batch it is ``initial``.

    ``key`` is a column of ``initial``; several rows may share it and then
    change together. Rows with a NULL key never change.
    """

    def __init__(self, root: str, initial: DataFrame, key: str):
        self.root, self.initial, self.key = root, initial, key
        self.spark: SparkSession = initial.sparkSession

    def _since(self, below: int | None) -> tuple[int, list[int]]:
        """The newest base before ``below`` (-1 for none) and the changes after it."""
        before = lambda part: [v for v in versions(self.spark, f"{self.root}/{part}") if below is None or v < below]
        base = max(before("base"), default=-1)
        return base, [v for v in before("changes") if v > base]

    def read(self, below: int | None = None) -> DataFrame:
        """The rows after all batches before ``below``, or after all there are."""
        return self._merged(*self._since(below))

    def _merged(self, base: int, changes: list[int]) -> DataFrame:
        columns = self.initial.columns
        rows = self.initial if base < 0 else self.spark.read.schema(self.initial.schema).parquet(version_path(f"{self.root}/base", base))
        if not changes:
            return rows
        changed = self.spark.read.parquet(*[version_path(f"{self.root}/changes", v) for v in changes])
        newest = changed.groupBy(self.key).agg(F.max("__version").alias("__version"))
        live = changed.join(newest, [self.key, "__version"]).where("__live")
        return rows.join(newest, self.key, "left_anti").select(columns).unionByName(live.select(columns))

    def write(self, rows: DataFrame, keys: DataFrame, batch_id: int) -> None:
        """Replace the rows of ``keys`` by ``rows``, all of which have one of them."""
        base, changes = self._since(batch_id)
        live = rows.select(self.initial.columns).withColumn("__live", F.lit(True))
        gone = keys.select(self.key).distinct().join(rows, self.key, "left_anti").withColumn("__live", F.lit(False))
        changed = live.unionByName(gone, allowMissingColumns=True).withColumn("__version", F.lit(batch_id).cast("long"))
        write_version(changed, f"{self.root}/changes", batch_id)
        if len(changes) + 1 >= MERGE_EVERY:
            write_version(self._merged(base, changes + [batch_id]), f"{self.root}/base", batch_id)


def in_order(events: DataFrame, out: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Divide a batch's distinct events into those to apply and those that come too late.

    An event is late if its ``seq`` isn't above the highest of the batches
    before; exact repeats of applied events are left out. Only a batch with
    late events reads the fingerprints of earlier ones.
    """
    spark = events.sparkSession
    marked = events.withColumn("fingerprint", F.sha2(F.to_json(F.struct(*events.columns)), 256))
    last = read_latest(spark, f"{out}/highest", "seq long", below=batch_id)
    high = None if last is None else last.first()["seq"]
    fresh, late = (marked, marked.limit(0)) if high is None else (marked.where(F.col("seq") > high), marked.where(F.col("seq") <= high))
    if high is not None and not late.isEmpty():
        applied = read_all(spark, f"{out}/applied", "fingerprint string", below=batch_id)
        late = late.join(applied, "fingerprint", "left_anti")
    write_version(fresh.select("fingerprint"), f"{out}/applied", batch_id)
    highest = fresh.agg(F.greatest(F.max("seq"), F.lit(high).cast("long")).alias("seq")).where("seq is not null")
    if not highest.isEmpty():
        write_version(highest, f"{out}/highest", batch_id)
    return fresh.drop("fingerprint"), late.drop("fingerprint")
