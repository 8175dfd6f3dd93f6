"""Ingest of the change feed as a stream: typed tables per entity and a quarantine.

Each micro-batch drops events already ingested (copies share their
``seq``), parses payloads by entity, writes valid events to one typed table
per entity and invalid ones, with their reason, to the quarantine. Lateness
compares an event's time with the latest time of its entity in earlier
batches and with earlier events of the same batch, which is exact when the
feed arrives in ``seq`` order. Outputs and state are versioned per batch, so
a replayed batch overwrites only itself and a restart resumes where the
checkpoint left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentlake.operators.sequences import prior_max
from contentlake.plans.events import parse_events
from contentlake.streaming.common import change_stream, read_all, read_latest, run_available, write_version

# The payload fields kept for each entity.
ENTITY_FIELDS: dict[str, tuple[str, ...]] = {
    "cms_user": ("realm", "username", "old_username", "fullname", "email", "language"),
    "platform_user": ("oid", "username", "first_name", "last_name", "locale", "email", "previous_username"),
    "grant": ("realm", "id", "role", "documentgroup"),
    "page": ("page_id", "source_id"),
}
SEEN = T.StructType([T.StructField("seq", T.LongType())])
LATEST = T.StructType([T.StructField("entity", T.StringType()), T.StructField("latest", T.TimestampType())])


def ingest_batch(batch: DataFrame, seen: DataFrame, latest: DataFrame | None) -> dict[str, DataFrame]:
    """Typed tables per entity, the quarantine and the new state for one batch of events.

    ``seen`` has the ``seq`` of all events of earlier batches; ``__seen`` of the result only those that the batch adds.
    """
    fresh = batch.dropDuplicates(["seq"]).join(seen, "seq", "left_anti")
    p = parse_events(fresh)
    p = prior_max(p, ["entity"], "seq", F.col("occurred_at"), "__prior_time")
    if latest is not None:
        p = p.join(latest, "entity", "left")
    else:
        p = p.withColumn("latest", F.lit(None).cast("timestamp"))
    prior = F.greatest(F.col("__prior_time"), F.col("latest"))
    p = p.withColumn("late", F.coalesce(F.col("occurred_at") < prior, F.lit(False)))
    out = {f"events_{e}": p.where(F.col("valid") & (F.col("entity") == e))
           .select("seq", "occurred_at", "op", "entity_key", "late", *fields)
           for e, fields in ENTITY_FIELDS.items()}
    out["quarantine"] = p.where(~F.col("valid")).select("seq", "occurred_at", "entity", "op", "entity_key",
                                                         "payload", "reason")
    out["__seen"] = fresh.select("seq")
    batch_latest = p.groupBy("entity").agg(F.max("occurred_at").alias("latest"))
    merged = batch_latest if latest is None else latest.unionByName(batch_latest)
    out["__latest"] = merged.groupBy("entity").agg(F.max("latest").alias("latest"))
    return out


def stream_ingest(spark: SparkSession, source: str, out: str, pattern: str | None = None,
                  files_per_batch: int | None = 1) -> None:
    """Ingest the change feed files of ``source`` into ``out`` until caught up."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = read_all(spark, f"{out}/state/seen", SEEN, below=batch_id)
        latest = read_latest(spark, f"{out}/state/latest", LATEST, below=batch_id)
        tables = ingest_batch(batch, seen, latest)
        for name, df in tables.items():
            if not name.startswith("__"):
                write_version(df, f"{out}/{name}", batch_id)
        write_version(tables["__seen"], f"{out}/state/seen", batch_id)
        write_version(tables["__latest"], f"{out}/state/latest", batch_id)

    kwargs = {"pattern": pattern} if pattern else {}
    run_available(change_stream(spark, source, files_per_batch=files_per_batch, **kwargs), handle,
                  f"{out}/checkpoint")
