"""Platform users kept in step with CMS account events arriving on the change feed.

Each micro-batch applies its account events, in ``seq`` order, with the
batch job (``plans.user_sync.sync_users_from_cms``) to the users that hold a
name the events touch (the job changes no other user) and writes only those.
So the work follows the batch, and the final table equals one batch run over
the whole feed when the feed arrives in ``seq`` order. Events that come too
late are dropped silently if they repeat applied ones exactly, and reported as
rejected otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import name_key
from contentlake.plans.user_sync import PLATFORM_COLUMNS, account_events, sync_users_from_cms
from contentlake.session import materialize, scratch_path
from contentlake.sources.tables import read_tables
from contentlake.streaming.common import change_stream, run_available, write_version
from contentlake.streaming.state import KeyedTable, in_order


def stream_user_sync(spark: SparkSession, platform_users: DataFrame, source: str, out: str,
                     pattern: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Run the CMS-to-platform stream over ``source`` until caught up; return the platform users.

    Under ``out``: ``users`` holds the state, ``rejected/v=<n>`` lists batch ``n``'s out-of-order events and
    ``checkpoint`` holds the stream's progress.
    """
    users = KeyedTable(f"{out}/users", platform_users.select(*PLATFORM_COLUMNS), "oid")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, late = in_order(batch.where(F.col("entity") == "cms_user").distinct(), out, batch_id)
        write_version(late.withColumn("reason", F.lit("out_of_order")), f"{out}/rejected", batch_id)
        # Only users holding a name that this batch's events touch can change.
        events = account_events(fresh)
        touched = materialize(events.select(F.explode(F.array("k", "o")).alias("k")).where("k is not null").distinct())
        if touched.isEmpty():
            return
        affected = materialize(users.read(below=batch_id).withColumn("k", name_key(F.col("username")))
                               .join(touched, "k", "left_semi").drop("k"))
        synced = materialize(sync_users_from_cms(affected, fresh).select(*PLATFORM_COLUMNS))
        users.write(synced, affected.select("oid").unionByName(synced.select("oid")), batch_id)

    kwargs = {"pattern": pattern} if pattern else {}
    run_available(change_stream(spark, source, files_per_batch=files_per_batch, **kwargs), handle,
                  f"{out}/checkpoint")
    return users.read()


def run_stream_user_sync(spark: SparkSession, root: str) -> DataFrame:
    users = read_tables(spark, root, ("platform_users",))["platform_users"]
    return stream_user_sync(spark, users, root, scratch_path(spark, "stream-users"))
