"""CMS accounts of both realms kept in step with platform user events on the change feed.

Between micro-batches the stream keeps who has which name: the platform users
and the accounts as they are now. A batch takes out the users and accounts
whose names or ids its events mention, applies the events to them like the
batch job (``plans.user_sync.apply_platform_changes``), and puts them back. No
other user can decide whether a name is free, so earlier events aren't needed
again, and the result is the same wherever the feed is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.text import name_key
from contentlake.plans.user_sync import account_rows, apply_platform_changes, platform_changes
from contentlake.session import materialize, scratch_path
from contentlake.sources.tables import read_tables
from contentlake.streaming.common import change_stream, run_available, write_version
from contentlake.streaming.state import KeyedTable, in_order


def stream_users_to_cms(spark: SparkSession, platform_users: DataFrame, cms_users: DataFrame, source: str, out: str,
                        pattern: str | None = None, files_per_batch: int | None = 1) -> dict[str, DataFrame]:
    """Run the platform-to-CMS stream over ``source`` until caught up; return ``accounts`` and ``platform_users``.

    Creates, updates and deletes of platform users apply. Under ``out``:
    ``accounts`` and ``users`` hold the state, ``rejected/v=<n>`` lists batch
    ``n``'s rejected events (``seq, reason``), ``checkpoint`` the progress.
    """
    users = KeyedTable(f"{out}/users", platform_users.withColumn("oid", F.lower("oid")), "oid")
    accounts = KeyedTable(f"{out}/accounts", account_rows(cms_users).withColumn("k", name_key(F.col("username"))), "k")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, late = in_order(batch.where(F.col("entity") == "platform_user").distinct(), out, batch_id)
        changes = materialize(platform_changes(fresh, ("create", "update", "delete")))
        late = late.select("seq", F.lit("out_of_order").alias("reason"))
        if changes.isEmpty():
            write_version(late, f"{out}/rejected", batch_id)
            return
        oids = changes.select("oid").distinct()
        known = users.read(below=batch_id).withColumn("k", name_key(F.col("username")))
        names = materialize(changes.select(F.explode(F.array("nk", name_key(F.col("prev")))).alias("k"))
                            .unionByName(known.join(oids, "oid", "left_semi").select("k")).where("k is not null").distinct())
        holders = known.join(names, "k", "left_semi").unionByName(known.where("k is null").join(oids, "oid", "left_semi"))
        done = apply_platform_changes(holders.drop("k"), accounts.read(below=batch_id).join(names, "k", "left_semi").drop("k"), changes)
        write_version(late.unionByName(done["rejected"]), f"{out}/rejected", batch_id)
        accounts.write(done["accounts"].withColumn("k", name_key(F.col("username"))), names, batch_id)
        users.write(done["platform_users"].join(oids, "oid", "left_semi"), oids, batch_id)

    kwargs = {"pattern": pattern} if pattern else {}
    run_available(change_stream(spark, source, files_per_batch=files_per_batch, **kwargs), handle, f"{out}/checkpoint")
    return {"accounts": accounts.read().drop("k"), "platform_users": users.read()}


def run_stream_users_to_cms(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("platform_users", "cms_users"))
    done = stream_users_to_cms(spark, t["platform_users"], t["cms_users"], root, scratch_path(spark, "stream-accounts"))
    return done["accounts"].select("realm", "username", "fullname", "email", "language")
