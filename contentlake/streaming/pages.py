"""Saved and duplicated pages completed as their events arrive on the change feed.

The state is each completed page with the ``seq`` of its last event, so the
completed set does not depend on where the feed was cut. A batch completes only
the pages it names and writes only their rows: the pages themselves and the
attribute rows that the site stores for them.
Completion reads parents as stored in the snapshot, so a parent completed
in the same batch cannot change its children's rows: handling parents
before children and handling them together give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.plans.events import parse_events
from contentlake.plans.page_edits import attribute_rows
from contentlake.plans.pages import PAGE_EVENT_TABLES, complete_duplicates, complete_saved_pages
from contentlake.session import materialize, scratch_path
from contentlake.sources.tables import read_tables
from contentlake.streaming.common import change_stream, run_available
from contentlake.streaming.state import KeyedTable

COMPLETED = "id long, kind string, uid string, app_uid string, default_position string, alias string, seq long"


def last_page_events(events: DataFrame) -> DataFrame:
    """``id, op, seq``: the last valid save or duplicate event of each page."""
    e = (parse_events(events)
         .where((F.col("entity") == "page") & F.col("valid") & F.col("op").isin("save", "duplicate")))
    return (e.groupBy(F.col("page_id").alias("id"))
            .agg(F.max_by(F.struct("op", "seq"), "seq").alias("__e"))
            .select("id", "__e.op", "__e.seq"))


def complete_pages(tables: dict[str, DataFrame], last: DataFrame) -> DataFrame:
    """Every page of ``last`` completed by the kind of its last event; see ``COMPLETED``.

    A copy keeps its stored app, so its ``app_uid`` is NULL.
    """
    saved = complete_saved_pages(tables, last.where(F.col("op") == "save").select("id")).withColumn("kind", F.lit("save"))
    copies = complete_duplicates(tables, last.where(F.col("op") == "duplicate").select("id")).withColumns(
        {"kind": F.lit("duplicate"), "app_uid": F.lit(None).cast("string")})
    columns = ["id", "kind", "uid", "app_uid", "default_position", "alias"]
    return saved.select(columns).unionByName(copies.select(columns)).join(last.select("id", "seq"), "id")


def page_events_after(tables: dict[str, DataFrame], events: DataFrame) -> DataFrame:
    """The batch form over the whole feed."""
    return complete_pages(tables, last_page_events(events))


def stream_page_events(spark: SparkSession, tables: dict[str, DataFrame], source: str, out: str,
                       pattern: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Run the page-event stream over ``source`` until caught up; return the completed pages.

    Under ``out``: ``pages`` and ``attributes`` hold the completed pages and their
    attribute rows (``contentid, tmplvarid, value``), ``checkpoint`` the stream's progress.
    """
    done = KeyedTable(f"{out}/pages", spark.createDataFrame([], COMPLETED), "id")
    attributes = page_attribute_rows(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = last_page_events(batch.distinct())
        known = done.read(below=batch_id).select("id", F.col("seq").alias("known"))
        last = materialize(last.join(known, "id", "left").where("known is null or seq > known").drop("known"))
        if last.isEmpty():
            return
        completed = materialize(complete_pages(tables, last))
        done.write(completed, last.select("id"), batch_id)
        rows = attribute_rows(completed, tables["site_tmplvars"], {c: c for c in ("uid", "app_uid", "default_position")})
        attributes.write(rows, last.select(F.col("id").alias("contentid")), batch_id)

    kwargs = {"pattern": pattern} if pattern else {}
    run_available(change_stream(spark, source, files_per_batch=files_per_batch, **kwargs), handle,
                  f"{out}/checkpoint")
    return done.read()


def page_attribute_rows(spark: SparkSession, out: str) -> KeyedTable:
    """The attribute rows that the stream keeps under ``out``."""
    return KeyedTable(f"{out}/attributes", spark.createDataFrame([], "contentid long, tmplvarid long, value string"), "contentid")


def run_stream_page_events(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, PAGE_EVENT_TABLES)
    return stream_page_events(spark, tables, root, scratch_path(spark, "stream-pages")).select(
        "id", "kind", "default_position", "alias")
