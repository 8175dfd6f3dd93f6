"""Stream jobs end where their batch forms end, however the feed is cut and restarted."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from contentlake.operators.attributes import name_dictionary
from contentlake.sources.tables import read_tables
from tests.compare import diff, spark_rows
from tests.conftest import data_root
from tests.stream_support import split_feed


def _cut_feed(tmp_path, root, cuts):
    feed, pieces = tmp_path / "feed", tmp_path / "pieces"
    feed.mkdir()
    pieces.mkdir()
    return feed, split_feed(os.path.join(root, "change_events.parquet"), str(pieces), cuts)


def test_page_stream_equals_batch_after_restart(spark, tmp_path):
    from contentlake.plans.pages import PAGE_EVENT_TABLES
    from contentlake.streaming import pages
    root = os.path.join(data_root(), "sf0.001")
    tables = read_tables(spark, root, PAGE_EVENT_TABLES)
    want = pages.page_events_after(tables, tables["change_events"]).select("id", "kind", "default_position", "alias")
    feed, parts = _cut_feed(tmp_path, root, 3)
    out = str(tmp_path / "out")
    shutil.copy2(parts[0], feed)
    pages.stream_page_events(spark, tables, str(feed), out)
    for p in parts[1:]:
        shutil.copy2(p, feed)
    got = pages.stream_page_events(spark, tables, str(feed), out).select("id", "kind", "default_position", "alias")
    # Aliases of copies without one and positions are fixed; only generated UIDs may differ.
    n, a, b = diff(spark_rows(got), spark_rows(want))
    # The attribute rows say the same as the completed pages, each of which has a UID.
    names = {r["tmplvar_id"]: r["name"] for r in name_dictionary(tables["site_tmplvars"]).collect()}
    rows = {(r["contentid"], names[r["tmplvarid"]]): r["value"] for r in pages.page_attribute_rows(spark, out).read().collect()}
    positions = {r["id"]: r["default_position"] for r in got.collect()}
    assert {i for i, name in rows if name == "PageUID"} == set(positions)
    assert {i: v for (i, name), v in rows.items() if name == "PageDefaultParentAlias"} == {i: v for i, v in positions.items() if v is not None}
    assert n == 0, (a, b)


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_account_stream_equals_sequential_model_after_restart(spark, tmp_path, monkeypatch, snapshot):
    from contentlake.streaming import accounts, state
    from tests import user_model
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    root = os.path.join(data_root(), snapshot)
    if not os.path.isdir(root):
        pytest.skip("no such snapshot")
    t = read_tables(spark, root, ("platform_users", "cms_users", "change_events"))
    want, rejected, names = user_model.sync_to_cms(
        *([r.asDict(recursive=True) for r in t[n].collect()] for n in ("platform_users", "cms_users", "change_events")), ("create", "update", "delete"))
    feed, parts = _cut_feed(tmp_path, root, 4)
    out = str(tmp_path / "out")
    for p in parts[:2]:
        shutil.copy2(p, feed)
    accounts.stream_users_to_cms(spark, t["platform_users"], t["cms_users"], str(feed), out)
    for p in parts[2:]:
        shutil.copy2(p, feed)
    # A made-up event that arrives too late.
    first = pq.read_table(parts[0])
    late = first.filter(pc.equal(first["entity"], "platform_user")).slice(0, 1)
    payload = pa.array(['{"oid": "0x1", "username": "late.comer"}'])
    pq.write_table(late.set_column(late.column_names.index("payload"), "payload", payload), feed / "change_events-late.parquet")
    done = accounts.stream_users_to_cms(spark, t["platform_users"], t["cms_users"], str(feed), out)
    columns = ["realm", "username", "fullname", "email", "language"]
    n, a, b = diff(spark_rows(done["accounts"].select(columns)), want)
    assert n == 0, (a, b)
    assert {r["oid"]: r["username"] for r in done["platform_users"].collect()} == names
    found = spark.read.parquet(f"{out}/rejected/*").collect()
    assert sorted((r["seq"], r["reason"]) for r in found) == sorted(rejected + [(late["seq"][0].as_py(), "out_of_order")])
