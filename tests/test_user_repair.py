"""Users and accounts made to agree: small made-up stores, and second runs on snapshots."""

from __future__ import annotations

import os

import pytest

from contentlake.plans.user_repair import reconcile_users
from contentlake.schemas import CMS_USERS, PLATFORM_USERS
from contentlake.sources.tables import read_tables
from tests.conftest import data_root


def test_small_stores(spark):
    users = spark.createDataFrame([
        ("0x2", " Ann ", "Ann", "Lee", "de_DE", "", []), ("0x3", "ann", "Other", "One", None, "o@x.invalid", []),
        ("0x4", "Bo", "Bo", "", "xx_XX", "", []), ("0x5", " ", "No", "Name", None, None, [])], PLATFORM_USERS)
    accounts = spark.createDataFrame([
        (1, "web", "ANN", ("old", "a@x.invalid"), []), (2, "web", "ann", None, [("language", "english"), ("other", "1"), ("language", "italian")]),
        (3, "web", "cy", ("Cy Web", "w@x.invalid"), []), (9, "mgr", "Cy", ("Cy Van Man", "m@x.invalid"), [("manager_language", "english")]),
        (4, "web", "dee", None, []), (5, "web", "", ("Kept", None), []), (5, "web", "", ("Kept", None), [])], CMS_USERS)
    after = reconcile_users(users, accounts)
    got = {(r["realm"], r["id"]): (r["username"], r["profile"] and tuple(r["profile"]), [tuple(s) for s in r["settings"]]) for r in after["cms_users"].collect()}
    assert got == {
        ("web", 1): ("ANN", ("Ann Lee", "a@x.invalid"), [("language", "german")]),
        ("web", 2): ("ann", ("Ann Lee", None), [("language", "english"), ("other", "1"), ("language", "german")]),
        ("mgr", 9): ("Cy", ("Cy Van Man", "m@x.invalid"), [("manager_language", "english")]),
        ("web", 4): ("dee", ("", None), []), ("web", 5): ("", ("Kept", None), []),
        ("web", 6): ("Bo", ("Bo", "bo@example.invalid"), [])}
    new = {r["username"]: (r["first_name"], r["last_name"], r["locale"], r["email"]) for r in after["platform_users"].collect()}
    assert len(new) == 6 and new["Cy"] == ("Cy Van", "Man", "en_US", "m@x.invalid") and new["dee"] == ("", "", None, None)
    assert {(r["store"], r["change"]): r["rows"] for r in after["report"].collect()} == {
        ("platform", "created"): 2, ("web", "created"): 1, ("web", "deleted"): 1, ("web", "updated"): 3}


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_a_second_run_changes_nothing(spark, snapshot):
    tables = read_tables(spark, os.path.join(data_root(), snapshot), ("platform_users", "cms_users"))
    once = reconcile_users(tables["platform_users"], tables["cms_users"])
    twice = reconcile_users(once["platform_users"], once["cms_users"])
    assert once["report"].count() > 0 and twice["report"].count() == 0
    for name in tables:
        assert sorted(map(repr, twice[name].collect())) == sorted(map(repr, once[name].collect()))
