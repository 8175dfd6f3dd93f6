"""A page that several groups of a user hold counts once, whichever of them come first."""

from __future__ import annotations

import random

from contentlake.plans.access import user_page_access
from contentlake.schemas import CMS_USERS, DOCUMENTGROUP_NAMES


def test_pages_of_overlapping_groups_count_once(spark):
    rnd = random.Random(5)
    groups = {g: {rnd.randint(1, 6) for _ in range(2)} for g in range(1, 9)}  # group -> roles
    roles = {u: {rnd.randint(1, 6) for _ in range(rnd.randint(0, 3))} for u in range(1, 21)}
    links = {(rnd.randint(1, 8), rnd.randint(1, 30)) for _ in range(80)}  # (group, page)
    dead = {3, 4, 5}
    names = [{"id": g, "name": str(g), "grants": [{"id": i, "realm": "web", "role": r} for i, r in enumerate(rs, 1)]} for g, rs in groups.items()]
    users = spark.createDataFrame([(str(u), f"u{u}") for u in roles], "oid string, username string")
    got = user_page_access(
        users, spark.createDataFrame([{"id": u, "realm": "web", "username": f"U{u}"} for u in roles], CMS_USERS),
        spark.createDataFrame([("web", r, u) for u, rs in roles.items() for r in rs], "realm string, role long, member long"),
        spark.createDataFrame(names, DOCUMENTGROUP_NAMES), spark.createDataFrame(list(links), "document_group long, document long"),
        spark.createDataFrame([(p, int(p in dead)) for p in range(1, 31)], "id long, deleted int"))
    want = set()
    for u, rs in roles.items():
        reached = {g for g, grants in groups.items() if grants & rs}
        want.add((str(u), len(reached), len({p for g, p in links if g in reached} - dead)))
    assert {tuple(r) for r in got.collect()} == want
