"""Generic operators against brute-force Python on small made-up inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from contentlake.operators.hierarchy import walk_paths, walk_to_end
from contentlake.operators.sequences import prior_agg


def test_prior_agg_carries_across_buckets(spark):
    rng = random.Random(7)
    # One hot group holds most rows, so it spans many buckets.
    rows = [(("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}"), seq, rng.randrange(-50, 50))
            for seq in rng.sample(range(1000), 400)]
    df = spark.createDataFrame(rows, "g string, seq long, v long")
    for how in ("max", "sum"):
        for inclusive in (False, True):
            got = {(r.g, r.seq): r.out for r in
                   prior_agg(df, ["g"], "seq", F.col("v"), "out", how, inclusive, bucket_size=16).collect()}
            for g, seq, _ in rows:
                before = [v for gg, s, v in rows if gg == g and (s < seq or (inclusive and s == seq))]
                want = None if not before else (max(before) if how == "max" else sum(before))
                assert got[(g, seq)] == want, (how, inclusive, g, seq)


def _brute_walk(nxt, end):
    out = {}
    for start in nxt:
        seen, cur, hops = {start}, start, 0
        while True:
            n = nxt[cur]
            if n is None:
                out[start] = (cur if end[cur] == "ok" else None, hops, end[cur])
                break
            if n in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(n)
            cur, hops = n, hops + 1
    return out


def test_walk_to_end_matches_brute_force(spark):
    nxt = {i: i + 1 for i in range(1, 300)}          # a long chain ending at 300
    nxt[300] = None
    nxt.update({400: 401, 401: 402, 402: 400, 403: 401})  # a cycle and a node leading into it
    nxt.update({500: 501, 501: None, 502: 500})           # ends at a fork
    end = {k: ("ambiguous" if k == 501 else "ok") for k in nxt}
    steps = spark.createDataFrame([(k, v, end[k]) for k, v in nxt.items()], "id long, nxt long, end string")
    got = {r.id: (r.final, r.hops, r.status) for r in walk_to_end(steps).collect()}
    assert got == _brute_walk(nxt, end)
    paths = {r.id: (r.path, r.status) for r in walk_paths(steps).collect()}
    assert paths[1][0] == list(range(2, 301)) and paths[1][1] == "ok"
    assert paths[403][1] == "cycle" and paths[500][1] == "ambiguous"
