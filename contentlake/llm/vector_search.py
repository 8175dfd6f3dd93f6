"""Approximate nearest neighbours over sharded proximity graphs.

Equal vectors are one point. Points are dealt into shards of about
``SHARD_POINTS`` by hash, and each shard gets a directed graph: for every point
a greedy search through the graph built so far proposes neighbours, and robust
pruning keeps one only if no kept neighbour is much closer to it than the
point itself, which leaves edges in diverse directions. The neighbours get an
edge back, pruned alike.

A query searches each shard by beam search: the nearest points seen so far are
expanded until all of them have been. A shard stays in its task, where the
queries come to it block by block; graphs, much larger than queries, are moved once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.llm.common import map_rows, stored

#: Points of a shard, about.
SHARD_POINTS = 4000
#: Most edges from a point, and points that a beam holds while building and searching.
EDGES, BUILD_BEAM, SEARCH_BEAM = 32, 48, 96
#: A candidate goes if a kept neighbour is this many times closer to it than the point.
RELAXATION = 1.2
#: Queries of a block.
BLOCK = 500

_INSERTED = 128  # points that are placed at a time


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest points met (-1: none) and their squared distances, nearest first.

    ``graph`` has a row of neighbours for each point, -1 where there is none.
    The search starts from evenly spread points; a set no larger than the beam is searched whole.
    """
    n, count = len(points), len(queries)
    norms, width = np.einsum("ij,ij->i", points, points), min(beam, n)
    starts = np.unique(np.linspace(0, n - 1, n if n <= beam else beam // 4).astype(np.int64))
    rows = np.arange(count)[:, None]

    def distances(to: np.ndarray) -> np.ndarray:
        # The query's own norm is the same for all points, and is added at the end.
        return norms[to] - 2 * np.einsum("bkd,bd->bk", points[to], queries)

    ids = np.full((count, width), -1)
    ids[:, :len(starts)] = starts
    dist = np.where(ids >= 0, distances(np.maximum(ids, 0)), np.inf)
    open_, met = ids >= 0, np.zeros((count, n + 1), bool)
    met[:, starts] = met[:, n] = True
    while open_.any():
        at = np.where(open_, dist, np.inf).argmin(axis=1)
        active = np.flatnonzero(open_.any(axis=1))
        from_ = ids[active, at[active]]
        open_[active, at[active]] = False
        near = graph[from_]
        fresh = ~met[active[:, None], near]  # -1 is the last column, which counts as met
        met[active[:, None], near] = True
        far = norms[near] - 2 * np.einsum("bkd,bd->bk", points[near], queries[active])
        every_id = np.concatenate([ids[active], near], axis=1)
        every_dist = np.concatenate([dist[active], np.where(fresh, far, np.inf)], axis=1)
        every_open = np.concatenate([open_[active], fresh], axis=1)
        best = np.argsort(every_dist, axis=1, kind="stable")[:, :width]
        pick = np.arange(len(active))[:, None]
        ids[active], dist[active], open_[active] = every_id[pick, best], every_dist[pick, best], every_open[pick, best]
    return np.where(np.isinf(dist), -1, ids)[rows, np.arange(width)], dist + np.einsum("ij,ij->i", queries, queries)[:, None]


def prune(points: np.ndarray, point: int, candidates: np.ndarray, most: int = EDGES) -> np.ndarray:
    """Robust pruning: the nearest candidates, without those that a kept one is ``RELAXATION`` times closer to."""
    candidates = np.unique(candidates[(candidates >= 0) & (candidates != point)])
    own = np.linalg.norm(points[candidates] - points[point], axis=1)
    order = np.argsort(own, kind="stable")
    candidates, own = candidates[order], own[order]
    x = points[candidates]
    norms = np.einsum("ij,ij->i", x, x)
    between = np.sqrt(np.maximum(norms[:, None] + norms - 2 * x @ x.T, 0))
    left, kept = np.ones(len(candidates), bool), []
    while left.any() and len(kept) < most:
        nearest = int(left.argmax())
        kept.append(candidates[nearest])
        left &= between[nearest] * RELAXATION > own
        left[nearest] = False
    return np.array(kept, np.int64)


def build_graph(points: np.ndarray) -> np.ndarray:
    """The neighbours of every point, -1 where a row has fewer than the most."""
    n, room = len(points), EDGES * 2
    graph, used = np.full((n, room), -1), np.zeros(n, np.int64)
    rng = np.random.default_rng(1)
    degree = min(EDGES // 4, n - 1)
    if degree > 0:  # a sparse random graph, so that searches get everywhere from the start
        graph[:, :degree], used[:] = rng.integers(0, n, (n, degree)), degree
    for at in range(0, n, _INSERTED):
        part = np.arange(at, min(n, at + _INSERTED))
        found, _ = beam_search(points, graph, points[part], BUILD_BEAM)
        for p, near in zip(part, found):
            kept = prune(points, p, np.concatenate([near, graph[p, :used[p]]]))
            graph[p], used[p] = -1, len(kept)
            graph[p, :len(kept)] = kept
            for q in kept:
                if used[q] == room:  # full: prune down to half
                    own = prune(points, q, np.append(graph[q], p))
                    graph[q], used[q] = -1, len(own)
                    graph[q, :len(own)] = own
                elif p not in graph[q, :used[q]]:
                    graph[q, used[q]] = p
                    used[q] += 1
    return graph


def usable(embedding: str) -> Column:
    """Whether a vector takes part: it isn't null or zero, and all its components are finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard: ``shard`` and ``index``, its points, their graph, and of each the ``copies`` smallest ``vec_id``."""
    spark = vectors.sparkSession
    first = Window.partitionBy("embedding").orderBy("vec_id")  # Spark ranks copies before it shuffles them
    points = (vectors.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= copies)
              .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    points = stored(points, "points")
    shards = max(1, round(points.count() / SHARD_POINTS))
    size = F.size("embedding")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows["embedding"].to_numpy())
        graph = build_graph(x.astype(np.float32)).astype(np.int32)
        index = pickle.dumps({"points": x, "ids": [list(i) for i in rows["ids"]], "graph": graph})
        return pd.DataFrame({"shard": [int(rows["shard"].iloc[0])], "size": [x.shape[1]], "index": [index]})

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")).withColumn("size", size)
    # As many tasks as shards: a graph takes long to build for its few bytes.
    index = dealt.repartition(shards, "size", "shard").groupBy("size", "shard").applyInPandas(build, "shard int, size int, index binary")
    return stored(index, "graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query its ``k`` nearest vectors found: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (Euclidean distance).

    Both tables have ``vec_id`` and ``embedding``. A query isn't its own
    neighbour. Ties go to the smaller ``vec_id``. Vectors that are null, zero,
    or hold null or non-finite components take no part; vectors of different
    lengths don't meet. Repeated rows with one id count once.
    """
    def rows(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & usable("embedding")).dropDuplicates(["vec_id"]))

    index = build_index(rows(vectors), k + 1)
    queries = stored(rows(queries), "queries")
    blocks = (queries.withColumn("size", F.size("embedding"))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, round(queries.count() / BLOCK)))))
              .groupBy("size", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    blocks = stored(blocks, "query-blocks")
    # Sorted by block, each shard's graph (no block) comes before its queries.
    shards = index.select("size", "shard", F.lit(None).cast("long").alias("block"), "index", F.lit(None).cast(blocks.schema["queries"].dataType).alias("queries"))
    asked = blocks.join(index.select("size", "shard"), "size").select("size", "shard", "block", F.lit(None).cast("binary").alias("index"), "queries")
    work = shards.unionByName(asked).repartition(max(1, index.count()), "size", "shard").sortWithinPartitions("size", "shard", "block")
    held = {}  # the shard that a task is at

    def search(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            if r["index"] is not None:
                held.update(pickle.loads(r["index"]))
                continue
            points, ids = held["points"], held["ids"]
            asked = np.array([q["embedding"] for q in r["queries"]])
            found, _ = beam_search(points.astype(np.float32), held["graph"], asked.astype(np.float32), SEARCH_BEAM)
            for q, x, near in zip(r["queries"], asked, found):
                near = near[near >= 0]
                score = np.sqrt(((points[near] - x) ** 2).sum(axis=1))
                hits = sorted((s, i) for s, n in zip(score.tolist(), near) for i in ids[n] if i != q["vec_id"])
                for s, i in hits[:k]:
                    yield {"query_id": q["vec_id"], "vec_id": i, "score": s}

    hits = map_rows(work.select("index", "queries"), search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
