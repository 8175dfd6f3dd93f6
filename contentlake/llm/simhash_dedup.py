"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint has 64 bits, one per bit position of the hashes of a text's
word shingles: 1 if over half of the hashes have it. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked.

Links are found among distinct fingerprints. The 64 bits are grouped into
parts, bits that vary together in the same part, so that parts are close to
independent of each other. If the parts' thresholds add up to
``max_bits - parts + 1``, every link stays within the threshold of at least one
part. Dynamic programming picks the thresholds (-1: part not used) that are
expected to give the fewest probes and candidates, counted from the parts'
values over all fingerprints. Fingerprints that agree in a part within its threshold are
probed together and verified on all 64 bits. Of the links among them only as
many are returned as connect them, fewer than there are fingerprints.

Where more than ``LARGEST_PROBE`` fingerprints agree in a part, comparing them
pairwise would grow with the square of their number. Each of them is then put
down under itself and all fingerprints one bit away. Two fingerprints differ
in at most two bits exactly if they meet in such a place, and at most 65 can
meet there, so linking each to the smallest one loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm.common import documents, join_lookup, map_rows, stored
from contentlake.operators.groups import connected_groups

SHINGLE_WORDS = 3
MAX_BITS = 2
PARTS = 3
LARGEST_PROBE = 64

_HASHED = 1 << 16  # shingles hashed at a time
_ALL = (1 << 64) - 1


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A to Z and ASCII blanks only
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate([[0], ends[:-1]])
    ends = (ends - 1)[min(words, len(tokens)) - 1:]
    ones, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, _HASHED):
        spans = zip(starts[at:at + _HASHED].tolist(), ends[at:at + _HASHED].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        ones += _bits(hashes).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each number, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row."""
    def run(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            fp = fingerprint(r["text"], words)
            yield {"doc_id": r["doc_id"], "fp": fp - (1 << 64) if fp >> 63 else fp}

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, fp long")


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of nearly equal size, correlated bits into the same.

    ``together[i, j]`` counts the fingerprints with both bits set; its last row and column stand for a bit that is always set.
    """
    n = max(1.0, float(together[64, 64]))
    mean = together[64, :64] / n
    cov = together[:64, :64] / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-9))
    close, left, out = np.abs(cov / np.outer(spread, spread)), set(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        part = [min(left, key=lambda b: (-close[b, sorted(left - {b})].max(initial=0), b))]
        while len(part) < size:
            part.append(min(left - set(part), key=lambda b: (-close[b, part].mean(), b)))
        left -= set(part)
        out.append(sorted(part))
    return out


def choose_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """The threshold of each part (-1 up) with the smallest summed cost; ``costs[part][t + 1]`` is that of threshold ``t``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for s, (c, chosen) in best.items():
            for t, own in enumerate(cost, -1):
                if s + t not in step or c + own < step[s + t][0]:
                    step[s + t] = (c + own, [*chosen, t])
        best = step
    return best[total][1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def plan_masks(distinct: DataFrame, max_bits: int, parts: int) -> list[int]:
    """The bit masks under which fingerprints are probed, from statistics over all of ``distinct``."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for b in batches:
            x = np.pad(_bits(b.column(0).to_numpy(zero_copy_only=False)), ((0, 0), (0, 1)), constant_values=1).astype(np.float32)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"at": np.arange(65 * 65, dtype=np.int32), "n": total.ravel()})

    cells = distinct.select("fp").mapInArrow(together, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(65 * 65)
    for r in cells:
        counts[r["at"]] = r["n"]
    counts = counts.reshape(65, 65)
    groups = group_bits(counts, parts)
    masks = [sum(1 << b for b in g) for g in groups]
    values = distinct.select(F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("part", "value"))
    compared = F.when(F.col("count") > LARGEST_PROBE, F.col("count") * 65).otherwise(F.col("count") * (F.col("count") - 1) / 2)
    same = {r["part"]: r["pairs"] for r in values.groupBy("part", "value").count().groupBy("part")
            .agg(F.sum(compared).alias("pairs")).collect()}
    ones = counts[64, :64] / max(1.0, counts[64, 64])
    odds = 2 * ones * (1 - ones) / (ones ** 2 + (1 - ones) ** 2)  # of differing to agreeing in a bit
    costs = []
    for k, g in enumerate(groups):
        pairs, candidates, cost, grown = same.get(k, 0.0) + 1.0, 0.0, [0.0], 1.0
        for t in range(max_bits + 1):
            grown *= odds[g].sum() / t if t else 1.0
            candidates += pairs * grown
            cost.append(candidates + comb(len(g), t) * counts[64, 64])  # every mask probes all fingerprints
        costs.append(cost)
    out = []
    for g, mask, t in zip(groups, masks, choose_thresholds(costs, max_bits - parts + 1)):
        # Values that differ in at most t bits agree once the right t bits are left out.
        out += [mask & ~sum(1 << b for b in skipped) for skipped in combinations(g, t)] if t >= 0 else []
    return out


def connect(prints: list[int], most: int) -> Iterator[dict]:
    """The fewest links ``a`` < ``b`` of at most ``most`` bits that connect ``prints`` as all such links would."""
    left = set(prints)
    while left:
        reached = [left.pop()]
        for a in reached:
            near = [b for b in left if ((a ^ b) & _ALL).bit_count() <= most]
            yield from ({"a": min(a, b), "b": max(a, b)} for b in near)
            left.difference_update(near)
            reached += near


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Links (``a`` < ``b``) that connect all fingerprints of ``distinct`` differing in at most ``max_bits`` bits.

    ``distinct`` has each ``fp`` once. Every link holds; of dense groups only
    as many are returned as keep them connected in the same way.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")

    def links_within(groups: DataFrame) -> DataFrame:
        return map_rows(groups.select("prints"), lambda rows: (x for r in rows for x in connect(r["prints"], max_bits)), "a long, b long")

    probes = distinct.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in plan_masks(distinct, max_bits, parts)])).alias("mask", "value"))
    probes = stored(probes, "probes")
    sizes = probes.groupBy("mask", "value").count().filter("count > 1")
    sizes = stored(sizes, "probe-sizes")
    small = probes.join(sizes.filter(F.col("count") <= LARGEST_PROBE).select("mask", "value"), ["mask", "value"])
    pairs = links_within(small.groupBy("mask", "value").agg(F.collect_list("fp").alias("prints")))
    # A large group's value may hold a third of all rows; there are at most rows / LARGEST_PROBE of them.
    large = join_lookup(probes.withColumn("place", F.struct("mask", "value")),
                        sizes.filter(F.col("count") > LARGEST_PROBE).select(F.struct("mask", "value").alias("place")), "place")
    near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(64)])
    spread = large.select("fp").distinct().select("fp", F.explode(near).alias("meet"))
    places = spread.groupBy("meet").agg(F.collect_list("fp").alias("prints")).filter(F.size("prints") > 1)
    if max_bits == 2:
        dense = places.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).filter("a < b")
    else:  # those that meet may be two bits apart
        dense = links_within(places)
    return pairs.unionByName(dense).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Per document ``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` reachable over links.

    Texts that are null or have no words have fingerprint 0, which links like
    any other. Rows with a null ``doc_id`` can be reached but aren't named:
    a component has their null id only if it has no other. Repeated rows give
    repeated results.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    parts_of = connected_groups(near_links(distinct, max_bits, parts))
    groups = stored(distinct.join(parts_of, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("group", "fp").alias("component")), "fingerprint-groups")
    named = join_lookup(groups, groups.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return join_lookup(prints, named.select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def run_simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
