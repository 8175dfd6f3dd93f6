"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the words of a text, and a chunk ends wherever some of
its bits are zero. So chunks depend on their own and a few earlier words only,
and text inserted elsewhere doesn't shift them. Chunks are deduplicated by
digest over all documents.

A passage repeats if each of its words lies in a window of ``LEAST_WORDS`` words
that another document has too. Equal windows hold the same whole chunks, so
each window goes by one of them, the one with the smallest digest, and is
compared only where that chunk occurs in several documents. The few windows
without a whole chunk go by the smallest hash among their groups of half as
many words.

Neighbouring windows mostly go by the same chunk, and such a stretch, the chunk
extended to both sides, is one row. Where all stretches of a chunk are equal,
as inside of long copies, they repeat as a whole; else their windows are
compared one by one, by digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.llm.common import documents, join_lookup, map_rows, stored
from contentlake.llm.decontamination import group_codes

#: Words from which on a repeated passage counts.
LEAST_WORDS = 50
#: A chunk has this many words on average; a power of two.
CHUNK_WORDS = 8

_WINDOW = 4  # words that decide whether a chunk ends
_WORD = re.compile(r"[^ \t\n\v\f\r]+")


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def digest_of(raw: bytes, start: int, end: int) -> int:
    """A signed 64-bit digest of some words, given the bytes of all words' hashes."""
    x = xxhash.xxh3_64_intdigest(raw[start * 8:end * 8])
    return x - (1 << 64) if x >> 63 else x


def chunk_ends(gear: np.ndarray) -> np.ndarray:
    """Where chunks of a text end and the next ones begin; ``gear`` has a random number for each word."""
    rolled = gear.copy()
    for k in range(1, _WINDOW):
        rolled[k:] += gear[:-k] << np.uint64(k)
    return np.flatnonzero((rolled >> np.uint64(32)) & np.uint64(CHUNK_WORDS - 1) == 0) + 1


def smallest_groups(words: np.ndarray, least: int) -> np.ndarray:
    """For each window of ``least`` words the smallest hash among its groups of half as many."""
    group = max(least // 2, 1)
    low, length, full = group_codes(words, group), 1, least - group + 1
    while length < full:  # of ever longer parts of the windows
        step = min(length, full - length)
        low, length = np.minimum(low[:-step], low[step:]), length + step
    return low.view(np.int64)


def stretches(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(anchor, first window, end) of each stretch of windows that go by one chunk or group; a window is named by its first word."""
    windows = len(words) - least + 1
    if windows < 1:
        return []
    raw, ends = words.tobytes(), chunk_ends(words)
    # A chunk counts with the words that decide its beginning. So even the shortest are rare, and
    # they depend on words of the window only.
    digests = np.array([digest_of(raw, max(a - _WINDOW, 0), b) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())] + [0, 0], np.int64)
    # Windows from one of these places to the next hold the same whole chunks.
    at = np.unique(np.concatenate([[0], ends - _WINDOW + 1, ends - least]))
    at = at[(at >= 0) & (at < windows)]
    first, last = np.searchsorted(ends, at + _WINDOW), np.searchsorted(ends, at + least, "right") - 1
    whole = first < last
    smallest = np.zeros(len(at), np.int64)
    if whole.any():
        smallest[whole] = np.minimum.reduceat(digests, np.column_stack([first[whole], last[whole]]).ravel())[::2]
    anchors, places = [smallest[whole]], [at[whole]]
    for k in np.flatnonzero(~whole).tolist():
        a, b = int(at[k]), int(at[k + 1]) if k + 1 < len(at) else windows
        anchors.append(smallest_groups(words[a:b - 1 + least], least))
        places.append(np.arange(a, b))
    anchor, place = np.concatenate(anchors), np.concatenate(places)
    order = np.argsort(place, kind="stable")
    anchor, place = anchor[order], place[order]
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return list(zip(anchor[starts].tolist(), place[starts].tolist(), [*place[starts[1:]].tolist(), windows]))


def distinct_windows(raw: bytes, start: int, end: int, least: int) -> list[tuple[int, int, int]]:
    """(digest, first word, end) of the windows of a stretch; equal ones that meet, as in a phrase said over and over, are one."""
    found: list[list[int]] = []
    latest: dict[int, list[int]] = {}
    for a in range(start, end):
        digest = digest_of(raw, a, a + least)
        if (same := latest.get(digest)) and a <= same[2]:
            same[2] = a + least
        else:
            latest[digest] = [digest, a, a + least]
            found.append(latest[digest])
    return [(d, a, b) for d, a, b in found]


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Every passage of ``least`` words or more that another document has too.

    One row per document and passage: ``doc_id``, ``start`` and ``end`` in
    characters, and ``first_doc_id``, the smallest document that holds a part of
    it (its own, if that is the first). Texts that are null, empty or shorter
    have none. Rows with one id count as one document; those without are left out.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            words = word_hashes(r["text"])
            raw = words.tobytes()
            for anchor, a, b in stretches(words, least):
                yield {"doc_id": r["doc_id"], "anchor": anchor, "digest": digest_of(raw, a, b - 1 + least)}

    anchors = stored(map_rows(docs, cut, "doc_id long, anchor long, digest long"), "anchors")
    known = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("count"),
                                           (F.min("digest") == F.max("digest")).alias("equal")).filter("first < last"))
    # No first document: the anchor's windows must be compared.
    known = stored(known.select("anchor", F.when(F.col("equal"), F.col("first")).alias("first"), "count"), "repeated-anchors")
    marks = (join_lookup(anchors.select("doc_id", "anchor"), known.drop("count"), "anchor", counts=known.select("anchor", "count"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first")).alias("anchors")))

    def inspect(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            words, firsts = word_hashes(r["text"]), {x["anchor"]: x["first"] for x in r["anchors"]}
            raw, places = words.tobytes(), [m.span() for m in _WORD.finditer(r["text"] or "")]
            for anchor, a, b in stretches(words, least):
                if anchor not in firsts:
                    continue
                if (first := firsts[anchor]) is not None:
                    yield {"doc_id": r["doc_id"], "start": places[a][0], "end": places[b + least - 2][1], "first_doc_id": first}
                    continue
                for digest, start, end in distinct_windows(raw, a, b, least):
                    yield {"doc_id": r["doc_id"], "start": places[start][0], "end": places[end - 1][1], "digest": digest}

    found = stored(map_rows(docs.join(marks, "doc_id"), inspect, "doc_id long, start long, end long, first_doc_id long, digest long"), "passages")
    windows = found.filter("digest is not null").drop("first_doc_id")
    shared = windows.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).filter("first_doc_id < last")
    spans = found.filter("digest is null").drop("digest").unionByName(join_lookup(windows, shared.drop("last"), "digest").drop("digest"))
    # Windows that overlap are one passage.
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    return (spans.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"))
            .drop("passage"))


def drop_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, without the passages that an earlier document holds."""
    spans = (passages.filter("first_doc_id < doc_id").groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))

    def cut(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            at, kept = 0, []
            for s in r["spans"] or ():
                kept.append(r["text"][at:s["start"]])
                at = s["end"]
            yield {"doc_id": r["doc_id"], "text": "".join([*kept, r["text"][at:]]) if at else r["text"]}

    return map_rows(docs.select("doc_id", "text").join(spans, "doc_id", "left"), cut, "doc_id long, text string")


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of 50 words or more that documents share."""
    return repeated_passages(documents(spark, folder))
