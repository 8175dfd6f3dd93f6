"""Finding benchmark items in documents, exact or lightly edited.

Texts are compared as words of letters and digits in lower case with single
spaces between them. An item of ``m`` characters occurs in a document if a
region of it can be turned into the item with at most ``e`` edits, about 7
for every 100 characters. Of an item that isn't there whole, a passage of
``PASSAGE_WORDS`` words in a row is enough, wherever in the item it begins; the
same share of edits is allowed in it.

By the q-gram lemma such a region shares at least ``m - q + 1 - q * e`` groups of
``q`` characters with the item, and their diagonals (place in the document less
place in the item) differ by at most ``e``. So shared groups are counted in
overlapping bands of diagonals, each wide enough that any such region lies
whole in one; bands that reach the bound are verified by aligning the item
with the region within the band's diagonals. Passages are looked for among the
groups of their item, so they need no groups of their own.

Items of fewer than ``q`` characters are looked for as exact words.

Benchmark items are read in blocks of bounded size, each compared with all
documents. Neither documents nor their groups are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm.common import documents, map_rows

#: Characters of a group.
GROUP = 10
#: Edits allowed for each character of an item.
EDIT_RATE = 0.07
#: Words in a row that count as a part of an item.
PASSAGE_WORDS = 20
#: Characters of items that are held in memory at a time.
BLOCK_CHARS = 4_000_000

LEAKS = "doc_id long, item_id long, start long, end long, edits int"


@functools.cache
def _folded() -> np.ndarray:
    """For every code point its lower-case form if it is a letter or digit, else a space."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(len(table)):
        if (x := chr(c)).isalnum():
            table[c] = ord(x.lower()[0])
    return table


def fold(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's compared characters, and the place of each in the text."""
    x = _folded()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = x != 32
    keep[1:] |= keep[:-1]  # of several spaces the first
    at = np.flatnonzero(keep)
    x = x[at]
    return (x[:-1], at[:-1]) if len(x) and x[-1] == 32 else (x, at)


def as_text(x: np.ndarray) -> str:
    return x.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def group_codes(x: np.ndarray, q: int = GROUP) -> np.ndarray:
    """A 64-bit hash of every group of ``q`` neighbouring characters."""
    if len(x) < q:
        return np.empty(0, np.uint64)
    codes, length = x.astype(np.uint64), 1
    with np.errstate(over="ignore"):
        factor = np.uint64(0x9E3779B97F4A7C15)
        while length < q:  # two groups that meet or overlap make a longer one
            step = min(length, q - length)
            codes = codes[:-step] * factor + codes[step:]
            factor, length = factor * factor + np.uint64(2), length + step
    return codes ^ codes >> np.uint64(29)


def allowed(size: np.ndarray, q: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """The edits allowed in texts of ``size`` characters, and the groups that they must share at least."""
    # Short texts get fewer edits, so that at least one group must be shared.
    edits = np.minimum((size * rate).astype(np.int64), (size - q) // q)
    return edits, size - q + 1 - q * edits


def passages(x: np.ndarray, q: int, rate: float) -> np.ndarray:
    """(start, end, edits, least shared groups) of every passage of a longer item."""
    spaces = np.flatnonzero(x == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(x))
    if len(starts) <= PASSAGE_WORDS:
        return np.empty((0, 4), np.int64)
    starts, ends = starts[:1 - PASSAGE_WORDS], ends[PASSAGE_WORDS - 1:]
    return np.stack([starts, ends, *allowed(ends - starts, q, rate)], 1)[ends - starts >= q]


def bands(item: np.ndarray, diagonal: np.ndarray, edits: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """(item, lowest diagonal, highest diagonal) of the bands in which an item shares as many groups as its bound."""
    # Bands of 2 * step diagonals that begin every step = edits + 1: each hit lies in two.
    first = diagonal // (edits[item] + 1) + (1 << 30)
    found, shared = np.unique(np.concatenate([item << 32 | first, item << 32 | first - 1]), return_counts=True)
    item, first = found >> 32, (found & 0xFFFFFFFF) - (1 << 30)
    good = shared >= bounds[item]
    return [(int(i), int(f * s), int((f + 2) * s - 1)) for i, f, s in zip(item[good], first[good], edits[item[good]] + 1)]


@dataclass
class ItemIndex:
    """The groups of a block of items, sorted by hash."""

    ids: list[int | None]
    texts: list[np.ndarray]
    edits: np.ndarray
    bounds: np.ndarray
    passages: list[np.ndarray]
    passage_edits: np.ndarray
    passage_bounds: np.ndarray
    codes: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray
    seen: np.ndarray
    short: dict[int, dict[str, list[int | None]]]

    @classmethod
    def build(cls, items: list[tuple[int | None, str | None]], q: int = GROUP, rate: float = EDIT_RATE) -> ItemIndex:
        """Items with fewer than ``q`` compared characters share no groups; they are kept by their words."""
        every_item = [(i, fold(t)[0]) for i, t in items]
        folded = [(i, x) for i, x in every_item if len(x) >= q]
        short: dict[int, dict[str, list[int | None]]] = {}
        for i, x in every_item:
            if 0 < len(x) < q:
                short.setdefault(int((x == 32).sum()) + 1, {}).setdefault(as_text(x), []).append(i)
        size = np.array([len(x) for _, x in folded], np.int64)
        parts = [passages(x, q, rate) for _, x in folded]
        codes = [group_codes(x, q) for _, x in folded] or [np.empty(0, np.uint64)]
        every = np.concatenate(codes)
        order = np.argsort(every, kind="stable")
        seen = np.zeros(1 << 22, bool)
        seen[every >> np.uint64(42)] = True
        return cls([i for i, _ in folded], [x for _, x in folded], *allowed(size, q, rate), parts,
                   np.array([p[:, 2].max(initial=0) for p in parts], np.int64),
                   np.array([p[:, 3].min(initial=1 << 40) for p in parts], np.int64), every[order],
                   np.repeat(np.arange(len(folded)), [len(c) for c in codes][:len(folded)])[order],
                   np.concatenate([np.arange(len(c)) for c in codes])[order], seen, short)

    def find_short(self, x: np.ndarray, places: np.ndarray) -> list[tuple[int | None, int, int, int]]:
        """The first place of each short item, in the form of ``find``."""
        if not self.short or not len(x):
            return []
        words, starts, found = as_text(x).split(" "), np.append(0, np.flatnonzero(x == 32) + 1), {}
        for n, phrases in self.short.items():
            for at in range(len(words) - n + 1):
                phrase = " ".join(words[at:at + n])
                if phrase in phrases and phrase not in found:
                    found[phrase] = int(places[starts[at]]), int(places[starts[at] + len(phrase) - 1]) + 1
        return [(i, *found[p], 0) for phrases in self.short.values() for p in phrases if p in found for i in phrases[p]]

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, place in the item, diagonal) of the shared groups, for items that share enough of them."""
        at = np.flatnonzero(self.seen[codes >> np.uint64(42)])
        low, high = np.searchsorted(self.codes, codes[at]), np.searchsorted(self.codes, codes[at], "right")
        n = high - low
        which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, place = self.item_of[which], self.place_of[which]
        enough = np.bincount(item, minlength=len(self.ids)) >= np.minimum(self.bounds, self.passage_bounds)
        keep = enough[item]
        return item[keep], place[keep], (np.repeat(at, n) - place)[keep]

    def find(self, text: str | None, q: int = GROUP) -> list[tuple[int | None, int, int, int]]:
        """(item id, start, end, edits) of the best region of each item, in characters of ``text``.

        If the item isn't there whole, this is the region of its best passage.
        """
        x, places = fold(text)
        short = self.find_short(x, places)
        item, place, diagonal = self.hits(group_codes(x, q))
        if not len(item):
            return short
        best: dict[int, tuple[int, int, int]] = {}
        for i, low, high in bands(item, diagonal, self.edits, self.bounds):
            if found := align(self.texts[i], x, low, high, int(self.edits[i])):
                best[i] = min(best.get(i, found), found)
        parts: dict[int, tuple[int, int, int]] = {}
        for i, low, high in bands(item, diagonal, self.passage_edits, self.passage_bounds):
            if i in best:
                continue
            shared = np.sort(place[(item == i) & (diagonal >= low) & (diagonal <= high)])
            start, end, edits, bound = self.passages[i].T
            good = np.searchsorted(shared, end - q, "right") - np.searchsorted(shared, start) >= bound
            for a, b, most in zip(start[good].tolist(), end[good].tolist(), edits[good].tolist()):
                if found := align(self.texts[i][a:b], x, low + a, high + a, most):
                    parts[i] = min(parts.get(i, found), found)
        return short + [(self.ids[i], int(places[a]), int(places[b - 1]) + 1, e) for i, (e, a, b) in sorted((parts | best).items())]


def align(item: np.ndarray, x: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """The fewest edits from a region of ``x`` to ``item`` over diagonals ``low`` to ``high``: (edits, start, end), or None if over ``most``."""
    m, width = len(item), high - low + 1
    for d in range(max(low, 0), min(high, len(x) - m) + 1):
        if x[d] == item[0] and np.array_equal(x[d:d + m], item):
            return 0, d, d + m
    # Row i holds the cells (i, i + diagonal). The region may start anywhere, so the first row costs nothing.
    diagonals = np.arange(low, high + 1)
    far = m + len(x) + 1
    row, start = np.where((diagonals >= 0) & (diagonals <= len(x)), 0, far), diagonals.copy()
    steps = np.arange(width)
    for i in range(1, m + 1):
        ends = diagonals + i
        valid = (ends >= 0) & (ends <= len(x))
        letter = x[np.clip(ends - 1, 0, len(x) - 1)]
        change = row + np.where((ends >= 1) & (letter == item[i - 1]), 0, 1)
        change[ends < 1] = far
        drop = np.append(row[1:], far) + 1
        new = np.where(valid, np.minimum(change, drop), far)
        origin = np.where(change <= drop, start, np.append(start[1:], 0))
        # Letters of the text that the item lacks: a running minimum along the row.
        run = new - steps
        from_ = np.maximum.accumulate(np.where(run == np.minimum.accumulate(run), steps, 0))
        row, start = np.where(valid, run[from_] + steps, far), origin[from_]
        if row.min() > most:
            return None
    at = int(np.argmin(row))
    return (int(row[at]), int(start[at]), int(diagonals[at]) + m) if row[at] <= most else None


def find_leaks(docs: DataFrame, items: DataFrame, rate: float = EDIT_RATE, q: int = GROUP) -> DataFrame:
    """Every document and benchmark item that occurs in it, whole or in part, see ``LEAKS``; ``start`` and ``end`` count characters.

    ``items`` has ``item_id`` and ``text``. Null and empty texts hold nothing
    and occur nowhere. Items shorter than ``q`` compared characters must be
    there word by word.
    Repeated rows of either side give repeated results; empty tables none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None

    def search(block: list[tuple[int | None, str | None]]) -> DataFrame:
        index = ItemIndex.build(block, q, rate)

        def run(rows: list[dict]) -> Iterator[dict]:
            for r in rows:
                for item_id, start, end, edits in index.find(r["text"], q):
                    yield {"doc_id": r["doc_id"], "item_id": item_id, "start": start, "end": end, "edits": edits}

        return map_rows(docs, run, LEAKS)

    block, size = [], 0
    for r in items.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        block.append((r.item_id, r.text))
        size += len(r.text or "")
        if size >= BLOCK_CHARS:
            found = search(block) if found is None else found.unionByName(search(block))
            block, size = [], 0
    return search(block) if found is None else found.unionByName(search(block)) if block else found


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
