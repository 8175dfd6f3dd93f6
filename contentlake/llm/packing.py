"""Packing tokenized documents into training sequences of equal length.

Each task packs the documents it reads, so nothing is shuffled. Full windows
are cut off long documents first. The rest of a document goes into an open
window, or starts a new one, by the sum-of-squares rule: with ``n[h]`` open
windows at fill level ``h``, take the placement that makes the sum of
``n[h] ** 2`` smallest. This keeps windows of all levels in stock, so that most
documents find one they nearly fill. What doesn't fit is cut off and placed
anew, and a window of the top level is closed with the first tokens of the
next document.

At the end of a task, what the open windows hold is cut into full windows; the
last, partial one is cut into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm.common import SLICE, documents

SEQUENCE = 4096
#: The id put after each document.
END_ID = 2
#: Tokens that a fill level spans.
LEVEL = 64
#: Words whose ids a Python worker remembers, in about 100 MB; of more, those seen longest ago are forgotten.
REMEMBERED = 600_000

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

_ID = 4  # bytes of a token id
_NEVER = 1 << 60


# A word of Latin letters with ASCII punctuation around it. An apostrophe before letters can split
# them, and "<|" can begin a special token, so neither may come first.
_PLAIN = re.compile(r"([!-&(-/:;=-@\[-`{}~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class Remembered(dict):
    """The results of ``find`` for about ``most`` keys; the half that was looked up longest ago is forgotten at a time."""

    def __init__(self, find: Callable[[str], bytes], most: int):
        super().__init__()
        self.find, self.half, self.older = find, most // 2, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        x = self.older.get(key)
        x = self[key] = self.find(key) if x is None else x
        return x


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers, with the ids of words remembered.

    For tokenizers that drop white space and case, never look beyond white
    space, and part letters from punctuation. So a text's ids are those of its
    words, and a plain word's those of its letters between those of its
    punctuation. The letters skip the tokenizer's own steps before the model.
    Words, letters and punctuation are remembered together, each text once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.words = Remembered(self._word, REMEMBERED)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if not (parts := _PLAIN.fullmatch(word)):
            return self._whole(word)
        before, own, after = parts.groups()
        if word == (letters := own.lower()):
            return self._letters(word)
        return self.words[before] + self.words[letters] + self.words[after]

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(map(self.words.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


class SumOfSquaresPacker:
    """Packs documents one by one; ``add`` and ``close`` yield the pieces of finished sequences."""

    def __init__(self, first_id: int = 0, size: int = SEQUENCE, level: int = LEVEL):
        self.size, self.level, self.next_id = size, level, first_id
        self.top = (size - 1) // level
        self.counts = [0] * (self.top + 1)  # open windows by fill level; [0] stays 0
        # How the sum of squares changes if a window leaves a level or comes to it; none come from empty levels.
        self.gone, self.come = np.full(self.top + 1, _NEVER), np.ones(self.top + 2, np.int64)
        self.gone[0] = self.come[self.top:] = 0
        self.open: list[list[tuple[int, list]]] = [[] for _ in range(self.top + 1)]  # (fill, pieces) by level
        self.nearly_full: list[tuple[int, list]] = []

    def _finish(self, pieces: list) -> Iterator[dict]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // _ID
            yield {"doc_id": doc_id, "start": start, "length": n, "ids_crc32": zlib.crc32(ids),
                   "doc_tokens": doc_tokens, "sequence_id": self.next_id, "offset": offset}
            offset += n
        self.next_id += 1

    def _count(self, level: int, more: int) -> None:
        n = self.counts[level] = self.counts[level] + more
        self.gone[level], self.come[level] = 1 - 2 * n if n else _NEVER, 2 * n + 1

    def _choose(self, n: int) -> int:
        """The level whose window takes the next ``n`` tokens; 0 for a new window."""
        levels, up = min((self.size - n) // self.level, self.top - 1) + 1, n // self.level
        change = self.gone[:levels] + self.come[up:up + levels]
        if not up:  # the window leaves a level and comes back to it
            change[1:] -= 2
        return levels - 1 - int(change[::-1].argmin())  # of equal ones the fullest

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[dict]:
        total, at = len(ids) // _ID, 0

        def cut(n: int) -> tuple:
            nonlocal at
            at += n
            return doc_id, at - n, ids[(at - n) * _ID:at * _ID], total

        while total - at >= self.size:
            yield from self._finish([cut(self.size)])
        while at < total:
            if self.nearly_full:
                fill, pieces = self.nearly_full.pop()
            elif h := self._choose(total - at):
                fill, pieces = self.open[h].pop()
                self._count(h, -1)
            else:
                fill, pieces = 0, []
            n = min(total - at, self.size - fill)
            pieces.append(cut(n))
            fill += n
            if fill == self.size:
                yield from self._finish(pieces)
            elif (h := fill // self.level) == self.top:
                self.nearly_full.append((fill, pieces))
            else:
                # Windows below the first level count with it, as they are partially filled too.
                self.open[max(h, 1)].append((fill, pieces))
                self._count(max(h, 1), 1)

    def close(self) -> Iterator[dict]:
        """Finish what is still open, without padding."""
        rest = [p for _, own in self.nearly_full for p in own] + [p for level in self.open for _, own in level for p in own]
        left = sum(len(p[2]) // _ID for p in rest)
        rest.reverse()
        while rest:
            room = self.size if left >= self.size else 1 << left.bit_length() - 1
            left -= room
            pieces = []
            while room:
                doc_id, start, ids, total = rest.pop()
                n = min(room, len(ids) // _ID)
                pieces.append((doc_id, start, ids[:n * _ID], total))
                if n * _ID < len(ids):
                    rest.append((doc_id, start + n, ids[n * _ID:], total))
                room -= n
            yield from self._finish(pieces)
        self.__init__(self.next_id, self.size, self.level)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Pack every row's text into sequences; one row per piece, see ``SCHEMA``.

    ``tokenizer`` is the path of a definition file that the driver reads. A
    null text counts as empty and gives the end id alone; an empty table gives
    no pieces. ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's. Sequence ids are unique, not gapless. ``docs``
    should be a stored table, whose tasks read the same rows when repeated.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [x.split() for x in SCHEMA.split(", ")]
        schema = pa.schema([(name, pa.int64()) for name, _ in fields])
        encode = _tokenizer(definition).encode
        packer = SumOfSquaresPacker(TaskContext.get().partitionId() << 32, size)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                ids = encode([t or "" for t in part.column(1).to_pylist()])
                rows = [x for doc_id, own in zip(part.column(0).to_pylist(), ids) for x in packer.add(doc_id, own + end)]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
        yield pa.RecordBatch.from_pylist(list(packer.close()), schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)


def default_tokenizer() -> str:
    """The word tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), default_tokenizer())
