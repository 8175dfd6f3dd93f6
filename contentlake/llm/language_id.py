"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A group of three neighbouring
characters is the product of its letters' vectors, each rotated by its place
in the group, so that order counts. The groups of a document add up to its
vector, the documents of a language to the language's prototype, and a
document gets the language whose prototype has the largest cosine with it.

Learning is one pass whose partial sums Spark adds up; only the prototypes
(languages x dimensions) reach the driver.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from contentlake.llm.common import crc_of, documents, map_rows

#: Dimensions of all vectors.
DIMENSIONS = 1024
#: What a document without letters gets.
UNDETERMINED = "und"

RESULT = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]

_BITS = 7  # letters share 127 vectors; 0 stands for everything between words


@dataclass(frozen=True)
class Profiles:
    """Language names and, row by row, their prototypes of length 1."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@functools.cache
def _slots() -> np.ndarray:
    """For every code point the number of its letter's vector, upper and lower case alike; 0 for non-letters.

    a to z have a vector each; other letters share 101, neighbours in Unicode getting different ones.
    """
    table = np.zeros(0x110000, np.int32)
    for c in range(len(table)):
        if (x := chr(c)).isalpha():
            low = ord(x.lower()[0])
            table[c] = low - 96 if 97 <= low <= 122 else 27 + low % 101
    return table


@functools.cache
def _letters(dimensions: int) -> np.ndarray:
    return np.random.default_rng(1).choice(np.array([-1, 1], np.int8), (1 << _BITS, dimensions))


def group_vectors(groups: np.ndarray, dimensions: int) -> np.ndarray:
    """The vectors of character groups, each the product of its rotated letters."""
    letters, low = _letters(dimensions), (1 << _BITS) - 1
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[groups >> 2 * _BITS] * second[groups >> _BITS & low] * letters[groups & low]).astype(np.float32)


def character_groups(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct groups of three characters in a text, and how often each occurs."""
    x = _slots()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    x = np.concatenate([[0], x, [0]])
    x = x[np.concatenate([[True], (x[1:] != 0) | (x[:-1] != 0)])]  # one gap between words
    if not x.any():
        return np.empty(0, np.int32), np.empty(0, np.int64)
    return np.unique(x[:-2] << 2 * _BITS | x[1:-1] << _BITS | x[2:], return_counts=True)


def learn_profiles(labelled: DataFrame, dimensions: int = DIMENSIONS) -> Profiles:
    """Learn one prototype per non-null value of ``lang``; every document has the same weight.

    Documents without letters teach nothing. An empty table gives no languages.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << 3 * _BITS
        weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size, np.float32))
        for batch in batches:
            for t, name in zip(batch.column(0), batch.column(1)):
                groups, counts = character_groups(t.as_py())
                if len(groups):
                    weights[name.as_py()][groups] += counts / counts.sum()
        for name, w in weights.items():
            seen = np.flatnonzero(w)
            total = np.zeros(dimensions)
            for at in range(0, len(seen), 4096):
                part = seen[at:at + 4096]
                total += w[part] @ group_vectors(part, dimensions)
            yield pa.RecordBatch.from_pydict({"lang": [name] * dimensions, "at": np.arange(dimensions, dtype=np.int32), "value": total})

    rows = (labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
            .mapInArrow(sums, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).collect())
    names = tuple(sorted({r.lang for r in rows}))
    prototypes = np.zeros((len(names), dimensions), np.float32)
    for r in rows:
        prototypes[names.index(r.lang), r.at] = r.value
    return Profiles(names, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify_languages(docs: DataFrame, profiles: Profiles, keep: Sequence[str] = ()) -> DataFrame:
    """Per document: ``doc_id``, the columns of ``keep``, ``lang_pred`` and ``score``, the best cosine cut to 0 to 1.

    Documents whose text is null or has no letter get ``und`` and 0, as do
    all if there are no profiles. Ties go to the first language by name.
    Repeated rows give repeated results.
    """
    names, prototypes = profiles.languages, profiles.prototypes

    def predict(rows: list[dict]) -> Iterator[dict]:
        found = [character_groups(r["text"]) for r in rows]
        every = np.unique(np.concatenate([groups for groups, _ in found]))
        counts = np.zeros((len(rows), len(every)), np.float32)
        for i, (groups, n) in enumerate(found):
            counts[i, np.searchsorted(every, groups)] = n
        vectors = counts @ group_vectors(every, prototypes.shape[1])
        lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        for r, (groups, _), cosines in zip(rows, found, vectors @ prototypes.T / lengths):
            if len(groups) and len(names):
                best = int(np.argmax(cosines))
                yield r | {"lang_pred": names[best], "score": min(1.0, max(0.0, float(cosines[best])))}
            else:
                yield r | {"lang_pred": UNDETERMINED, "score": 0.0}

    docs = docs.select("doc_id", "text", *[c for c in keep if c != "text"])
    columns = [f for f in docs.schema if f.name in ("doc_id", *keep)]
    return map_rows(docs, predict, StructType([*columns, *RESULT]))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that nothing is learned from."""
    return F.coalesce(crc_of(doc_id) % 3 == 1, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = documents(spark, folder)
    profiles = learn_profiles(docs.filter(~held_out()))
    return identify_languages(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
