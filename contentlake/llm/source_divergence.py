"""How much the vocabularies of sources differ, per language.

Terms are counted in one pass over the texts: every task adds up counts in
memory, per language and source, until it holds ``BLOCK_POSTINGS`` of them,
and then writes them out as a run sorted by term. A shuffle deals the runs
into shards by the hash of language and term, where Spark's sort merges them,
and equal entries, now neighbours, are added up.

Two sources differ by the sum of the differences of all terms' shares. Most
terms are missing from most sources, and all missing terms of a source have
the same share. So the sum starts as if all terms were missing from both, and
each term then corrects it only for the pairs that hold it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.llm.common import documents, stored

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 30
#: Added to each count, so that missing terms have a share too; shares are counted in units of 1 / SCALE.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 50
#: Counts of a term in a document that a task holds before it writes a run; up to 100 bytes each.
BLOCK_POSTINGS = 2_000_000
#: Sums of pairs that a task holds before it writes them.
BLOCK_SUMS = 4_000_000

# Letters are a-z, A-Z and all that isn't ASCII; in UTF-8 the latter are the bytes from 0x80.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

RUN = "lang string, term string, source string, count long, docs long"
POSTINGS = "lang string, term string, sources array<string>, counts array<long>"


def terms(text: bytes) -> list[bytes]:
    """The runs of letters of a UTF-8 text, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def sorted_runs(batches: Iterator[pa.RecordBatch], most: int = BLOCK_POSTINGS) -> Iterator[pa.RecordBatch]:
    """Term-sorted runs of counts (see ``RUN``) from batches of language, source and text, all as bytes."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # each new term gets the next number
    groups: dict[tuple[bytes, bytes], int] = defaultdict()
    groups.default_factory = groups.__len__
    postings: list[tuple[int, np.ndarray, np.ndarray]] = []
    held = 0

    def spill() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        names, owners = sorted(numbers), sorted(groups)
        place = np.empty(len(names), np.int64)
        place[[numbers[t] for t in names]] = np.arange(len(names))
        owner = np.empty(len(owners), np.int64)
        owner[[groups[g] for g in owners]] = np.arange(len(owners))
        term = place[np.concatenate([t for _, t, _ in postings])]
        key = np.repeat(owner[[g for g, _, _ in postings]], [len(t) for _, t, _ in postings]) + term * len(owners)
        order = np.argsort(key, kind="stable")
        key, first = np.unique(key[order], return_index=True)
        columns = [pa.array([g[0] for g in owners], pa.string()).take(pa.array(key % len(owners))),
                   pa.array(names, pa.string()).take(pa.array(key // len(owners))),
                   pa.array([g[1] for g in owners], pa.string()).take(pa.array(key % len(owners))),
                   pa.array(np.add.reduceat(np.concatenate([n for _, _, n in postings])[order], first)),
                   pa.array(np.diff(first, append=len(order)))]
        run = pa.RecordBatch.from_arrays(columns, names=["lang", "term", "source", "count", "docs"])
        yield from (run.slice(at, 50_000) for at in range(0, run.num_rows, 50_000))

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = terms(text)
            found, n = np.unique(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), return_counts=True)
            postings.append((groups[lang, source], found, n))
            held += len(found)
            if held > most:
                yield from spill()
                numbers.clear(), groups.clear(), postings.clear()
                held = 0
    yield from spill()


def merge_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One row for each term of at least ``least`` documents from merged runs; see ``POSTINGS``."""
    left: list[pa.RecordBatch] = []  # entries of the last term so far, which may go on in the next batch

    def starts(rows: pa.RecordBatch) -> np.ndarray:
        differs = pc.or_(*(pc.not_equal(rows[k].slice(1), rows[k].slice(0, rows.num_rows - 1)) for k in ("lang", "term")))
        return np.concatenate([[0], np.flatnonzero(differs) + 1])

    def finished(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        first = starts(rows)
        kept = np.add.reduceat(rows["docs"].to_numpy(), first) >= least
        if not kept.any():
            return
        entries = pa.Table.from_batches([rows.filter(pa.array(np.repeat(kept, np.diff(first, append=rows.num_rows))))])
        sums = entries.group_by(["lang", "term", "source"]).aggregate([("count", "sum")])
        sums = sums.sort_by([(k, "ascending") for k in ("lang", "term", "source")]).combine_chunks().to_batches()[0]
        first = starts(sums)
        names = sums.select(["lang", "term"]).take(pa.array(first))
        ends = pa.array(np.append(first, sums.num_rows), pa.int32())
        yield pa.RecordBatch.from_arrays([*names.columns, *(pa.ListArray.from_arrays(ends, sums[k]) for k in ("source", "count_sum"))],
                                         names=["lang", "term", "sources", "counts"])

    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*left, batch])
            last = int(starts(rows)[-1])
            left = [rows.slice(last)]
            if last:
                yield from finished(rows.slice(0, last))
    if left:
        yield from finished(left[0])


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """For each language and term of at least ``least`` documents, the sources that hold it and how often."""
    runs = docs.select(*[F.coalesce(c, F.lit("")).cast("binary").alias(c) for c in ("lang", "source", "text")]).mapInArrow(
        lambda batches: sorted_runs(batches), RUN)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return merged.mapInArrow(lambda batches: merge_runs(batches, least), POSTINGS)


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's share of a vocabulary with ``total`` occurrences of ``kept`` terms; exact for any size."""
    wide = lambda c: c.cast("decimal(19,0)")
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(count + SMOOTHING), wide(total + SMOOTHING * kept))


def pair_corrections(batches: Iterator[pa.RecordBatch], vocabularies: dict[str, tuple]) -> Iterator[pa.RecordBatch]:
    """What each pair of sources differs more or less than if it held no term: ``lang``, ``a``, ``b``, ``more``.

    ``vocabularies`` has for each language the places of its sources, and for each place the shares' divisor.
    """
    missing = {lang: np.array([1 + SCALE * SMOOTHING // d if d else 0 for d in divisors], np.int64) for lang, (_, divisors) in vocabularies.items()}
    # Per language and source that holds a term: sums over the other sources that hold it too, and over those that don't.
    sums: dict[tuple[str, int], np.ndarray] = {}
    held = 0

    def write() -> Iterator[pa.RecordBatch]:
        for (lang, a), (both, one) in sums.items():
            places = np.arange(len(both))
            at = np.full(len(both), a)
            for x, y, more in ((at, places, both + one), (places, at, one)):
                some = np.flatnonzero(more)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(x[some]), pa.array(y[some]), pa.array(more[some])],
                                                 names=["lang", "a", "b", "more"])
        sums.clear()

    for batch in batches:
        for lang, sources, counts in zip(*(c.to_pylist() for c in batch.columns)):
            place, divisors = vocabularies[lang]
            holders = np.array([place[s] for s in sources])
            own = np.array([1 + SCALE * (n + SMOOTHING) // divisors[h] for n, h in zip(counts, holders.tolist())], np.int64)
            base = missing[lang]
            every = base.copy()
            every[holders] = own
            holds = np.zeros(len(base), bool)
            holds[holders] = True
            more = np.abs(own[:, None] - every) - np.abs(base[holders][:, None] - base)
            for a, row in zip(holders.tolist(), more):
                if (lang, a) not in sums:
                    sums[lang, a] = np.zeros((2, len(base)), np.int64)
                    held += len(base)
                sums[lang, a] += np.where(holds, [row, np.zeros_like(row)], [np.zeros_like(row), row])
            if held > BLOCK_SUMS:
                yield from write()
                held = 0
    yield from write()


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Per language and source: how far the other sources are, and the terms it uses most beyond its language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. In
    part ``pair`` the items are all other sources of the language, and the
    value is the sum of the differences of all terms' shares; in part
    ``term`` they are the ``top`` terms whose share is above the language's,
    by how much. Largest values come first, ties by item.

    Null and empty texts, languages and sources count as empty ones; a source
    without terms has all shares alike, and an empty table gives no rows.
    Repeated rows count as often as they occur. The sources are listed on the
    driver; the result has a row for each pair of them, so they are few.
    """
    docs = docs.select("lang", "source", "text")
    postings = stored(term_counts(docs, least), "term-counts")
    flat = postings.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("x")).select(
        "lang", "term", F.col("x.sources").alias("source"), F.col("x.counts").alias("count"))
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    kept = postings.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = flat.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0, ["total", "kept"])
                    .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "vocabularies")

    vocabularies: dict[str, tuple[dict, list]] = {}
    for g in groups.orderBy("lang", "place").collect():
        place, divisors = vocabularies.setdefault(g["lang"], ({}, []))
        place[g["source"]] = g["place"]
        divisors.append(g["total"] + SMOOTHING * g["kept"])
    more = (postings.select("lang", "sources", "counts").mapInArrow(lambda b: pair_corrections(b, vocabularies), "lang string, a long, b long, more long")
            .groupBy("lang", "a", "b").agg(F.sum("more").alias("more")))
    base = groups.select("lang", "source", "kept", "place", F.when(F.col("kept") > 0, share(F.lit(0), F.col("total"), F.col("kept"))).alias("missing"))
    other = base.select("lang", F.col("source").alias("item"), F.col("place").alias("b"), F.col("missing").alias("q"))
    pairs = (base.withColumnRenamed("place", "a").join(other, "lang").filter("a != b").join(more, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce(F.col("kept") * F.abs(F.col("missing") - F.col("q")) + F.coalesce("more", F.lit(0)), F.lit(0)).alias("value")))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("all"))
    above = (postings.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x).alias("n"), "sources", "counts")
             .join(F.broadcast(whole.join(kept, "lang")), "lang").withColumn("q", share(F.col("n"), F.col("all"), F.col("kept")))
             .select("lang", "term", "q", "kept", F.explode(F.arrays_zip("sources", "counts")).alias("x"))
             .select("lang", "term", "q", "kept", F.col("x.sources").alias("source"), F.col("x.counts").alias("count"))
             .join(F.broadcast(groups.select("lang", "source", "total")), ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (share(F.col("count"), F.col("total"), F.col("kept")) - F.col("q")).alias("value")).filter("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).filter(F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(documents(spark, folder))
