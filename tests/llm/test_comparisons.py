"""Source divergence, spot signatures and hard negatives against plain versions."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentlake.llm import hard_negatives, source_divergence, spot_signatures


def test_source_divergence_matches_reference_sql(spark, medium_root):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{medium_root}/documents.parquet'")
    found = source_divergence.run_source_divergence(spark, medium_root)
    sql = Path(source_divergence.__file__).with_suffix(".sql").read_text()
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(sql).fetchall())


def plain_divergence(rows, least, top):
    """All shares of all terms, source by source."""
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
             for lang, source, text in rows]
    out = set()
    for lang in {t[0] for t in texts}:
        holders, counts = defaultdict(int), defaultdict(lambda: defaultdict(int))
        for own, source, words in texts:
            if own == lang:
                counts[source]
                for w in words:
                    counts[source][w] += 1
                for w in set(words):
                    holders[w] += 1
        kept = [w for w, n in holders.items() if n >= least]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10 ** 9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        of = {s: shares(c) for s, c in counts.items()}
        whole = shares({w: sum(c[w] for c in counts.values()) for w in kept})
        for s in of:
            pairs = [(o, sum(abs(of[s][w] - of[o][w]) for w in kept)) for o in of if o != s]
            above = [(w, of[s][w] - whole[w]) for w in kept if counts[s][w] and of[s][w] > whole[w]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", above, top)):
                for rank, (item, value) in enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def test_source_divergence_of_odd_rows(spark):
    rng = np.random.default_rng(4)
    words = ["ab", "AB", "É", "é", "x1y", "straße", "日本", "c", "dd", "e"]
    rows = [(["en", "de", None][k % 3], f"s{rng.integers(0, 5)}", " ".join(rng.choice(words, rng.integers(0, 12)))) for k in range(90)]
    rows += [("en", None, None), ("en", "", ""), ("en", "silent", "12 !"), ("xx", "alone", "ab"), (None, None, "ab c " * 3000)] + rows[:4] * 2
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, count int").repartition(5)
    found = source_divergence.source_divergence(docs, least=3, top=4)
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows, 3, 4)
    assert source_divergence.source_divergence(docs.filter("count > 1")).count() == 0


def test_full_memory_only_cuts_runs(spark):
    rows = [(b"en", b"s%d" % (k % 3), b"one two two three %d" % k + b" w" * (k % 5)) for k in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)], names=["lang", "source", "text"])

    def counts(most):
        sums, runs = defaultdict(int), list(source_divergence.sorted_runs(iter([batch]), most))
        for run in runs:
            found = run.to_pylist()
            assert [r["term"] for r in found] == sorted(r["term"] for r in found)
            for r in found:
                sums[r["term"], r["source"], "count"] += r["count"]
                sums[r["term"], r["source"], "docs"] += r["docs"]
        return len(runs), sums

    assert counts(10)[0] > 5 > counts(10 ** 6)[0] == 1 and counts(10)[1] == counts(10 ** 6)[1]


def plain_signatures(text):
    """The chains of content words after the beginning and after each common word."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    common = set(spot_signatures.ANCHORS.split())
    chains = set()
    for start in [0] + [i + 1 for i, w in enumerate(words) if w in common]:
        if chain := [w for w in words[start:] if w not in common][:spot_signatures.CHAIN]:
            chains.add(" ".join(chain))
    return chains


def test_signatures_are_chains_after_common_words(spark, table, prose):
    texts = [None, "", "?! ...", "the", "the of the", "Fox", "The quick fox, and the lazy dog of Ärger saß; the end.", "a word  word\nword word the word",
             " ".join(w + [" the", ""][k % 3 > 0] for k, w in enumerate(prose(3000, 1).split())), "the fox and " * 40_000]
    out = {r["doc_id"]: r["own"] for r in spot_signatures.add_signatures(table(list(enumerate(texts)) + [(6, texts[6])]), "text", "own").select("doc_id", "own").collect()}
    hashes = lambda chains: sorted(r[0] for r in spark.createDataFrame([(c,) for c in chains], "c string").select(F.hash("c")).distinct().collect())
    for k, text in enumerate(texts):
        assert out[k] == hashes(plain_signatures(text))
    assert spot_signatures.add_signatures(table([(1, "x")]).filter("doc_id > 1"), "text", "own").count() == 0


@pytest.mark.parametrize("least", [0.05, 0.5, 0.8])
def test_likeness_is_the_overlap_of_sets(spark, least):
    rng = np.random.default_rng(7)
    sets = [([], []), ([], [1]), ([1], [1]), (list(range(4)), list(range(5))), (list(range(8)), list(range(10)))]
    for _ in range(400):
        own = rng.choice(60, rng.integers(1, 40), replace=False)
        other = np.unique(np.concatenate([own[rng.random(len(own)) < rng.random()], rng.choice(60, rng.integers(0, 6))]))
        sets.append((sorted(own.tolist()), other.tolist()))
    found = spark.createDataFrame(sets, "a array<int>, b array<int>").select("a", "b", spot_signatures.likeness(F.col("a"), F.col("b"), least).alias("x"))
    for r in found.collect():
        a, b = set(r["a"]), set(r["b"])
        overlap = len(a & b) / len(a | b) if a | b else 1.0
        assert r["x"] == pytest.approx(overlap if overlap >= least else 0.0)


def plain_negatives(rows, anchors, least=80):
    """Every row's score with every anchor."""
    x = {i: (np.floor(256 * np.array(v)).astype(np.int64), label) for i, v, label in rows}
    out = set()
    for a in anchors:
        score = {i: int(v @ x[a][0]) for i, (v, _) in x.items()}
        order = sorted(x, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and x[i][1] == x[a][1]][:5]:
            near = [i for i in order if x[i][1] != x[a][1] and least * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:5], 1)}
    return out


def test_hard_negatives_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_POINTS", 150)
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    monkeypatch.setattr(hard_negatives, "CHILDREN", 3)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5))
    rows = [(k, (centres[k % 6] + rng.normal(size=5) / 2).tolist(), int(rng.integers(0, 4))) for k in range(500)]
    rows += [(k, rows[3][1], k % 3) for k in range(500, 700)]  # copies with ties
    rows += [(700, [0.0] * 5, 1), (710, [5000.0] * 5, 1), (711, [4000.0] * 5, 2), (720, [-1.0] * 5, 9)]
    odd = [(None, [1.0] * 5, 1), (801, None, 1), (802, [1.0] * 5, None), (803, [1.0, None, 1.0, 1.0, 1.0], 1), (804, [float("nan")] * 5, 1),
           (805, [float("inf")] * 5, 2), (806, [], 1), (807, [1e300] * 5, 2), rows[10], rows[10]]
    vectors = spark.createDataFrame([(*r, 0.5, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, score double, rank int").repartition(4)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, range(0, 721, 10))
    assert found.count() == len({tuple(r) for r in found.collect()})
    assert hard_negatives.mine_hard_negatives(vectors.filter("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0
