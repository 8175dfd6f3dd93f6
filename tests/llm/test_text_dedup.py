"""Shared lines, repeated passages and near duplicates against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from contentlake.llm import line_dedup, simhash_dedup, substring_dedup
from contentlake.operators.groups import connected_groups


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_lines_stay_with_their_first_document(table):
    docs = table([(3, "A shared line\nonly here, in three"), (1, "  a SHARED line\t\nshort\na shared line"), (2, "short\nA shared line"),
                  (4, None), (5, ""), (None, "A shared line"), (6, "Ä shared line\nä shared line"), (7, "ä shared line")])
    out = by_id(line_dedup.dedup_lines(docs, batches=3))
    assert out[1]["text"] == "  a SHARED line\t\nshort\na shared line" and out[1]["n_dropped"] == 0
    assert out[2]["text"] == "short" and (out[2]["n_lines"], out[2]["n_dropped"]) == (2, 1)
    assert out[3]["text"] == "only here, in three"
    assert out[4]["text"] == "" and out[4]["n_lines"] == 1 and out[5]["text"] == ""
    assert out[None]["text"] == "A shared line"
    assert out[6]["n_dropped"] == 0 and out[7]["text"] == ""  # only A to Z are compared without case


def test_line_index_keeps_owners_over_batches_and_merges_runs(spark, table):
    index = line_dedup.LineIndex(spark, buckets=2)
    for k in range(7):
        docs = table([(10 * k + 1, f"line number {k} of this\nthe line of all batches"), (10 * k + 2, "the line of all batches")])
        out = by_id(line_dedup.dedup_lines(docs, index, batches=1))
        assert out[10 * k + 1]["n_dropped"] == (k > 0) and out[10 * k + 2]["text"] == ""
    assert [len(level) for level in index.levels] == [1, 2]
    assert index.owners().count() == 8


def test_line_counts_match_reference_sql(spark, medium_root):
    import duckdb
    from pathlib import Path
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{medium_root}/documents.parquet'")
    sql = Path(line_dedup.__file__).with_suffix(".sql").read_text()
    assert sorted(map(tuple, line_dedup.run_line_dedup(spark, medium_root).collect())) == sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("operator", [line_dedup.dedup_lines, simhash_dedup.near_duplicates, substring_dedup.repeated_passages])
def test_empty_tables(table, operator):
    assert operator(table([(1, "x")]).filter("doc_id > 1")).count() == 0


def plain_components(prints, most):
    """Component of each (id, fingerprint), comparing all with all."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= most and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


@pytest.mark.parametrize("most, largest", [(2, 64), (2, 2), (1, 64), (1, 2), (0, 64)])
def test_links_of_close_fingerprints(spark, monkeypatch, most, largest):
    monkeypatch.setattr(simhash_dedup, "LARGEST_PROBE", largest)
    rng = np.random.default_rng(most)
    prints = {0, (1 << 64) - 1}
    for base in [0, *(int(x) for x in rng.integers(0, 1 << 63, 12))]:
        for _ in range(8):  # walks of few bits, so that chains arise
            prints.add(base)
            base ^= sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 4))))
    signed = [x - (1 << 64) if x >> 63 else x for x in sorted(prints)]
    distinct = spark.createDataFrame([(x,) for x in signed], "fp long")
    found = {r["node"]: r["group"] for r in connected_groups(simhash_dedup.near_links(distinct, most)).collect()}
    assert {x: found.get(x, x) for x in signed} == plain_components([(x, x) for x in signed], most)


def test_chains_of_near_duplicates_take_few_rounds(spark, monkeypatch):
    from contentlake.operators import groups
    rounds, look = [], groups._content
    monkeypatch.setattr(groups, "_content", lambda edges: rounds.append(1) or look(edges))
    order = np.random.default_rng(3).permutation(1000).tolist()  # numbered without regard to the chain
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r["group"] for r in groups.connected_groups(links).collect()} == {0}
    assert len(rounds) <= 12


def test_fingerprint_of_a_plain_definition(prose):
    import xxhash
    for text in ("", None, "One", "one two", "A  b\tC\nd   É", prose(500, 1)):
        words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
            dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")).split(" ") if w]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash_dedup.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_with_odd_rows(table, prose):
    text = prose(400, 2)
    docs = table([(9, text), (4, text), (4, text), (6, None), (5, " \n"), (8, prose(400, 3)), (None, text)])
    out = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash_dedup.near_duplicates(docs).collect())
    assert out == [(-1, 4), (4, 4), (4, 4), (5, 5), (6, 5), (8, 8), (9, 4)]


def test_passages_that_documents_share(table, prose):
    shared = prose(60, 4)
    docs = table([(k, f"{prose(30 + k, 10 + k)} {shared} {prose(80, 30 + k)}") for k in range(6)]
                 + [(20, prose(300, 50)), (21, " ".join(shared.split()[:45])), (22, None), (23, ""), (None, shared)])
    found = by_id(substring_dedup.repeated_passages(docs))
    assert set(found) == set(range(6)) and {r["first_doc_id"] for r in found.values()} == {0}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {texts[i][r["start"]:r["end"]] for i, r in found.items()} == {shared}
    cut = by_id(substring_dedup.drop_passages(docs, substring_dedup.repeated_passages(docs)))
    assert shared in cut[0]["text"] and all(shared not in cut[k]["text"] for k in range(1, 6)) and cut[22]["text"] is None


def plain_passages(docs, least):
    """(doc_id, first word, end) of every repeated passage and its first document, comparing all windows."""
    holders = {}
    for i, text in docs:
        words = text.split()
        for a in range(len(words) - least + 1):
            holders.setdefault(tuple(words[a:a + least]), set()).add(i)
    found = {}
    for i, text in docs:
        words, spans = text.split(), []
        for a in range(len(words) - least + 1):
            if len(among := holders[tuple(words[a:a + least])]) > 1:
                if spans and a < spans[-1][1]:
                    spans[-1][1:] = a + least, min(spans[-1][2], *among)
                else:
                    spans.append([a, a + least, min(among)])
        found |= {(i, a, b): first for a, b, first in spans}
    return found


def passages_in_words(docs, found):
    texts = dict(docs)
    count = lambda i, end: len(texts[i][:end].split())
    return {(r["doc_id"], count(r["doc_id"], r["start"]), count(r["doc_id"], r["end"])): r["first_doc_id"] for r in found.collect()}


def test_passages_that_are_all_that_documents_share(table, prose):
    docs = []
    for k in range(150):  # of barely the length, and of one phrase said over and over
        shared = prose(50, 1000 + k) if k % 3 else " ".join([prose(8, 1000 + k)] * 25)
        docs += [(2 * k + j, f"{prose(20 + k % 7, 2000 + 2 * k + j)} {shared} {prose(30, 3000 + 2 * k + j)}") for j in range(2)]
    found = passages_in_words(docs, substring_dedup.repeated_passages(table(docs)))
    assert len(found) == 300 and found == plain_passages(docs, 50)


def test_short_passages_inside_of_longer_ones(table, prose):
    docs = []
    for k in range(20):
        longer = prose(140, 5000 + k)
        docs += [(3 * k + j, f"{prose(20, 6000 + 3 * k + j)} {longer} {prose(20, 7000 + 3 * k + j)}") for j in range(2)]
        docs.append((3 * k + 2, f"{prose(30, 8000 + k)} {' '.join(longer.split()[40 + k:90 + k])} {prose(30, 9000 + k)}"))
    found = passages_in_words(docs, substring_dedup.repeated_passages(table(docs)))
    assert len(found) == 60 and found == plain_passages(docs, 50)


def test_every_stage_takes_odd_rows(spark, prose, tmp_path):
    item = prose(40, 1)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak, clean = f"{prose(30, 2)} {item} {prose(30, 3)}", [prose(90, 10 + k) for k in range(4)]
    rows = [(1, leak), (None, leak), (1, clean[0]), (None, clean[1]), (2, clean[2]), (2, clean[2]), (3, None), (4, ""), (5, clean[3] + "\nx")]
    docs = spark.createDataFrame([(i, t, None if i == 5 else "en", None, None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept))) == sorted(map(str, rows[2:]))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() > 0 and stage(spark, docs.filter("doc_id > 9"), str(tmp_path)).count() == 0
        assert name == "pack sequences" or out.columns == docs.columns


def test_one_row_of_each_group_stays(spark, prose):
    texts = [prose(400, 60 + k) for k in range(4)]
    rows = [(9, texts[0]), (4, texts[0]), (4, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((texts.index(r["text"]), r["doc_id"]) for r in kept) == [(0, 4), (1, None), (2, None), (3, 7)]
