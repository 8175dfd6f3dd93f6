"""Shards, packed sequences, vector search and the pipeline."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np

import corpus_pipeline
from contentlake.llm import packing, sharding, vector_search


def test_smallest_capacity_against_all_partitions():
    from itertools import combinations
    rng = np.random.default_rng(1)
    for _ in range(40):
        sizes, shards = rng.integers(0, 20, rng.integers(1, 9)), int(rng.integers(1, 5))
        cuts = [(0, *c, len(sizes)) for k in range(min(shards, len(sizes))) for c in combinations(range(1, len(sizes)), k)]
        best = min(max(sizes[a:b].sum() for a, b in zip(c, c[1:])) for c in cuts)
        assert sharding.smallest_capacity(sizes, shards) == best


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(table, prose):
    docs = [(k, prose(40, k)) for k in range(900)] + [(k, "the same text") for k in range(1000, 1400)] + [(1, None), (1, None), (None, ""), (None, "ü")]
    rows = sharding.shard_documents(table(docs), 4).collect()
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        shard_of[r["text_crc32"]].add(r["shard"])
    assert len(rows) == len(docs) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values()) and shard_of[0]
    sizes = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(4)]
    assert max(sizes) < 1.05 * min(sizes)
    assert sharding.shard_documents(table([(1, "x")]).filter("doc_id > 1")).count() == 0


def test_words_have_the_ids_that_the_tokenizer_gives_them(monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "REMEMBERED", 500)  # so that words are forgotten
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    rng = np.random.default_rng(1)
    signs = list("aBsTÉß'ßÀ<|>.,!\u0301ΣİK1_-`~\"ÿ×÷ªº\u00ad")
    texts = ["".join(rng.choice(signs, rng.integers(1, 7))) for _ in range(8000)] + ["<|endoftext|>", "a<|endoftext|>", "'s", "it's", "'say", "``x", ""]
    own, plain = packing.WordTokenizer(definition), Tokenizer.from_str(definition)
    assert own.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in plain.encode_batch(texts, add_special_tokens=False)]


def test_words_and_their_letters_share_one_bound(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 1000)
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    names = ["".join(chr(97 + k // 26 ** i % 26) for i in range(3)) for k in range(3000)]
    tokenizer.encode([" ".join(f"({name}," for name in names)])
    kept = [x for x in vars(tokenizer).values() if isinstance(x, packing.Remembered)]
    assert sum(len(x) + len(x.older) for x in kept) <= 1010


def test_documents_go_where_the_sum_of_squares_is_least():
    rng, packer = np.random.default_rng(2), packing.SumOfSquaresPacker(0, 256, 16)

    def cost(level, n):
        counts, to = list(packer.counts), (level * 16 + n) // 16
        counts[level] -= level > 0
        if to < packer.top:
            counts[to] += 1
        return sum(c * c for c in counts)

    for k, n in enumerate(rng.integers(1, 256, 2000).tolist()):
        costs = {h: cost(h, n) for h in range(min((256 - n) // 16, packer.top - 1) + 1) if h == 0 or packer.counts[h]}
        assert packer._choose(n) == max(h for h, c in costs.items() if c == min(costs.values()))
        list(packer.add(k, bytes(4 * n)))


def test_packed_pieces_give_back_every_document(table, prose):
    from tokenizers import Tokenizer
    docs = [(k, prose(int(3 ** (k % 8)), k)) for k in range(60)] + [(100, None), (101, ""), (102, "it's  <|endoftext|>á\tΣ Ab.\r\n,"), (None, "x")]
    rows = packing.pack_documents(table(docs), packing.default_tokenizer(), 256).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in docs:
        ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert zlib.crc32(ids[r["start"]:at].tobytes()) == r["ids_crc32"]
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256 and at & (at - 1) == 0  # all without padding
    assert packing.pack_documents(table(docs).filter("doc_id > 999"), packing.default_tokenizer()).count() == 0


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24)) * 3
    x = (centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 24))).astype(np.float32)
    x[5000:5400] = x[0]  # many copies of one vector
    odd = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [float("nan")] * 24), (9005, [None] * 24), (9006, [1.0, 2.0])]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.nearest(rows, rows.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    for q in range(0, 6000, 100):
        far = np.sqrt(((x.astype(np.float64) - x[q]) ** 2).sum(axis=1))
        best = sorted((f, k) for k, f in enumerate(far.tolist()) if k != q)[:10]
        assert len(found[q]) == 10 and found[q] == sorted(found[q])
        assert all(abs(s - far[k]) < 1e-9 for s, k in found[q])
        hits += len({k for _, k in best} & {k for _, k in found[q]})
    assert hits / 600 >= 0.95
    few = rows.filter("vec_id < 4 or vec_id > 9000")
    assert vector_search.nearest(few, few.filter("vec_id in (0, 9001, 9006)")).count() == 3
    assert vector_search.nearest(few.filter("false"), few.filter("false")).count() == 0


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_root)
        assert kept.columns == corpus_pipeline.COLUMNS and kept.count() >= 0.8 * docs.count(), name
    packed = corpus_pipeline.run(spark, small_root)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").isEmpty()
