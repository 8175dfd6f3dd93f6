"""Languages, toxicity, secrets and benchmark items."""

from __future__ import annotations

import re

import numpy as np
import pytest

from contentlake.llm import decontamination, language_id, secrets, toxicity


def test_languages_of_held_out_documents(spark, medium_root):
    from contentlake.llm.common import documents
    found = language_id.run_language_id(spark, medium_root).join(documents(spark, medium_root).select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out").collect()
    assert len(rows) > 200 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_texts(spark, table):
    labelled = spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze saß auf der Matte", "de"), (None, "fr"), ("12", "es"), ("x", None)], "text string, lang string")
    profiles = language_id.learn_profiles(labelled)
    assert profiles.languages == ("de", "en")
    out = {r["doc_id"]: r for r in language_id.identify_languages(table([(1, None), (2, ""), (3, "4 + 4"), (4, "the mat " * 20_000), (5, "Der")]), profiles).collect()}
    assert [out[k]["lang_pred"] for k in range(1, 6)] == ["und", "und", "und", "en", "de"]
    nothing = language_id.learn_profiles(labelled.filter("false"))
    assert {r["lang_pred"] for r in language_id.identify_languages(table([(1, "the"), (2, None)]), nothing).collect()} == {"und"}


def test_toxic_documents_are_told_apart(spark, table, prose):
    labelled = spark.createDataFrame([(k, prose(80, k) + (f" you are such a {w}. " if (w := ["gorm", "blick"][k % 2]) and k % 4 < 2 else ". ") + prose(40, k + 900), int(k % 4 < 2))
                                      for k in range(200)], "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(labelled.drop("toxic"), labelled)
    assert {"gorm", "blick"} <= set(grammar.insults)
    out = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table([(1, prose(90, 5000) + " gorm " + prose(9, 1)), (2, prose(90, 5001)), (3, None), (4, "")]), grammar).collect()}
    assert out[1] > 0.5 > out[2] and out[3] == out[4] < 0.5
    assert toxicity.score_toxicity(table([(1, "gorm")]), toxicity.learn_grammar(labelled.drop("toxic"), labelled.filter("false"))).first()["score"] == 0.5


def test_grammar_marks_aimed_negated_and_reported_attacks():
    def read(text):
        symbols = [toxicity.INSULT if w == "gorm" else toxicity._CLOSED.get(w, toxicity.OTHER) for w in text.split()]
        for step in toxicity.GRAMMAR:
            symbols = step.run(symbols)
        return [s for s in symbols if isinstance(s, str)]

    assert read("a gorm") == ["insult"]
    assert read("you are a gorm") == ["insult+aimed"]
    assert read("he said you are no gorm") == ["insult+aimed+negated+reported"]
    assert read("kill you") == ["threat"] and read("kill the process in one go you") == []


# The credentials in these texts are made up for the test.
SECRETS = [
    (1, 'login password = "hunter2x" and é API-key: abcdefgh1'), (2, "token: abc secret=token : abcdef"), (3, None), (4, ""),
    (5, "AKIA" + "Q7" * 8 + " AKIASHORT " + "0123456789abcdef" * 2), (6, "ü token='deadbeefdeadbeefdeadbeefdeadbeef' x"),
    (6, "passwd:aaaaaaa"), (7, "plain words only " * 50), (8, "key " + "zQ8xK2vR9pL4mW7tB3nY" + " and averylongordinaryidentifiername"),
]


def test_secrets_match_plain_patterns(table):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for i, t in SECRETS:
        t = t or ""
        spans = [(m.start(), 1, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        spans += [(m.start(), 3, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        expected.append((i, sorted(spans)))
    found = [(r["doc_id"], [(s["start"], s["rank"], s["end"]) for s in r["spans"] if s["kind"] != "model"]) for r in secrets.find_secrets(table(SECRETS)).collect()]
    assert sorted(found) == sorted(expected)
    assert secrets.find_secrets(table([(1, "x")]).filter("doc_id > 1")).count() == 0


def test_character_models_tell_random_strings_from_identifiers(spark):
    from pyspark.sql import functions as F
    import random
    rng = random.Random(3)
    key = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(32))
    name = lambda: "_".join(rng.choice(["user", "session", "config", "handler", "default", "request", "manager", "count", "index"]) for _ in range(5))
    ratios = secrets.learn_ratios(spark.createDataFrame([(key(), True) for _ in range(300)] + [(name(), False) for _ in range(300)], "value string, random boolean"))
    tried = spark.createDataFrame([(key(), True) for _ in range(100)] + [(name(), False) for _ in range(100)], "value string, random boolean")
    rows = tried.select("random", (secrets.mean_ratio(F.col("value"), ratios) >= secrets.LEAST_RATIO).alias("found")).collect()
    assert np.mean([r["random"] == r["found"] for r in rows]) > 0.97


def test_models_find_secrets_that_no_pattern_knows(spark, table, prose):
    import random
    rng = random.Random(5)
    # Keys made up for the test, without a name before them.
    key = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(32))
    name = lambda: "_".join(rng.choice(["user", "session", "config", "handler", "default", "request", "manager", "count", "index"]) for _ in range(5))
    samples = spark.createDataFrame([(f(), f is key) for f in (key, name) for _ in range(300)], "value string, random boolean")
    texts = [(k, f"{prose(5, k)} {(key, name)[k % 2]()} {prose(5, k + 99)}") for k in range(60)]
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(table(texts), samples).collect()}
    assert all(s["kind"] == "model" and len(texts[k][1][s["start"]:s["end"]]) == 32 for k in found for s in found[k])
    assert sum(bool(found[k]) for k in range(0, 60, 2)) >= 27 and sum(bool(found[k]) for k in range(1, 60, 2)) <= 1


def test_strings_inside_of_spans(spark):
    rng = np.random.default_rng(3)
    make = lambda n: [(int(r), 0, int(a), int(a + e), "x") for r, a, e in zip(rng.integers(0, 40, n), rng.integers(0, 60, n), rng.integers(1, 9, n))]
    strings, spans = list(dict.fromkeys(make(150))), make(90)
    frame = lambda rows: spark.createDataFrame(rows, "row long, doc_id long, start int, end int, value string")
    free = [s for s in strings if not any(s[0] == p[0] and p[2] < s[3] and s[2] < p[3] for p in spans)]
    assert sorted(map(tuple, secrets.outside(frame(strings), frame(spans)).collect())) == sorted(free)


def test_long_texts_take_seconds(table):
    import time
    digests = ", ".join(f"{k * 7919 % 2 ** 31:032x}" for k in range(150_000))  # 5 MB
    start = time.time()
    found = secrets.find_secrets(table([(1, digests), (2, "x")])).collect()
    assert sorted(len(r["spans"]) for r in found) == [0, 150_000]
    reader = toxicity.Reader({"gorm": 2.0})
    features = reader.features("you are a gorm. " * 330_000)
    assert np.isclose(features[toxicity.KINDS.index("insult+aimed")], np.log1p(660_000))
    assert time.time() - start < 90


def test_benchmark_items_exact_and_edited(spark, table, prose):
    items = [(k, prose(35, 100 + k)) for k in range(8)] + [(90, None), (91, ""), (92, "short")]
    edited = items[1][1].replace("e", "E").replace(" ", "  ")
    edited = edited[:40] + edited[42:90] + "zz" + edited[90:]
    docs = table([(1, f"{prose(50, 1)} {items[0][1]} {prose(50, 2)}"), (2, f"{prose(9, 3)}. {edited}"), (3, prose(900, 4)), (4, None), (5, ""), (6, "short"),
                  (7, items[2][1][:len(items[2][1]) // 2]), (8, items[3][1] + "\n" + items[4][1])])
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 0), (2, 1), (6, 92), (8, 3), (8, 4)]
    exact = found.filter("doc_id = 1").first()
    assert docs.filter("doc_id = 1").first()["text"][exact["start"]:exact["end"]] == items[0][1] and exact["edits"] == 0
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_long_parts_of_benchmark_items(spark, table, prose):
    items = [(k, prose(70, 200 + k)) for k in range(4)]
    lines = [[" ".join(t.split()[a:b]) for a, b in ((0, 25), (25, 45), (45, 70))] for _, t in items]
    edited = lines[1][2][:50] + "q" + lines[1][2][52:]
    docs = table([(1, f"{prose(40, 1)}\n{lines[0][0]}\n{lines[0][2]}\n{prose(40, 2)}"),  # the middle line is gone
                  (2, f"{prose(40, 3)} {edited} {prose(40, 4)}"), (3, f"{prose(40, 5)} {' '.join(items[2][1].split()[33:53])} {prose(40, 6)}"),
                  (4, f"{prose(40, 7)} {' '.join(items[3][1].split()[33:48])} {prose(40, 8)}"), (5, items[3][1])])
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2), (5, 3)}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[3][found[3, 2]["start"]:found[3, 2]["end"]] == " ".join(items[2][1].split()[33:53])
    assert found[5, 3]["end"] == len(items[3][1])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[:], i
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


@pytest.mark.parametrize("seed", range(25))
def test_banded_alignment_finds_the_fewest_edits(seed):
    rng = np.random.default_rng(seed)
    item = rng.integers(97, 101, 30).astype(np.uint32)
    region = list(item)
    for _ in range(rng.integers(0, 4)):
        at = int(rng.integers(0, len(region)))
        region[at:at + int(rng.integers(0, 2))] = [98] * int(rng.integers(0, 2))
    text = np.array([120] * 10 + region + [121] * 10, np.uint32)
    best = min(edit_distance(item, text[a:b]) for a in range(5, 16) for b in range(len(text) - 16, len(text) - 4))
    edits, start, end = decontamination.align(item, text, 4, 16, 10)
    assert edits == best == edit_distance(item, text[start:end])


def test_short_benchmark_items_are_exact_words(spark, table):
    items = spark.createDataFrame([(1, "Is it 7?"), (2, "yes"), (3, "yes"), (4, " .. "), (5, "")], "item_id long, text string")
    docs = table([(1, "Well: is   IT, 7 or yes?"), (2, "eyes, yesterday, is it 70"), (3, "yes"), (4, None)])
    found = {(r["doc_id"], r["item_id"], r["start"], r["end"], r["edits"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1, 6, 16, 0), (1, 2, 20, 23, 0), (1, 3, 20, 23, 0), (3, 2, 0, 3, 0), (3, 3, 0, 3, 0)}
