"""Toxicity scores from a weighted grammar of clauses.

Words are read as symbols: insult, threat, target (a person spoken to or of),
negation, reported speech, or nothing of these. Small finite-state
transducers, one for each, rewrite the symbols of a clause one after the other:
an insult or a threat becomes an attack, which the next ones mark as aimed at a
target, negated or reported. So "you are an idiot" counts for more than "he
said you are no idiot", though both hold the same word.

Insults are learned from labelled documents: words and word beginnings that
toxic documents hold far more often than others. How much each kind of clause
says is learned too, by logistic regression on documents that taught no words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm.common import crc_of, documents, map_rows, stored

#: Labelled documents that are learned from: those with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
#: Toxic documents that must hold a term, and the least logarithm of its odds.
LEAST_DOCUMENTS, LEAST_ODDS = 3, 1.5

# Words of the closed classes, in English, German, French and Spanish.
THREATS = "kill hurt beat burn shoot stab destroy töten schlagen verbrennen umbringen tuer frapper brûler détruire matar golpear quemar destruir"
TARGETS = "you your he she they him her them du dich dir ihr euch sie tu te toi vous ils elles usted ustedes tú ti ellos ellas"
NEGATIONS = "not no never without nicht kein keine nie niemals ohne pas jamais sans aucun nunca jamás sin ningún"
REPORTS = "said says wrote quoted called claimed sagte schrieb nannte behauptete dit écrit appelé dijo escribió llamó"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
_CLOSED = {w: s for s, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words.split()}
_WORDS = re.compile(r"[^\W\d_]+|[.!?;\n]")
_ENDS = frozenset(".!?;\n")
#: Letters of the word beginnings that can be insults.
_BEGINNINGS = range(4, 8)


@dataclass
class Transducer:
    """A finite-state machine that rewrites a sequence of symbols.

    ``arcs`` maps (state, symbol) to the next state and the symbols written;
    without an arc the state and the symbol stay. ``ends`` has what a state writes last.
    """

    arcs: dict[tuple, tuple]
    ends: dict = field(default_factory=dict)

    def run(self, symbols: list) -> list:
        state, out = 0, []
        for s in symbols:
            state, written = self.arcs.get((state, s), (state, (s,)))
            out += written
        return out + list(self.ends.get(state, ()))


def _marker(cue: int, mark: str, attacks: list[str], reach: int) -> tuple[Transducer, list[str]]:
    """Marks attacks that follow a cue within ``reach`` symbols; returns the attacks there are afterwards."""
    arcs = {}
    for state in range(reach + 1):
        arcs[state, cue] = (reach, (cue,))
        for s in (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT):
            if s != cue:
                arcs[state, s] = (max(0, state - 1), (s,))
        for a in attacks:
            arcs[state, a] = (max(0, state - 1), (a + mark if state else a,))
    return Transducer(arcs), attacks + [a + mark for a in attacks]


def _grammar() -> tuple[list[Transducer], list[str]]:
    """The transducers in the order they apply, and all kinds of attacks they can write."""
    insults = Transducer({(0, INSULT): (0, ("insult",))})
    # A threat needs a target soon after it; else it is a word like others.
    threats = Transducer(
        {(0, THREAT): (3, ())} | {(k, TARGET): (0, ("threat", TARGET)) for k in (1, 2, 3)}
        | {(k, s): (k - 1, (s,)) for k in (1, 2, 3) for s in (OTHER, NEGATION, REPORT, "insult")} | {(k, THREAT): (3, ()) for k in (1, 2, 3)})
    kinds, steps = ["insult", "threat"], [insults, threats]
    for cue, mark, reach in ((TARGET, "+aimed", 4), (NEGATION, "+negated", 3), (REPORT, "+reported", 12)):
        step, kinds = _marker(cue, mark, kinds, reach)
        steps.append(step)
    return steps, kinds


GRAMMAR, KINDS = _grammar()


class Reader:
    """Turns texts into counts of attacks by kind, with the weights of their insults."""

    def __init__(self, insults: dict[str, float]):
        self.insults, self.known = insults, {}

    def weight(self, word: str) -> float:
        """The weight of the strongest learned term that a word is or begins with; 0 if none."""
        terms = [word, *(word[:n] + "*" for n in _BEGINNINGS if n < len(word))]
        return max((self.insults.get(t, 0.0) for t in terms), default=0.0)

    def _symbol(self, word: str) -> tuple[int, float]:
        if (x := self.known.get(word)) is None:
            if len(self.known) > 500_000:
                self.known.clear()
            w = self.weight(word)
            x = self.known[word] = (INSULT, w) if w else (_CLOSED.get(word, OTHER), 0.0)
        return x

    def features(self, text: str | None) -> np.ndarray:
        """Summed weights of the attacks of each kind, their number and the best weight for the text's length."""
        words = _WORDS.findall((text or "").lower())
        read, sums, total, best = [self._symbol(w) for w in words], dict.fromkeys(KINDS, 0.0), 0.0, 0.0
        at = 0
        for hot, (s, _) in enumerate(read):
            # Only clauses that hold an insult or a threat need reading, each of them once.
            if hot < at or s not in (INSULT, THREAT):
                continue
            start = end = hot
            while start > at and words[start - 1] not in _ENDS:
                start -= 1
            while end < len(words) and words[end] not in _ENDS:
                end += 1
            clause, at = read[start:end], end
            symbols = [s for s, _ in clause]
            for step in GRAMMAR:
                symbols = step.run(symbols)
            weights = iter([w for s, w in clause if s == INSULT])
            for s in symbols:
                if isinstance(s, str):
                    w = next(weights, 1.0) if s.startswith("insult") else 2.0
                    sums[s] += w
                    total, best = total + w, max(best, w)
        size = max(1, len(words))
        return np.array([*(math.log1p(v) for v in sums.values()), best, math.log1p(100 * total / size), math.log1p(total), math.log(size)])


@dataclass(frozen=True)
class Grammar:
    """Learned insults with their weights, and the weights of a text's features."""

    insults: dict[str, float]
    weights: np.ndarray


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Terms that toxic documents hold far more often than others, with the logarithm of the odds.

    ``labelled`` is a sample of bounded size, and with it the number of its terms.
    """
    def terms(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            words = set(_WORDS.findall((r["text"] or "").lower())) - _ENDS
            for t in words | {w[:n] + "*" for w in words for n in _BEGINNINGS if n < len(w)}:
                yield {"term": t, "toxic": r["toxic"]}

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = map_rows(labelled, terms, "term string, toxic int").groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    best = counts.filter(F.col("bad") >= LEAST_DOCUMENTS).withColumn("odds", odds).filter(F.col("odds") >= LEAST_ODDS)
    return {r["term"]: r["odds"] for r in best.collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    penalty = np.diag([ridge] * (len(w) - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_grammar(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> Grammar:
    """Learn from the texts of at most ``sample`` rows of ``labels``: ``doc_id`` and ``toxic`` (1 or 0; rows with null are left out).

    Three quarters teach insults, the others the weights. Without toxic or
    without other rows all scores are the same.
    """
    labels = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = stored(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "labels")  # few enough to broadcast
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), "labelled")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    insults = learn_insults(rows.filter(fold != 0))
    reader = Reader(insults)

    def read(part: list[dict]) -> Iterator[dict]:
        for r in part:
            yield {"x": reader.features(r["text"]).tolist(), "toxic": r["toxic"]}

    read_rows = map_rows(rows.filter(fold == 0), read, "x array<double>, toxic int").collect()
    if not read_rows:
        return Grammar(insults, np.zeros(len(reader.features("")) + 1))
    return Grammar(insults, fit_logistic(np.array([r["x"] for r in read_rows]), np.array([r["toxic"] for r in read_rows], float)))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts score like a text without attacks, repeated rows alike."""
    reader = Reader(grammar.insults)

    def score(rows: list[dict]) -> Iterator[dict]:
        for r in rows:
            z = float(np.append(reader.features(r["text"]), 1) @ grammar.weights)
            yield {"doc_id": r["doc_id"], "score": 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))}

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id long, score double")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    docs = documents(spark, folder)
    held_out = F.coalesce(crc_of("doc_id") % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out).select("doc_id", "toxic")
    grammar = learn_grammar(docs, labels)
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
