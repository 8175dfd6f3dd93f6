"""Finding credentials in texts with patterns and character models.

Three patterns find assignments of passwords and tokens, access key ids and
long hexadecimal strings. Other long strings are judged by two Markov models
of neighbouring characters, one learned from random strings and one from
ordinary identifiers: a string is reported if the first explains it much
better than the second.

All steps are SQL functions on columns; only the models' tables (at most
``len(SYMBOLS) + 1`` squared counts each) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlake.llm.common import documents, stored

#: Kind, pattern, and which part of a match must have how many characters.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Strings that the models judge.
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: How much likelier a string must be as a random one: the logarithm of the ratio for each pair of characters.
LEAST_RATIO = 0.5

#: Characters told apart by the models, without case; all others count as one more.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern, leftmost first: an array of the text before each (since the last), the match, and its ``group``."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern), lambda x: F.length(x)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    return F.when(text.rlike(pattern), found)  # one look at texts without a match


def find_strings(docs: DataFrame) -> DataFrame:
    """Every match of the patterns and of ``STRING``: ``row`` (a number for each row of ``docs``), ``doc_id``, ``kind``, ``start``, ``end``, ``value``.

    For a row without matches of a kind, one record says so by a null ``start``.
    """
    kinds = [(k, p, g) for k, p, g, _ in PATTERNS] + [("model", STRING, 0)]
    found = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
             .select("row", "doc_id", F.explode(F.array(*[
                 F.struct(F.lit(k).alias("kind"), matches(F.col("text"), p, g).alias("all")) for k, p, g in kinds])).alias("x"))
             .select("row", "doc_id", "x.kind", F.posexplode_outer("x.all").alias("at", "m"))
             .filter("at is null or m.value is not null"))  # after the last match comes only text
    # Gaps and matches add up to places in the text.
    upto = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.length("m.value")).over(upto)
    least = F.create_map(*[F.lit(x) for k, _, _, n in PATTERNS for x in (k, n)])
    long_enough = F.length("m.part") >= F.coalesce(least[F.col("kind")], F.lit(0))
    return found.withColumn("end", F.when(long_enough, end)).select(
        "row", "doc_id", "kind", (F.col("end") - F.length("m.value")).alias("start"), "end", F.col("m.part").alias("value"))


def _pairs(value: Column) -> Column:
    """The numbers of a string's pairs of neighbouring characters."""
    size = len(SYMBOLS) + 1
    codes = F.transform(F.split(F.lower(value), ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(SYMBOLS), c)))
    pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * size + b)
    return F.filter(pairs, lambda x: x.isNotNull())


def learn_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, the logarithm of its likelihood after the first in random strings to that in ordinary ones.

    ``samples`` has ``value`` and the boolean ``random``. Pairs never seen
    count as one in each model, so without samples all ratios are 0.
    """
    size = len(SYMBOLS) + 1
    counts = {True: [1] * size ** 2, False: [1] * size ** 2}
    for r in (samples.select("random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()):
        counts[r["random"]][r["pair"]] += r["count"]
    after = {k: [sum(c[a * size:(a + 1) * size]) for a in range(size)] for k, c in counts.items()}
    return [math.log(counts[True][p] / after[True][p // size]) - math.log(counts[False][p] / after[False][p // size]) for p in range(size ** 2)]


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """How much better a string fits the random model, for each pair of its characters."""
    table, pairs = F.array(*[F.lit(x) for x in ratios]), _pairs(value)
    return F.aggregate(pairs, F.lit(0.0), lambda s, p: s + table[p]) / F.greatest(F.size(pairs), F.lit(1))


def outside(strings: DataFrame, spans: DataFrame) -> DataFrame:
    """The ``strings`` (``row``, ``doc_id``, ``start``, ``end``, ``value``) that none of a row's ``spans`` overlaps.

    In the order of places, a string is compared with the span that reaches
    furthest of those that start before its end.
    """
    places = (strings.select("row", "doc_id", F.col("end").alias("at"), F.lit(0).alias("span"), "start", "end", "value")
              .unionByName(spans.select("row", "doc_id", F.col("start").alias("at"), F.lit(1).alias("span"), "start", "end", "value")))
    before = Window.partitionBy("row").orderBy("at", "span").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(F.col("span") == 1, F.col("end"))).over(before)
    return places.withColumn("reach", reach).filter("span = 0 and (reach is null or reach <= start)").select("row", "doc_id", "start", "end", "value")


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and ``spans``, a sorted array of ``start``, ``rank``, ``end`` and ``kind``.

    ``rank`` orders kinds: those of the patterns first, then ``model``, for
    strings outside of the patterns' spans. The models learn from ``samples``
    (see ``learn_ratios``). Without any they learn from the table itself:
    strings that a pattern marks are samples of random ones, all others of
    ordinary ones. Places count characters, ``end`` excluded. Null
    and empty texts have no spans; repeated rows have repeated results.
    """
    every = stored(find_strings(docs), "strings")
    marked = every.filter("kind != 'model' and start is not null")
    strings = every.filter("kind = 'model' and start is not null")
    free = stored(outside(strings, marked), "strings")
    if samples is None:
        samples = (marked.select("value", F.lit(True).alias("random"))
                   .unionByName(free.select("value", F.lit(False).alias("random"))))
    ratios = learn_ratios(samples)
    found = free.filter(mean_ratio(F.col("value"), ratios) >= LEAST_RATIO).withColumn("kind", F.lit("model"))
    spans = every.filter("kind != 'model'").unionByName(found)
    rank = F.array_position(F.array(*[F.lit(k) for k, *_ in PATTERNS], F.lit("model")), F.col("kind"))
    span = F.when(F.col("start").isNotNull(), F.struct("start", rank.alias("rank"), "end", "kind"))
    return spans.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans")).select("doc_id", "spans")


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the patterns' finds in every document, a digest of their places, and all places."""
    found = find_secrets(documents(spark, folder))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k, *_ in PATTERNS],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
