"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm import decontamination, language_id, line_dedup, packing, simhash_dedup
from contentlake.llm.common import documents, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose text has no language: it is null or has no letter.

    Kept documents get the identified language where their own is null.
    """
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify_languages(docs, profiles, keep=["text", "lang", "source", "n_chars"])
    return (found.filter(F.col("lang_pred") != language_id.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep each line that several documents share in the first of them only."""
    kept = line_dedup.dedup_lines(docs, keep=["lang", "source"])
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: of the smallest ``doc_id``, and without one only if none has any."""
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows whose text holds a benchmark item.

    Texts go by their hashes, so rows without a ``doc_id`` or with a shared one are judged by themselves.
    """
    docs = docs.withColumn("key", F.xxhash64("text"))
    leaks = decontamination.find_leaks(docs.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    # A stored table has a known size, by which Spark decides whether to shuffle the texts.
    leaks = stored(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaks")
    return docs.join(leaks, "key", "left_anti").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("identify languages", keep_identified),
    ("drop shared lines", drop_shared_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark items", drop_leaks),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
