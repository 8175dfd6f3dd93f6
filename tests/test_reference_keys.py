"""Pages without a reference don't share a key, which would bring them all into one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from contentlake.plans.catalog import reference_key


def test_missing_references_have_keys_of_their_own(spark):
    rows = spark.createDataFrame([(1, None), (2, None), (3, ""), (4, "  "), (5, " Home "), (6, "home")], "id long, alias string")
    keys = {r.id: r.key for r in rows.select("id", reference_key(F.col("alias")).alias("key")).collect()}
    assert keys[5] == keys[6] == "home"
    assert len({keys[i] for i in range(1, 5)}) == 4
    assert all(keys[i] != keys[i].strip() for i in range(1, 5))  # keys of aliases are trimmed
