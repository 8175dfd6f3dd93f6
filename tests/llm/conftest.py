"""Small tables of made-up texts for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, value string, key string, label int, row long"


@pytest.fixture(scope="session")
def table(spark):
    """Builds documents from (doc_id, text); the further columns have names that operators use themselves."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, "x", None, 1, 7) for i, t in rows], SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def prose():
    """Texts of random words, the same for the same seed."""
    def write(words, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(words))

    return write
