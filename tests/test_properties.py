"""Properties: results do not depend on partitioning; text expressions match their plain definitions."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contentlake.functions.text import escape_markup, slugify, split_first_space, split_last_space
from contentlake.plans import access, migration, pages, reports
from tests.compare import spark_rows
from tests.conftest import data_root

JOBS = [migration.run_migrate_pages, reports.run_sort_rows, pages.run_resolve_replacements,
        access.run_user_page_access, reports.run_role_report]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_results_do_not_depend_on_shuffle_partitions(spark, job):
    root = os.path.join(data_root(), "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(spark_rows(job(spark, root)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


TEXT = st.text(alphabet=st.sampled_from(list("ab C-é.[]!{} \t0_")), max_size=12)


def _split_last(s):
    s = s.strip(" ")
    return (s[:s.rindex(" ")], s[s.rindex(" ") + 1:]) if " " in s else ("", s)


def _split_first(s):
    s = s.strip(" ")
    return (s[:s.index(" ")], s[s.index(" ") + 1:]) if " " in s else ("", s)


def _slug(s):
    return re.sub(r"^-+|-+$", "", re.sub(r"[^a-z0-9]+", "-", s.lower()))


def _escape(s):
    n = 0
    for old, new in (("[[", "[ ["), ("[!", "[ !"), ("{{", "{ {")):
        n += s.count(old)
        s = s.replace(old, new)
    return s, n


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_text_expressions_match_plain_definitions(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    fl, ll = split_last_space(F.col("s"))
    ff, lf = split_first_space(F.col("s"))
    esc, n = escape_markup(F.col("s"))
    rows = df.select("i", fl, ll, ff, lf, slugify(F.col("s")), esc, n).collect()
    for r in rows:
        v = values[r[0]]
        assert (r[1], r[2]) == _split_last(v)
        assert (r[3], r[4]) == _split_first(v)
        assert r[5] == _slug(v)
        assert (r[6], r[7]) == _escape(v)
