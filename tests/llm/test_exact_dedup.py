"""Exact duplicates, also where different texts share a hash."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import copy_groups, drop_copies

ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a "), (7, "b"), (8, "A"), (9, "x" * 200_000), (9, "x" * 200_000)]


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.lit("same"), lambda text: F.length(text)])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_plain_grouping(spark, digest, keep):
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    groups = defaultdict(list)
    for key, text in ROWS:
        groups[text or ""].append(key)
    pick = min if keep == "smallest" else max
    want = sorted((key, pick(groups[text or ""]), len(groups[text or ""])) for key, text in ROWS)
    got = copy_groups(df, keep=keep, digest=digest).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_whole_rows_stay_with_clashing_column_names(spark):
    df = spark.createDataFrame([(*r, 7) for r in ROWS], "doc_id long, text string, _hash long")
    got = drop_copies(df)
    assert got.columns == df.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 2, 4, 6, 8, 9]
    assert drop_copies(df.limit(0)).count() == 0 and copy_groups(df.limit(0)).count() == 0
