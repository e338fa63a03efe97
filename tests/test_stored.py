"""Running sums, stored tables and saved models: the parts that later runs build on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.functions.ranking import prefix_sums
from basketry.operators import lines
from basketry.sources.tables import load_tables
from basketry.streaming import merge


@pytest.mark.parametrize("rows, partitions", [(0, 1), (1, 3), (5000, 7)])
def test_prefix_sums_equal_a_plain_window(spark, rows, partitions):
    df = spark.range(rows).select("id", (F.col("id") * 7 % 13).alias("score")).repartition(partitions)
    order = [F.desc("score"), F.col("id")]
    plain = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    got = prefix_sums(df, order, {"n": F.lit(1), "total": F.col("score")}).select("id", "n", "total")
    want = df.select("id", F.count("*").over(plain), F.sum("score").over(plain))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_merge_reads_only_the_buckets_of_its_receipts(spark, sf0001, tmp_path):
    root, t = str(tmp_path), load_tables(spark, sf0001)
    merge.merge_batch(spark, t.lines, t.products, root, 0)
    some = t.lines.where(F.col("receipt_id") == t.lines.first().receipt_id)
    received = merge.received_lines(spark, root, some.select("receipt_id").distinct())
    assert sorted(map(str, received.select(some.columns).collect())) == sorted(map(str, some.collect()))
    assert "PartitionFilters: [isnotnull(bucket" in received._jdf.queryExecution().toString()
    merge.merge_batch(spark, some, t.products, root, 1)
    merge.merge_batch(spark, some, t.products, root, 1)  # repeated after a failure
    assert received.count() * 2 == merge.received_lines(spark, root, some.select("receipt_id").distinct()).count()
    both = t.lines.unionByName(some)
    want = lines.anchor_baskets(lines.enriched_lines(both, t.products))
    assert merge.baskets_table(spark, root).exceptAll(want).isEmpty() and want.exceptAll(merge.baskets_table(spark, root)).isEmpty()


def test_a_merge_writes_few_files_however_many_tasks_computed_the_rows(spark, sf0001, tmp_path):
    root, t = str(tmp_path), load_tables(spark, sf0001)
    for i in range(2):
        merge.merge_batch(spark, t.lines.where(F.col("receipt_id") % 2 == i), t.products, root, i)
    table = merge.baskets_table(spark, root)
    assert len(table.inputFiles()) == table.select("date").distinct().count()
