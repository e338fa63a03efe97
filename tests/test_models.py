"""Propensity models: quality floors, reload identity and metric laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from basketry import config
from basketry.models import evaluation as ev


@pytest.fixture(scope="module")
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_weighted_stats_equal_those_of_single_receipts(spark):
    rows = spark.range(3000).select(
        F.lit("CHAIRS").alias("category"), F.when(F.col("id") % 3 == 0, "test").otherwise("train").alias("split"),
        (F.col("id") * 7 % 5 < 2).cast("int").alias("label"), (F.col("id") * 13 % 7 / 7).alias("score"), F.lit(1).alias("weight"))
    counted = rows.groupBy("category", "split", "label", "score").agg(F.count("*").alias("weight"))
    (one,), (many,) = ev.category_stats(counted).collect(), ev.category_stats(rows).collect()
    test = rows.where("split = 'test'")
    assert one == many and one["auc"] == pytest.approx(ev.roc_auc(test, "score", "label").first()[0])
    assert one[2:6] == tuple(ev.confusion_matrix(test, "score", "label").first())


def inputs_of(df):
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
