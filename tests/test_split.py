"""The train/test split depends only on the receipt id and the seed."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.models import features as feat
from basketry.plans import jobs


def test_split_share_and_stability(spark, sf001):
    split = jobs.train_test_split(spark, sf001)
    rows = {r["receipt_id"]: r["split"] for r in split.collect()}
    assert len(rows) >= 10_000
    share = sum(1 for s in rows.values() if s == "train") / len(rows)
    assert 0.68 <= share <= 0.72
    again = feat.train_test_split(jobs.propensity_dataset(spark, sf001).repartition(5, F.rand(1)))
    assert {r["receipt_id"]: r["split"] for r in again.collect()} == rows


def test_split_is_unrelated_to_the_label(spark, sf001):
    ds = jobs.propensity_dataset(spark, sf001).withColumn("split", feat.split_column(F.col("receipt_id")))
    rates = {r["split"]: r["rate"] for r in ds.groupBy("split").agg(F.avg("visited_restaurant").alias("rate")).collect()}
    assert abs(rates["train"] - rates["test"]) < 0.03
