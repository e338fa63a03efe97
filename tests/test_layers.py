"""Layer builds: versioned tables, repeated loads, and the split of till lines into usable and rejected ones."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from basketry.sources import sinks


def versions(root, layer, name):
    return sorted(os.listdir(f"{root}/{layer}/{name}"))


def test_readers_keep_the_version_they_opened(spark, tmp_path):
    root = str(tmp_path)
    sinks.save_table(spark.range(5), root, "silver", "kept")
    before = sinks.load_table(spark, root, "silver", "kept")
    by_name = spark.table("silver.kept")
    sinks.save_table(before.where("id > 2").withColumn("more", F.lit("x")), root, "silver", "kept")  # from its own last version
    assert before.count() == by_name.count() == 5
    assert sinks.load_table(spark, root, "silver", "kept").count() == spark.table("silver.kept").count() == 2
    assert spark.table("silver.kept").columns == ["id", "more"]


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    root = str(tmp_path)
    sinks.save_table(spark.range(5), root, "silver", "cut")
    os.makedirs(f"{root}/silver/cut/{'9' * 20}/_temporary")
    assert sinks.load_table(spark, root, "silver", "cut").count() == 5
