"""Sources and sinks: typed CSV reads, exports, manifests and layered tables round-trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from basketry.sources import files, schemas, sinks
from basketry.sources.tables import conform, load_tables


def test_typed_csv_binds_by_name_and_nulls_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "lines.csv")
    with open(path, "w") as fh:
        # Columns deliberately out of declared order; one qty is not a number (made up for the test).
        fh.write("qty,receipt_id,product_id,store_id,loyalty_id,ts\n")
        fh.write("2,10,5,1101,,2024-01-06 10:00:00\n")
        fh.write("lots,11,6,1101,7,2024-01-06 11:30:15\n")
    df = files.read_typed_csv(spark, path, schemas.RECEIPT_LINES)
    assert df.schema == schemas.RECEIPT_LINES
    rows = sorted(df.collect())
    assert rows[0]["qty"] == 2 and rows[0]["loyalty_id"] is None
    assert rows[1]["qty"] is None and rows[1]["ts"] == dt.datetime(2024, 1, 6, 11, 30, 15)


def test_export_round_trip(spark, sf0001):
    t = load_tables(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "products")
    sinks.export_delimited(t.products, out, sep="\t")
    back = conform(files.read_delimited(spark, out, sep="\t"), schemas.PRODUCTS)
    assert back.exceptAll(t.products).count() == 0 and t.products.exceptAll(back).count() == 0


def test_manifest_lists_sizes(spark, sf0001):
    path = os.path.join(sf0001, "products.parquet")
    (row,) = files.source_manifest(spark, [path]).collect()
    assert row["length"] == os.path.getsize(path)


def test_layered_table_replaces_contents(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sinks.save_table(spark.range(5).withColumn("x", F.lit(1)), root, "silver", "demo")
    sinks.save_table(spark.range(3), root, "silver", "demo")
    assert sinks.load_table(spark, root, "silver", "demo").count() == 3
    assert spark.table("silver.demo").columns == ["id"]
