"""Keep the silver baskets table current by upserting the receipts of each batch.

For every batch of receipt lines:

1. the batch is added to the received-lines store, which is bucketed by receipt
   (with a partition of its own in each bucket, so repeating a batch after a
   failure does not duplicate it);
2. the baskets of the receipts it touches are recomputed from all their lines
   received so far, which lie in the same buckets: no other bucket is read;
3. the baskets table, partitioned by date, has only the touched dates rewritten:
   their rows of untouched receipts are kept and the touched receipts' rows
   replaced (a MERGE on receipt, expressed as anti-join plus union and a
   dynamic partition overwrite).

The touched dates are exactly the dates of the touched receipts' anchor lines,
which cover both their old and their new rows. The result after any sequence of
batches equals the baskets of all lines, whatever the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.ranking import materialize
from basketry.operators.lines import anchor_baskets, enriched_lines
from basketry.sources.stored import read_stored, stored_or_empty
from basketry.streaming.receipts import BASKETS_SCHEMA, _write_batch, date_filter

# Buckets of the received lines; a store keeps the number it began with.
BUCKETS = 64
BASKET_COLUMNS = ("receipt_id", "store_id", "date", "loyalty_id", "attached")


def paths(root: str, name: str = "baskets") -> dict[str, str]:
    base = root.rstrip("/") + "/silver/"
    return {"lines": base + name + "_lines", "table": base + name}


def bucket_of(receipt: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(receipt), F.lit(BUCKETS)).cast("int")


def received_lines(spark: SparkSession, root: str, receipts: DataFrame, name: str = "baskets") -> DataFrame | None:
    """All lines received so far of ``receipts``, read from their buckets alone; None if nothing has arrived."""
    received = read_stored(spark, paths(root, name)["lines"])
    if received is None:
        return None
    buckets = [r.bucket for r in receipts.select(bucket_of(F.col("receipt_id")).alias("bucket")).distinct().collect()]
    return received.where(F.col("bucket").isin(buckets)).drop("batch_id", "bucket").join(receipts, "receipt_id", "left_semi")


def merge_batch(spark: SparkSession, batch: DataFrame, products: DataFrame, root: str, batch_id: int,
                name: str = "baskets") -> None:
    """Upsert the baskets of the receipts touched by ``batch`` (batch ids must be unique)."""
    p = paths(root, name)
    _write_batch(batch.withColumn("bucket", bucket_of(F.col("receipt_id"))).repartition("bucket"), p["lines"], batch_id, ("bucket",))
    touched = batch.select("receipt_id").distinct()
    received = received_lines(spark, root, touched, name)
    if received is None:  # no line has arrived yet
        return
    fresh = anchor_baskets(enriched_lines(received, products))
    fresh = materialize(fresh.select(*BASKET_COLUMNS))
    dates = [r["date"] for r in fresh.select("date").distinct().collect()]
    if not dates:
        return
    old = read_stored(spark, p["table"])
    rows = fresh
    if old is not None:
        kept = old.where(date_filter(dates)).select(*BASKET_COLUMNS).join(touched, "receipt_id", "left_anti")
        rows = kept.unionByName(fresh)
    # Rows of a date meet before the write: otherwise each task would add a file to every date.
    rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(p["table"])


def baskets_table(spark: SparkSession, root: str, name: str = "baskets") -> DataFrame:
    """The maintained baskets; empty as long as no receipt has an anchor."""
    return stored_or_empty(spark, paths(root, name)["table"], BASKETS_SCHEMA).select(*BASKET_COLUMNS)
