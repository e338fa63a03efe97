"""Impulse-buy reports: DECOR, KITCHENWARE and LAMPS on anchor receipts.

Per-receipt facts (anchor flag, impulse families, anchor hours) are collected
as small bounded sets in one ``groupBy(receipt_id)``; exploding them gives at
most hours x families rows per receipt before the final counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import round_ratio
from basketry.functions.sizing import one_row
from basketry.operators.lines import is_large


def _is_impulse(families=config.IMPULSE_FAMILIES):
    return F.col("family").isin(*families)


def impulse_attach(el: DataFrame, families=config.IMPULSE_FAMILIES) -> DataFrame:
    """Share of anchor receipts holding a line of each impulse family (no time window)."""
    per = el.groupBy("receipt_id").agg(
        F.max(F.when(is_large(), 1)).alias("_anchor"),
        F.collect_set(F.when(_is_impulse(families), F.col("family"))).alias("_fams"),
    ).where(F.col("_anchor") == 1)
    total = per.agg(F.count(F.lit(1)).alias("total_anchor_receipts"))
    counts = per.select(F.explode("_fams").alias("impulse_category")).groupBy("impulse_category").agg(
        F.count(F.lit(1)).alias("receipts_with_impulse")
    )
    return counts.crossJoin(one_row(total)).select(
        "impulse_category",
        "receipts_with_impulse",
        "total_anchor_receipts",
        round_ratio(F.col("receipts_with_impulse"), F.col("total_anchor_receipts"), 1, 100).alias("attach_rate_pct"),
    )


def impulse_by_hour(el: DataFrame, families=config.IMPULSE_FAMILIES) -> DataFrame:
    """Impulse attach rate by hour of the anchor purchase.

    The denominator counts anchor instants (distinct receipt and anchor time) per
    hour; a receipt with anchors in two hours counts in both.
    """
    instants = el.where(is_large() & F.col("ts").isNotNull()).select("receipt_id", "ts").distinct()
    anchor_count = instants.groupBy(F.hour("ts").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("anchor_count"))
    per = el.groupBy("receipt_id").agg(
        F.collect_set(F.when(is_large() & F.col("ts").isNotNull(), F.hour("ts"))).alias("_hours"),
        F.collect_set(F.when(_is_impulse(families), F.col("family"))).alias("_fams"),
    )
    pairs = per.select(F.explode("_hours").alias("hour_of_day"), "_fams").select(
        "hour_of_day", F.explode("_fams").alias("family")
    )
    counts = pairs.groupBy("hour_of_day", "family").agg(F.count(F.lit(1)).alias("impulse_receipts"))
    return counts.join(anchor_count, "hour_of_day").select(
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "family",
        "impulse_receipts",
        "anchor_count",
        round_ratio(F.col("impulse_receipts"), F.col("anchor_count"), 1, 100).alias("attach_rate_pct"),
    )


def impulse_per_basket(el: DataFrame, families=config.IMPULSE_FAMILIES) -> DataFrame:
    """Daily mean number of impulse lines per anchor receipt (lines dated by their own time)."""
    per = el.groupBy("date", "receipt_id").agg(
        F.max(F.when(is_large(), 1)).alias("_anchor"),
        F.count(F.when(_is_impulse(families), 1)).alias("_impulse"),
    ).where(F.col("_anchor") == 1)
    # Impulse lines are matched to anchor baskets by date, which a null date never equals.
    impulse = F.when(F.col("date").isNull(), F.lit(0)).otherwise(F.col("_impulse"))
    out = per.groupBy("date").agg(
        F.count(F.lit(1)).alias("anchor_receipts"), F.sum(impulse).cast("long").alias("total_impulse_items")
    )
    return out.withColumn(
        "avg_impulse_per_basket", round_ratio(F.col("total_impulse_items"), F.col("anchor_receipts"), 2)
    )


def top_impulse_items(el: DataFrame, families=config.IMPULSE_FAMILIES, k: int = config.TOP_IMPULSE_K) -> DataFrame:
    """The ``k`` best-selling impulse products by units over all receipts."""
    keys = ["family", "product_id", "sku", "price"]
    per = el.where(_is_impulse(families)).groupBy(*keys, "receipt_id").agg(F.sum("qty").alias("_q"))
    groups = per.groupBy(*keys).agg(
        F.sum("_q").cast("long").alias("total_qty_sold"),
        F.count(F.lit(1)).alias("times_purchased"),
    )
    return groups.orderBy(
        F.col("total_qty_sold").desc_nulls_last(),
        F.col("product_id").asc(),
        F.col("price").asc(),
        F.col("sku").asc_nulls_last(),
    ).limit(k)
