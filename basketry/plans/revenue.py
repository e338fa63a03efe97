"""Revenue dashboard reports.

Revenue of a line is ``price x qty`` at the current catalog price, summed as
exact decimals. Receipt-level facts come from one ``groupBy(receipt_id)``
(combined map-side); the "as written" anchor revenue that joins each basket row
to every line of its receipt is computed from per-receipt line counts and
sums, so no basket x line fan-out is materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.exact import (
    MONEY,
    mean_rounded,
    ratio,
    round_money_per_count,
    round_money_ratio,
    round_ratio,
)
from basketry.functions.sizing import one_row
from basketry.operators.lines import is_large, is_small, line_revenue


def _class_sums(el: DataFrame):
    rev = line_revenue()
    return (
        F.sum(F.when(is_large(), rev)).alias("_anchor"),
        F.sum(F.when(is_small(), rev)).alias("_addon"),
    )


def revenue_kpis(el: DataFrame, rest: DataFrame) -> DataFrame:
    """One row: anchor, add-on and restaurant revenue, add-on share and average basket value."""
    per_receipt = el.groupBy("receipt_id").agg(*_class_sums(el))
    shop = per_receipt.agg(
        F.sum("_anchor").alias("_anchor"), F.sum("_addon").alias("_addon"), F.count(F.lit(1)).alias("_receipts")
    )
    food = rest.agg(F.sum(F.col("basket_value").cast(MONEY)).alias("_rest"))
    both = shop.crossJoin(one_row(food))
    total = F.col("_anchor") + F.col("_addon") + F.col("_rest")
    return both.select(
        F.col("_anchor").cast("double").alias("anchor_revenue"),
        F.col("_addon").cast("double").alias("addon_revenue"),
        F.col("_rest").cast("double").alias("restaurant_revenue"),
        total.cast("double").alias("total_revenue"),
        round_money_ratio(F.col("_addon"), F.col("_addon") + F.col("_anchor"), 3).alias("pct_from_addons"),
        round_money_per_count(total, F.col("_receipts"), 2).alias("avg_basket_value"),
    )


def daily_revenue(el: DataFrame) -> DataFrame:
    """Anchor and add-on revenue per line date (0 when a class has no line that day)."""
    return el.groupBy("date").agg(*_class_sums(el)).select(
        "date",
        F.coalesce(F.col("_anchor"), F.lit(0)).cast("double").alias("anchor_revenue"),
        F.coalesce(F.col("_addon"), F.lit(0)).cast("double").alias("addon_revenue"),
    )


def margin_by_size_class(el: DataFrame) -> DataFrame:
    """Margin and revenue per size class with each class's share of total margin."""
    per = el.groupBy("size_class").agg(
        F.sum(F.col("margin").cast(MONEY) * F.col("qty")).cast(MONEY).alias("_margin"),
        F.sum(line_revenue()).alias("_revenue"),
    )
    total = per.agg(F.sum("_margin").cast(MONEY).alias("_all"))
    return per.crossJoin(one_row(total)).select(
        "size_class",
        F.col("_margin").cast("double").alias("total_margin"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        round_money_ratio(F.col("_margin"), F.col("_all"), 1, 100).alias("pct_of_total_margin"),
    )


def basket_value_by_type(el: DataFrame) -> DataFrame:
    """Receipts with an anchor against receipts without: count, mean value, mean distinct products."""
    # Receipt x product first, then receipt: distinct products by two hash aggregations.
    per_product = el.groupBy("receipt_id", "product_id").agg(
        F.max(F.when(is_large(), 1).otherwise(0)).alias("_anchor"),
        F.sum(line_revenue()).alias("_value"),
    )
    per = per_product.groupBy("receipt_id").agg(
        F.max("_anchor").alias("_anchor"),
        F.sum("_value").cast(MONEY).alias("_value"),
        F.count(F.lit(1)).alias("_items"),
    )
    typed = per.withColumn(
        "basket_type", F.when(F.col("_anchor") == 1, F.lit("Anchor")).otherwise(F.lit("Non-Anchor"))
    )
    return typed.groupBy("basket_type").agg(
        F.count(F.lit(1)).alias("num_baskets"),
        mean_rounded(F.col("_value"), 2).alias("avg_basket_value"),
        round_ratio(F.sum("_items"), F.count(F.lit(1)), 1).alias("avg_item_count"),
    )


def _daily_side(el: DataFrame) -> DataFrame:
    per = el.where(F.col("date").isNotNull()).groupBy("date", "receipt_id").agg(
        F.sum(line_revenue()).alias("_r")
    )
    return per.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_receipts"), F.sum("_r").cast(MONEY).alias("_total_revenue")
    )


def _anchor_side(el: DataFrame, baskets: DataFrame) -> DataFrame:
    """Per basket date: joined line count, distinct receipts and revenue of all lines of its receipts."""
    per_receipt = el.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_revenue()).cast(MONEY).alias("_rev")
    )
    joined = baskets.where(F.col("date").isNotNull()).select("receipt_id", "date").join(per_receipt, "receipt_id")
    per = joined.groupBy("date", "receipt_id").agg(
        F.sum("_lines").alias("_lines"), F.sum("_rev").alias("_rev")
    )
    return per.groupBy("date").agg(
        F.sum("_lines").cast("long").alias("_joined_rows"),
        F.count(F.lit(1)).alias("_distinct_receipts"),
        F.sum("_rev").cast(MONEY).alias("_anchor_revenue"),
    )


def revenue_per_receipt(el: DataFrame, baskets: DataFrame, corrected: bool = False) -> DataFrame:
    """Daily revenue per receipt against revenue per anchor receipt.

    As written (default) the anchor denominator counts joined basket x line rows,
    i.e. lines; ``corrected=True`` counts distinct anchor receipts.
    """
    both = _daily_side(el).join(_anchor_side(el, baskets), "date")
    anchors = F.col("_distinct_receipts") if corrected else F.col("_joined_rows")
    return both.select(
        "date",
        round_money_per_count(F.col("_total_revenue"), F.col("total_receipts"), 2).alias("revenue_per_receipt"),
        round_money_per_count(F.col("_anchor_revenue"), anchors, 2).alias("revenue_per_anchor_customer"),
        anchors.cast("long").alias("anchor_receipts"),
        "total_receipts",
    )


def daily_kpi_board(el: DataFrame, baskets: DataFrame, conversion: DataFrame) -> DataFrame:
    """One row per line date: receipts, class revenue, attach counts and restaurant conversion."""
    per = el.where(F.col("date").isNotNull()).groupBy("date", "receipt_id").agg(*_class_sums(el))
    days = per.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_receipts"),
        F.sum("_anchor").alias("_anchor"),
        F.sum("_addon").alias("_addon"),
    )
    flags = baskets.where(F.col("date").isNotNull()).groupBy("date", "receipt_id").agg(F.max("attached").alias("_att"))
    attach = flags.groupBy("date").agg(
        F.count(F.lit(1)).alias("_anchor_receipts"),
        F.sum("_att").cast("long").alias("_attached_receipts"),
    )
    conv = conversion.select("date", "restaurant_conversion", "restaurant_value")
    out = days.join(attach, "date", "left").join(conv, "date", "left")
    anchor_receipts = F.coalesce(F.col("_anchor_receipts"), F.lit(0)).cast("long")
    attached = F.coalesce(F.col("_attached_receipts"), F.lit(0)).cast("long")
    return out.select(
        "date",
        "total_receipts",
        F.coalesce(F.col("_anchor"), F.lit(0)).cast("double").alias("anchor_revenue"),
        F.coalesce(F.col("_addon"), F.lit(0)).cast("double").alias("addon_revenue"),
        anchor_receipts.alias("anchor_receipts"),
        attached.alias("attached_receipts"),
        ratio(attached, anchor_receipts).alias("attach_rate"),
        "restaurant_conversion",
        "restaurant_value",
    )


def basket_diversity(el: DataFrame) -> DataFrame:
    """Receipts by number of distinct product families (receipts with none excluded)."""
    per = el.select("receipt_id", "family").distinct().groupBy("receipt_id").agg(F.count("family").alias("family_count"))
    counted = per.where(F.col("family_count") > 0).groupBy("family_count").agg(
        F.count(F.lit(1)).alias("num_baskets")
    )
    total = counted.agg(F.sum("num_baskets").alias("_all"))
    return counted.crossJoin(one_row(total)).select(
        F.col("family_count").cast("long").alias("family_count"),
        "num_baskets",
        round_ratio(F.col("num_baskets"), F.col("_all"), 1, 100).alias("pct_of_baskets"),
    )
