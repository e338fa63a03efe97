"""Gold metrics: attach rates, add-on baselines and lift, restaurant conversion.

Each function takes the enriched lines, or the anchored receipts or baskets made
of them, and returns one lazy aggregate. Pairs of anchor families and add-ons are
formed inside each receipt, so the lines are never joined to themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import ratio
from basketry.operators.lines import addon_slot, addon_span, attached_flag, each_anchor, first_anchor, is_addon, is_anchor, restaurant_day


def _attach_rates(anchors: DataFrame, *by: str) -> DataFrame:
    """Anchor rows and attached rows per group, and their ratio."""
    out = anchors.withColumnRenamed("family", "anchor_family").groupBy(*by).agg(
        F.count(F.lit(1)).alias("anchor_receipts"), F.sum("attached").cast("long").alias("attached_receipts")
    )
    return out.withColumn("attach_rate", ratio(F.col("attached_receipts"), F.col("anchor_receipts")))


def attach_metrics(receipts: DataFrame) -> DataFrame:
    """Daily attach rate per anchor family; a receipt counts once in each of its families.

    ``receipts`` are ``anchored_receipts``. A receipt whose anchors lie on several
    dates or cards counts on each of them with all its families.
    """
    families = F.array_distinct("anchors.family")
    pairs = each_anchor(receipts.withColumn("family", F.explode(families)), "date", "loyalty_id", keep=("family",))
    return _attach_rates(pairs, "anchor_family", "date")


def fct_attach_rate(receipts: DataFrame) -> DataFrame:
    """Attach rate per anchor family and day, dated by each anchor line's own time."""
    return _attach_rates(each_anchor(receipts, "family", "date"), "anchor_family", "date")


def addon_baseline(el: DataFrame) -> DataFrame:
    """Each add-on product's share of all add-on units (the unit baseline of lift)."""
    per = el.where(is_addon()).groupBy("product_id", F.col("family").alias("addon_family")).agg(
        F.sum("qty").cast("long").alias("total_qty")
    )
    # The total adds up the few rows of the catalog, not the lines again.
    total = F.sum("total_qty").over(Window.partitionBy(F.lit(1)))
    return per.withColumn("total_qty_all", total).withColumn("p_addon", ratio(F.col("total_qty"), F.col("total_qty_all")))


def pair_counts(el: DataFrame, *addon: str) -> DataFrame:
    """``anchor_family, addon, addon_receipts, anchor_receipts, base_receipts`` for every pair on a common receipt.

    ``addon`` names the columns that tell add-ons apart. ``anchor_receipts`` are all
    receipts with the anchor family, ``base_receipts`` all with the add-on. Pairs are
    formed inside each receipt, after its lines are reduced to distinct values; the
    two totals are counted along with them, so the lines are read once.
    """
    own = [F.when(is_addon(), F.col(c)).alias(f"_{c}") for c in addon]
    distinct = el.where(is_anchor() | is_addon()).select("receipt_id", "is_anchor", F.when(is_anchor(), F.col("family")).alias("_own"), *own).distinct()
    anchors = F.collect_list(F.when(is_anchor(), F.struct(F.lit("pair").alias("of"), F.col("_own").alias("anchor_family"))))
    base = F.array(F.struct(F.lit("addon").alias("of"), F.lit(None).cast("string").alias("anchor_family")))
    itself = F.array(F.struct(F.lit("anchor").alias("of"), F.col("_own").alias("anchor_family")))
    meets = distinct.withColumn("_anchors", anchors.over(Window.partitionBy("receipt_id")))
    each = meets.select(*[F.col(f"_{c}").alias(c) for c in addon], F.inline(F.when(is_anchor(), itself).otherwise(F.concat(base, "_anchors"))))
    counts = each.groupBy("of", "anchor_family", *addon).agg(F.count(F.lit(1)).alias("addon_receipts"))

    def total(of: str, *by: str) -> Column:
        return F.max(F.when(F.col("of") == of, F.col("addon_receipts"))).over(Window.partitionBy(*by))

    return counts.withColumn("anchor_receipts", total("anchor", "anchor_family")).withColumn(
        "base_receipts", total("addon", *addon)).where(F.col("of") == "pair").drop("of")


def addon_lift_with_counts(el: DataFrame) -> DataFrame:
    """``addon_lift`` rows plus the unit totals behind ``p_addon`` (``total_qty``, ``total_qty_all``)."""
    base = addon_baseline(el).select("product_id", "total_qty", "total_qty_all", "p_addon")
    pga = ratio(F.col("addon_receipts"), F.col("anchor_receipts"))
    return pair_counts(el, "product_id", "family").join(base, "product_id").select(
        "anchor_family",
        "product_id",
        F.col("family").alias("addon_family"),
        "addon_receipts",
        "anchor_receipts",
        pga.alias("p_addon_given_anchor"),
        "p_addon",
        F.when(F.col("p_addon") > 0, pga / F.col("p_addon")).alias("lift"),
        "total_qty",
        "total_qty_all",
    )


def addon_lift(el: DataFrame) -> DataFrame:
    """Lift of each add-on product per anchor family against its unit-share baseline.

    Observed pairs only; no time window. Each pair row joins every baseline row
    of its product. ``lift`` is null unless ``p_addon`` > 0.
    """
    return addon_lift_with_counts(el).drop("total_qty", "total_qty_all")


def addon_lift_receipt_baseline(el: DataFrame) -> DataFrame:
    """Lift with a receipt-share baseline (1.0 means independence)."""
    # Each line also stands for its receipt, as a null, so one pass counts the receipts of every product and of all.
    listed = F.explode(F.array(F.lit(None).cast("long"), F.when(is_addon(), F.col("product_id")))).alias("product_id")
    sold = el.select("receipt_id", listed).distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("_receipts"))
    everyone = F.max(F.when(F.col("product_id").isNull(), F.col("_receipts"))).over(Window.partitionBy(F.lit(1)))
    share = sold.withColumn("_all", everyone).select("product_id", ratio(F.col("_receipts"), F.col("_all")).alias("p_addon"))
    pga = ratio(F.col("addon_receipts"), F.col("anchor_receipts"))
    return pair_counts(el, "product_id", "family").join(share, "product_id").select(
        "anchor_family",
        "product_id",
        F.col("family").alias("addon_family"),
        "addon_receipts",
        "anchor_receipts",
        pga.alias("p_addon_given_anchor"),
        "p_addon",
        F.when(F.col("p_addon") > 0, pga / F.col("p_addon")).alias("lift"),
    )


def restaurant_customer_days(rest: DataFrame) -> DataFrame:
    """Restaurant orders reduced to carded customer-days: ``date, loyalty_id, _orders, _value``.

    Rows without a card can never match a shopping day, so they are dropped
    before the shuffle (they are also the largest group).
    """
    return (
        restaurant_day(rest)
        .where(F.col("loyalty_id").isNotNull())
        .groupBy("date", "loyalty_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum(F.col("basket_value").cast("decimal(28,6)")).alias("_value"),
        )
    )


def restaurant_conversion(baskets: DataFrame, rest: DataFrame) -> DataFrame:
    """Daily share of anchor customer-days with a same-day restaurant order, and their spend."""
    days = baskets.select("date", "loyalty_id").distinct()
    joined = days.join(restaurant_customer_days(rest), ["date", "loyalty_id"], "left")
    out = joined.groupBy("date").agg(
        F.count(F.lit(1)).alias("anchor_customers"),
        F.count("_orders").alias("restaurant_customers"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast("double").alias("restaurant_value"),
    )
    return out.withColumn(
        "restaurant_conversion", ratio(F.col("restaurant_customers"), F.col("anchor_customers"))
    )


def store_attach_metrics(receipts: DataFrame) -> DataFrame:
    """Attach rate per store and anchor family over all days; a receipt counts once in each of its families and stores."""
    return _attach_rates(each_anchor(receipts, "store_id", "family"), "store_id", "anchor_family")


def band(value: Column, bands: tuple[tuple[str, float | None], ...]) -> Column:
    """Label of the first band whose upper bound lies above ``value``."""
    chain = F.when(F.lit(False), "")
    for label, below in bands:
        chain = chain.otherwise(label) if below is None else chain.when(value < below, label)
    return chain


def basket_size_attach(el: DataFrame, minutes: int = config.ATTACH_WINDOW_MINUTES) -> DataFrame:
    """Attach rate per anchor family, number of products on the receipt and price of the anchor, next to the rate of all families."""
    parts = el.groupBy("receipt_id", "product_id", "family", addon_slot(minutes).alias("_slot")).agg(
        F.max(F.when(is_anchor(), F.col("price"))).alias("price"), F.max(F.when(is_anchor(), 1)).alias("_anchor"),
        first_anchor().alias("_first"), *addon_span())
    receipts = parts.groupBy("receipt_id").agg(
        F.min("_first").alias("anchor_ts"), F.collect_list(F.struct("_from", "_to")).alias("_addons"),
        F.size(F.collect_set("product_id")).alias("products"),
        F.collect_list(F.when(F.col("_anchor") == 1, F.struct("family", "price"))).alias("anchors"))
    pairs = receipts.select("anchors", "products", attached_flag(minutes).alias("attached"), F.explode(F.array_distinct("anchors.family")).alias("anchor_family"))
    dearest = F.array_max(F.filter("anchors", lambda a: a["family"].eqNullSafe(F.col("anchor_family")))["price"])
    bands = ("size_band", "price_band")
    out = pairs.groupBy("anchor_family", band(F.col("products"), config.SIZE_BANDS).alias(bands[0]), band(dearest, config.PRICE_BANDS).alias(bands[1])).agg(
        F.count(F.lit(1)).alias("anchor_receipts"), F.sum("attached").cast("long").alias("attached_receipts"))
    alike = Window.partitionBy(*bands)
    return out.select("*", ratio(F.col("attached_receipts"), F.col("anchor_receipts")).alias("attach_rate"),
                      ratio(F.sum("attached_receipts").over(alike), F.sum("anchor_receipts").over(alike)).alias("band_attach_rate"))
