"""The basket model: lines with product attributes, anchors and the add-on window.

Everything downstream is built from ``enriched_lines``: each till line joined
to its catalog row(s). A receipt is *anchored* by a line whose size class is
``LARGE``; an add-on line (``SMALL``) is *attached* when it was rung up 0 to 120
minutes (whole seconds, inclusive) after the receipt's earliest anchor line.

Scale notes: the product catalog is the only broadcast (after a row-count
check). Receipt-level facts, the attach flag included, come from one pass over
the lines. Add-on times are first reduced to the earliest and latest of each
window-long slot of time, map-side, so a hot receipt shrinks to a few rows
before it meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import MONEY, epoch_seconds, money
from basketry.functions.sizing import bounded_broadcast

LINE_COLUMNS = ("receipt_id", "store_id", "ts", "loyalty_id", "product_id", "qty")
PRODUCT_COLUMNS = ("product_id", "family", "size_class", "sku", "price", "margin")


def is_anchor() -> Column:
    return F.col("is_anchor")


def is_addon() -> Column:
    return F.col("is_addon")


def is_large() -> Column:
    """Size class is exactly LARGE (null when the size class is null)."""
    return F.col("size_class") == F.lit(config.ANCHOR_CLASS)


def is_small() -> Column:
    """Size class is exactly SMALL (null when the size class is null)."""
    return F.col("size_class") == F.lit(config.ADDON_CLASS)


def line_revenue() -> Column:
    """Exact revenue of a line at the current catalog price (null if qty is null)."""
    return money("price") * F.col("qty")


def dim_products(products: DataFrame) -> DataFrame:
    """The product dimension as delivered: six columns, no cleaning or dedup."""
    return products.select(*PRODUCT_COLUMNS)


def enriched_lines(lines: DataFrame, products: DataFrame, products_key: str | None = None) -> DataFrame:
    """Lines joined to every catalog row of their product, with date and class flags.

    Lines with a null or unknown product drop out; a relisted product (two rows)
    doubles its lines. ``is_anchor``/``is_addon`` compare the size class text
    exactly and are null when it is null. ``products_key`` (e.g. the catalog's
    path) lets the catalog's size check be remembered across jobs.
    """
    prod = bounded_broadcast(dim_products(products), key=products_key)
    joined = lines.select(*LINE_COLUMNS).join(prod, "product_id")
    return joined.select(
        *LINE_COLUMNS,
        "family",
        "size_class",
        "sku",
        "price",
        "margin",
        F.col("ts").cast("date").alias("date"),
        (F.col("size_class") == F.lit(config.ANCHOR_CLASS)).alias("is_anchor"),
        (F.col("size_class") == F.lit(config.ADDON_CLASS)).alias("is_addon"),
    )


def anchor_times(el: DataFrame) -> DataFrame:
    """``receipt_id, anchor_ts`` for receipts with an anchor line; anchor_ts is the
    earliest non-null anchor time (null when all are null)."""
    return el.where(is_anchor()).groupBy("receipt_id").agg(F.min("ts").alias("anchor_ts"))


def _window_hits(el: DataFrame, anchors: DataFrame, minutes: int) -> DataFrame:
    """Add-on lines of anchored receipts with their offset from the anchor time."""
    addons = el.where(is_addon() & F.col("ts").isNotNull()).select("receipt_id", "product_id", "family", "qty", "ts")
    joined = addons.join(anchors.where(F.col("anchor_ts").isNotNull()), "receipt_id")
    seconds = epoch_seconds("ts") - epoch_seconds("anchor_ts")
    return joined.withColumn("_after_s", seconds).where(F.col("_after_s").between(0, minutes * 60))


def addons_in_window(el: DataFrame, minutes: int = config.ATTACH_WINDOW_MINUTES) -> DataFrame:
    """Add-on lines rung up 0..``minutes`` after their receipt's first anchor line.

    Matching is by receipt. Repeated lines give repeated rows.
    """
    hits = _window_hits(el, anchor_times(el), minutes)
    return hits.select(
        "receipt_id",
        "product_id",
        "family",
        "qty",
        "ts",
        "anchor_ts",
        (F.col("_after_s") / F.lit(60.0)).alias("after_anchor_min"),
    )


def addon_slot(minutes: int) -> Column:
    """Number of the window-long slot of time that an add-on line falls in; null for other lines."""
    return F.when(is_addon(), F.floor(epoch_seconds("ts") / (minutes * 60 + 1)))


def first_anchor() -> Column:
    """Aggregate: the earliest time of the anchor lines."""
    return F.min(F.when(is_anchor(), F.col("ts")))


def addon_span() -> list[Column]:
    """Earliest and latest add-on second of a group of lines."""
    second = F.when(is_addon(), epoch_seconds("ts"))
    return [F.min(second).alias("_from"), F.max(second).alias("_to")]


def _addon_spans() -> Column:
    """The spans of a receipt's slots as an array."""
    return F.collect_list(F.when(F.col("_from").isNotNull(), F.struct("_from", "_to"))).alias("_addons")


def within_window(span: Column, minutes: int) -> Column:
    """Whether a slot's add-ons reach into the window after ``anchor_ts``.

    The window is as long as a slot, so it covers the end of one slot and the
    start of the next: it holds an add-on exactly when it holds the latest of the
    one or the earliest of the other.
    """
    anchor = epoch_seconds("anchor_ts")
    return (span["_from"] - anchor).between(0, minutes * 60) | (span["_to"] - anchor).between(0, minutes * 60)


def attached_flag(minutes: int) -> Column:
    """1 when an add-on followed within the window after ``anchor_ts``, else 0."""
    return F.coalesce(F.exists("_addons", lambda s: within_window(s, minutes)), F.lit(False)).cast("int")


def _reduced(el: DataFrame, minutes: int, *columns: str) -> DataFrame:
    """Anchor and add-on lines reduced map-side to one row per receipt, ``columns`` of the anchors and slot of add-ons."""
    own = [F.when(is_anchor(), F.col(c)).alias(c) for c in columns]
    return el.where(is_anchor() | is_addon()).groupBy("receipt_id", *own, addon_slot(minutes).alias("_slot")).agg(
        first_anchor().alias("_first"), F.max(F.when(is_anchor(), 1)).alias("_anchor"), *addon_span())


def anchored_receipts(el: DataFrame, minutes: int = config.ATTACH_WINDOW_MINUTES) -> DataFrame:
    """``receipt_id, anchor_ts, attached, anchors`` for every receipt with an anchor line.

    ``anchors`` lists the distinct (store_id, date, loyalty_id, family) of the
    anchor lines, nulls kept as values. Attach rates are projections of this frame.
    """
    columns = ("store_id", "date", "loyalty_id", "family")
    per = _reduced(el, minutes, *columns).groupBy("receipt_id").agg(
        F.min("_first").alias("anchor_ts"), F.collect_list(F.when(F.col("_anchor") == 1, F.struct(*columns))).alias("anchors"), _addon_spans())
    return per.where(F.size("anchors") > 0).select("receipt_id", "anchor_ts", attached_flag(minutes).alias("attached"), "anchors")


def each_anchor(receipts: DataFrame, *columns: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per receipt and distinct combination of ``columns`` among its anchor lines, with ``attached`` and ``keep``."""
    picked = F.array_distinct(F.transform("anchors", lambda a: F.struct(*[a[c].alias(c) for c in columns])))
    return receipts.select("receipt_id", "attached", *keep, F.inline(picked))


def anchor_visits(el: DataFrame) -> DataFrame:
    """Distinct (receipt_id, store_id, date, loyalty_id) of anchor lines: the baskets without their flag."""
    return el.where(is_anchor()).select("receipt_id", "store_id", "date", "loyalty_id").distinct()


def anchor_baskets(el: DataFrame, minutes: int = config.ATTACH_WINDOW_MINUTES) -> DataFrame:
    """``anchor_visits`` with ``attached`` = 1 when an add-on followed the receipt's first anchor within the window.

    Nulls in the key columns are kept as values. Every row of a receipt carries
    the receipt's flag.
    """
    keys = ("store_id", "date", "loyalty_id")
    receipt = Window.partitionBy("receipt_id")
    rows = _reduced(el, minutes, *keys).withColumn("anchor_ts", F.min("_first").over(receipt))
    hit = F.max(within_window(F.struct("_from", "_to"), minutes)).over(receipt)
    flagged = rows.withColumn("attached", F.coalesce(hit, F.lit(False)).cast("int"))
    return flagged.where(F.col("_anchor") == 1).select("receipt_id", *keys, "attached")


def attach_distribution(baskets: DataFrame) -> DataFrame:
    """``attached, count`` over basket rows."""
    return baskets.groupBy("attached").agg(F.count(F.lit(1)).alias("count"))


def receipt_rollup(el: DataFrame, minutes: int = config.ATTACH_WINDOW_MINUTES) -> DataFrame:
    """One row per receipt: times, anchor/add-on family sets, attach flag, revenue, units, lines."""
    # Lines -> (receipt, family, slot of time) -> receipt: the lists are built from
    # a few rows of a receipt instead of from every line.
    per_family = el.groupBy("receipt_id", "family", addon_slot(minutes).alias("_slot")).agg(
        F.min("ts").alias("_first"),
        first_anchor().alias("_anchor_ts"),
        F.max(F.when(is_anchor(), F.lit(1))).alias("_anchor"),
        F.max(F.when(is_addon(), F.lit(1))).alias("_addon"),
        F.sum(line_revenue()).alias("_revenue"),
        F.sum("qty").alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
        *addon_span(),
    )
    per = per_family.groupBy("receipt_id").agg(
        F.min("_first").alias("first_ts"),
        F.min("_anchor_ts").alias("anchor_ts"),
        F.max("_anchor").alias("_has_anchor"),
        F.array_sort(F.collect_set(F.when(F.col("_anchor") == 1, F.col("family")))).alias("anchor_families"),
        F.array_sort(F.collect_set(F.when(F.col("_addon") == 1, F.col("family")))).alias("addon_families"),
        F.sum("_revenue").cast("double").alias("revenue"),
        F.sum("_units").cast("long").alias("units"),
        F.sum("_lines").cast("long").alias("line_count"),
        _addon_spans(),
    )
    return per.select(
        "receipt_id",
        "first_ts",
        "anchor_ts",
        F.when(F.col("_has_anchor") == 1, attached_flag(minutes)).alias("attached"),
        "anchor_families",
        "addon_families",
        "revenue",
        "units",
        "line_count",
    )


def restaurant_day(rest: DataFrame) -> DataFrame:
    """Restaurant orders keyed by customer and calendar day; every row kept."""
    return rest.select(
        "loyalty_id", F.col("ts").cast("date").alias("date"), "order_id", "basket_value"
    )


def customer_day_restaurant_rollup(rest: DataFrame) -> DataFrame:
    """Orders, distinct orders, spend and first order time per (loyalty_id, date)."""
    per_order = (
        rest.withColumn("date", F.col("ts").cast("date"))
        .groupBy("loyalty_id", "date", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(F.col("basket_value").cast(MONEY)).alias("_value"),
            F.min("ts").alias("_first"),
        )
    )
    return per_order.groupBy("loyalty_id", "date").agg(
        F.sum("_rows").cast("long").alias("orders"),
        F.count("order_id").alias("distinct_orders"),
        F.sum("_value").cast("double").alias("value"),
        F.min("_first").alias("first_order_ts"),
    )
