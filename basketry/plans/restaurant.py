"""Restaurant up-sell reports: conversion of anchor shoppers and their spend.

Shop and restaurant meet only on the customer-day (``date, loyalty_id``).
Both sides are reduced to one row per carded customer-day before joining, so
the shared in-store card or any other hot card cannot blow up a join.

Several reports reproduce a fan-out in which each restaurant order repeats
once per matching basket or checkout. Those totals are computed from counts
(orders x baskets per customer-day) instead of materializing the pairs. The
checkout-to-restaurant gap distribution counts, for every order, the checkouts
falling in each minute range with running counts over per-second aggregates:
a customer-day holds at most one row per distinct second, however many
receipts and orders it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import MONEY, epoch_seconds, mean_rounded, ratio, round_money_per_count, round_ratio
from basketry.functions.sizing import one_row
from basketry.operators.lines import is_anchor, restaurant_day


def _carded():
    return F.col("loyalty_id").isNotNull() & F.col("date").isNotNull()


def _anchor_days(baskets: DataFrame) -> DataFrame:
    return baskets.where(_carded()).select("date", "loyalty_id").distinct()


def _restaurant_days(rest: DataFrame) -> DataFrame:
    return restaurant_day(rest).where(_carded()).select("date", "loyalty_id").distinct()


def restaurant_conversion_kpi(baskets: DataFrame, rest: DataFrame) -> DataFrame:
    """One row: carded anchor customer-days, those with a same-day restaurant order, and the share."""
    days = _anchor_days(baskets).join(
        _restaurant_days(rest).withColumn("_hit", F.lit(1)), ["date", "loyalty_id"], "left"
    )
    out = days.agg(
        F.count(F.lit(1)).alias("anchor_customer_days"), F.count("_hit").alias("restaurant_customer_days")
    )
    return out.withColumn(
        "conversion_rate_pct",
        round_ratio(F.col("restaurant_customer_days"), F.col("anchor_customer_days"), 1, 100),
    )


def _carded_orders(rest: DataFrame) -> DataFrame:
    return restaurant_day(rest).where(_carded())


def anchor_restaurant_revenue(baskets: DataFrame, rest: DataFrame, corrected: bool = False) -> DataFrame:
    """Restaurant revenue, distinct orders and mean order on anchor customer-days.

    As written (default) every restaurant row counts once per matching basket
    row; ``corrected=True`` counts each restaurant row once.
    """
    basket_rows = baskets.where(_carded()).groupBy("date", "loyalty_id").agg(F.count(F.lit(1)).alias("_nb"))
    orders = _carded_orders(rest)
    per_day = orders.groupBy("date", "loyalty_id").agg(
        F.sum(F.col("basket_value").cast(MONEY)).alias("_sum"),
        F.count("basket_value").alias("_n"),
    )
    weight = F.lit(1) if corrected else F.col("_nb")
    joined = per_day.join(basket_rows, ["date", "loyalty_id"])
    money = joined.agg(
        F.sum(F.col("_sum") * weight).cast(MONEY).alias("_total"),
        F.sum(F.col("_n") * weight).alias("_count"),
    )
    distinct_orders = orders.join(basket_rows.select("date", "loyalty_id"), ["date", "loyalty_id"], "left_semi").agg(
        F.countDistinct("order_id").alias("total_orders")
    )
    return money.crossJoin(one_row(distinct_orders)).select(
        F.col("_total").cast("double").alias("total_restaurant_revenue"),
        "total_orders",
        round_money_per_count(F.col("_total"), F.col("_count"), 2).alias("avg_order_value"),
    )


def conversion_trend(conversion: DataFrame) -> DataFrame:
    """Daily conversion in percent with counts and spend rounded for display."""
    return conversion.select(
        "date",
        round_ratio(F.col("restaurant_customers"), F.col("anchor_customers"), 1, 100).alias("conversion_rate_pct"),
        "anchor_customers",
        "restaurant_customers",
        F.round(F.col("restaurant_value").cast(MONEY), 2).cast("double").alias("total_restaurant_revenue"),
    )


def conversion_by_anchor_family(el: DataFrame, rest: DataFrame) -> DataFrame:
    """Restaurant conversion of carded anchor customer-days per anchor family.

    A receipt counts on each of its customer-days with all its anchor families.
    """
    visits = el.where(is_anchor()).select("receipt_id", "date", "loyalty_id", "family").distinct()
    families = F.collect_set(F.struct(F.col("family").alias("anchor_family"))).over(Window.partitionBy("receipt_id"))
    fam_days = visits.select("date", "loyalty_id", families.alias("_families")).select("date", "loyalty_id", F.inline("_families")).distinct()
    joined = fam_days.join(_restaurant_days(rest).withColumn("_hit", F.lit(1)), ["date", "loyalty_id"], "left")
    out = joined.groupBy("anchor_family").agg(
        F.count(F.when(_carded(), 1)).alias("anchor_customers"),
        F.count("_hit").alias("restaurant_customers"),
    )
    return out.withColumn(
        "conversion_rate_pct", round_ratio(F.col("restaurant_customers"), F.col("anchor_customers"), 1, 100)
    )


def _customer_type(per_card: DataFrame, cards: DataFrame) -> DataFrame:
    """``per_card`` with whether the card is among ``cards``, which bought an anchor."""
    anchors = cards.where(F.col("loyalty_id").isNotNull()).select("loyalty_id").distinct().withColumn("_anchor", F.lit(1))
    return per_card.join(anchors, "loyalty_id", "left").withColumn(
        "customer_type", F.when(F.col("_anchor") == 1, F.lit("Anchor Customer")).otherwise(F.lit("Non-Anchor")))


def restaurant_menu_mix(anchor_lines: DataFrame, rest: DataFrame) -> DataFrame:
    """Orders, servings and share of orders per dish, for customers with an anchor and for all other guests.

    ``anchor_lines`` gives the cards. Menu codes count without outer spaces and in
    upper case; an order without any is left out.
    """
    codes = F.filter(F.transform(F.split("items", ";"), lambda c: F.upper(F.trim(c))), lambda c: c != "")
    orders = rest.dropDuplicates(["order_id"]).select("loyalty_id", codes.alias("codes")).where(F.size("codes") > 0)
    # A null in front of the dishes stands for the order itself, so the totals come with the counts.
    listed = orders.select("loyalty_id", "codes", F.posexplode(F.array_prepend("codes", F.lit(None).cast("string"))).alias("_at", "menu_code"))
    first = F.col("menu_code").isNull() | (F.array_position("codes", F.col("menu_code")) == F.col("_at"))
    per_card = listed.groupBy("loyalty_id", "menu_code").agg(F.count_if(first).alias("orders"), F.count(F.lit(1)).alias("servings"))
    mix = _customer_type(per_card, anchor_lines).groupBy("customer_type", "menu_code").agg(
        F.sum("orders").alias("orders"), F.sum("servings").alias("servings"))
    total = F.max(F.when(F.col("menu_code").isNull(), F.col("orders"))).over(Window.partitionBy("customer_type"))
    return mix.withColumn("order_share", ratio(F.col("orders"), total)).where(F.col("menu_code").isNotNull())


def restaurant_spend_by_customer_type(baskets: DataFrame, rest: DataFrame) -> DataFrame:
    """Orders and spend of cards that ever bought an anchor against everyone else."""
    # One row per card (null card included) before the join, so a hot card is a single row.
    per_card = rest.groupBy("loyalty_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("basket_value").cast(MONEY)).alias("_sum"),
        F.count("basket_value").alias("_n"),
    )
    out = _customer_type(per_card, baskets).groupBy("customer_type").agg(
        F.sum("_rows").cast("long").alias("num_orders"),
        F.sum("_sum").cast(MONEY).alias("_total"),
        F.sum("_n").alias("_count"),
    )
    return out.select(
        "customer_type",
        "num_orders",
        round_money_per_count(F.col("_total"), F.col("_count"), 2).alias("avg_order_value"),
        F.round(F.col("_total"), 2).cast("double").alias("total_revenue"),
    )


def restaurant_by_hour(rest: DataFrame) -> DataFrame:
    """Orders and mean order value by hour of day."""
    return rest.groupBy(F.hour("ts").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("num_orders"),
        mean_rounded(F.col("basket_value"), 2).alias("avg_order_value"),
    )


# --- checkout to restaurant gap -------------------------------------------------

def checkouts(lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """``receipt_id, loyalty_id, date, checkout_time`` per distinct (receipt, card, date) of
    anchor baskets; checkout time is the receipt's earliest line time, any product."""
    first = lines.groupBy("receipt_id").agg(F.min("ts").alias("checkout_time"))
    keys = baskets.select("receipt_id", "loyalty_id", "date").distinct()
    return keys.join(first, "receipt_id")


def _gap_bucket(minutes: Column) -> Column:
    expr = F.when(minutes < 0, F.lit(config.GAP_BEFORE))
    for label, upper in config.GAP_BUCKETS:
        expr = expr.when(minutes <= upper, F.lit(label))
    return expr.otherwise(F.lit(config.GAP_OVER))


def _minutes_from_seconds(seconds: Column) -> Column:
    """Whole minutes of a whole-second gap, halves away from zero."""
    up = F.floor((F.abs(seconds) + 30) / 60)
    return F.when(seconds >= 0, up).otherwise(-up)


def _bucket_edges() -> list[tuple[str, int, int | None]]:
    """(label, lowest gap second, highest gap second) of each bucket.

    With m = round(d / 60) halves away from zero: m < 0 iff d <= -30, and
    m <= M iff d <= 60 * M + 29.
    """
    edges: list[tuple[str, int, int | None]] = []
    low = -29
    for label, upper in config.GAP_BUCKETS:
        high = 60 * upper + 29
        edges.append((label, low, high))
        low = high + 1
    edges.append((config.GAP_OVER, low, None))
    return edges


def _distribution(counted: DataFrame) -> DataFrame:
    total = counted.agg(F.sum("num_orders").alias("_all"))
    return counted.where(F.col("num_orders") > 0).crossJoin(one_row(total)).select(
        "time_bucket",
        "num_orders",
        round_ratio(F.col("num_orders"), F.col("_all"), 1, 100).alias("pct_of_orders"),
    )


def checkout_to_restaurant_gap(lines: DataFrame, baskets: DataFrame, rest: DataFrame) -> DataFrame:
    """Minutes from checkout to restaurant order, one count per (order, checkout) pair of a
    customer-day, as the pairs are written; counted without materializing pairs.

    For an order at second o and checkout seconds c, a bucket [lo, hi] of gap
    seconds holds the checkouts with o - hi <= c <= o - lo, i.e. cum(o - lo) -
    cum(o - hi - 1) where cum(x) counts checkouts at or before second x. cum is
    read by a running sum over checkout seconds and probe points merged in time
    order within each customer-day.
    """
    ck = (
        checkouts(lines, baskets)
        .where(_carded() & F.col("checkout_time").isNotNull())
        .groupBy("loyalty_id", "date", epoch_seconds("checkout_time").alias("t"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    orders = (
        rest.where(F.col("loyalty_id").isNotNull())
        .withColumn("date", F.col("ts").cast("date"))
        .groupBy("loyalty_id", "date", epoch_seconds("ts").alias("o"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Only customer-days with a checkout can form pairs.
    orders = orders.join(ck.select("loyalty_id", "date").distinct(), ["loyalty_id", "date"], "left_semi")
    # Each probe offset k reads cum(o + k); it is the upper edge (+) of one bucket
    # and the lower edge (-) of the next. A probe a day ahead reads the day's total.
    day_ahead = 2 * 86400
    signs: list[tuple[int, str, int]] = [(day_ahead, config.GAP_BEFORE, 1)]
    upper_of_previous = config.GAP_BEFORE
    for label, lo, hi in _bucket_edges():
        signs.append((-lo, upper_of_previous, -1))
        signs.append((-lo, label, 1))
        upper_of_previous = label
    edges = orders.sparkSession.createDataFrame(signs, "k int, time_bucket string, sign int")
    offsets = sorted({k for k, _, _ in signs})
    probes = orders.select(
        "loyalty_id", "date", "n", F.explode(F.array(*[F.lit(x) for x in offsets])).alias("k"), "o"
    ).select(
        "loyalty_id", "date", "n", "k", (F.col("o") + F.col("k")).alias("t"),
        F.lit(0).cast("long").alias("w"), F.lit(1).alias("_probe"),
    )
    events = ck.select(
        "loyalty_id", "date", F.lit(None).cast("long").alias("n"), F.lit(None).cast("int").alias("k"),
        "t", "w", F.lit(0).alias("_probe"),
    ).unionByName(probes)
    # Checkouts sort before probes of the same second: cum(x) counts checkouts at or before x.
    w = Window.partitionBy("loyalty_id", "date").orderBy("t", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    cum = events.withColumn("cum", F.sum("w").over(w)).where(F.col("_probe") == 1)
    counted = cum.join(F.broadcast(edges), "k").groupBy("time_bucket").agg(
        F.sum(F.col("n") * F.col("sign") * F.col("cum")).cast("long").alias("num_orders")
    )
    return _distribution(counted)


def checkout_to_restaurant_gap_corrected(lines: DataFrame, baskets: DataFrame, rest: DataFrame) -> DataFrame:
    """Minutes from checkout to restaurant order, each order counted once against the
    latest checkout at or before it (else the earliest checkout of its customer-day).

    Only whole seconds matter for the gap, so checkouts are reduced to one row per
    second with the earliest exact time in it: an order has a checkout at or
    before it in its own second iff that earliest time is not after the order.
    Otherwise the latest earlier checkout second comes from a running maximum.
    """
    ck = (
        checkouts(lines, baskets)
        .where(_carded() & F.col("checkout_time").isNotNull())
        .groupBy("loyalty_id", "date", epoch_seconds("checkout_time").alias("t"))
        .agg(F.min("checkout_time").alias("_first"))
    )
    day = ck.groupBy("loyalty_id", "date").agg(F.min("t").alias("_earliest"))
    orders = rest.where(F.col("loyalty_id").isNotNull()).select(
        "loyalty_id", F.col("ts").cast("date").alias("date"), "ts", epoch_seconds("ts").alias("o")
    )
    orders = orders.join(day, ["loyalty_id", "date"])  # orders with at least one pair
    same = orders.join(
        ck.select("loyalty_id", "date", F.col("t").alias("o"), "_first"), ["loyalty_id", "date", "o"], "left"
    ).withColumn("_same", F.coalesce(F.col("_first") <= F.col("ts"), F.lit(False)))
    grouped = same.groupBy("loyalty_id", "date", "o", "_same", "_earliest").agg(F.count(F.lit(1)).alias("n"))
    events = ck.select(
        "loyalty_id", "date", "t", F.lit(0).alias("_probe"), F.lit(None).cast("boolean").alias("_same"),
        F.lit(None).cast("long").alias("_earliest"), F.lit(None).cast("long").alias("n"),
    ).unionByName(
        grouped.select("loyalty_id", "date", F.col("o").alias("t"), F.lit(1).alias("_probe"), "_same", "_earliest", "n")
    )
    # Probes sort before checkouts of the same second: "earlier" means a strictly earlier second.
    w = Window.partitionBy("loyalty_id", "date").orderBy("t", F.col("_probe").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest = events.withColumn("_prev", F.max(F.when(F.col("_probe") == 0, F.col("t"))).over(w)).where(
        F.col("_probe") == 1
    )
    chosen = F.when(F.col("_same"), F.col("t")).when(F.col("_prev").isNotNull(), F.col("_prev")).otherwise(
        F.col("_earliest")
    )
    gaps = latest.select("n", _minutes_from_seconds(F.col("t") - chosen).alias("_m"))
    counted = gaps.groupBy(_gap_bucket(F.col("_m")).alias("time_bucket")).agg(
        F.sum("n").cast("long").alias("num_orders")
    )
    return _distribution(counted)
