"""What loyalty cards tell beyond a single receipt: cards that many people share, and customers who come back for add-ons.

One card may be on a large part of all lines. So nothing is joined on the card
alone: its scans meet by card and slot of time, after each slot has been reduced to
the few rows that can matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import ratio
from basketry.functions.sizing import one_row
from basketry.operators.lines import is_addon


def card_scans(lines: DataFrame, rest: DataFrame) -> DataFrame:
    """``loyalty_id, store_id, at``: every receipt of a card and store at its first time, and every restaurant order."""
    tills = lines.groupBy("loyalty_id", "receipt_id", "store_id").agg(F.min("ts").alias("at")).drop("receipt_id")
    orders = rest.select("order_id", "loyalty_id", "store_id", F.col("ts").alias("at")).distinct().drop("order_id")
    return tills.unionByName(orders).where(F.col("loyalty_id").isNotNull() & F.col("at").isNotNull())


def _two_stores(at: str, latest: bool = False) -> Column:
    """Aggregate over a row per store: the two stores with the earliest (or latest) time."""
    return F.slice(F.sort_array(F.collect_list(F.struct(F.col(at).alias("at"), "store_id")), asc=not latest), 1, 2)


def shared_card_report(lines: DataFrame, rest: DataFrame, minutes: int = config.SHARED_CARD_MINUTES) -> DataFrame:
    """Cards scanned in two stores within ``minutes``, with the number and share of such scans.

    Time is cut into slots of that length. Two scans of a slot are always close
    enough; of the slots beside it, only the scans nearest to it matter, and two
    stores of each are enough to find one that differs from the scan's own.
    """
    span = minutes * 60 * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("at").cast("timestamp_ntz"))
    scans = card_scans(lines, rest).withColumn("at", micros).withColumn("slot", F.floor(F.col("at") / span))
    stores = scans.groupBy("loyalty_id", "slot", "store_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ends = stores.groupBy("loyalty_id", "slot").agg(_two_stores("first").alias("first"), _two_stores("last", latest=True).alias("last"))
    reach = F.array(*[F.struct((F.col("slot") + step).alias("slot"), F.col(near).alias("near")) for step, near in ((-1, "first"), (0, "first"), (1, "last"))])
    near = ends.select("loyalty_id", F.inline(reach)).groupBy("loyalty_id", "slot").agg(F.flatten(F.collect_list("near")).alias("near"))
    conflict = F.exists("near", lambda s: (s["store_id"] != F.col("store_id")) & (F.abs(s["at"] - F.col("at")) <= span))
    per_store = scans.join(near, ["loyalty_id", "slot"]).groupBy("loyalty_id", "store_id").agg(
        F.count(F.lit(1)).alias("scans"), F.count_if(conflict).alias("conflicting_scans"))
    cards = per_store.groupBy("loyalty_id").agg(
        F.sum("scans").alias("scans"), F.count(F.lit(1)).alias("stores"), F.sum("conflicting_scans").alias("conflicting_scans"))
    every = one_row(scans.agg(F.count(F.lit(1)).alias("_all")))
    return cards.where(F.col("conflicting_scans") > 0).crossJoin(every).select(
        "loyalty_id", "scans", "stores", "conflicting_scans", ratio(F.col("conflicting_scans"), F.col("scans")).alias("conflict_share"),
        ratio(F.col("scans"), F.col("_all")).alias("scan_share"))


def _receipts_by_day(rows: DataFrame, family: str) -> DataFrame:
    """``loyalty_id, family, date`` with the lowest and highest receipt: enough to tell whether another one is among them."""
    return rows.groupBy("loyalty_id", F.col("family").alias(family), "date").agg(F.min("receipt_id").alias("low"), F.max("receipt_id").alias("high"))


def return_addon_purchases(context: DataFrame, el: DataFrame, days: int = config.RETURN_DAYS) -> DataFrame:
    """Per anchor family and add-on family: how many customers came back for it within ``days``, and how soon.

    Only anchors that are at least ``days`` old count, so that every customer had
    the same time to return. Days are grouped into periods of that length; an anchor
    meets the add-ons of its own period and the next.
    """
    latest = one_row(el.agg(F.max("date").alias("_latest")))
    carded = F.col("loyalty_id").isNotNull() & F.col("date").isNotNull() & F.col("family").isNotNull()
    anchors = _receipts_by_day(context.where(carded).crossJoin(latest).where(F.datediff("_latest", "date") >= days), "anchor_family")
    addons = _receipts_by_day(el.where(is_addon() & carded), "addon_family")

    period = F.floor(F.unix_date("date") / days)
    left = anchors.withColumn("_period", F.explode(F.array(period, period + 1)))
    right = addons.select("loyalty_id", "addon_family", period.alias("_period"), F.col("date").alias("_back"), F.col("low").alias("_low"), F.col("high").alias("_high"))
    after = F.datediff("_back", "date")
    same_receipt = (F.col("low") == F.col("high")) & (F.col("_low") == F.col("_high")) & (F.col("low") == F.col("_low"))
    returns = left.join(right, ["loyalty_id", "_period"]).where(after.between(1, days) & ~same_receipt)
    soonest = returns.groupBy("loyalty_id", "anchor_family", "addon_family").agg(F.min(after).alias("_days"))
    found = soonest.groupBy("anchor_family", "addon_family").agg(F.count(F.lit(1)).alias("_returning"), F.avg("_days").alias("avg_days"))

    customers = anchors.select("loyalty_id", "anchor_family").distinct().groupBy("anchor_family").agg(F.count(F.lit(1)).alias("anchor_customers"))
    families = one_row(el.where(is_addon()).agg(F.collect_set("family").alias("_families")))
    every = customers.crossJoin(families).select("anchor_family", "anchor_customers", F.explode("_families").alias("addon_family"))
    returning = F.coalesce("_returning", F.lit(0))
    return every.join(found, ["anchor_family", "addon_family"], "left").select(
        "anchor_family", "addon_family", "anchor_customers", returning.alias("returning_customers"),
        ratio(returning, F.col("anchor_customers")).alias("return_rate"), "avg_days")
