"""What promotions change: attach rate and lift on campaign days in the stores that ran them.

Whether a visit falls into a campaign depends on its store and day alone. So
visits are first counted by store, day and family, in one pass over the lines, and
only these few counts meet the campaign periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import ratio
from basketry.functions.sizing import one_row
from basketry.operators.lines import addon_slot, addon_span, first_anchor, is_anchor, within_window

LAST_DAY = "9999-12-31"


def _day(text: Column) -> Column:
    """The date of ``yyyy-MM-dd`` or ``yyyy/MM/dd``; null for anything else."""
    return F.when(text.rlike(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})\z"),
                  F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"))


def campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Campaigns with usable dates: the delivered key, ``promoted`` family, ``first`` and ``last`` day.

    An open campaign lasts for ever; reversed dates are swapped.
    """
    dated = campaigns.withColumn("_start", _day(F.col("start"))).withColumn(
        "_end", F.when(F.col("end").isNull(), F.lit(LAST_DAY).cast("date")).otherwise(_day(F.col("end"))))
    return dated.where(F.col("_start").isNotNull() & F.col("_end").isNotNull()).select(
        "family", "start", "type", F.upper(F.trim("family")).alias("promoted"),
        F.least("_start", "_end").alias("first"), F.greatest("_start", "_end").alias("last"))


def merged_periods(periods: DataFrame, *by: str) -> DataFrame:
    """``by, first, last`` with overlapping and adjoining periods of a group joined, so that a day lies in one at most."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    latest = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.datediff("first", latest) <= 1, 0).otherwise(1)
    runs = periods.withColumn("_new", starts).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*by, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def store_periods(campaigns: DataFrame, campaign_stores: DataFrame) -> DataFrame:
    """``store_id, promoted, first, last``: when each store promoted a family."""
    booked = campaign_stores.select("store_id", "family", "start", "type").distinct()
    return merged_periods(campaign_periods(campaigns).join(booked, ["family", "start", "type"]), "store_id", "promoted")


def visit_counts(el: DataFrame, minutes: int = config.ATTACH_WINDOW_MINUTES) -> DataFrame:
    """Visits by ``store_id, date, family``: ``visits`` and ``anchor_visits`` with an add-on of the family,
    ``attached`` anchor visits whose receipt has one within the window.

    A visit is a receipt's lines of one store and day. The row without a family counts all visits.
    """
    parts = el.groupBy("receipt_id", "store_id", "date", "family", addon_slot(minutes).alias("_slot")).agg(
        F.max(F.when(is_anchor(), 1)).alias("anchor"), first_anchor().alias("_first"), *addon_span())
    receipts = parts.groupBy("receipt_id").agg(
        F.min("_first").alias("anchor_ts"),
        F.collect_list(F.struct("store_id", "date", "family", "anchor", F.col("_slot").isNotNull().alias("addon"), "_from", "_to")).alias("parts"))
    attached = F.filter("parts", lambda p: p["addon"] & within_window(p, minutes))
    days = F.array_distinct(F.transform(F.filter("parts", lambda p: p["date"].isNotNull()), lambda p: F.struct(p["store_id"], p["date"])))
    visits = receipts.select("parts", F.array_distinct(attached["family"]).alias("late"), F.explode(days).alias("v"))
    own = F.filter("parts", lambda p: (p["date"] == F.col("v.date")) & (p["store_id"] == F.col("v.store_id")))
    visits = visits.select("v.store_id", "v.date", "late", own.alias("own"))
    anchor = F.exists("own", lambda p: p["anchor"].isNotNull())
    bought = F.array_distinct(F.filter("own", lambda p: p["addon"])["family"])
    known = F.filter(F.array_union("bought", "late"), lambda f: f.isNotNull())
    each = visits.select("store_id", "date", "late", anchor.alias("anchor"), bought.alias("bought")).select(
        "store_id", "date", "late", "anchor", "bought", F.explode(F.concat(F.array(F.lit(None).cast("string")), known)).alias("family"))
    has = F.col("family").isNull() | F.array_contains("bought", F.col("family"))
    return each.groupBy("store_id", "date", "family").agg(
        F.count_if(has).alias("visits"), F.count_if(has & F.col("anchor")).alias("anchor_visits"),
        F.count_if(F.array_contains("late", F.col("family")) & F.col("anchor")).alias("attached"))


def campaign_attach_lift(el: DataFrame, campaigns: DataFrame, campaign_stores: DataFrame,
                         minutes: int = config.ATTACH_WINDOW_MINUTES) -> DataFrame:
    """Per promoted family: anchor visits, attach rate and lift of visits under its campaigns and of all others."""
    promoted = campaign_periods(campaigns).select("promoted").distinct()
    every = one_row(promoted.agg(F.collect_list("promoted").alias("_every")))
    # The counts of all visits belong to every promoted family, the others to their own.
    families = F.when(F.col("family").isNull(), F.col("_every")).otherwise(F.array_intersect(F.array("family"), "_every"))
    counts = visit_counts(el, minutes).crossJoin(every).select("*", F.explode(families).alias("promoted"))
    periods = store_periods(campaigns, campaign_stores)
    covered = counts.join(periods, ["store_id", "promoted"], "left").groupBy("store_id", "date", "promoted", "family").agg(
        *[F.first(c).alias(c) for c in ("visits", "anchor_visits", "attached")],
        F.coalesce(F.bool_or(F.col("date").between(F.col("first"), F.col("last"))), F.lit(False)).alias("_campaign"))

    def total(column: str, campaign: bool, whole: bool) -> Column:
        side = F.col("_campaign") if campaign else ~F.col("_campaign")
        return F.coalesce(F.sum(F.when(side & (F.col("family").isNull() == whole), F.col(column))), F.lit(0))

    sums = covered.groupBy("promoted").agg(*[
        total(column, side == "campaign", whole).alias(f"_{side}_{column}_{'all' if whole else 'own'}")
        for side in ("campaign", "other") for column in ("visits", "anchor_visits", "attached") for whole in (True, False)])
    out = promoted.join(sums, "promoted", "left").na.fill(0)
    columns = []
    for side in ("campaign", "other"):
        anchors, own = F.col(f"_{side}_anchor_visits_all"), F.col(f"_{side}_anchor_visits_own")
        share = ratio(F.col(f"_{side}_visits_own"), F.col(f"_{side}_visits_all"))
        columns += [anchors.alias(f"{side}_anchor_visits"), ratio(F.col(f"_{side}_attached_own"), anchors).alias(f"{side}_attach_rate"),
                    F.when(share > 0, ratio(own, anchors) / share).alias(f"{side}_lift")]
    rates = out.select(F.col("promoted").alias("family"), *columns)
    uplift = F.when(F.col("other_attach_rate") > 0, F.col("campaign_attach_rate") / F.col("other_attach_rate"))
    return rates.withColumn("attach_uplift", uplift)
