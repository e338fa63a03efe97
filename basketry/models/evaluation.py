"""Evaluation of binary propensity scores, computed distributed.

All metrics work on a frame of ``score`` and ``label`` columns, optionally per
group (e.g. per add-on category) so several models are evaluated in one pass:

* confusion cells at a probability cut, and accuracy with support-weighted
  precision, recall and F1 (so recall always equals accuracy);
* exact ROC AUC with ties counted one half, from per-distinct-score counts and
  a distributed prefix sum (no binning, no single-partition sort);
* score thresholds: approximate (``percentile_approx``) or exact quantiles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.ranking import prefix_sums


def _label(label: str) -> Column:
    return F.col(label)


def confusion_matrix(scored: DataFrame, score: str = "propensity_score", label: str = "visited_restaurant",
                     cut: float = config.PREDICTION_CUT, by: list[str] | None = None) -> DataFrame:
    """``tp, tn, fp, fn`` with prediction 1 when the score exceeds ``cut``."""
    pred = F.col(score) > F.lit(cut)
    y = _label(label)
    cells = [
        F.count(F.when(pred & (y == 1), 1)).alias("tp"),
        F.count(F.when(~pred & (y == 0), 1)).alias("tn"),
        F.count(F.when(pred & (y == 0), 1)).alias("fp"),
        F.count(F.when(~pred & (y == 1), 1)).alias("fn"),
    ]
    return scored.groupBy(*by).agg(*cells) if by else scored.agg(*cells)


def _safe(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def weighted_metrics(tp: Column, tn: Column, fp: Column, fn: Column) -> list[Column]:
    """accuracy, precision, recall, f1: per-class values weighted by class support.

    A class that is never predicted has precision 0; F1 is 0 when precision and
    recall are both 0.
    """
    tp, tn, fp, fn = (c.cast("double") for c in (tp, tn, fp, fn))
    n = tp + tn + fp + fn
    p1, p0 = _safe(tp, tp + fp), _safe(tn, tn + fn)
    r1, r0 = _safe(tp, tp + fn), _safe(tn, tn + fp)
    f1_1, f1_0 = _safe(2 * p1 * r1, p1 + r1), _safe(2 * p0 * r0, p0 + r0)
    w1, w0 = (tp + fn) / n, (tn + fp) / n
    return [
        F.when(n > 0, (tp + tn) / n).alias("accuracy"),
        F.when(n > 0, w1 * p1 + w0 * p0).alias("precision"),
        F.when(n > 0, w1 * r1 + w0 * r0).alias("recall"),
        F.when(n > 0, w1 * f1_1 + w0 * f1_0).alias("f1"),
    ]


def classification_metrics(cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from confusion cells."""
    return cells.select(*(by or []), *weighted_metrics(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")))


def roc_auc(scored: DataFrame, score: str = "propensity_score", label: str = "visited_restaurant",
            by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve (ties count one half), optionally per group.

    Null when a group has no positive or no negative row.
    """
    by = by or []
    y = _label(label)
    per = scored.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count(F.when(y == 1, 1)).alias("_pos"), F.count(F.when(y == 0, 1)).alias("_neg")
    )
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col("_s").asc_nulls_first()]
    cum = prefix_sums(per, order, {"_neg_le": F.col("_neg")})
    # Negatives before the group's first score: the group minimum of (cum - own).
    d = "decimal(38,0)"
    start = cum.groupBy(*by).agg(F.min(F.col("_neg_le") - F.col("_neg")).alias("_start")) if by else None
    if by:
        cum = cum.join(start, [cum[c].eqNullSafe(start[c]) for c in by]).select(cum["*"], "_start")
    else:
        cum = cum.withColumn("_start", F.lit(0).cast("long"))
    below_twice = (F.col("_neg_le") - F.col("_start")) * 2 - F.col("_neg")
    agg = [
        F.sum(F.col("_pos").cast(d) * below_twice.cast(d)).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    ]
    out = cum.groupBy(*by).agg(*agg) if by else cum.agg(*agg)
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        F.col("_num").cast("double") / (F.col("_p").cast("double") * F.col("_n").cast("double") * 2.0),
    ).alias("auc")
    return out.select(*by, auc)


def approx_threshold(scored: DataFrame, score: str = "propensity_score", q: float = config.TOP_QUANTILE,
                     by: list[str] | None = None) -> DataFrame:
    """Approximate ``q`` quantile of the scores (rank error far below 1%), one row per group."""
    expr = F.percentile_approx(F.col(score), q, 10_000).alias("threshold")
    return scored.groupBy(*by).agg(expr) if by else scored.agg(expr)


def exact_threshold(scored: DataFrame, score: str, q: float, by: list[str] | None = None) -> DataFrame:
    """Smallest score with at least ``q`` of the rows at or below it, one row per group."""
    by = by or []
    per = scored.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("_x")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col("_x").asc()]
    cum = prefix_sums(per, order, {"_le": F.col("_c")})
    totals = per.groupBy(*by).agg(F.sum("_c").alias("_total"), F.lit(1).alias("_one"))
    if by:
        start = cum.groupBy(*by).agg(F.min(F.col("_le") - F.col("_c")).alias("_start"))
        cum = cum.join(start, [cum[c].eqNullSafe(start[c]) for c in by]).select(cum["*"], "_start")
        cum = cum.join(totals, [cum[c].eqNullSafe(totals[c]) for c in by]).select(cum["*"], "_total")
    else:
        cum = cum.withColumn("_start", F.lit(0).cast("long")).crossJoin(F.broadcast(totals.select("_total")))
    frac = F.lit(Decimal(str(q))).cast("decimal(20,10)")
    hit = (F.col("_le") - F.col("_start")).cast("decimal(38,10)") >= frac * F.col("_total").cast("decimal(38,10)")
    rows = cum.where(hit)
    return rows.groupBy(*by).agg(F.min("_x").alias("threshold")) if by else rows.agg(F.min("_x").alias("threshold"))


def top_quantile_lift(test: DataFrame, everything: DataFrame, threshold: DataFrame,
                      score: str = "propensity_score", label: str = "visited_restaurant") -> DataFrame:
    """Label rate of test rows scoring at or above ``threshold`` over the rate of all rows.

    ``threshold`` is a one-row frame with column ``threshold``. The top rate
    falls back to the baseline when no row reaches the threshold; lift is 1.0
    when the baseline is 0.
    """
    top = test.crossJoin(F.broadcast(threshold)).where(F.col(score) >= F.col("threshold")).agg(
        F.count(F.lit(1)).alias("top_rows"), F.avg(F.col(label).cast("double")).alias("_top_rate")
    )
    base = everything.agg(F.avg(F.col(label).cast("double")).alias("baseline_rate"))
    out = threshold.crossJoin(top).crossJoin(base)
    top_rate = F.coalesce(F.col("_top_rate"), F.col("baseline_rate"))
    return out.select(
        "threshold",
        "top_rows",
        top_rate.alias("top_rate"),
        "baseline_rate",
        F.when(F.col("baseline_rate") == 0, F.lit(1.0)).otherwise(top_rate / F.col("baseline_rate")).alias("lift"),
    )


def propensity_segments(rows: DataFrame, threshold: DataFrame, score: str = "propensity_score") -> DataFrame:
    """Profile of the rows at or above ``threshold`` ('high') and below it ('low')."""
    seg = F.when(F.col(score) >= F.col("threshold"), F.lit("high")).otherwise(F.lit("low"))
    tagged = rows.crossJoin(F.broadcast(threshold)).withColumn("segment", seg)
    return tagged.groupBy("segment", "threshold").agg(
        F.count(F.lit(1)).alias("num_receipts"),
        F.avg("basket_value").alias("avg_basket_value"),
        F.avg("item_count").alias("avg_items"),
        F.avg("addon_count").alias("avg_addons"),
        F.avg(F.col("visited_restaurant").cast("double")).alias("actual_conversion_rate"),
    ).select("segment", "threshold", "num_receipts", "avg_basket_value", "avg_items", "avg_addons", "actual_conversion_rate")


def auc_tier(auc: Column) -> Column:
    """Performance tier of an AUC (a null AUC gets the lowest tier)."""
    expr = None
    for bound, tier in config.AUC_TIERS:
        cond = auc >= F.lit(bound)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(config.AUC_TIER_FALLBACK))


def category_stats(scored: DataFrame, cut: float = config.PREDICTION_CUT, q: float = config.TOP_QUANTILE) -> DataFrame:
    """Per category: ``auc, tp, tn, fp, fn`` of the test rows, ``baseline_rate`` of all rows, and ``lift``.

    ``scored`` has ``category, split, label, score`` and ``weight``, the number of
    receipts that a row stands for. Lift is the label rate of test rows scoring at
    or above the exact ``q`` quantile of the test scores over the baseline (1.0 when
    the baseline is 0). A category has as many scores as there are anchor families,
    so its running sums are one small window.
    """
    positive, test = F.col("label") == 1, F.col("split") == "test"
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("weight"))), F.lit(0))
    per = scored.groupBy("category", F.col("score").alias("_s")).agg(
        total(test & positive).alias("_pos"), total(test & ~positive).alias("_neg"),
        total(positive).alias("_all_pos"), total(F.col("label").isNotNull()).alias("_labelled"))
    group = Window.partitionBy("category")
    upto = group.orderBy(F.col("_s").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    both = F.col("_pos") + F.col("_neg")
    frac = F.lit(Decimal(str(q))).cast("decimal(20,10)")
    reached = F.sum(both).over(upto).cast("decimal(28,0)") >= frac * F.sum(both).over(group).cast("decimal(28,0)")
    cum = per.withColumn("_neg_le", F.sum("_neg").over(upto)).withColumn("_reached", reached).withColumn(
        "_thr", F.min(F.when(F.col("_reached"), F.col("_s"))).over(group))
    pred, top, d = F.col("_s") > F.lit(cut), F.col("_s") >= F.col("_thr"), "decimal(38,0)"
    sums = cum.groupBy("category").agg(
        F.sum(F.col("_pos").cast(d) * (F.col("_neg_le") * 2 - F.col("_neg")).cast(d)).alias("_num"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
        *[F.sum(F.when(side, F.col(column)).otherwise(0)).alias(name)
          for name, side, column in (("tp", pred, "_pos"), ("tn", ~pred, "_neg"), ("fp", pred, "_neg"), ("fn", ~pred, "_pos"))],
        F.sum(F.when(top, F.col("_pos"))).alias("_top_pos"), F.sum(F.when(top, both)).alias("_top_all"),
        (F.sum("_all_pos") / F.sum("_labelled")).alias("baseline_rate"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_num").cast("double") / (F.col("_p").cast("double") * F.col("_n").cast("double") * 2.0))
    top_rate = F.coalesce(F.when(F.col("_top_all") > 0, F.col("_top_pos") / F.col("_top_all")), F.col("baseline_rate"))
    lift = F.when(F.col("baseline_rate") == 0, F.lit(1.0)).otherwise(top_rate / F.col("baseline_rate"))
    return sums.select("category", auc.alias("auc"), "tp", "tn", "fp", "fn", "baseline_rate", lift.alias("lift"))


def category_performance(scored: DataFrame) -> DataFrame:
    """``category_stats`` with accuracy, precision, recall and F1 in place of the confusion cells, best AUC first."""
    return category_stats(scored).select(
        "category", "auc", *weighted_metrics(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")), "baseline_rate", "lift",
    ).orderBy(F.col("auc").desc_nulls_last())
