"""How far the inputs of the visit model have moved since its first weeks.

Rows are first counted by feature, week and value, so the work after that grows
with the distinct values. Running totals come from distributed prefix sums: no
task holds all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import ratio
from basketry.functions.ranking import materialize, prefix_sums
from basketry.functions.sizing import one_row


def value_counts(dataset: DataFrame, context: DataFrame, days: int) -> DataFrame:
    """``feature, week, value, n``; the week is null for the reference period, the first ``days`` days."""
    features = [c for c in dataset.columns if c != "receipt_id"]
    dated = dataset.join(context.select("receipt_id", "date").where("date is not null"), "receipt_id")
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), (F.round(c, 2) if c == "basket_value" else F.col(c)).cast("double").alias("value"))
                      for c in features])
    daily = materialize(dated.select("date", F.inline(cells)).groupBy("date", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    first = one_row(daily.agg(F.min("date").alias("_first")))
    week = F.when(F.datediff("date", "_first") >= days, F.trunc("date", "week"))
    return daily.crossJoin(first).groupBy("feature", week.alias("week"), "value").agg(F.sum("n").alias("n"))


def visit_feature_drift(dataset: DataFrame, context: DataFrame, days: int = config.DRIFT_REFERENCE_DAYS) -> DataFrame:
    """Per week and feature: rows, share of nulls, mean, and the greatest distance between its distribution and the reference period's.

    A distribution only steps up at its own values, so the distance is greatest
    at a value of the week or just below one.
    """
    counts = materialize(value_counts(dataset, context, days))
    known = counts.where("value is not null")
    values = known.groupBy("feature", "value").agg(
        F.sum(F.when(F.col("week").isNull(), F.col("n")).otherwise(0)).alias("_ref"),
        F.collect_list(F.when(F.col("week").isNotNull(), F.struct("week", "n"))).alias("_weeks"))  # a value has one entry a week
    reference = prefix_sums(values, [F.col("feature"), F.col("value")], {"_ref_to": F.col("_ref")})
    steps = prefix_sums(reference.select("feature", "value", "_ref", "_ref_to", F.inline("_weeks")),
                        [F.col("feature"), F.col("week"), F.col("value")], {"_to": F.col("n")})

    # Running totals go on from group to group: what a group starts from is taken off again.
    ref_start = reference.groupBy("feature").agg(F.min(F.col("_ref_to") - F.col("_ref")).alias("_ref_start"), F.sum("_ref").alias("_ref_all"))
    start = steps.groupBy("feature", "week").agg(F.min(F.col("_to") - F.col("n")).alias("_start"), F.sum("n").alias("_all"))
    own, ref = F.col("_to") - F.col("_start"), F.col("_ref_to") - F.col("_ref_start")
    gaps = [F.abs(ratio(a, F.col("_all")) - ratio(b, F.col("_ref_all"))) for a, b in ((own, ref), (own - F.col("n"), ref - F.col("_ref")))]
    distance = steps.join(start, ["feature", "week"]).join(F.broadcast(ref_start), "feature").groupBy("week", "feature").agg(
        F.max(F.greatest(*gaps)).alias("distance"))  # the broadcast has a row per feature

    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    weeks = counts.where("week is not null").groupBy("week", "feature").agg(
        F.sum("n").alias("row_count"), ratio(missing, F.sum("n")).alias("null_share"),
        ratio(F.sum(F.col("value") * F.col("n")), F.sum("n") - missing).alias("mean_value"))
    return weeks.join(distance, ["week", "feature"], "left").select("week", "feature", "row_count", "null_share", "mean_value", "distance")
