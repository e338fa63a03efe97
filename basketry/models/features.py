"""Feature tables for the propensity models.

One row per anchor receipt, built with receipt-level aggregates (combined
map-side) and equi-joins to the loyalty profiles and the customer-day visit
label. The first anchor line of a receipt is chosen with ``min(struct)``, a
plain aggregate, instead of a ranking window over all lines of the receipt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.ranking import materialize
from basketry.functions.sizing import bounded_broadcast
from basketry.operators.lines import is_large, is_small, line_revenue


def _nulls_last(*names: str) -> list[Column]:
    out: list[Column] = []
    for n in names:
        out += [F.col(n).isNull().alias(f"{n}_null"), F.col(n).alias(n)]
    return out


def anchor_context(el: DataFrame) -> DataFrame:
    """One row per anchor receipt from its first anchor line by (ts, product_id), nulls last;
    exact ties go to the lowest (family, store_id, loyalty_id), nulls last."""
    key = F.struct(*_nulls_last("ts", "product_id", "family", "store_id", "loyalty_id"))
    first = el.where(is_large()).groupBy("receipt_id").agg(F.min(key).alias("_k"))
    return first.select(
        "receipt_id",
        F.col("_k.store_id").alias("store_id"),
        F.col("_k.ts").alias("ts"),
        F.col("_k.loyalty_id").alias("loyalty_id"),
        F.col("_k.family").alias("family"),
        F.col("_k.ts").cast("date").alias("date"),
        F.hour(F.col("_k.ts")).cast("int").alias("hour"),
        F.dayofweek(F.col("_k.ts").cast("date")).cast("int").alias("dow"),
    )


def basket_features(el: DataFrame) -> DataFrame:
    """Per receipt: value, units, add-on lines, impulse-family lines and family diversity."""
    fam = F.col("family")
    # Two hash aggregations (receipt x family, then receipt) count distinct
    # families without expanding rows or keeping per-receipt sets.
    per_family = el.groupBy("receipt_id", "family").agg(
        F.sum(line_revenue()).alias("_value"),
        F.sum("qty").alias("_units"),
        F.count(F.when(is_small(), 1)).alias("_addons"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return per_family.groupBy("receipt_id").agg(
        F.sum("_value").cast("double").alias("basket_value"),
        F.sum("_units").cast("long").alias("item_count"),
        F.sum("_addons").cast("long").alias("addon_count"),
        F.sum(F.when(fam == F.lit("DECOR"), F.col("_lines")).otherwise(0)).cast("long").alias("decor_count"),
        F.sum(F.when(fam == F.lit("KITCHENWARE"), F.col("_lines")).otherwise(0)).cast("long").alias("kitchen_count"),
        F.sum(F.when(fam == F.lit("LAMPS"), F.col("_lines")).otherwise(0)).cast("long").alias("lamp_count"),
        F.count("family").alias("family_diversity"),
    )


def visit_labels(rest: DataFrame) -> DataFrame:
    """Distinct customer-days with a restaurant order (a null card is its own value)."""
    return (
        rest.select("loyalty_id", F.col("ts").cast("date").alias("date"))
        .distinct()
        .withColumn("visited_restaurant", F.lit(1).cast("int"))
    )


def propensity_dataset(context: DataFrame, features: DataFrame, loyalty: DataFrame, labels: DataFrame) -> DataFrame:
    """Training table of the visit model: one row per anchor receipt and loyalty profile row."""
    prof = loyalty.select("loyalty_id", "household_size", "home_distance_km")
    lab = labels.where(F.col("loyalty_id").isNotNull()).select(
        "loyalty_id", "date", F.col("visited_restaurant").alias("_label")
    )
    rows = (
        context.join(features, "receipt_id")
        .join(prof, "loyalty_id")
        .join(lab, ["loyalty_id", "date"], "left")
    )
    return rows.select(
        "receipt_id",
        "basket_value",
        "item_count",
        "addon_count",
        "decor_count",
        "kitchen_count",
        "lamp_count",
        "family_diversity",
        "household_size",
        "home_distance_km",
        F.when(F.col("dow").isNull(), F.lit(None)).when(F.col("dow").isin(1, 7), 1).otherwise(0).cast("int").alias("is_weekend"),
        F.when(F.col("hour").isNull(), F.lit(None)).when(F.col("hour") >= 14, 1).otherwise(0).cast("int").alias("is_afternoon"),
        F.coalesce(F.col("_label"), F.lit(0)).cast("int").alias("visited_restaurant"),
    )


def class_balance(dataset: DataFrame, label: str = "visited_restaurant") -> DataFrame:
    return dataset.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def flag_name(category: str) -> str:
    return f"has_{category.lower()}"


def addon_flags(context: DataFrame, el: DataFrame, loyalty: DataFrame, categories=config.ADDON_CATEGORIES) -> DataFrame:
    """Per anchor receipt: anchor family, a 0/1 flag per add-on category, customer profile."""
    flags = el.groupBy("receipt_id").agg(
        *[F.max(F.when(F.col("family") == F.lit(c), 1).otherwise(0)).cast("int").alias(flag_name(c)) for c in categories]
    )
    prof = loyalty.select("loyalty_id", "home_distance_km", "household_size")
    rows = context.select("receipt_id", "loyalty_id", F.col("family").alias("anchor_family")).join(flags, "receipt_id")
    return rows.join(prof, "loyalty_id").select(
        "receipt_id", "loyalty_id", "anchor_family", *[flag_name(c) for c in categories],
        "home_distance_km", "household_size",
    )


def category_long(flags: DataFrame, categories=config.ADDON_CATEGORIES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot the flags: ``receipt_id, anchor_family, *extra, category, _idx, flag``."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("category"), F.lit(i).alias("_idx"), F.col(flag_name(c)).alias("flag"))
          for i, c in enumerate(categories)]
    )
    keep = ["receipt_id", "anchor_family", *extra]
    return flags.select(*keep, F.explode(cells).alias("_c")).select(*keep, "_c.category", "_c._idx", "_c.flag")


def category_prevalence(flags: DataFrame, categories=config.ADDON_CATEGORIES) -> DataFrame:
    """Rate of each category per anchor family, with the family's row count and the overall rate."""
    long = category_long(flags, categories)
    per = long.groupBy("category", "anchor_family").agg(
        F.avg("flag").alias("rate"), F.count(F.lit(1)).alias("count")
    )
    overall = long.groupBy("category").agg(F.avg("flag").alias("overall_rate"))
    return per.join(overall, "category").select("category", "anchor_family", "rate", "count", "overall_rate")


def anchor_attachment_rates(flags: DataFrame, family: str = config.DEFAULT_ANCHOR_FAMILY,
                            categories=config.ADDON_CATEGORIES) -> DataFrame:
    """Each category's rate over the receipts of one anchor family (six rows, even if empty)."""
    rows = flags.where(F.col("anchor_family") == F.lit(family))
    agg = rows.agg(F.count(F.lit(1)).alias("receipts"), *[F.avg(flag_name(c)).alias(c) for c in categories])
    cells = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("rate")) for c in categories])
    return agg.select("receipts", F.explode(cells).alias("_c")).select("_c.category", "receipts", "_c.rate")


def addon_recommendations(flags: DataFrame, families=config.ANCHOR_FAMILIES, categories=config.ADDON_CATEGORIES,
                          k: int = config.RECOMMENDATIONS_K) -> DataFrame:
    """Top ``k`` categories per anchor family by observed rate; ties keep category order."""
    long = category_long(flags, categories).where(F.col("anchor_family").isin(*families))
    rates = long.groupBy("anchor_family", "category", "_idx").agg(F.avg("flag").alias("rate"))
    w = Window.partitionBy("anchor_family").orderBy(F.col("rate").desc(), F.col("_idx").asc())
    top = rates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    wide = top.groupBy("anchor_family").agg(
        *[x for i in range(1, k + 1) for x in (
            F.max(F.when(F.col("_rn") == i, F.col("category"))).alias(f"top_{i}"),
            F.max(F.when(F.col("_rn") == i, F.col("rate"))).alias(f"top_{i}_rate"),
        )]
    )
    spark = flags.sparkSession
    fams = spark.createDataFrame([(f,) for f in families], "anchor_family string")
    return F.broadcast(fams).join(wide, "anchor_family", "left").select(
        "anchor_family", *[c for i in range(1, k + 1) for c in (f"top_{i}", f"top_{i}_rate")]
    )


def customer_addon_offers(context: DataFrame, el: DataFrame, prevalence: DataFrame, categories=config.ADDON_CATEGORIES,
                          k: int = config.OFFERS_K) -> DataFrame:
    """Up to ``k`` add-on categories to promote to every customer with an anchor, without those already bought.

    The categories are ranked by their rate among buyers of the customer's latest
    anchor family (``prevalence``); equal rates keep the order of ``categories``.
    What a customer bought is one number, with a bit for each category.
    """
    bit = {c: 1 << i for i, c in enumerate(categories)}
    own = reduce(lambda chain, c: chain.when(F.col("family") == c, bit[c]), categories, F.when(F.lit(False), 0)).otherwise(0)
    carded = F.col("loyalty_id").isNotNull()
    bought = el.where(carded).groupBy("loyalty_id").agg(F.bit_or(own).alias("_bought"))
    latest = context.where(carded).groupBy("loyalty_id").agg(F.max(F.struct("ts", "receipt_id", "family"))["family"].alias("anchor_family"))

    numbered = reduce(lambda chain, c: chain.when(F.col("category") == c, bit[c]), categories, F.when(F.lit(False), 0))
    ranked = prevalence.where(F.col("anchor_family").isNotNull()).groupBy("anchor_family").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("rate")).alias("_order"), numbered.alias("_bit"), "category", "rate"))).alias("_ranked"))
    left = F.slice(F.filter("_ranked", lambda c: F.col("_bought").bitwiseAND(c["_bit"]) == 0), 1, k)
    offers = latest.join(bought, "loyalty_id").join(bounded_broadcast(materialize(ranked)), "anchor_family")
    return offers.select("loyalty_id", "anchor_family", F.posexplode(left).alias("_at", "_offer")).select(
        "loyalty_id", (F.col("_at") + 1).alias("offer_rank"), "anchor_family", "_offer.category", "_offer.rate")


def split_column(key: Column, seed: int = config.SPLIT_SEED, train: float = config.TRAIN_FRACTION) -> Column:
    """'train' or 'test' from a hash of the key and the seed alone (stable across runs and layouts)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10_000))
    return F.when(bucket < int(round(train * 10_000)), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(dataset: DataFrame, key: str = "receipt_id", seed: int = config.SPLIT_SEED,
                     train: float = config.TRAIN_FRACTION) -> DataFrame:
    """One row per distinct key with its side of the split."""
    return dataset.select(key).distinct().withColumn("split", split_column(F.col(key), seed, train))
