"""Products that share receipts: how often every two of them are bought together.

Each receipt is reduced to its sorted set of products, and pairs are counted
inside it, so the lines are never joined to themselves. A receipt with very many
products is cut into blocks first, and every two blocks become a row of their own
that any task can count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry import config
from basketry.functions.exact import ratio
from basketry.functions.ranking import materialize
from basketry.functions.sizing import bounded_broadcast, one_row

# Products in a block: two blocks give up to 10,000 pairs.
BLOCK = 100


def receipt_products(el: DataFrame) -> DataFrame:
    """``receipt_id, products``: the distinct products of every receipt, in order."""
    return el.groupBy("receipt_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def _pairs_of_blocks(blocks: DataFrame) -> DataFrame:
    """``low, high`` for every two products of ``left`` and ``right``; ``left`` is null where ``right`` is the only block."""
    whole = F.col("left").isNull()
    each = blocks.select("left", "right", F.posexplode(F.coalesce("left", "right")).alias("_at", "low"))
    rest = F.when(whole, F.slice("right", F.col("_at") + 2, F.size("right"))).otherwise(F.col("right"))
    return each.select("low", F.explode(rest).alias("high"))


def product_pairs(receipts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``low, high, receipts_together`` for every two products on a common receipt, low < high."""
    nothing = F.lit(None).cast("array<long>")
    small = receipts.where(F.size("products") <= block).select(nothing.alias("left"), F.col("products").alias("right"))
    cut = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size("products") - 1, F.lit(0)) / block).cast("int")),
                      lambda i: F.slice("products", i * block + 1, block))
    large = receipts.where(F.size("products") > block).select("receipt_id", cut.alias("_blocks"))
    # Every block meets itself and the blocks behind it; the rows are dealt out before they grow into pairs.
    first = large.select("receipt_id", "_blocks", F.posexplode("_blocks").alias("_i", "left"))
    both = first.select("receipt_id", "_i", "left", F.posexplode(F.slice("_blocks", F.col("_i") + 1, F.size("_blocks"))).alias("_j", "right"))
    dealt = both.repartition("receipt_id", "_i", "_j").select(F.when(F.col("_j") > 0, F.col("left")).alias("left"), "right")
    return _pairs_of_blocks(small.unionByName(dealt)).groupBy("low", "high").agg(F.count(F.lit(1)).alias("receipts_together"))


def bought_together(el: DataFrame, k: int = config.TOP_TOGETHER_K) -> DataFrame:
    """The ``k`` products most often on a receipt with each product, with confidence and lift.

    Ties go to the product on fewer receipts, then to the lower id. The last
    ranking sees at most ``k`` rows of a product from each task.
    """
    # Every receipt also lists a null, which meets each of its products once: that counts the product's receipts.
    listed = receipt_products(el).select("receipt_id", F.array_prepend("products", F.lit(None).cast("long")).alias("products"))
    counts = materialize(product_pairs(listed))  # at most one row for every two products of the catalog
    sold = counts.where(F.col("low").isNull()).select(F.col("high").alias("product_id"), F.col("receipts_together").alias("_receipts"))
    pairs = counts.where(F.col("low").isNotNull())
    receipts = one_row(el.select("receipt_id").distinct().agg(F.count(F.lit(1)).alias("_all")))
    both = pairs.select(F.col("low").alias("product_id"), F.col("high").alias("other_product_id"), "receipts_together").unionByName(
        pairs.select(F.col("high").alias("product_id"), F.col("low").alias("other_product_id"), "receipts_together"))
    other = bounded_broadcast(sold.select(F.col("product_id").alias("other_product_id"), F.col("_receipts").alias("_other")))
    best = Window.partitionBy("product_id").orderBy(F.desc("receipts_together"), "_other", "other_product_id")
    top = both.join(other, "other_product_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    confidence = ratio(F.col("receipts_together"), F.col("_receipts"))
    return top.join(bounded_broadcast(sold), "product_id").crossJoin(receipts).select(
        "product_id", "rank", "other_product_id", "receipts_together", confidence.alias("confidence"),
        (confidence / ratio(F.col("_other"), F.col("_all"))).alias("lift"))
