"""Declared schemas of the five inputs and of the derived tables reports read.

Times are store-local wall-clock timestamps without a zone (``TIMESTAMP_NTZ``).
Campaigns are kept as delivered text.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECEIPT_LINES = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("loyalty_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("size_class", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("margin", T.DoubleType()),
    ]
)

LOYALTY_MEMBERS = T.StructType(
    [
        T.StructField("loyalty_id", T.LongType()),
        T.StructField("home_distance_km", T.DoubleType()),
        T.StructField("household_size", T.IntegerType()),
    ]
)

RESTAURANT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("loyalty_id", T.LongType()),
        T.StructField("items", T.StringType()),
        T.StructField("basket_value", T.DoubleType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

CAMPAIGN_STORES = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("family", T.StringType()),
        T.StructField("start", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

# Input name -> declared schema.
INPUTS: dict[str, T.StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "products": PRODUCTS,
    "loyalty_members": LOYALTY_MEMBERS,
    "restaurant_orders": RESTAURANT_ORDERS,
    "campaigns": CAMPAIGNS,
}

# Further tables that only some reports need; the layer builds don't copy them.
LINKS: dict[str, T.StructType] = {"campaign_stores": CAMPAIGN_STORES}

# Test-split scores of the visit model, read by the score reports.
SCORES = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("propensity_score", T.DoubleType()),
        T.StructField("visited_restaurant", T.IntegerType()),
        T.StructField("basket_value", T.DoubleType()),
        T.StructField("item_count", T.LongType()),
    ]
)

MODEL_PERFORMANCE = T.StructType(
    [T.StructField("category", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in ("auc", "accuracy", "precision", "recall", "f1", "baseline_rate", "lift")
    ]
)
