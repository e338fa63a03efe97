"""Business constants of the basket model.

These values define the analysis: which size class is an anchor, which
families count as impulse buys, which add-on categories get a model, and the
time window that makes an add-on "attached".
"""

from __future__ import annotations

# Size classes: an anchor is a large furniture purchase, an add-on a small item.
ANCHOR_CLASS = "LARGE"
ADDON_CLASS = "SMALL"

# Anchor families (size class LARGE), in the order reports list them.
ANCHOR_FAMILIES = ("SOFAS", "BEDS", "WARDROBES", "TABLES")

# Add-on categories (size class SMALL) that get a propensity model, in the
# order used to break ties between equal rates.
ADDON_CATEGORIES = ("CHAIRS", "LAMPS", "TEXTILES", "KITCHENWARE", "DECOR", "STORAGE")

# Add-on families bought on impulse.
IMPULSE_FAMILIES = ("DECOR", "KITCHENWARE", "LAMPS")

# An add-on is attached when rung up 0..120 minutes after the first anchor line.
ATTACH_WINDOW_MINUTES = 120

# Default family for single-family reports.
DEFAULT_ANCHOR_FAMILY = "SOFAS"

# Trend reports look back this many days from `as_of`.
TREND_DAYS = 30

# Ranking reports.
TOP_ADDONS_K = 10
TOP_IMPULSE_K = 20
TOP_TOGETHER_K = 10
OFFERS_K = 3
RECOMMENDATIONS_K = 3
# Two scans of a card in different stores this close show that it is shared.
SHARED_CARD_MINUTES = 60
# Time that an anchor customer has to come back for add-ons.
RETURN_DAYS = 30
# The first days of the data, which later weeks of model features are compared with.
DRIFT_REFERENCE_DAYS = 28

# Model settings.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.7
VISIT_TREES = 50
VISIT_DEPTH = 8
CATEGORY_TREES = 30
CATEGORY_DEPTH = 5
MODEL_SEED = 42
PREDICTION_CUT = 0.5
TOP_QUANTILE = 0.8
QUANTILE_RELATIVE_ERROR = 0.01
FEATURE_IMPORTANCE_K = 5

# Visit-model features, in model order.
VISIT_FEATURES = (
    "basket_value",
    "item_count",
    "addon_count",
    "decor_count",
    "kitchen_count",
    "lamp_count",
    "family_diversity",
    "household_size",
    "home_distance_km",
    "is_weekend",
    "is_afternoon",
)

# Score reports.
TARGETING_THRESHOLD = 0.6
TARGETING_UPLIFT = 0.10
TOP_FRACTION = 0.2
DECILES = 10

# AUC tiers: (lower bound, tier), checked from the top.
AUC_TIERS = ((0.75, "Excellent"), (0.70, "Good"), (0.65, "Acceptable"))
AUC_TIER_FALLBACK = "Needs Improvement"

# Checkout-to-restaurant gap buckets in whole minutes (inclusive upper bounds).
GAP_BUCKETS = (
    ("0-30 min", 30),
    ("31-60 min", 60),
    ("61-120 min", 120),
    ("121-180 min", 180),
)
GAP_BEFORE = "Before Shopping"
GAP_OVER = "Over 180 min"

# Calibration ranges: (label, exclusive upper bound); the last is open.
CALIBRATION_RANGES = (
    ("0.0-0.2", 0.2),
    ("0.2-0.4", 0.4),
    ("0.4-0.6", 0.6),
    ("0.6-0.8", 0.8),
    ("0.8-1.0", None),
)

VISIT_MODEL_NAME = "Restaurant Propensity"

# Basket size bands by distinct products, and price bands by the dearest anchor line: (label, exclusive upper bound); the last is open.
SIZE_BANDS = (("1", 2), ("2-3", 4), ("4-5", 6), ("6+", None))
PRICE_BANDS = (("under 1000", 1000), ("1000 to under 5000", 5000), ("5000 and over", None))
