"""Named jobs: each reads the input tables from a folder and returns one report.

Every function has the signature ``(spark, data_dir) -> DataFrame`` and is lazy;
the caller decides whether to show, collect or write the result. The folder
holds ``receipt_lines``, ``products``, ``loyalty_members``,
``restaurant_orders`` and ``campaigns`` as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketry.models import drift
from basketry.models import features as feat
from basketry.models import reports as mreports
from basketry.operators import campaigns, cards, gold, lines, quality, together
from basketry.plans import crosssell, impulse, restaurant, revenue
from basketry.sources.tables import Tables, load_tables


@dataclass(frozen=True)
class Basket:
    """Inputs plus the frames nearly every report starts from."""

    t: Tables
    el: DataFrame
    receipts: DataFrame
    baskets: DataFrame
    visits: DataFrame


def basket(spark: SparkSession, data_dir: str) -> Basket:
    t = load_tables(spark, data_dir)
    el = lines.enriched_lines(t.lines, t.products, products_key=t.path("products"))
    return Basket(t, el, lines.anchored_receipts(el), lines.anchor_baskets(el), lines.anchor_visits(el))


# --- basket model -----------------------------------------------------------------

def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines with product attributes, date and anchor/add-on flags."""
    return basket(spark, data_dir).el


def addons_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-on lines rung up within 120 minutes after the receipt's first anchor line."""
    return lines.addons_in_window(basket(spark, data_dir).el)


def anchor_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor receipts with their attach flag."""
    return basket(spark, data_dir).baskets


def restaurant_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant orders keyed by customer and day."""
    return lines.restaurant_day(load_tables(spark, data_dir).restaurant)


def attach_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor basket rows per attach flag."""
    return lines.attach_distribution(basket(spark, data_dir).baskets)


def receipt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per receipt."""
    return lines.receipt_rollup(basket(spark, data_dir).el)


def customer_day_restaurant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant orders and spend per customer-day."""
    return lines.customer_day_restaurant_rollup(load_tables(spark, data_dir).restaurant)


# --- gold metrics -------------------------------------------------------------------

def attach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily attach rate per anchor family."""
    b = basket(spark, data_dir)
    return gold.attach_metrics(b.receipts)


def store_attach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach rate per store and anchor family over the whole period."""
    b = basket(spark, data_dir)
    return gold.store_attach_metrics(b.receipts)


def fct_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach rate per anchor family, dated by the anchor line's own time."""
    b = basket(spark, data_dir)
    return gold.fct_attach_rate(b.receipts)


def addon_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each add-on product's share of add-on units."""
    return gold.addon_baseline(basket(spark, data_dir).el)


def addon_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-on product lift per anchor family, unit baseline."""
    return gold.addon_lift(basket(spark, data_dir).el)


def addon_lift_receipt_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-on product lift per anchor family, receipt baseline."""
    return gold.addon_lift_receipt_baseline(basket(spark, data_dir).el)


def restaurant_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily restaurant conversion of anchor customer-days."""
    b = basket(spark, data_dir)
    return gold.restaurant_conversion(b.visits, b.t.restaurant)


# --- data quality -------------------------------------------------------------------

def null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the declared not-null columns."""
    b = basket(spark, data_dir)
    return quality.null_checks(b.t.lines, b.t.products, gold.fct_attach_rate(b.receipts))


def unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed more than once."""
    return quality.unique_checks(load_tables(spark, data_dir).products)


# --- cross-sell reports -------------------------------------------------------------

def attach_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recent daily attach rate per family (from ``as_of`` - 30 days, by default the latest date)."""
    return crosssell.attach_trend(attach_metrics(spark, data_dir), as_of)


def attach_trend_pct(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recent daily attach rate per family in percent."""
    return crosssell.attach_trend_pct(attach_metrics(spark, data_dir), as_of)


def top_addons_for_anchor(spark: SparkSession, data_dir: str, family: str = "SOFAS") -> DataFrame:
    """Ten highest-lift add-on products of one anchor family."""
    return crosssell.top_addons_for_anchor(addon_lift(spark, data_dir), family)


def restaurant_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion and spend of anchor customers."""
    return crosssell.restaurant_trend(restaurant_conversion(spark, data_dir))


def lift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor family x add-on family attach rate, baseline and lift."""
    b = basket(spark, data_dir)
    return crosssell.lift_matrix(b.t.lines, b.el)


def top_addons_per_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-lift add-on products of every anchor family."""
    return crosssell.top_addons_per_anchor(gold.addon_lift_with_counts(basket(spark, data_dir).el))


def attach_rate_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled attach rate per anchor family."""
    return crosssell.attach_rate_by_family(attach_metrics(spark, data_dir))


def underperforming_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor families below the average daily attach rate."""
    return crosssell.underperforming_anchors(attach_metrics(spark, data_dir))


def weekly_attach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean of daily attach percentages per family."""
    return crosssell.weekly_attach_trend(attach_metrics(spark, data_dir))


def conversion_by_anchor_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant conversion per anchor family."""
    b = basket(spark, data_dir)
    return restaurant.conversion_by_anchor_family(b.el, b.t.restaurant)


def anchor_family_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach rate, strongest add-on family and conversion per anchor family."""
    b = basket(spark, data_dir)
    by_family = crosssell.attach_rate_by_family(gold.attach_metrics(b.receipts))
    matrix = crosssell.lift_matrix_counts(b.t.lines, b.el)
    conv = restaurant.conversion_by_anchor_family(b.el, b.t.restaurant)
    return crosssell.anchor_family_scorecard(by_family, matrix, conv)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often on a receipt with each product."""
    return together.bought_together(basket(spark, data_dir).el)


def campaign_attach_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach rate and lift of promoted families on campaign days and on all others."""
    b = basket(spark, data_dir)
    return campaigns.campaign_attach_lift(b.el, b.t.campaigns, b.t.campaign_stores)


def basket_size_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach rate per anchor family, basket size and price of the anchor."""
    return gold.basket_size_attach(basket(spark, data_dir).el)


def customer_addon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three add-on categories to promote to every customer who bought an anchor."""
    el = basket(spark, data_dir).el
    return feat.customer_addon_offers(feat.anchor_context(el), el, category_prevalence(spark, data_dir))


def restaurant_menu_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes of customers with an anchor against those of all other guests."""
    b = basket(spark, data_dir)
    return restaurant.restaurant_menu_mix(b.el.where(lines.is_anchor()), b.t.restaurant)


def shared_card_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards scanned in different stores within an hour: many people share them, which distorts customer metrics."""
    t = load_tables(spark, data_dir)
    return cards.shared_card_report(t.lines, t.restaurant)


def return_addon_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who come back for add-ons within 30 days of an anchor purchase, per anchor and add-on family."""
    el = basket(spark, data_dir).el
    return cards.return_addon_purchases(feat.anchor_context(el), el)


# --- impulse reports ----------------------------------------------------------------

def impulse_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of anchor receipts with each impulse family."""
    return impulse.impulse_attach(basket(spark, data_dir).el)


def impulse_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impulse attach rate by hour of the anchor purchase."""
    return impulse.impulse_by_hour(basket(spark, data_dir).el)


def impulse_per_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily impulse lines per anchor receipt."""
    return impulse.impulse_per_basket(basket(spark, data_dir).el)


def top_impulse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty best-selling impulse products."""
    return impulse.top_impulse_items(basket(spark, data_dir).el)


# --- restaurant reports -------------------------------------------------------------

def restaurant_conversion_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row conversion of carded anchor customer-days."""
    b = basket(spark, data_dir)
    return restaurant.restaurant_conversion_kpi(b.visits, b.t.restaurant)


def anchor_restaurant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant revenue on anchor customer-days, one count per matching basket."""
    b = basket(spark, data_dir)
    return restaurant.anchor_restaurant_revenue(b.visits, b.t.restaurant)


def anchor_restaurant_revenue_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant revenue on anchor customer-days, each order row once."""
    b = basket(spark, data_dir)
    return restaurant.anchor_restaurant_revenue(b.visits, b.t.restaurant, corrected=True)


def conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion in percent with counts and spend."""
    return restaurant.conversion_trend(restaurant_conversion(spark, data_dir))


def restaurant_spend_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend of anchor customers against everyone else."""
    b = basket(spark, data_dir)
    return restaurant.restaurant_spend_by_customer_type(b.visits, b.t.restaurant)


def restaurant_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant orders and mean order value by hour."""
    return restaurant.restaurant_by_hour(load_tables(spark, data_dir).restaurant)


def checkout_to_restaurant_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout-to-order minutes per (order, checkout) pair of a customer-day."""
    b = basket(spark, data_dir)
    return restaurant.checkout_to_restaurant_gap(b.t.lines, b.visits, b.t.restaurant)


def checkout_to_restaurant_gap_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout-to-order minutes, each order against its nearest earlier checkout."""
    b = basket(spark, data_dir)
    return restaurant.checkout_to_restaurant_gap_corrected(b.t.lines, b.visits, b.t.restaurant)


# --- revenue reports ----------------------------------------------------------------

def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row revenue summary."""
    b = basket(spark, data_dir)
    return revenue.revenue_kpis(b.el, b.t.restaurant)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor and add-on revenue per day."""
    return revenue.daily_revenue(basket(spark, data_dir).el)


def margin_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and revenue per size class."""
    return revenue.margin_by_size_class(basket(spark, data_dir).el)


def basket_value_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor against non-anchor receipts: count, value, products."""
    return revenue.basket_value_by_type(basket(spark, data_dir).el)


def revenue_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per receipt and per anchor line."""
    b = basket(spark, data_dir)
    return revenue.revenue_per_receipt(b.el, b.visits)


def revenue_per_receipt_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per receipt and per anchor receipt."""
    b = basket(spark, data_dir)
    return revenue.revenue_per_receipt(b.el, b.visits, corrected=True)


def daily_kpi_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, attach rate and restaurant conversion."""
    b = basket(spark, data_dir)
    conv = gold.restaurant_conversion(b.visits, b.t.restaurant)
    return revenue.daily_kpi_board(b.el, b.baskets, conv)


def basket_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts by number of distinct families."""
    return revenue.basket_diversity(basket(spark, data_dir).el)


# --- feature tables -----------------------------------------------------------------

def anchor_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """First anchor line context per anchor receipt."""
    return feat.anchor_context(basket(spark, data_dir).el)


def basket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-receipt basket features."""
    return feat.basket_features(basket(spark, data_dir).el)


def visit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-days with a restaurant order."""
    return feat.visit_labels(load_tables(spark, data_dir).restaurant)


def propensity_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table of the restaurant-visit model."""
    b = basket(spark, data_dir)
    return feat.propensity_dataset(
        feat.anchor_context(b.el), feat.basket_features(b.el), b.t.loyalty, feat.visit_labels(b.t.restaurant)
    )


def visit_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input of the visit model has moved per week from its first four weeks."""
    context = feat.anchor_context(basket(spark, data_dir).el)
    return drift.visit_feature_drift(propensity_dataset(spark, data_dir), context)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per visit label of the training table."""
    return feat.class_balance(propensity_dataset(spark, data_dir))


def addon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor receipt add-on category flags and profile."""
    b = basket(spark, data_dir)
    return feat.addon_flags(feat.anchor_context(b.el), b.el, b.t.loyalty)


def category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-on category rates overall and per anchor family."""
    return feat.category_prevalence(addon_flags(spark, data_dir))


def anchor_attachment_rates(spark: SparkSession, data_dir: str, family: str = "SOFAS") -> DataFrame:
    """Category rates of one anchor family."""
    return feat.anchor_attachment_rates(addon_flags(spark, data_dir), family)


def addon_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three add-on categories per anchor family."""
    return feat.addon_recommendations(addon_flags(spark, data_dir))


def recommendations_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three add-on recommendations per anchor family, rates in percent."""
    return mreports.recommendations_pct(addon_recommendations(spark, data_dir))


def recommendations_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three add-on recommendations per anchor family, rates as fractions."""
    return mreports.recommendations_matrix(addon_recommendations(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test side of every receipt of the training table."""
    return feat.train_test_split(propensity_dataset(spark, data_dir))
