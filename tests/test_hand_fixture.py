"""A six-receipt hand fixture that pins the basket rules.

Receipts (store 1101, 2024): 1 = sofa with lamps and decor at 10:00; 2 = a bed
alone later that day for the same card; 3 = sofa and bed with a textile exactly
120 minutes later; 4 = decor one minute before a bed and a lamp 120 minutes
and one second after; 5 = a lamp alone; 6 = an unknown product.
"""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import gold, lines
from basketry.plans import restaurant, revenue
from basketry.sources import schemas


def ts(day: int, h: int, m: int, s: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, h, m, s)


@pytest.fixture(scope="module")
def fx(spark):
    products = spark.createDataFrame(
        [
            (1, "SOFAS", "LARGE", "S-1", 1000.0, 400.0),
            (2, "BEDS", "LARGE", "B-2", 800.0, 300.0),
            (3, "LAMPS", "SMALL", "L-3", 50.0, 20.0),
            (4, "DECOR", "SMALL", "D-4", 20.0, 10.0),
            (5, "TEXTILES", "SMALL", "T-5", 30.0, 12.0),
        ],
        schemas.PRODUCTS,
    )
    rows = [
        (1, 1101, ts(6, 10, 0), 1, 1, 1), (1, 1101, ts(6, 10, 0), 1, 3, 2), (1, 1101, ts(6, 10, 0), 1, 4, 1),
        (2, 1101, ts(6, 15, 0), 1, 2, 1),
        (3, 1101, ts(6, 11, 0), 2, 1, 1), (3, 1101, ts(6, 11, 0), 2, 2, 1), (3, 1101, ts(6, 13, 0), 2, 5, 1),
        (4, 1101, ts(8, 11, 59), 3, 4, 1), (4, 1101, ts(8, 12, 0), 3, 2, 1), (4, 1101, ts(8, 14, 0, 1), 3, 3, 1),
        (5, 1101, ts(8, 16, 0), 4, 3, 1),
        (6, 1101, ts(8, 17, 0), 4, 99, 1),
    ]
    receipt_lines = spark.createDataFrame(rows, schemas.RECEIPT_LINES)
    orders = spark.createDataFrame(
        [
            (1, 1101, ts(6, 10, 30), 1, "COFFEE", 10.0),
            (2, 1101, ts(6, 16, 1), 1, "SALAD", 20.0),
            (3, 1101, ts(8, 17, 0), 4, "TEA", 15.0),
            (4, 1101, ts(9, 0, 30), 3, "CAKE", 8.0),
        ],
        schemas.RESTAURANT_ORDERS,
    )
    el = lines.enriched_lines(receipt_lines, products)
    return {"lines": receipt_lines, "el": el, "baskets": lines.anchor_baskets(el), "rest": orders}


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_attach_window_bounds(fx):
    flags = {r["receipt_id"]: r["attached"] for r in fx["baskets"].collect()}
    assert flags == {1: 1, 2: 0, 3: 1, 4: 0}


def test_attach_metrics_count_each_family(fx):
    m = by(gold.attach_metrics(lines.anchored_receipts(fx["el"])), "anchor_family", "date")
    assert (m[("SOFAS", dt.date(2024, 1, 6))]["attached_receipts"], m[("SOFAS", dt.date(2024, 1, 6))]["anchor_receipts"]) == (2, 2)
    assert (m[("BEDS", dt.date(2024, 1, 6))]["attached_receipts"], m[("BEDS", dt.date(2024, 1, 6))]["anchor_receipts"]) == (1, 2)
    assert (m[("BEDS", dt.date(2024, 1, 8))]["attached_receipts"], m[("BEDS", dt.date(2024, 1, 8))]["anchor_receipts"]) == (0, 1)


def test_addon_baseline_unit_shares(fx):
    b = by(gold.addon_baseline(fx["el"]), "product_id")
    assert [b[(p,)]["p_addon"] for p in (3, 4, 5)] == pytest.approx([4 / 7, 2 / 7, 1 / 7])


def test_addon_lift_has_no_time_window(fx):
    lift = by(gold.addon_lift(fx["el"]), "anchor_family", "product_id")
    assert lift[("SOFAS", 3)]["lift"] == pytest.approx(0.875)
    assert lift[("BEDS", 3)]["lift"] == pytest.approx(7 / 12)


def test_restaurant_conversion_by_customer_day(fx):
    c = by(gold.restaurant_conversion(fx["baskets"], fx["rest"]), "date")
    d6, d8 = c[(dt.date(2024, 1, 6),)], c[(dt.date(2024, 1, 8),)]
    assert (d6["restaurant_customers"], d6["anchor_customers"], d6["restaurant_value"]) == (1, 2, 30.0)
    assert (d8["restaurant_customers"], d8["anchor_customers"], d8["restaurant_value"]) == (0, 1, 0.0)


def test_revenue_kpis(fx):
    (r,) = revenue.revenue_kpis(fx["el"], fx["rest"]).collect()
    assert (r["anchor_revenue"], r["addon_revenue"], r["restaurant_revenue"], r["total_revenue"]) == (4400, 270, 53, 4723)
    assert (r["pct_from_addons"], r["avg_basket_value"]) == (0.058, 944.6)


def test_revenue_per_receipt_as_written_and_corrected(fx):
    written = by(revenue.revenue_per_receipt(fx["el"], fx["baskets"]), "date")[(dt.date(2024, 1, 6),)]
    fixed = by(revenue.revenue_per_receipt(fx["el"], fx["baskets"], corrected=True), "date")[(dt.date(2024, 1, 6),)]
    assert (written["anchor_receipts"], written["revenue_per_anchor_customer"]) == (7, 535.71)
    assert (fixed["anchor_receipts"], fixed["revenue_per_anchor_customer"]) == (3, 1250.0)


def test_anchor_restaurant_revenue_fan_out(fx):
    (written,) = restaurant.anchor_restaurant_revenue(fx["baskets"], fx["rest"]).collect()
    (fixed,) = restaurant.anchor_restaurant_revenue(fx["baskets"], fx["rest"], corrected=True).collect()
    assert (written["total_restaurant_revenue"], written["total_orders"], written["avg_order_value"]) == (60.0, 2, 15.0)
    assert fixed["total_restaurant_revenue"] == 30.0


def test_spend_by_customer_type(fx):
    s = by(restaurant.restaurant_spend_by_customer_type(fx["baskets"], fx["rest"]), "customer_type")
    assert (s[("Anchor Customer",)]["num_orders"], s[("Anchor Customer",)]["total_revenue"]) == (3, 38.0)
    assert (s[("Non-Anchor",)]["num_orders"], s[("Non-Anchor",)]["total_revenue"]) == (1, 15.0)


def test_checkout_gap_pairs_and_nearest_checkout(fx):
    written = by(restaurant.checkout_to_restaurant_gap(fx["lines"], fx["baskets"], fx["rest"]), "time_bucket")
    assert {k[0]: (v["num_orders"], v["pct_of_orders"]) for k, v in written.items()} == {
        "Before Shopping": (1, 25.0), "0-30 min": (1, 25.0), "61-120 min": (1, 25.0), "Over 180 min": (1, 25.0),
    }
    fixed = by(restaurant.checkout_to_restaurant_gap_corrected(fx["lines"], fx["baskets"], fx["rest"]), "time_bucket")
    assert {k[0]: v["num_orders"] for k, v in fixed.items()} == {"0-30 min": 1, "61-120 min": 1}


def test_gap_rounding_edges(spark):
    """Gaps of -30 s and 1829 s / 1830 s sit on bucket edges after rounding to minutes."""
    products = spark.createDataFrame([(1, "SOFAS", "LARGE", "S", 1.0, 1.0)], schemas.PRODUCTS)
    receipt_lines = spark.createDataFrame(
        [(r, 1, ts(10, 12, 0), 7, 1, 1) for r in (1,)], schemas.RECEIPT_LINES
    )
    orders = spark.createDataFrame(
        [
            (1, 1, dt.datetime(2024, 1, 10, 11, 59, 30), 7, "A", 1.0),
            (2, 1, dt.datetime(2024, 1, 10, 11, 59, 31), 7, "B", 1.0),
            (3, 1, dt.datetime(2024, 1, 10, 12, 30, 29), 7, "C", 1.0),
            (4, 1, dt.datetime(2024, 1, 10, 12, 30, 30), 7, "D", 1.0),
        ],
        schemas.RESTAURANT_ORDERS,
    )
    b = lines.anchor_baskets(lines.enriched_lines(receipt_lines, products))
    got = {r["time_bucket"]: r["num_orders"] for r in restaurant.checkout_to_restaurant_gap(receipt_lines, b, orders).collect()}
    assert got == {"Before Shopping": 1, "0-30 min": 2, "31-60 min": 1}
