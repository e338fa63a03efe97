"""Shared cards, returning customers and feature drift, by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.models import drift, features
from basketry.operators import cards, lines
from basketry.sources import schemas

START = dt.datetime(2025, 1, 6, 10)


def later(minutes: float = 0, days: int = 0) -> dt.datetime:
    return START + dt.timedelta(days=days, minutes=minutes)


def test_scans_in_other_stores_within_an_hour(spark):
    rows = [
        (1, 1, later(), 7, 1, 1), (1, 1, later(9), 7, 2, 1), (2, 2, later(60), 7, 1, 1),    # exactly an hour apart
        (3, 1, later(days=1), 7, 1, 1), (4, 1, later(5, 1), 7, 1, 1),                       # the same store
        (5, 1, later(), 8, 1, 1), (6, 2, later(60.01), 8, 1, 1),                            # just over an hour
        (7, 1, None, 9, 1, 1), (8, 2, later(), 9, 1, 1), (9, 3, later(), None, 1, 1),       # no time, no card
    ]
    orders = [(1, 3, later(-59), 7, "A", 5.0), (2, 1, later(days=9), 7, "A", 5.0)]
    got = cards.shared_card_report(spark.createDataFrame(rows * 2, schemas.RECEIPT_LINES), spark.createDataFrame(orders * 2, schemas.RESTAURANT_ORDERS))
    # Card 7: receipts 1 to 4 and two orders; receipts 1 and 2 conflict, and the first order with receipt 1. In all 9 scans.
    assert [tuple(r) for r in got.collect()] == [(7, 6, 3, 3, 3 / 6, 6 / 9)]


def test_customers_who_come_back(spark):
    products = spark.createDataFrame([(1, "SOFAS", "LARGE", "s", 900.0, 1.0), (2, "LAMPS", "SMALL", "l", 9.0, 1.0), (3, "DECOR", "SMALL", "d", 9.0, 1.0)],
                                     schemas.PRODUCTS)
    rows = [
        (1, 1, later(), 7, 1, 1), (1, 1, later(days=2), 7, 2, 1),   # an add-on on the same receipt, days later
        (2, 2, later(days=30), 7, 2, 1), (3, 1, later(days=9), 7, 2, 1),
        (4, 1, later(), 8, 1, 1), (5, 1, later(), 8, 2, 1), (6, 1, later(days=31), 8, 2, 1),  # the same day and too late
        (7, 1, later(days=20), 9, 1, 1), (8, 1, later(days=21), 9, 2, 1),                     # an anchor that is too recent
        (9, 1, later(days=40), None, 3, 1),
    ]
    el = lines.enriched_lines(spark.createDataFrame(rows * 2, schemas.RECEIPT_LINES), products)
    got = cards.return_addon_purchases(features.anchor_context(el), el)
    assert sorted(tuple(r) for r in got.collect()) == [("SOFAS", "DECOR", 2, 0, 0.0, None), ("SOFAS", "LAMPS", 2, 1, 0.5, 9.0)]


def test_drift_of_features(spark):
    days = [0, 0, 1, 27, 28, 28, 29, 35, 36]
    values = [1.0, 2.0, 3.0, 4.0, 3.0, 9.0, None, None, None]
    dataset = spark.createDataFrame([(k, v, 1) for k, v in enumerate(values)], "receipt_id long, basket_value double, visited int")
    context = spark.createDataFrame([(k, (START + dt.timedelta(days=d)).date()) for k, d in enumerate(days)], "receipt_id long, date date")
    got = {(r.week.day, r.feature): tuple(r)[2:] for r in drift.visit_feature_drift(dataset, context).collect()}
    assert set(got) == {(day, f) for day in (3, 10) for f in ("basket_value", "visited")}
    # Half of the first four weeks lies below 3, none of the later week; a half of that lies above 4, none of the former.
    assert got[3, "basket_value"] == pytest.approx((3, 1 / 3, 6.0, 0.5))
    assert got[10, "basket_value"] == (2, 1.0, None, None) and got[10, "visited"] == (2, 0.0, 1.0, 0.0)
