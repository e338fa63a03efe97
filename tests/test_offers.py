"""Offers of add-on categories to customers, by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry import config
from basketry.models.features import anchor_context, customer_addon_offers
from basketry.operators import lines
from basketry.sources import schemas

PRODUCTS = [(1, "SOFAS", "LARGE"), (2, "BEDS", "LARGE"), *[(10 + k, c, "SMALL") for k, c in enumerate(config.ADDON_CATEGORIES)]]


@pytest.fixture(scope="module")
def offers(spark):
    products = spark.createDataFrame([(*p, "", 1.0, 1.0) for p in PRODUCTS], schemas.PRODUCTS)

    def line(receipt, day, card, product):
        return receipt, 1, day and dt.datetime(2025, 1, day), card, product, 1

    rows = [
        line(1, 1, 7, 1), line(2, 9, 7, 2), line(3, 2, 7, 10),                # a sofa, later a bed, and a chair on another receipt
        *[line(4, 3, 8, p) for p, _, _ in PRODUCTS],                          # has bought every category
        line(5, 3, 9, 1), line(6, 3, None, 1), line(7, 3, 10, 11),            # a sofa alone; no card; never an anchor
        line(8, 5, 11, 2), line(9, None, 11, 1),                              # the line without a time counts as the earliest
    ]
    el = lines.enriched_lines(spark.createDataFrame(rows * 2, schemas.RECEIPT_LINES), products)
    rates = {"SOFAS": [0.1, 0.2, 0.3, 0.3, 0.0, 0.0], "BEDS": [0.9, 0.5, 0.5, 0.1, 0.6, 0.5]}
    prevalence = spark.createDataFrame([(c, f, r) for f, rs in rates.items() for c, r in zip(config.ADDON_CATEGORIES, rs)],
                                       "category string, anchor_family string, rate double")
    return customer_addon_offers(anchor_context(el), el, prevalence).collect()


def offered(offers, card):
    return [(r.anchor_family, r.category) for r in sorted(offers, key=lambda r: r.offer_rank) if r.loyalty_id == card]


def test_offers(offers):
    assert {r.loyalty_id for r in offers} == {7, 9, 11}
    assert offered(offers, 7) == [("BEDS", "DECOR"), ("BEDS", "LAMPS"), ("BEDS", "TEXTILES")]  # the chair is left out
    assert offered(offers, 9) == [("SOFAS", "TEXTILES"), ("SOFAS", "KITCHENWARE"), ("SOFAS", "LAMPS")]
    assert offered(offers, 11)[0] == ("BEDS", "CHAIRS")
