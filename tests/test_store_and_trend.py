"""Attach rates per store by hand, and trends that don't depend on the day they run."""

from __future__ import annotations

import datetime as dt

from basketry.operators import gold, lines


def test_store_attach_metrics(spark):
    at = lambda minute: dt.datetime(2025, 1, 6, 12, minute)
    products = spark.createDataFrame(
        [(1, "SOFAS", "LARGE", "a", 9.0, 1.0), (2, "BEDS", "LARGE", "b", 9.0, 1.0), (3, "DECOR", "SMALL", "c", 1.0, 0.5)],
        "product_id long, family string, size_class string, sku string, price double, margin double")
    sold = [(1, 7, at(0), None, 1, 1), (1, 7, at(5), None, 3, 1), (1, 8, at(6), None, 2, 1), (2, 7, at(0), 5, 1, 1), (2, 7, at(0), 5, 1, 1), (3, 7, None, 5, 2, 1)]
    till = spark.createDataFrame(sold, "receipt_id long, store_id int, ts timestamp_ntz, loyalty_id long, product_id long, qty int")
    el = lines.enriched_lines(till, products)
    got = gold.store_attach_metrics(lines.anchored_receipts(el)).collect()
    assert sorted(map(tuple, got)) == [(7, "BEDS", 1, 0, 0.0), (7, "SOFAS", 2, 1, 0.5), (8, "BEDS", 1, 1, 1.0)]
