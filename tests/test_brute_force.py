"""Baskets and attach metrics against a brute-force Python computation on random receipts.

The generated lines are made up for the test: a handful of receipts with
anchor and add-on products, an unknown product, a product without size class,
null times and cards, repeats, and times around the 120-minute bounds.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from basketry.operators import gold, lines
from basketry.sources import schemas

BASE = dt.datetime(2024, 3, 1, 10, 0, 0)
PRODUCTS = [
    (1, "SOFAS", "LARGE", "S", 100.0, 10.0),
    (2, "BEDS", "LARGE", "B", 90.0, 9.0),
    (3, "LAMPS", "SMALL", "L", 5.0, 1.0),
    (4, "DECOR", "SMALL", "D", 3.0, 1.0),
    (5, None, "LARGE", "N", 50.0, 5.0),
    (6, "DECOR", None, "X", 2.0, 1.0),
]
SIZE = {p[0]: p[2] for p in PRODUCTS}
FAMILY = {p[0]: p[1] for p in PRODUCTS}
OFFSETS = [0, 1, 59, 7199, 7200, 7201, -1, -7200, 3600, 86400, 0.4, 7200.9]


def random_lines(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    out = []
    for receipt in range(1, rnd.randint(2, 6)):
        card = rnd.choice([None, 7, 8])
        store = rnd.choice([1, 2])
        for _ in range(rnd.randint(1, 6)):
            off = rnd.choice(OFFSETS)
            ts = None if rnd.random() < 0.1 else BASE + dt.timedelta(seconds=off)
            out.append((receipt, store, ts, card, rnd.choice([1, 2, 3, 4, 5, 6, 99]), rnd.choice([1, 2])))
        if out and rnd.random() < 0.3:
            out.append(out[-1])
    return out


def brute_baskets(rows: list[tuple]) -> set[tuple]:
    known = [r for r in rows if r[4] in SIZE]
    out = set()
    for rid in {r[0] for r in known}:
        mine = [r for r in known if r[0] == rid]
        anchors = [r for r in mine if SIZE[r[4]] == "LARGE"]
        if not anchors:
            continue
        times = [int(r[2].timestamp()) for r in anchors if r[2] is not None]
        attached = 0
        if times:
            a = min(times)
            for r in mine:
                if SIZE[r[4]] == "SMALL" and r[2] is not None and 0 <= int(r[2].timestamp()) - a <= 7200:
                    attached = 1
        for r in anchors:
            out.add((rid, r[1], None if r[2] is None else r[2].date(), r[3], attached))
    return out


def brute_attach_metrics(rows: list[tuple]) -> dict:
    baskets = brute_baskets(rows)
    fams = {(r[0], FAMILY[r[4]]) for r in rows if r[4] in SIZE and SIZE[r[4]] == "LARGE"}
    pairs = {(b[0], f, b[2], b[3], b[4]) for b in baskets for (rid, f) in fams if rid == b[0]}
    out: dict = {}
    for _, f, d, _, att in pairs:
        n, k = out.get((f, d), (0, 0))
        out[(f, d)] = (n + 1, k + att)
    return out


@pytest.mark.parametrize("seed", range(8))
def test_baskets_and_metrics_match_brute_force(spark, seed):
    rows = random_lines(seed)
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    receipt_lines = spark.createDataFrame(rows, schemas.RECEIPT_LINES)
    el = lines.enriched_lines(receipt_lines, products)
    baskets = lines.anchor_baskets(el)
    got = {tuple(r) for r in baskets.collect()}
    assert got == brute_baskets(rows)
    metrics = {
        (r["anchor_family"], r["date"]): (r["anchor_receipts"], r["attached_receipts"])
        for r in gold.attach_metrics(lines.anchored_receipts(el)).collect()
    }
    assert metrics == brute_attach_metrics(rows)
