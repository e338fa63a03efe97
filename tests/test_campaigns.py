"""Campaign periods and the comparison of campaign days with others, by hand."""

from __future__ import annotations

import datetime as dt

from basketry.operators import campaigns, lines
from basketry.sources import schemas

# Made up for the test: overlapping, open, reversed and unusable campaigns.
CAMPAIGNS = [
    ("LAMPS", "2025-01-01", "2025-01-05", "A"), (" lamps ", "2025/01/10", "2025-01-04", "A"), ("LAMPS", "2025-01-20", None, "B"),
    ("DECOR", "2025-01-06", "2025-01-06", "A"), ("DECOR", "2025-02-30", "2025-03-01", "A"), ("DECOR", "2025-1-3", None, "C"),
    ("CHAIRS", "soon", None, "A"), ("STORAGE", "2025-01-01", "later", "A"),
]


def day(n: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2025, 1, n, hour)


def test_periods(spark):
    stores = [(k, 1, family, start, kind) for k, (family, start, _, kind) in enumerate(CAMPAIGNS)] + [(0, 1, *CAMPAIGNS[0][:2], "A")]
    stores.append((99, 2, "LAMPS", "2025-01-01", "B"))  # no campaign has this type and start
    got = campaigns.store_periods(spark.createDataFrame(CAMPAIGNS, schemas.CAMPAIGNS), spark.createDataFrame(stores, schemas.CAMPAIGN_STORES))
    assert sorted(tuple(map(str, r)) for r in got.collect()) == [
        ("1", "DECOR", "2025-01-06", "2025-01-06"), ("1", "LAMPS", "2025-01-01", "2025-01-10"), ("1", "LAMPS", "2025-01-20", "9999-12-31")]


def test_campaign_days_against_others(spark):
    products = spark.createDataFrame([(1, "SOFAS", "LARGE", "s", 900.0, 1.0), (2, "LAMPS", "SMALL", "l", 9.0, 1.0), (3, "DECOR", "SMALL", "d", 9.0, 1.0)],
                                     schemas.PRODUCTS)
    rows = [
        (1, 1, day(4), 7, 1, 1), (1, 1, day(4), 7, 2, 1),                            # campaign of lamps: anchor and lamp
        (2, 1, day(5), 7, 1, 1), (2, 1, day(5), 7, 3, 1),                            # campaign of lamps: anchor and decor
        (3, 1, day(15), 7, 1, 1), (3, 1, day(15, 15), 7, 2, 1),                      # no campaign: the lamp comes too late
        (4, 1, day(15), 7, 1, 1), (4, 1, day(15), 7, 2, 1), (5, 1, day(16), 7, 3, 1),  # no campaign: one lamp in time, one visit without anchor
        (6, 2, day(4), 7, 1, 1), (7, 1, None, 7, 1, 1),                              # a store without campaigns; a visit without a day
    ]
    el = lines.enriched_lines(spark.createDataFrame(rows * 2, schemas.RECEIPT_LINES), products)
    booked = spark.createDataFrame([(1, 1, "LAMPS", "2025-01-01", "A")], schemas.CAMPAIGN_STORES)
    got = {r.family: r for r in campaigns.campaign_attach_lift(el, spark.createDataFrame(CAMPAIGNS, schemas.CAMPAIGNS), booked).collect()}
    assert set(got) == {"LAMPS", "DECOR"}
    # Campaign side: 2 anchor visits of 2, one with a lamp. Other side: 3 anchor visits of 4, two with a lamp, one in time.
    assert tuple(got["LAMPS"])[1:] == (2, 0.5, 1.0, 3, 1 / 3, (2 / 3) / (2 / 4), 0.5 / (1 / 3))
    assert tuple(got["DECOR"])[1:4] == (0, None, None) and got["DECOR"].other_anchor_visits == 5 and got["DECOR"].attach_uplift is None
