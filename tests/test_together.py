"""Product pairs against a plain count, with receipts on both sides of a block."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from basketry.operators.together import bought_together, product_pairs


@pytest.mark.parametrize("block", [1, 2, 7, 100])
def test_pairs_of_small_and_large_receipts(spark, block):
    sets = [[1], [1, 2], list(range(1, 8)), list(range(3, 11)), list(range(0, 60, 3)), []]
    df = spark.createDataFrame(list(enumerate(sets)), "receipt_id long, products array<long>")
    want = Counter(pair for products in sets for pair in combinations(products, 2))
    got = product_pairs(df, block).collect()
    assert {(r.low, r.high): r.receipts_together for r in got} == want and len(got) == len(want)


def test_large_receipt_is_dealt_out(spark):
    """A receipt with 3,000 products gives 465 rows of blocks, which many tasks share."""
    df = spark.createDataFrame([(1, list(range(3000)))], "receipt_id long, products array<long>")
    assert product_pairs(df).count() == 3000 * 2999 // 2


def test_ranks_by_hand(spark):
    rows = [(1, 10), (1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 30), (3, 10), (4, 30), (5, 40)]
    top = bought_together(spark.createDataFrame(rows, "receipt_id long, product_id long"), k=1).collect()
    # 20 and 30 both share two receipts with 10; 20 is on fewer. 40 is always alone.
    assert {(r.product_id, r.rank, r.other_product_id, r.receipts_together) for r in top} == {(10, 1, 20, 2), (20, 1, 10, 2), (30, 1, 10, 2)}
    first = next(r for r in top if r.product_id == 10)
    assert first.confidence == pytest.approx(2 / 3) and first.lift == pytest.approx(2 / 3 / (2 / 5))
