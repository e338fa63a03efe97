"""Laws that hold on any input: layout invariance and conservation of totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import gold, lines
from basketry.plans import jobs, revenue
from basketry.sources.tables import load_tables
from tests.compare import _norm, _sort_key


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_baskets_do_not_depend_on_layout(spark, folder):
    t = load_tables(spark, folder)
    shuffled = t.lines.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    a = lines.anchor_baskets(lines.enriched_lines(t.lines, t.products))
    b = lines.anchor_baskets(lines.enriched_lines(shuffled, t.products.repartition(3)))
    assert rows(a) == rows(b)


def test_rates_are_probabilities(spark, folder):
    m = jobs.attach_metrics(spark, folder)
    assert m.where((F.col("attach_rate") < 0) | (F.col("attach_rate") > 1)).count() == 0
    c = jobs.restaurant_conversion(spark, folder)
    assert c.where((F.col("restaurant_conversion") < 0) | (F.col("restaurant_conversion") > 1)).count() == 0


def test_daily_revenue_sums_to_kpis(spark, folder):
    b = jobs.basket(spark, folder)
    (k,) = revenue.revenue_kpis(b.el, b.t.restaurant).collect()
    (d,) = revenue.daily_revenue(b.el).agg(F.sum("anchor_revenue").alias("a"), F.sum("addon_revenue").alias("s")).collect()
    assert d["a"] == pytest.approx(k["anchor_revenue"]) and d["s"] == pytest.approx(k["addon_revenue"])


def test_attach_distribution_counts_every_basket(spark, folder):
    b = jobs.basket(spark, folder)
    total = lines.attach_distribution(b.baskets).agg(F.sum("count")).first()[0]
    assert total == b.baskets.count()


def test_unit_baseline_sums_to_one(spark, folder):
    b = jobs.basket(spark, folder)
    assert gold.addon_baseline(b.el).agg(F.sum("p_addon")).first()[0] == pytest.approx(1.0)
