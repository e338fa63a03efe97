"""Plan shape: batch reports stay in the JVM and never build a cartesian product."""

from __future__ import annotations

import inspect

import pytest

from basketry.plans import jobs

JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and name != "basket"
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_catalog_is_the_only_broadcast_of_input_tables(spark, sf0001):
    plan = jobs.anchor_baskets(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "loyalty_members" not in plan


@pytest.mark.parametrize("name", ["anchor_baskets", "receipt_rollup", "attach_metrics", "store_attach_metrics", "fct_attach_rate"])
def test_lines_are_read_once(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
    assert plan.count("receipt_id") == 1


@pytest.mark.parametrize("name, most", [
    ("restaurant_conversion", 1), ("conversion_by_anchor_family", 1), ("addon_baseline", 1), ("basket_size_attach", 1), ("campaign_attach_lift", 1),
    ("addon_lift", 2), ("addon_lift_receipt_baseline", 2), ("top_addons_per_anchor", 2), ("lift_matrix", 2), ("anchor_family_scorecard", 4),
])
def test_lines_are_read_no_more_than_needed(spark, sf0001, name, most):
    leaves = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
    assert leaves.count("receipt_id") <= most
