"""Every query that has reference SQL beside its code must equal it on the test tables.

The SQL files are independent DuckDB formulations of the same reports; they
run over the same Parquet tables as the Spark jobs.
"""

from __future__ import annotations

import glob
import os

import pytest

import basketry
from basketry.plans import jobs
from tests.compare import assert_same, duck

PKG = os.path.dirname(basketry.__file__)
SQL_FILES = sorted(glob.glob(os.path.join(PKG, "*", "*.sql")))
NAMES = [os.path.splitext(os.path.basename(p))[0] for p in SQL_FILES if hasattr(jobs, os.path.splitext(os.path.basename(p))[0])]


def _sql(name: str) -> str:
    (path,) = [p for p in SQL_FILES if os.path.basename(p) == name + ".sql"]
    with open(path) as fh:
        return fh.read()


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con_sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), con_sf001, _sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, con_odd, name):
    assert_same(getattr(jobs, name)(spark, odd), con_odd, _sql(name))
