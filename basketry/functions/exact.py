"""Exact arithmetic helpers.

Reports round ratios "halves away from zero" on the exact value. Rounding a
double that already carries binary error can flip a half, and summing doubles
depends on the order the executors happen to add them. These helpers keep the
arithmetic exact: counts are rounded in integer arithmetic, money is summed as
decimals and only the final value is turned into a double.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and score columns are summed at this decimal type (exact for values
# with up to six decimals; 22 integer digits leave room for any total).
MONEY = "decimal(28,6)"
SCORE = "decimal(30,16)"

_EPOCH = _dt.datetime(1970, 1, 1)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds of a store-local (zone-less) timestamp since 1970-01-01.

    Fractions of a second are truncated, so the difference of two results is the
    difference of the truncated times. Works on wall-clock values, so a daylight
    saving change in the session time zone cannot shift it.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))


def money(col: Column | str) -> Column:
    """Cast a money amount to the exact decimal type used for sums."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast(MONEY)


def as_double(col: Column) -> Column:
    return col.cast("double")


def round_ratio(num: Column, den: Column, digits: int, times: int = 1) -> Column:
    """round(times * num / den, digits) for non-negative integer num and den.

    Rounds halves away from zero on the exact rational value using integer
    arithmetic; null when den is 0 or null.
    """
    scale = 10**digits
    p = num.cast("decimal(38,0)") * F.lit(times * scale).cast("decimal(38,0)")
    q = den.cast("decimal(38,0)")
    top = p * 2 + q
    bottom = q * 2
    whole = (top - F.pmod(top, bottom)) / bottom
    return F.when(q > 0, whole.cast("double") / F.lit(float(scale)))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_exact(value: Column, digits: int) -> Column:
    """Round a decimal (or a value castable to one) halves away from zero.

    Decimal ROUND is HALF_UP, which is "away from zero" for both signs.
    """
    return F.round(value, digits).cast("double")


def round_money_per_count(total: Column, count: Column, digits: int, times: int = 1) -> Column:
    """round(times * total / count, digits) for an exact money total and a count.

    The quotient is carried at 16 decimals before the final HALF_UP rounding,
    which is exact unless the true value lies within 1e-16 of a half.
    """
    n = (total.cast(MONEY) * F.lit(times)).cast(MONEY)
    return F.when(count != 0, F.round(n / count.cast("decimal(20,0)"), digits).cast("double"))


def round_money_ratio(num: Column, den: Column, digits: int, times: int = 1) -> Column:
    """round(times * num / den, digits) for two exact money totals (10 decimals carried)."""
    n = (num.cast(MONEY) * F.lit(times)).cast(MONEY)
    return F.when(den != 0, F.round(n / den.cast(MONEY), digits).cast("double"))


def mean_rounded(value: Column, digits: int, kind: str = MONEY) -> Column:
    """Aggregate: mean of the non-null values rounded halves away from zero."""
    v = value.cast(kind)
    return F.round(F.sum(v).cast(kind) / F.count(v).cast("decimal(20,0)"), digits).cast("double")


def sum_exact(value: Column, kind: str = MONEY) -> Column:
    """Aggregate: exact decimal sum returned as a double (null over no values)."""
    return F.sum(value.cast(kind)).cast("double")
