"""Exact means and half-up rounding.

Scores are summed as whole numbers of 10**-12, so a sum is exact for scores with
up to twelve decimals and independent of partitioning, and a mean is one final
division.
Rounding uses integer arithmetic, so it never depends on binary fractions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(c: Column) -> Column:
    """A value with up to twelve decimals as a whole number of 10**-12, in a wide decimal."""
    return (c.cast("decimal(22,12)") * F.lit(Decimal(10**12))).cast("decimal(28,0)")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def half_up_div(num: str, den: str) -> Column:
    """Integer ``num / den`` rounded half away from zero, for named integer columns; null unless ``den > 0``."""
    n, d = f"`{num}`", f"`{den}`"
    return F.expr(
        f"CASE WHEN {d} > 0 THEN (CASE WHEN {n} < 0 THEN -1 ELSE 1 END) * "
        f"((abs({n}) * 2 + {d}) div ({d} * 2)) END"
    )


def mean_of_exact(total: str, n: str) -> Column:
    """Unrounded mean of ``n`` values whose :func:`exact` forms sum to column ``total``."""
    # Divided as decimals to 18 places and only then made a double, so there is one rounding.
    quotient = f"CASE WHEN `{n}` > 0 THEN cast(`{total}` / `{n}` AS decimal(25,6)) END"
    return F.expr(f"cast({quotient} * 0.000000000001BD AS double)")


def mean_2dp_of_exact(total: str, n: str) -> Column:
    """The same mean rounded half-up to two decimals."""
    s, d = f"`{total}`", f"(`{n}` * 10000000000BD)"
    return F.expr(f"CASE WHEN `{n}` > 0 THEN sign({s}) * ((abs({s}) * 2 + {d}) div ({d} * 2)) END").cast("double") / F.lit(100.0)


def mean_0dp(sum_v: str, n: str) -> Column:
    """Mean of integers rounded half-up to a whole number, as a double."""
    return half_up_div(sum_v, n).cast("double")


def mean_of_ints(sum_v: str, n: str) -> Column:
    """Unrounded mean from an exact integer sum."""
    return ratio(F.col(sum_v), F.col(n))
