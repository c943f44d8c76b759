"""Exact business measures.

Every ratio in the reports is computed from integer totals and rounded half away
from zero only once, at the end. Spark divides integers as doubles, and averages of
decimals are rounded to a few places before the final rounding; both can move a
result by one unit in the last place near a tie, so neither is used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.schema import REVENUE_TYPE

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_product(a: Column | str, b: Column | str) -> Column:
    """The product of two counts on 38-digit decimals, so that billions times billions don't overflow."""
    return _col(a).cast(_WIDE) * _col(b).cast(_WIDE)


def exact_ratio(num: Column | str, den: Column | str, scale: int = 1, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals, as a double.

    ``num`` and ``den`` must be whole numbers (counts, whole money, tenths of an hour).
    The quotient is an exact integer division on 38-digit decimals:
    ``q = (2|n| + |d|) div (2|d|)`` with ``n = factor * num * 10^scale``, signed afterwards.
    A zero or NULL denominator gives NULL.
    """
    n = _col(num).cast(_WIDE) * F.lit(factor * 10**scale).cast(_WIDE)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return signed.cast("double") / float(10**scale)


def flag_sum(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true; NULL over no rows, like SQL's SUM."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("long"))


def won_count(converted: Column | str = "converted") -> Column:
    """Rows with ``converted`` exactly 'Yes'."""
    return flag_sum(_col(converted) == F.lit("Yes"))


def mean_value(value: Column | str, scale: int = 0) -> Column:
    """Mean of the non-NULL whole-number values, rounded half away from zero."""
    v = _col(value)
    return exact_ratio(F.sum(v), F.count(v), scale)


def mean_hours(hours: Column | str = "response_hours", scale: int = 1) -> Column:
    """Mean of non-NULL DECIMAL(6,1) hours, exact: the sum of tenths over ten times the count."""
    h = _col(hours)
    tenths = F.sum((h * 10).cast("long"))
    return exact_ratio(tenths, F.count(h) * 10, scale)


def revenue0(value: Column | str = "deal_value") -> Column:
    """Sum of deal values with NULL counted as 0, so never NULL for a non-empty group."""
    return F.sum(F.coalesce(_col(value), F.lit(0))).cast(REVENUE_TYPE)


def revenue(value: Column | str = "deal_value") -> Column:
    """Sum of deal values; NULL when every value is NULL."""
    return F.sum(_col(value)).cast(REVENUE_TYPE)
