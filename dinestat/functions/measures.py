"""Exact measures shared by the analyses.

Ratings carry one decimal, so they are summed as whole tenths (``tenths``)
and divided once; the result never depends on partition order or floating
drift. Integer means truncate toward zero like integer ``AVG`` in SQL.
Ratios are rounded half away from zero from exact integers, never from a
floating intermediate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonzero(c: ColumnOrName) -> Column:
    """The value, or NULL where it is 0 (a safe divisor)."""
    c = _col(c)
    return F.when(c != 0, c)


def int_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Integer division truncating toward zero; NULL if ``den`` is 0 or NULL."""
    return F.call_function("div", _col(num), nonzero(den))


def tenths(rate: ColumnOrName) -> Column:
    """A one-decimal rating as a whole number of tenths (4.1 -> 41)."""
    return F.round(_col(rate) * 10).cast("long")


def imean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Truncated integer mean from a sum and a count; NULL for no values."""
    return int_div(total, count)


def imean_of(c: ColumnOrName) -> Column:
    """Aggregate: truncated integer mean of the non-NULL values of ``c``."""
    return imean(F.sum(c), F.count(c))


def rmean(tenths_sum: ColumnOrName, count: ColumnOrName) -> Column:
    """Exact mean rating from the sum of tenths and the number of ratings."""
    return F.try_divide(_col(tenths_sum).cast("double"), nonzero(_col(count) * 10))


def pct(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """100 * part / whole as a double; NULL if whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * 100.0, nonzero(whole).cast("double"))


def round_ratio(num: ColumnOrName, den: ColumnOrName, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    Computed on the integers themselves: the nearest multiple of 10**-places
    is ``(2 * |num| * 10**places + den) div (2 * den)`` for a positive ``den``.
    NULL if ``den`` is 0 or NULL.
    """
    num, den = _col(num), _col(den)
    scale = 10 ** places
    sign = F.when(num < 0, -1).otherwise(1) * F.when(den < 0, -1).otherwise(1)
    n, d = F.abs(num), F.abs(den)
    units = int_div(n * (2 * scale) + d, d * 2)
    return (sign * units).cast("double") / float(scale)


def pct2(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``pct`` rounded to two places, halves away from zero, exactly."""
    return round_ratio(_col(part) * 100, whole, 2)


def above_mean(value_num: ColumnOrName, value_den: ColumnOrName,
               mean_num: ColumnOrName, mean_den: ColumnOrName) -> Column:
    """Exact test ``value_num / value_den > mean_num / mean_den`` for positive
    denominators, by cross-multiplying in 38-digit decimals."""
    dec = "decimal(38,0)"
    return (_col(value_num).cast(dec) * _col(mean_den).cast(dec)
            > _col(mean_num).cast(dec) * _col(value_den).cast(dec))


def below_mean(value_num: ColumnOrName, value_den: ColumnOrName,
               mean_num: ColumnOrName, mean_den: ColumnOrName) -> Column:
    """Exact test ``value_num / value_den < mean_num / mean_den``."""
    dec = "decimal(38,0)"
    return (_col(value_num).cast(dec) * _col(mean_den).cast(dec)
            < _col(mean_num).cast(dec) * _col(value_den).cast(dec))
