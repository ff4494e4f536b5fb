"""Rows that hold for a span of days, looked up by day."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(1) for m in months]


def held_on(versions: DataFrame, days: Sequence[dt.date], *, start: str = "valid_from", end: str = "valid_to",
            day_name: str = "day") -> DataFrame:
    """One row per version and day asked for on which it holds: from ``start``
    until before ``end``, or for good if that is NULL. A day given twice counts
    once.

    The days that a version covers are neighbours in the sorted list, so each
    version looks up where they begin and end and is repeated for just these.
    Nothing is shuffled, and no version meets a day on which it doesn't hold.
    """
    days = sorted(set(days))
    if not days:
        return versions.select(F.lit(None).cast("date").alias(day_name), "*").where(F.lit(False))
    span = (days[-1] - days[0]).days + 2
    # For each date from the first day on: how many of the days lie before it.
    before = F.lit([bisect_left(days, days[0] + dt.timedelta(i)) for i in range(span)])

    def earlier_days(date: Column) -> Column:
        return F.get(before, F.greatest(F.lit(0), F.least(F.lit(span - 1), F.datediff(date, F.lit(days[0])))))

    begins = earlier_days(F.col(start))
    ends = F.when(F.col(end).isNull(), len(days)).otherwise(earlier_days(F.col(end)))
    held = F.slice(F.lit(days), begins + 1, F.greatest(F.lit(0), ends - begins))
    return versions.select(F.explode(held).alias(day_name), "*")
