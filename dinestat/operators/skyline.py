"""Rows that no other row of their group beats in everything that counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import attach


def unbeaten(rows: DataFrame, keys: Sequence[str], *, level: str, high: str, low: str) -> DataFrame:
    """The rows that no other row of their group beats: one that is at least as
    good in all three columns and better in one. More is better in ``level``, a
    whole number from 0 that has few different values, and in ``high``; less is
    better in ``low``. Rows that are equal in all three stay or go together. A row
    without one of the three is left out.

    Of the rows that agree in group, level and ``low`` only the highest can
    stay, so few rows are compared at all. Each of them goes to its own level and all lower ones,
    where one pass in the order of ``low`` finds the best row so far: the highest,
    then the best level, then the least ``low``. Only a row that is itself that best
    one is unbeaten. A hot group is spread over its levels, not gathered in one task.
    """
    keys = list(keys)
    best = rows.groupBy(*keys, level, low).agg(F.max(high).alias("_high")).dropna(subset=[level, low, "_high"])
    met = best.select(*keys, level, low, "_high", F.explode(F.sequence(F.lit(0).cast("long"), F.col(level).cast("long"))).alias("_at"))
    so_far = Window.partitionBy(*keys, "_at").orderBy(low).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = met.withColumn("_ahead", F.max(F.struct("_high", level, -F.col(low))).over(so_far))
    stay = ahead.where((F.col("_at") == F.col(level)) & (F.col("_ahead") == F.struct("_high", level, -F.col(low))))
    return attach(rows, stay.select(*keys, level, low, F.col("_high").alias(high)), [*keys, level, low, high])
