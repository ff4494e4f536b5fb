"""Labels, scores, percentile thresholds and cohort comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import _col, nonzero, round_ratio, tenths


def band(value: Column | str, edges: Sequence[float], labels: Sequence[str], *,
         descending: bool = False) -> Column:
    """Threshold labels, tested in order.

    Ascending (the default): ``value < edges[i]`` gives ``labels[i]``; the last
    label takes everything else, NULL included. Descending: ``value >=
    edges[i]`` gives ``labels[i]``; again the last label takes the rest.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    v = _col(value)
    expr = None
    for edge, label in zip(edges, labels):
        test = (v >= edge) if descending else (v < edge)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(labels[-1])


def quadrant(x: Column | str, x_cut: Column | float, y: Column | str, y_cut: Column | float,
             labels: Sequence[str]) -> Column:
    """Four segments from two cuts, tested in order: both at or above, only
    ``x``, only ``y``, otherwise (NULLs included) the last label."""
    both, x_only, y_only, neither = labels
    xs = _col(x) >= (x_cut if isinstance(x_cut, Column) else F.lit(x_cut))
    ys = _col(y) >= (y_cut if isinstance(y_cut, Column) else F.lit(y_cut))
    return (F.when(xs & ys, both)
            .when(xs & (_col(y) < (y_cut if isinstance(y_cut, Column) else F.lit(y_cut))), x_only)
            .when(ys, y_only)
            .otherwise(neither))


def log_score(quality: Column | str, volume: Column | str) -> Column:
    """``quality * ln(volume + 1)``: quality weighted by dampened volume."""
    return _col(quality) * F.log(_col(volume) + 1)


def weighted_score_parts(rate: Column | str, volume: Column | str, volume_max: Column,
                         rate_weight: int = 60, volume_weight: int = 40,
                         rate_scale: int = 5) -> tuple[Column, Column]:
    """Numerator and denominator of ``rate_weight * rate / rate_scale +
    volume_weight * volume / volume_max`` as exact integers, with the rating
    in tenths: ``(rate_weight * t * mx + 10 * rate_scale * volume_weight * v)
    / (10 * rate_scale * mx)``."""
    t, v = tenths(rate), _col(volume)
    num = F.lit(rate_weight) * t * volume_max + F.lit(10 * rate_scale * volume_weight) * v
    den = F.lit(10 * rate_scale) * volume_max
    return num, den


def weighted_score(rate: Column | str, volume: Column | str, volume_max: Column, *,
                   places: int | None = 2, **weights: int) -> Column:
    """The weighted score as one exact ratio: rounded half away from zero to
    ``places`` decimals, or unrounded (one double division) if ``places`` is
    None. NULL when the volume is NULL or the maximum is 0 or NULL."""
    num, den = weighted_score_parts(rate, volume, volume_max, **weights)
    if places is None:
        return F.try_divide(num.cast("double"), nonzero(den).cast("double"))
    return round_ratio(num, den, places)


def percentile_thresholds(df: DataFrame, keys: Sequence[str],
                          specs: dict[str, tuple[str, float]]) -> DataFrame:
    """Exact percentiles per group (or of the whole table for no keys),
    interpolated linearly at 0-based position ``p * (n - 1)`` over the
    non-NULL values. ``specs`` maps an output name to (column, p).

    Spark keeps one counter per distinct value per group, merged map-side,
    so the state grows with distinct values, not rows.
    """
    aggs = [F.percentile(col, p).alias(name) for name, (col, p) in specs.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def cohort_means(df: DataFrame, keys: Sequence[str], value: str, flag: str,
                 cohorts: dict[str, str]) -> DataFrame:
    """Per group, the untruncated mean of ``value`` for each cohort, where a
    cohort is the rows whose ``flag`` equals a given text; rows with other
    flags join none. ``cohorts`` maps an output name to that text."""
    aggs = []
    for name, label in cohorts.items():
        inside = F.col(flag) == label
        total = F.sum(F.when(inside, F.col(value)))
        count = F.count(F.when(inside, F.col(value)))
        aggs.append(F.try_divide(total.cast("double"), nonzero(count).cast("double")).alias(name))
    return df.groupBy(*keys).agg(*aggs)
