"""Peer statistics: group measures on every row, baselines and shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import imean_of, pct2
from .joins import attach


def with_group_stats(df: DataFrame, keys: Sequence[str], stats: Mapping[str, Column], *,
                     null_keys: str = "keep", bounded: bool = False) -> DataFrame:
    """Every row with aggregates of its group.

    ``null_keys='keep'`` treats a NULL key as one group of its own;
    ``'drop'`` drops rows with a NULL key (as an inner join on the key
    would). Statistics are aggregated once and joined back, so a hot group
    costs no more than any other.
    """
    if null_keys not in ("keep", "drop"):
        raise ValueError("null_keys must be 'keep' or 'drop'")
    src = df
    if null_keys == "drop":
        src = df.where(F.col(keys[0]).isNotNull())
        for k in keys[1:]:
            src = src.where(F.col(k).isNotNull())
    agg = src.groupBy(*keys).agg(*[c.alias(n) for n, c in stats.items()])
    return attach(src, agg, keys, null_safe=(null_keys == "keep"), bounded=bounded)


def above_peers(df: DataFrame, value: str, means: Mapping[str, str]) -> DataFrame:
    """The rows whose ``value`` exceeds the truncated mean of every peer group
    they belong to. ``means`` names the mean's column for each grouping column. A
    mean covers all rows of its group, whatever their other columns hold; a row
    with a NULL in one of the grouping columns has no such peers and is left out."""
    out = df.dropna(subset=list(means))
    for key, name in means.items():
        out = attach(out, df.groupBy(key).agg(imean_of(value).alias(name)), [key], null_safe=False).where(F.col(value) > F.col(name))
    return out


def baseline(df: DataFrame, agg: Column) -> Column:
    """One value aggregated over ``df``, usable in expressions as a scalar
    subquery; Spark evaluates it once, with no collect on the driver."""
    return df.agg(agg.alias("value")).scalar()


def share_of_total(df: DataFrame, value: str, keys: Sequence[str], *, share_name: str,
                   total_name: str, bounded: bool = False) -> DataFrame:
    """Every row with its group's total of ``value`` and its rounded
    percentage of it (NULL when the total is 0 or NULL)."""
    out = with_group_stats(df, keys, {total_name: F.sum(value)}, bounded=bounded)
    return out.withColumn(share_name, pct2(value, total_name))
