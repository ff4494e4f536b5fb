"""Grouped aggregates: summaries, top groups, flag counts, leading categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import pct


def group_summary(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                  having: Column | None = None) -> DataFrame:
    """One row per key combination (NULL is a group) with named aggregates."""
    out = df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in measures.items()])
    return out.where(having) if having is not None else out


def top_groups(df: DataFrame, keys: Sequence[str], measure_name: str, measure: Column,
               n: int) -> DataFrame:
    """The ``n`` groups with the largest ``measure`` (NULL lowest), ties at the
    cut going to the smaller key (NULL first). Spark plans this as a
    partial aggregate and a bounded top-k, without a full sort."""
    order = [F.col(measure_name).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]
    return df.groupBy(*keys).agg(measure.alias(measure_name)).orderBy(*order).limit(n)


def rows_in_top_groups(df: DataFrame, keys: Sequence[str], measure: Column, n: int) -> DataFrame:
    """Rows whose key is among the ``n`` best groups by ``measure``.

    The winners table has at most ``n`` rows, so it is broadcast into a semi
    join; a NULL group can take a slot but, by equality, matches no row.
    """
    top = top_groups(df, keys, "__measure", measure, n).select(*keys)
    return df.join(F.broadcast(top), list(keys), "left_semi")


def flag_count(flag: str, value: str = "Yes") -> Column:
    """Aggregate: rows whose flag equals ``value`` exactly (NULLs never count)."""
    return F.count_if(F.col(flag) == value)


def flag_stats(df: DataFrame, keys: Sequence[str], flags: Mapping[str, str],
               value: str = "Yes") -> DataFrame:
    """Per group: all rows (``rows``) and, for each output name, the rows whose
    flag column equals ``value``."""
    aggs = [F.count("*").alias("rows")] + [flag_count(col, value).alias(name)
                                           for name, col in flags.items()]
    return df.groupBy(*keys).agg(*aggs)


def leading_categories(df: DataFrame, keys: Sequence[str], category: str, value: str,
                       total_name: str = "total_votes", with_group_total: str | None = None,
                       drop_null_category: bool = False) -> DataFrame:
    """Per group, every ``category`` whose summed ``value`` is the largest.

    Sums go through a partial aggregate; the rank runs over the aggregated
    (group, category) rows, where Spark limits each group to its leaders
    before the shuffle. Ties all return; NULL sums rank lowest, so a group
    whose sums are all NULL returns every category. ``with_group_total``
    adds the group's own total, summed over its categories.
    """
    src = df.where(F.col(category).isNotNull()) if drop_null_category else df
    sums = src.groupBy(*keys, category).agg(F.sum(value).alias(total_name))
    w = Window.partitionBy(*keys).orderBy(F.col(total_name).desc_nulls_last())
    if with_group_total:
        sums = sums.withColumn(with_group_total, F.sum(total_name).over(Window.partitionBy(*keys)))
    return sums.withColumn("__rank", F.rank().over(w)).where(F.col("__rank") == 1).drop("__rank")


def dominant_category(df: DataFrame, keys: Sequence[str], category: str, value: str,
                      min_share: float = 50.0) -> DataFrame:
    """Leading categories that hold strictly more than ``min_share`` percent
    of their group's total; the share is unrounded."""
    lead = leading_categories(df, keys, category, value, total_name="category_total",
                              with_group_total="group_total")
    share = pct("category_total", "group_total")
    # Compared as 100 * part > min_share * whole, free of a rounded quotient.
    return lead.withColumn("share_pct", share).where(
        F.col("category_total").cast("double") * 100.0
        > F.col("group_total").cast("double") * float(min_share))
