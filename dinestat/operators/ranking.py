"""Rankings: top rows per group, ranks, neighbours and global positions.

Per-group top-k uses ``row_number``/``rank`` filtered against a literal, which
Spark executes with a partial group limit before the shuffle, so a hot group
ships only k rows per task. Ranks and neighbours of *every* row are derived
from a histogram of distinct values per group instead of a window over the
rows, since a window would put a hot group in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import imean, pct2
from .joins import attach, materialize


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, *,
                    tiebreak: str | None = "listing_id", rn_name: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (then ``tiebreak``
    ascending); repeated rows take separate places. ``rn_name`` keeps the
    1-based position as a long column."""
    full = list(order) + ([F.col(tiebreak).asc()] if tiebreak else [])
    w = Window.partitionBy(*keys).orderBy(*full)
    out = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    if rn_name:
        out = out.withColumn(rn_name, F.col("__rn").cast("long"))
    return out.drop("__rn")


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, *,
                    tiebreak: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Distinct ``value``s per group, ordered descending with NULL last.

    Columns: the keys, ``value``, ``_rows`` (rows holding it), ``_above`` (rows
    of the group with a larger value; NULL counts below every number),
    ``_prev_value`` (the next larger distinct value, NULL for the top), and
    ``_first_id`` (smallest ``tiebreak`` holding the value) when asked.
    Its size is bounded by the distinct values, not by the rows.
    """
    aggs = [F.count("*").alias("_rows")]
    if tiebreak:
        aggs.append(F.min(tiebreak).alias("_first_id"))
    hist = df.groupBy(*keys, value).agg(*aggs, *extra)
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (hist
            .withColumn("_above", F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("long"))
            .withColumn("_prev_value", F.lag(value).over(w))
            .withColumn("_dense", F.row_number().over(w).cast("long")))


def with_neighbours(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str, *,
                    rank_name: str | None = None, previous_name: str = "previous",
                    totals: Mapping[str, Column] | None = None) -> DataFrame:
    """Every row with the ``value`` of the row just before it in its group,
    ordered by ``value`` descending (NULL last) then ``tiebreak`` ascending,
    and optionally its rank. ``totals`` adds figures of the whole group, sums
    over the histogram of its values with ``_rows`` rows each.

    The row before a value's first row holds the next larger distinct value;
    every other row follows a row with its own value. The first rows of a
    value are copies of one listing, and any number of them may exist, so the
    histogram also notes where one copy stands in the input. ``df`` must come from
    files, whose rows keep their places when they are read again.
    ``tiebreak`` must never be NULL.
    """
    placed = df.withColumn("__at", F.struct(tiebreak, F.monotonically_increasing_id()))
    hist = value_histogram(placed, keys, value, extra=[F.min("__at").alias("__first")])
    group = Window.partitionBy(*keys)
    totals = {n: c.over(group) for n, c in (totals or {}).items()}
    hist = hist.select(*keys, value, "_above", "_prev_value", "__first", *[c.alias(n) for n, c in totals.items()])
    out = attach(placed, hist, [*keys, value]).withColumn(
        previous_name, F.when(F.col("__at") == F.col("__first"), F.col("_prev_value")).otherwise(F.col(value)))
    if rank_name:
        out = out.withColumn(rank_name, F.col("_above") + 1)
    return out.drop("_above", "_prev_value", "__at", "__first")


def leaderboard(df: DataFrame, keys: Sequence[str], value: str, tiebreak: str, *, rank_name: str = "rank_no",
                mean_name: str = "group_mean", share_name: str = "share_pct", gap_name: str = "gap") -> DataFrame:
    """Every row with its rank by ``value`` in its group, the group's truncated
    mean, the row's rounded percentage of the group's total, and the gap to the
    row ranked just above it. See :func:`with_neighbours` for the order. One
    histogram carries all of it, so the rows are joined once."""
    out = with_neighbours(df, keys, value, tiebreak, rank_name=rank_name, previous_name="__previous", totals={
        "__total": F.sum(F.col(value) * F.col("_rows")), "__counted": F.sum(F.when(F.col(value).isNotNull(), F.col("_rows")))})
    return (out.withColumn(mean_name, imean("__total", "__counted")).withColumn(share_name, pct2(value, "__total"))
            .withColumn(gap_name, F.col(value) - F.col("__previous")).drop("__total", "__counted", "__previous"))


def global_ranks(df: DataFrame, value: str, tiebreak: str, *, rank_name: str = "rank_no",
                 dense_name: str = "dense_rank_no", row_number_name: str = "row_number_no") -> DataFrame:
    """Table-wide rank, dense rank and row number by ``value`` descending
    (NULL last), row numbers breaking ties by ``tiebreak`` ascending.

    Row numbers come from one distributed sort: the rows are
    range-partitioned and each sorted partition is written as one file of a
    table in the checkpoint folder. A row's number is the row count of the
    files written before its own plus its index within its file. The sort
    ends with each row's position in its input partition, so the range
    sample splits a hot value by the tie-break, and copies of one hot row
    (equal in both keys) by position. Ranks and dense ranks come from a
    histogram of distinct values, whose size does not grow with the rows.
    """
    positioned_input = df.withColumn("__pos", F.monotonically_increasing_id())
    ordered = materialize(positioned_input.orderBy(F.col(value).desc_nulls_last(), F.col(tiebreak).asc(),
                                                   "__pos").drop("__pos"), "sorted")
    # Output files are named part-<task number>-...; the task number is the
    # sort's partition, so it orders the files.
    task = F.regexp_extract(F.col("_metadata.file_name"), r"^part-([0-9]+)", 1).cast("long")
    positioned = ordered.select("*", task.alias("__file"), F.col("_metadata.row_index").alias("__row"))
    sizes = positioned.groupBy("__file").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per file of the sort: a table bounded by the sort's partitions.
    numbered = positioned.join(F.broadcast(offsets), "__file").withColumn(
        row_number_name, (F.col("__offset") + F.col("__row") + 1).cast("long")
    ).drop("__file", "__row", "__offset")
    hist = value_histogram(df, [], value).select(value, "_above", "_dense")
    out = attach(numbered, hist, [value])
    return (out.withColumn(rank_name, F.col("_above") + 1)
            .withColumnRenamed("_dense", dense_name).drop("_above"))


def nth_highest_value(df: DataFrame, value: str, n: int) -> Column:
    """The ``n``-th largest distinct non-NULL value, as a scalar subquery
    (NULL if there are fewer than ``n`` distinct values)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    level = df.agg(F.max(value)).scalar()
    for _ in range(n - 1):
        level = df.where(F.col(value) < level).agg(F.max(value)).scalar()
    return level


def rows_at_nth_highest(df: DataFrame, value: str, n: int) -> DataFrame:
    """All rows holding the ``n``-th largest distinct value."""
    return df.where(F.col(value) == nth_highest_value(df, value, n))


def concentration(df: DataFrame, keys: Sequence[str], value: str, n: int, *,
                  top_name: str, total_name: str, bounded: bool = False) -> DataFrame:
    """Per group: the sum of ``value`` over its ``n`` largest rows (NULL
    last, repeats taking places) and over all its rows. The two sums are
    separate aggregates joined null-safely, so the top-k keeps its partial
    limit."""
    top = (top_n_per_group(df, keys, [F.col(value).desc_nulls_last()], n, tiebreak=None)
           .groupBy(*keys).agg(F.sum(value).alias(top_name)))
    totals = df.groupBy(*keys).agg(F.sum(value).alias(total_name))
    return attach(top, totals, keys, bounded=bounded)
