"""Bringing the listings table up to date with the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import clean_text
from ..operators.joins import materialize
from ..schema import LISTING_COLUMNS
from .feed_reports import HISTORY_VALUES, LISTING_KEY


def with_unused_ids(rows: DataFrame, key: Sequence[str], taken: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """``rows``, a written table unique by ``key``, each with an ``id_col`` that neither another
    of them nor ``taken`` (a table with that column) has.

    An id is a hash of the key, so a rerun gives the same ones. Where it is in
    use, the row is hashed again with the number of the attempt; a second
    attempt is as good as never needed. Only ids are shuffled to find out."""
    given, waiting, attempt = None, rows, 0
    while given is None or not waiting.isEmpty():
        tried = waiting.withColumn(id_col, F.xxhash64(F.lit(attempt), *key))
        ids = tried.select(id_col, F.lit(True).alias("_new")).union(taken.select(id_col, F.lit(False)))
        used = materialize(ids.groupBy(id_col).agg(F.count("*").alias("_rows"), F.max("_new").alias("_new")).where(
            F.col("_new") & (F.col("_rows") > 1)).select(id_col), "used-ids")
        free = tried.join(used, id_col, "left_anti")
        given = free if given is None else given.unionByName(free)
        taken = taken.select(id_col).union(free.select(id_col))
        waiting, attempt = tried.join(used, id_col, "left_semi").drop(id_col), attempt + 1
    return given


def merge_feed(listings: DataFrame, history: DataFrame) -> DataFrame:
    """All rows of ``listings`` with the newest values of ``history`` (see
    :func:`~dinestat.plans.feed_reports.listing_history`), and a row for each of
    its listings that the table lacks.

    Name, location and category make a match, outer blanks aside. A value that
    the feed doesn't know stays as it was. ``change`` tells 'added', 'updated'
    and 'kept' rows apart. Merging the same history into the result changes
    nothing.
    """
    # Distinct keys first, so a place that is delivered very often is one row in the join.
    present = listings.select(*[clean_text(c).alias(c) for c in LISTING_KEY]).dropna().distinct()
    # The history is still dealt out by listing, so only the keys are shuffled to look them up.
    newest = materialize(history.where(F.col("valid_to").isNull()).select(*LISTING_KEY, *HISTORY_VALUES).join(
        present.withColumn("_present", F.lit(True)), LISTING_KEY, "left"), "newest-values")
    fresh = newest.where("_present").select(*[F.col(c).alias(f"_{c}") for c in LISTING_KEY], F.struct(*HISTORY_VALUES).alias("_new"))
    values = {c: F.coalesce(F.col(f"_new.{c}"), F.col(c)) for c in HISTORY_VALUES}
    changed = F.lit(False)
    for c, value in values.items():
        changed = changed | ~value.eqNullSafe(F.col(c))
    same = [clean_text(c) == F.col(f"_{c}") for c in LISTING_KEY]
    known = listings.select(*LISTING_COLUMNS).join(fresh, same, "left").select(
        *[values.get(c, F.col(c)).alias(c) for c in LISTING_COLUMNS],
        F.when(changed, "updated").otherwise("kept").alias("change"))
    added = with_unused_ids(newest.where("_present IS NULL").drop("_present"), LISTING_KEY, listings)
    return known.unionByName(added.withColumn("change", F.lit("added")))
