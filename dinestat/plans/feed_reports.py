"""Reports on the landed raw feed and on listing identity.

Delivered files can arrive late, arrive twice (the same lines under a later
load) and land a line twice within one load. These reports size that, and
give the deduplicated views analysts use before counting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import imean, pct2, rmean, tenths
from ..functions.parsing import YES
from ..operators.joins import attach
from ..operators.ranking import top_n_per_group
from ..operators.spans import held_on, month_ends
from ..sources.cleaning import clean_listings

# The drop day is the ISO date in the delivered file's path.
DROP_DAY_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"

# What makes a listing, and the values whose changes its history shows.
LISTING_KEY = ["name", "location", "listed_type"]
HISTORY_VALUES = ["rest_type", "cuisines", "online_order", "book_table", "rate", "votes", "approx_cost"]


def drop_day() -> Column:
    """The day in a delivered file's path, NULL if there is none."""
    return F.try_to_date(F.regexp_extract("source_file", DROP_DAY_PATTERN, 1), "yyyy-MM-dd")


def feed_delivery_report(feed: DataFrame) -> DataFrame:
    """One row per load of a delivered file: its drop day (from the path),
    days between drop day and load, which delivery of the file it is (1 for
    the first), its lines, distinct line numbers and lines landed more than
    once within the load. Aggregated per load first; the delivery number is
    a window over those few rows per file."""
    loads = feed.groupBy("source_file", "loaded_at").agg(
        F.count("*").alias("lines"), F.count_distinct("line_no").alias("distinct_lines"))
    dropped_on = drop_day()
    # The day in UTC, as in the paths, whatever the session's time zone.
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    per_file = Window.partitionBy("source_file").orderBy("loaded_at")
    return loads.select(
        "source_file", "loaded_at",
        dropped_on.alias("drop_day"),
        F.datediff(loaded_on, dropped_on).cast("long").alias("days_late"),
        F.row_number().over(per_file).cast("long").alias("delivery_number"),
        F.col("lines").cast("long").alias("lines"),
        F.col("distinct_lines").cast("long").alias("distinct_lines"),
        (F.col("lines") - F.col("distinct_lines")).cast("long").alias("repeated_lines"))


def current_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line (source_file, line_no): the copy from the
    file's latest load. Re-deliveries and lines landed twice in a load are
    dropped; every delivered line stays. Spark limits each key to one row
    before the shuffle."""
    return top_n_per_group(feed, ["source_file", "line_no"], [F.col("loaded_at").desc()], 1,
                           tiebreak=None)


def unique_listings(listings: DataFrame) -> DataFrame:
    """One row per listing id; copies of a listing (which share the id and
    every value) collapse into one.

    Rows are shuffled by id first. Collapsing them before that would sort all that
    a task reads, though hardly any copies lie together. Equal rows collapse
    without a sort, so a listing with very many copies takes no more memory."""
    return listings.repartition("listing_id").distinct().dropDuplicates(["listing_id"])


def feed_lateness_by_day(feed: DataFrame) -> DataFrame:
    """Per drop day (NULL for paths without a date): files delivered, loads,
    re-deliveries (loads after a file's first), mean and largest days late
    over the loads, and lines landed. It groups the per-load report, one
    row per load, so no per-line state is shuffled."""
    loads = feed_delivery_report(feed)
    return (loads.groupBy("drop_day").agg(
        F.count_distinct("source_file").alias("files"),
        F.count("*").alias("loads"),
        F.count(F.when(F.col("delivery_number") > 1, True)).alias("redeliveries"),
        F.avg("days_late").alias("avg_days_late"),
        F.max("days_late").alias("max_days_late"),
        F.sum("lines").alias("lines"))
        .orderBy(F.col("drop_day").asc_nulls_last()))


def latest_loads(feed: DataFrame) -> DataFrame:
    """The rows of each file's latest load. A line that a re-delivery left out
    is gone, unlike in :func:`current_feed_lines`. The latest loads are found
    map-side and joined back, one row per file."""
    latest = feed.groupBy("source_file").agg(F.max("loaded_at").alias("latest_load"))
    return attach(feed, latest, ["source_file"]).where(F.col("loaded_at") == F.col("latest_load")).select(feed.columns)


def listing_history(feed: DataFrame) -> DataFrame:
    """The versions of every listing (name, location and category): its values
    and the days from which and to which they held, NULL for the version that
    still holds.

    A file's rows belong to the day in its path, however late it was loaded;
    rows without a day or without one of the key's values are left out. Of
    several rows on one day the last by file and line counts. The rows are dealt
    out by listing once, before any task sorts what it reads, and are reduced to
    one per listing and day before these are put in order.
    """
    rows = clean_listings(latest_loads(feed), keep=["source_file", "line_no"]).withColumn(
        "valid_from", drop_day()).dropna(subset=[*LISTING_KEY, "valid_from"]).repartition(*LISTING_KEY)
    days = rows.groupBy(*LISTING_KEY, "valid_from").agg(
        F.max_by(F.struct(*HISTORY_VALUES), F.struct("source_file", "line_no")).alias("held"))
    in_order = Window.partitionBy(*LISTING_KEY).orderBy("valid_from")
    versions = days.withColumn("before", F.lag("held").over(in_order)).where(~F.col("held").eqNullSafe(F.col("before")))
    return versions.select(*LISTING_KEY, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "held.*")


def listings_on_day(history: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The values that every listing had on each of ``days``: the version of
    ``history`` (see :func:`listing_history`) that held then. By default these are
    the last days of all months from that of the first version to that of the
    latest. ``history`` should be a written table, as the default reads it twice."""
    if days is None:
        first, last = history.agg(F.min("valid_from"), F.max("valid_from")).first()
        days = month_ends(first, last) if first else []
    return held_on(history, days).select("day", *LISTING_KEY, "valid_from", *HISTORY_VALUES)


def location_trend(history: DataFrame) -> DataFrame:
    """Every location month by month: its listings at the month's end, those that
    are new, exact mean rating, truncated mean votes and the share with online
    ordering. ``history`` (see :func:`listing_history`) should be a written table,
    as its latest day is looked up first.

    A version counts from the month in which it starts and is taken off again in
    the month in which the next one starts. So each month is a running total of
    whole numbers per location, and no version is repeated for the months that it
    spans.
    """
    last = history.agg(F.max("valid_from")).first()[0]
    if last is None:
        last = dt.date(1970, 1, 1)  # no versions, so no rows either
    sums = {"restaurant_count": F.lit(1), "_rated": F.col("rate").isNotNull().cast("long"), "_tenths": tenths("rate"),
            "_voted": F.col("votes").isNotNull().cast("long"), "_votes": F.col("votes"),
            "_online": F.coalesce(F.col("online_order") == YES, F.lit(False)).cast("long")}
    begun = history.select("location", F.trunc("valid_from", "month").alias("month"), *[v.alias(c) for c, v in sums.items()])
    ended = history.where(F.col("valid_to").isNotNull()).select(
        "location", F.trunc("valid_to", "month").alias("month"), *[(-v).alias(c) for c, v in sums.items()])
    # Only a listing's first version isn't balanced by the end of another.
    changes = begun.union(ended).groupBy("location", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).withColumn("new_count", F.col("restaurant_count"))
    in_order = Window.partitionBy("location").orderBy("month")
    totals = changes.select("location", "month", "new_count", F.lead("month").over(in_order).alias("_next"),
                            *[F.sum(c).over(in_order).alias(c) for c in sums])
    until = F.coalesce(F.add_months("_next", -1), F.trunc(F.lit(last), "month"))
    months = totals.withColumn("_first", F.col("month")).withColumn(
        "month", F.explode(F.sequence("_first", until, F.expr("INTERVAL 1 MONTH"))))
    return months.select(
        "month", "location", "restaurant_count",
        F.when(F.col("month") == F.col("_first"), F.col("new_count")).otherwise(0).alias("new_count"),
        rmean("_tenths", "_rated").alias("avg_rating"), imean("_votes", "_voted").alias("avg_votes"),
        pct2("_online", "restaurant_count").alias("online_pct"))


def vote_jumps(feed: DataFrame, factor: int = 5) -> DataFrame:
    """Days on which a place's votes changed by more than ``factor`` times the
    mean size of its earlier changes, of which there must be two. A place's votes
    on a day are the highest of its rows; a change is from its last day with votes.

    Rows are reduced to one per place and day before anything is put in order,
    so a place costs no task more than its days."""
    rows = clean_listings(latest_loads(feed), keep=["source_file"]).withColumn("day", drop_day())
    days = rows.dropna(subset=["name", "location", "votes", "day"]).groupBy("name", "location", "day").agg(
        F.max("votes").alias("votes"))
    in_order = Window.partitionBy("name", "location").orderBy("day")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    changes = days.select("*", F.lag("day").over(in_order).alias("previous_day"),
                          F.lag("votes").over(in_order).alias("previous_votes"))
    size = F.abs(F.col("votes") - F.col("previous_votes"))
    changes = changes.withColumn("_size", size).select(
        "*", F.sum("_size").over(earlier).alias("_sum"), F.count("_size").over(earlier).alias("_count"))
    # Compared as whole numbers, so a change of exactly the limit is no jump.
    jumps = changes.where((F.col("_count") >= 2) & (F.col("_size") * F.col("_count") > F.col("_sum") * factor))
    return jumps.select("name", "location", "day", "previous_day", "previous_votes", "votes",
                        (F.col("_sum") / F.col("_count")).alias("usual_change"))
