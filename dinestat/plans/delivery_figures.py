"""Figures that are kept up to date from new feed deliveries alone.

Each delivery (the lines that share a file and a load) is summarised once, per
location, and the summary is stored. Summaries are small and add up, so figures
over any deliveries come from them without reading a line again. Of a file
delivered more than once the summaries of its latest load count.

Every step writes a folder of its own and never changes an earlier one. One
that was stopped before Spark marked it as complete is ignored, and a delivery
that was taken in twice counts once. So a stopped job is simply run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import imean, rmean, tenths
from ..operators.spans import month_ends
from ..sources.cleaning import clean_listings
from .feed_reports import drop_day, latest_loads

DELIVERY = ["source_file", "loaded_at"]
# A quantile from a sketch of this size is off by about 0.4 % of the lines, in
# 99 of 100 cases; sketches of fewer values are exact.
SKETCH_SIZE = 800


def location_sums() -> dict[str, Column]:
    """What the location figures need of a delivery: sums over its rated lines."""
    votes = F.when(F.col("rate").isNotNull(), F.col("votes"))
    return {"rated": F.count("rate"), "tenths": F.sum(tenths("rate")), "votes": F.sum(votes), "voted": F.count(votes)}


def vote_sketch() -> dict[str, Column]:
    """What vote quantiles need of a delivery."""
    return {"line_count": F.count("votes"), "sketch": F.kll_sketch_agg_bigint("votes", SKETCH_SIZE)}


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """The datasets in ``root`` whose writing has ended, by name."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(mark.getPath().getParent().toString() for mark in found)


def take_in(deliveries: DataFrame, root: str, summary: Mapping[str, Column]) -> None:
    """Add summaries of whole deliveries to those in ``root``. A line repeated
    within its delivery counts once."""
    if deliveries.isEmpty():
        return
    lines = clean_listings(deliveries.dropDuplicates([*DELIVERY, "line_no"]), keep=DELIVERY)
    lines.groupBy(*DELIVERY, "location").agg(*[c.alias(n) for n, c in summary.items()]).write.parquet(
        f"{root}/{uuid.uuid4().hex}")


def summaries(spark: SparkSession, root: str) -> DataFrame | None:
    """All summaries stored in ``root``, if there are any."""
    folders = complete_folders(spark, root)
    return spark.read.parquet(*folders) if folders else None


def latest_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summaries of each file's latest delivery, each once."""
    return latest_loads(summaries(spark, root)).dropDuplicates([*DELIVERY, "location"])


def new_deliveries(feed: DataFrame, root: str) -> DataFrame:
    """The rows of ``feed`` loaded since the last load summarised in ``root``.
    The filter on the load time reaches the scan, so earlier rows aren't read."""
    known = summaries(feed.sparkSession, root)
    last = known and known.agg(F.max("loaded_at")).first()[0]
    if not last:
        return feed
    # Other files may have been loaded at the very same moment.
    same = known.where(F.col("loaded_at") == F.lit(last)).select(DELIVERY).distinct()
    return feed.where(F.col("loaded_at") >= F.lit(last)).join(same, DELIVERY, "left_anti").select(feed.columns)


def refresh_location_figures(deliveries: DataFrame, store: str) -> DataFrame:
    """Bring the location figures in ``store`` up to date with whole new
    ``deliveries``, in any order, and return them: rated lines, exact mean rating,
    total votes and truncated mean votes per location."""
    spark = deliveries.sparkSession
    take_in(deliveries, f"{store}/deliveries", location_sums())
    taken = complete_folders(spark, f"{store}/deliveries")
    # Figures are named by the number of steps that they include.
    made = [f for f in complete_folders(spark, f"{store}/figures") if f.rsplit("/", 1)[1].startswith(f"{len(taken):08d}-")]
    if not made:
        if not taken:
            raise ValueError("nothing has been delivered yet")
        sums = latest_summaries(spark, f"{store}/deliveries").groupBy("location").agg(
            *[F.sum(c).alias(c) for c in location_sums()]).where(F.col("rated") > 0)
        made = [f"{store}/figures/{len(taken):08d}-{uuid.uuid4().hex}"]
        sums.select("location", F.col("rated").alias("rated_count"), rmean("tenths", "rated").alias("location_avg_rating"),
                    F.col("votes").alias("location_total_votes"), imean("votes", "voted").alias("location_avg_votes")
                    ).write.parquet(made[0])
    return spark.read.parquet(made[0])


def summarise_votes(deliveries: DataFrame, store: str) -> DataFrame:
    """Take whole new ``deliveries`` into ``store`` and return the summaries per
    drop day and location that follow from all: ``line_count`` and a ``sketch`` of
    the votes. They are written there, and later calls without new deliveries reuse them."""
    spark = deliveries.sparkSession
    take_in(deliveries, f"{store}/deliveries", vote_sketch())
    taken = len(complete_folders(spark, f"{store}/deliveries"))
    made = [f for f in complete_folders(spark, f"{store}/days") if f.rsplit("/", 1)[1].startswith(f"{taken:08d}-")]
    if not made:
        made = [f"{store}/days/{taken:08d}-{uuid.uuid4().hex}"]
        latest_summaries(spark, f"{store}/deliveries").where("line_count > 0").groupBy(drop_day().alias("day"), "location").agg(
            F.sum("line_count").alias("line_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
        ).where("day IS NOT NULL").write.parquet(made[0])
    return spark.read.parquet(made[0])


def vote_quantiles(days: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Typical and top votes per location for ranges of days, both ends
    included, from the summaries that :func:`summarise_votes` returns. By default
    the ranges are the calendar months that have lines."""
    if ranges is None:
        first, last = days.agg(F.min("day"), F.max("day")).first()
        ranges = [(end.replace(day=1), end) for end in month_ends(first, last)] if first else []
    # An array with the ranges, which are few; each summary goes to those that hold its day.
    wanted = F.array(*[F.struct(F.lit(a).alias("from_day"), F.lit(b).alias("to_day")) for a, b in dict.fromkeys(ranges)]).cast(
        "array<struct<from_day:date,to_day:date>>")
    held = F.filter(wanted, lambda r: F.col("day").between(r["from_day"], r["to_day"]))
    merged = days.select(F.explode(held).alias("range"), "location", "line_count", "sketch").groupBy(
        "range.from_day", "range.to_day", "location").agg(
        F.sum("line_count").alias("line_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("from_day", "to_day", "location", "line_count", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name)
        for name, p in (("votes_p25", 0.25), ("votes_p50", 0.5), ("votes_p90", 0.9))])
