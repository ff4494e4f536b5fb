"""Counting the feed's lines per hour while they arrive.

A line may be read late, twice, or again after a restart, and must count once, in
its own hour. A watermark would forget lines in time and so drop or repeat some.
Instead each micro-batch stores which lines of which load it has seen, as bitmaps.
Bitmaps can be united any number of times and in any order, so neither late nor
repeated lines nor a repeated batch change the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RAW_FEED_SCHEMA

SEEN = ["hour", "source_file", "loaded_at", "bucket"]


def _hour():
    """The start of the hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds("loaded_at") / 3600) * 3600)


def count_batch(store: str):
    """A step for ``foreachBatch``: store the lines seen, then the counts of the
    hours that they belong to, each in the batch's own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select(_hour().alias("hour"), "source_file", "loaded_at", F.bitmap_bucket_number("line_no").alias("bucket"),
                             F.bitmap_bit_position("line_no").alias("bit"))
        lines.groupBy(*SEEN).agg(F.bitmap_construct_agg("bit").alias("lines")).write.mode("overwrite").parquet(
            f"{store}/seen/batch_id={batch_id}")
        seen = spark.read.parquet(f"{store}/seen")
        # A batch that runs again may find later folders only if its own end was never noted.
        hours = seen.where(F.col("batch_id") == batch_id).select("hour").distinct()
        united = seen.where(F.col("batch_id") <= batch_id).join(hours, "hour", "left_semi").groupBy(*SEEN).agg(
            F.bitmap_or_agg("lines").alias("lines"))
        united.groupBy("hour").agg(F.sum(F.bitmap_count("lines")).alias("line_count"),
                                   F.count_distinct("source_file").alias("file_count")).write.mode("overwrite").parquet(
            f"{store}/hours/batch_id={batch_id}")
    return write


def watch_arrivals(spark: SparkSession, feed_path: str, store: str, *, max_files_per_batch: int = 1000) -> DataFrame:
    """Count all feed rows under ``feed_path`` that earlier calls have not
    counted, and return the lines and files per hour so far. ``store`` keeps the
    counts and the stream's checkpoint. A call after a stop goes on where it was."""
    # Without looking for partitions in paths, a table of a single file can be streamed too.
    rows = (spark.readStream.schema(RAW_FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_batch)
            .option("maxFileAge", "36500d").option("recursiveFileLookup", "true").parquet(feed_path))
    rows.select("source_file", "line_no", "loaded_at").writeStream.foreachBatch(count_batch(store)).option(
        "checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return arrivals(spark, store)


def arrivals(spark: SparkSession, store: str) -> DataFrame:
    """The newest count of each hour."""
    hours = spark.read.parquet(f"{store}/hours")
    return hours.groupBy("hour").agg(F.max_by(F.struct("line_count", "file_count"), "batch_id").alias("newest")).select(
        "hour", "newest.*")
