"""Incremental landing of delivered feed files with Structured Streaming.

The landing zone (see :mod:`dinestat.sources.landing`) is watched as a file
stream. Each micro-batch takes whole new files, parses them into raw rows
and writes them to ``<raw>/batch_id=<n>``, replacing that folder. The
stream's checkpoint records which files each batch took, so a job stopped
at any point and started again re-runs only the unfinished batch, into the
same folder: the raw table ends up the same and no file is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import RAW_FEED_COLUMNS, RAW_FEED_SCHEMA
from ..sources.landing import LANDING_SCHEMA, parse_landed_lines

# Files per micro-batch; a file is never split across batches.
MAX_FILES_PER_BATCH = 1000
# Spark skips files much older than the newest one it has seen (a week, unless
# told otherwise). Late deliveries may keep old timestamps, so none is too old.
MAX_FILE_AGE = "36500d"
# Spark looks up each folder and file of the landing zone in a task of its own,
# which takes longer to start than to run, unless told how many tasks to use.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def land_batch(raw_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = parse_landed_lines(batch)
        rows.write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def land_feed(spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str, *,
              max_files_per_batch: int = MAX_FILES_PER_BATCH, wait: bool = True):
    """Land every file present in ``landing_dir`` that earlier runs have not
    landed, then stop (``availableNow``). Returns the streaming query; with
    ``wait`` it has already finished."""
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(usual), 4 * spark.sparkContext.defaultParallelism))
    try:
        query = _start_landing(spark, landing_dir, raw_dir, checkpoint_dir, max_files_per_batch)
        if wait:
            query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, usual)
    return query


def _start_landing(spark: SparkSession, landing_dir: str, raw_dir: str, checkpoint_dir: str, max_files_per_batch: int):
    stream = (spark.readStream.schema(LANDING_SCHEMA).format("text")
              .option("maxFilesPerTrigger", max_files_per_batch)
              .option("maxFileAge", MAX_FILE_AGE)
              .load(landing_dir).select("*", "_metadata"))
    return (stream.writeStream.foreachBatch(land_batch(raw_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_raw_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The landed raw feed table."""
    return spark.read.schema(RAW_FEED_SCHEMA).parquet(raw_dir).select(*RAW_FEED_COLUMNS)
