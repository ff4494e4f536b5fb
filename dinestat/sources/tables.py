"""Reading the typed listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import LISTING_COLUMNS

LISTINGS_TABLE = "restaurant_listings"
FEED_TABLE = "listing_feed"
PLAIN_FEED_TABLE = "listing_feed_plain"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<table>.parquet``; scans prune and push down."""
    return spark.read.parquet(table_path(data_dir, table))


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed listings table, columns in their canonical order."""
    return read_table(spark, data_dir, LISTINGS_TABLE).select(*LISTING_COLUMNS)
