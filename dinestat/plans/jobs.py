"""Pipeline jobs: cleaning, quality checks, catalog registration, export and
the end-to-end feed-to-dashboard run.

Jobs that write take their output folders as arguments. When called with a
data folder only, they write to a new folder of their own under the
session's checkpoint root (``spark.checkpoint.dir``, shared storage on a
cluster) and never remove anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schema import DASHBOARD_SCHEMA, LISTING_SCHEMA
from ..session import run_folder
from ..operators.joins import materialize
from ..operators.spans import month_ends
from ..sources.cleaning import clean_listings, rejected_values
from ..sources.cleaning import feed_quality_report as _feed_quality_report
from ..sources.sinks import read_dataset, register_table, write_dataset
from ..sources.tables import FEED_TABLE, PLAIN_FEED_TABLE, read_listings, read_table, table_path
from ..streaming.arrivals import watch_arrivals
from ..streaming.feed_landing import land_feed, read_raw_feed
from . import delivery_figures, feed_reports, place_reports
from .listing_merge import merge_feed
from .reports import performance_dashboard


def _write_clean(spark: SparkSession, raw: DataFrame, out_dir: str | None, purpose: str) -> DataFrame:
    out_dir = out_dir or run_folder(spark, purpose)
    seen = Observation()
    write_dataset(clean_listings(raw.observe(seen, F.count(F.lit(1)).alias("rows"))), out_dir)
    typed = read_dataset(spark, out_dir, LISTING_SCHEMA)
    written, expected = typed.count(), seen.get["rows"]
    if written != expected:
        raise RuntimeError(f"cleaning wrote {written} rows for {expected} raw rows")
    return typed


def clean_listing_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed listings from the raw extended feed table, written to ``out_dir``
    and read back; the row count is checked against the input."""
    return _write_clean(spark, read_table(spark, data_dir, FEED_TABLE), out_dir, "clean-feed")


def clean_plain_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed listings from the raw seven-column feed table (no location,
    establishment type or cuisines), written and read back."""
    return _write_clean(spark, read_table(spark, data_dir, PLAIN_FEED_TABLE), out_dir, "clean-plain")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, invalid and valid counts for each raw field of the feed."""
    return _feed_quality_report(read_table(spark, data_dir, FEED_TABLE))


def register_listings_table(spark: SparkSession, data_dir: str, database: str = "dinestat",
                            table: str = "listings", location: str | None = None) -> DataFrame:
    """Save the listings as ``database.table`` and read them back by name. The
    data lies in ``location``, or in a folder of the session's warehouse that is
    always the same, so a rerun replaces the earlier copy."""
    root = location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}-tables"
    return register_table(read_listings(spark, data_dir), database, table, location=f"{root}/{table}")


def export_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Write the dashboard dataset as Parquet or CSV and read it back."""
    out_dir = out_dir or run_folder(spark, "dashboard")
    write_dataset(performance_dashboard(read_listings(spark, data_dir)), out_dir, fmt)
    return read_dataset(spark, out_dir, DASHBOARD_SCHEMA, fmt)


def land_listing_feed(spark: SparkSession, landing_dir: str, raw_dir: str,
                      checkpoint_dir: str) -> DataFrame:
    """Land the delivered feed files of ``landing_dir`` into the raw table
    at ``raw_dir`` (incrementally; see :mod:`dinestat.streaming.feed_landing`)
    and return the raw table."""
    land_feed(spark, landing_dir, raw_dir, checkpoint_dir)
    return read_raw_feed(spark, raw_dir)


def feed_to_dashboard(spark: SparkSession, landing_dir: str, out_dir: str, work_dir: str,
                      fmt: str = "parquet") -> DataFrame:
    """End to end: land the delivered files, clean them, compute the
    dashboard over every cleaned row and write it to ``out_dir``.

    ``work_dir`` keeps the raw table, the typed table and the landing
    checkpoint, so a rerun lands only new files and rewrites the same
    dashboard folder.
    """
    raw = land_listing_feed(spark, landing_dir, f"{work_dir}/raw", f"{work_dir}/landing-checkpoint")
    write_dataset(clean_listings(raw), f"{work_dir}/listings")
    listings = read_dataset(spark, f"{work_dir}/listings", LISTING_SCHEMA)
    write_dataset(performance_dashboard(listings), out_dir, fmt)
    return read_dataset(spark, out_dir, DASHBOARD_SCHEMA, fmt)


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness, re-delivery and repeated lines per load of each delivered file."""
    return feed_reports.feed_delivery_report(read_table(spark, data_dir, FEED_TABLE))


def current_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered feed line once, from its file's latest load."""
    return feed_reports.current_feed_lines(read_table(spark, data_dir, FEED_TABLE))


def unique_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings with copies of a listing collapsed into one row."""
    return feed_reports.unique_listings(read_listings(spark, data_dir))


def feed_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, loads, re-deliveries and lateness per drop day of the feed."""
    return feed_reports.feed_lateness_by_day(read_table(spark, data_dir, FEED_TABLE))


def clean_current_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed listings from the latest load of each delivered feed line,
    written to ``out_dir`` and read back, so re-delivered files and lines
    landed twice in a load are counted once."""
    current = feed_reports.current_feed_lines(read_table(spark, data_dir, FEED_TABLE))
    return _write_clean(spark, current, out_dir, "clean-current-feed")


def listing_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of every listing over the feed's drop days, written to
    ``out_dir`` and read back. A rerun over the same feed writes the same."""
    out_dir = out_dir or run_folder(spark, "listing-history")
    history = feed_reports.listing_history(read_table(spark, data_dir, FEED_TABLE))
    write_dataset(history, out_dir)
    return read_dataset(spark, out_dir, history.schema)


def feed_quality_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the latest delivery of each file: typed listings, one per line,
    go to ``listings`` under ``out_dir``, and the values that cleaning had to
    blank to ``rejected``, which is returned for the supplier to repair. A
    value that a later delivery repaired is not in it."""
    out_dir = out_dir or run_folder(spark, "feed-gate")
    latest = feed_reports.latest_loads(read_table(spark, data_dir, FEED_TABLE))
    lines = materialize(latest.dropDuplicates(["source_file", "line_no"]), "feed-lines")
    write_dataset(clean_listings(lines, keep=["source_file", "line_no"]), f"{out_dir}/listings")
    rejected = rejected_values(lines)
    write_dataset(rejected, f"{out_dir}/rejected")
    return read_dataset(spark, f"{out_dir}/rejected", rejected.schema)


def listings_on_day(spark: SparkSession, data_dir: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The values that every listing had on given days, by default month ends."""
    return feed_reports.listings_on_day(listing_history(spark, data_dir), days)


def location_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, newcomers, ratings, votes and online ordering per location and month."""
    return feed_reports.location_trend(listing_history(spark, data_dir))


def merge_feed_into_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listings table brought up to date with the feed, written to ``out_dir``
    and read back. The table itself stays as it is, so a rerun writes the same."""
    out_dir = out_dir or run_folder(spark, "merged-listings")
    history = feed_reports.listing_history(read_table(spark, data_dir, FEED_TABLE))
    merged = merge_feed(read_listings(spark, data_dir), history)
    write_dataset(merged, out_dir)
    return read_dataset(spark, out_dir, merged.schema)


def vote_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a place's votes changed far more than they used to."""
    return feed_reports.vote_jumps(read_table(spark, data_dir, FEED_TABLE))


def dashboard_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring the dashboard's location figures in ``store`` up to date with the
    deliveries loaded since the last refresh. Those of several months are taken in
    month by month, which bounds what one refresh reads. A new ``store`` starts
    with the whole feed."""
    store = store or run_folder(spark, "location-figures")
    new = delivery_figures.new_deliveries(read_table(spark, data_dir, FEED_TABLE), f"{store}/deliveries")
    first, last = new.agg(F.min("loaded_at").cast("date"), F.max("loaded_at").cast("date")).first()
    for end in month_ends(first, last) if first else []:
        month = (F.col("loaded_at") >= F.lit(end.replace(day=1))) & (F.col("loaded_at") < F.lit(end + dt.timedelta(1)))
        delivery_figures.refresh_location_figures(new.where(month), store)
    return delivery_figures.refresh_location_figures(new.where(F.lit(False)), store)


def vote_quantiles_by_day(spark: SparkSession, data_dir: str, store: str | None = None,
                          ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Typical and top votes per location for ranges of drop days, by default
    months, from summaries in ``store`` that take in new deliveries only."""
    store = store or run_folder(spark, "vote-summaries")
    new = delivery_figures.new_deliveries(read_table(spark, data_dir, FEED_TABLE), f"{store}/deliveries")
    return delivery_figures.vote_quantiles(delivery_figures.summarise_votes(new, store), ranges)


def feed_arrivals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Delivered lines and files per hour, counted as a stream."""
    return watch_arrivals(spark, table_path(data_dir, FEED_TABLE), store or run_folder(spark, "feed-arrivals"))


def misspelt_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of places in one location whose names are one typing error apart."""
    return place_reports.misspelt_places(read_listings(spark, data_dir))


def cuisine_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuisines that places offer together more often than chance."""
    return place_reports.cuisine_bundles(read_listings(spark, data_dir))


def expected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating that places like it get, for every place."""
    return place_reports.expected_ratings(read_listings(spark, data_dir))
