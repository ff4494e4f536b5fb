"""Feed delivery and identity reports: against their reference SQL on the
shipped tables, and on small feeds built here with late, re-delivered and
repeated lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinestat.plans import feed_reports, jobs
from dinestat.schema import RAW_FEED_SCHEMA, RAW_FIELDS

JOBS = ["feed_delivery_report", "current_feed_lines", "unique_listings", "feed_lateness_by_day",
        "listing_history", "feed_quality_gate", "listings_on_day", "vote_jumps", "dashboard_refresh", "feed_arrivals",
        "location_trend"]


def _line(path, line_no, loaded_at, name):
    values = {f: None for f in RAW_FIELDS}
    values["name"] = name
    return (path, line_no, loaded_at, *[values[f] for f in RAW_FIELDS])


T0 = dt.datetime(2026, 4, 7, 19, 0, 0)
T1 = dt.datetime(2026, 4, 9, 8, 30, 0)

# Made-up feed: file a is loaded on its drop day, then re-delivered two days
# later with one line landed twice; file b has no date in its path.
FEED = [
    _line("landing/2026-04-07/a.csv", 2, T0, "x"),
    _line("landing/2026-04-07/a.csv", 3, T0, "y"),
    _line("landing/2026-04-07/a.csv", 2, T1, "x2"),
    _line("landing/2026-04-07/a.csv", 3, T1, "y2"),
    _line("landing/2026-04-07/a.csv", 3, T1, "y2"),
    _line("landing/undated/b.csv", 2, T0, "z"),
]


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED, RAW_FEED_SCHEMA)


def test_delivery_report_by_hand(feed):
    rows = {(r.source_file, r.delivery_number): r for r in feed_reports.feed_delivery_report(feed).collect()}
    first = rows[("landing/2026-04-07/a.csv", 1)]
    assert (first.drop_day, first.days_late, first.lines, first.repeated_lines) == (dt.date(2026, 4, 7), 0, 2, 0)
    second = rows[("landing/2026-04-07/a.csv", 2)]
    assert (second.days_late, second.lines, second.distinct_lines, second.repeated_lines) == (2, 3, 2, 1)
    undated = rows[("landing/undated/b.csv", 1)]
    assert undated.drop_day is None and undated.days_late is None
    assert len(rows) == 3


def test_current_lines_keep_latest_load(feed):
    got = sorted((r.source_file, r.line_no, r.name) for r in feed_reports.current_feed_lines(feed).collect())
    assert got == [("landing/2026-04-07/a.csv", 2, "x2"), ("landing/2026-04-07/a.csv", 3, "y2"),
                   ("landing/undated/b.csv", 2, "z")]


def test_unique_listings_collapse_copies(spark, odd_dir):
    listings = jobs.unique_listings(spark, odd_dir)
    assert listings.groupBy("listing_id").count().where(F.col("count") > 1).count() == 0
    raw = spark.read.parquet(f"{odd_dir}/restaurant_listings.parquet")
    assert listings.count() == raw.select("listing_id").distinct().count()


def test_lateness_by_day_by_hand(feed):
    rows = {r.drop_day: r for r in feed_reports.feed_lateness_by_day(feed).collect()}
    day = rows[dt.date(2026, 4, 7)]
    assert (day.files, day.loads, day.redeliveries, day.avg_days_late, day.max_days_late, day.lines) == \
        (1, 2, 1, 1.0, 2, 5)
    undated = rows[None]
    assert (undated.files, undated.loads, undated.redeliveries, undated.lines) == (1, 1, 0, 1)
    assert undated.avg_days_late is None and undated.max_days_late is None


def test_current_feed_counts_each_line_once(spark, small_dir, scratch):
    typed = jobs.clean_current_feed(spark, small_dir, out_dir=f"{scratch}/current")
    feed = spark.read.parquet(f"{small_dir}/listing_feed.parquet")
    assert typed.count() == feed.select("source_file", "line_no").distinct().count()


def _delivered(path, line_no, loaded_at, **values):
    """A made-up line of Cafe A's dine-out listing in the north."""
    row = {"name": "Cafe A", "location": "North", "listed_in_type": "Dine-out"} | values
    return (path, line_no, loaded_at, *[row.get(f) for f in RAW_FIELDS])


def test_history_puts_late_files_in_their_own_day(spark):
    feed = spark.createDataFrame([
        _delivered("in/2026-04-01/a.csv", 2, T0, votes="10"),
        _delivered("in/2026-04-02/a.csv", 2, T0, votes="10"),   # nothing new
        _delivered("in/2026-04-03/a.csv", 2, T0, votes="30"),
        _delivered("in/2026-04-04/a.csv", 2, T0, votes="40"),   # replaced by the next delivery
        _delivered("in/2026-04-04/a.csv", 2, T1, votes="x"),
        _delivered("in/2026-04-04/a.csv", 3, T1, votes=None),
        _delivered("in/2026-03-31/a.csv", 2, T1, votes="10"),   # the first day, loaded last
        _delivered("in/undated/a.csv", 2, T1, votes="99"),
        _delivered("in/2026-04-01/a.csv", 3, T0, votes="7", location=" "),
    ], RAW_FEED_SCHEMA)
    got = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.votes) for r in feed_reports.listing_history(feed).collect())
    assert got == [(3, 4, 30), (4, None, None), (31, 3, 10)]


def test_gate_returns_what_no_later_delivery_repaired(spark, scratch):
    feed = spark.createDataFrame([
        _delivered("in/2026-04-01/a.csv", 2, T0, votes="many"),
        _delivered("in/2026-04-01/a.csv", 2, T1, votes="12", rate=" New ", online_order="maybe"),
        _delivered("in/2026-04-01/a.csv", 2, T1, votes="12", rate=" New ", online_order="maybe"),
        _delivered("in/2026-04-01/a.csv", 3, T1, votes=" ", rate="7.5/5", book_table="YES"),
        _delivered("in/2026-04-01/a.csv", 4, T1, rate="4.25", approx_cost_for_two="1,20"),
    ], RAW_FEED_SCHEMA)
    feed.write.parquet(f"{scratch}/tables/listing_feed.parquet")
    for _ in range(2):  # a rerun leaves both tables the same
        rejected = jobs.feed_quality_gate(spark, f"{scratch}/tables", f"{scratch}/out")
        assert sorted((r.line_no, r.field, r.raw_value, r.reason) for r in rejected.collect()) == [
            (2, "online_order", "maybe", "malformed"), (2, "rate", " New ", "unrated"), (3, "rate", "7.5/5", "out of range"),
            (4, "approx_cost_for_two", "1,20", "malformed"), (4, "rate", "4.25", "malformed")]
        assert spark.read.parquet(f"{scratch}/out/listings").count() == 3
