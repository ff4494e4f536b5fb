"""Merging the feed into the listings, location trends and expected ratings, on
small tables built here. All names, votes and ratings are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from dinestat.plans.feed_reports import location_trend
from dinestat.plans.listing_merge import merge_feed
from dinestat.plans.place_reports import expected_ratings
from dinestat.schema import LISTING_SCHEMA

D = dt.date
HISTORY = ("name string, location string, listed_type string, valid_from date, valid_to date, rest_type string, cuisines string, "
           "online_order string, book_table string, rate double, votes long, approx_cost long")


def _version(name, begins, ends=None, location="A", online=None, rate=None, votes=None):
    return (name, location, "Dining", begins, ends, None, None, online, None, rate, votes, None)


def _listing(i, name, location="A", rest_type=None, cuisines=None, rate=None, votes=None):
    return (i, name, location, rest_type, cuisines, None, None, rate, votes, None, "Dining")


def test_trend_counts_what_holds_at_the_end_of_each_month(spark):
    history = spark.createDataFrame([
        _version("a", D(2026, 1, 5), D(2026, 1, 31), online="No", rate=1.0, votes=1),
        _version("a", D(2026, 1, 31), D(2026, 4, 1), online="Yes", rate=4.0, votes=10),
        _version("a", D(2026, 4, 1)),
        _version("b", D(2026, 3, 2), rate=3.5, votes=5),
        _version("c", D(2026, 5, 1), location="B"),
    ], HISTORY)
    got = sorted(tuple(r) for r in location_trend(history).collect())
    assert got == [
        (D(2026, 1, 1), "A", 1, 1, 4.0, 10, 100.0), (D(2026, 2, 1), "A", 1, 0, 4.0, 10, 100.0),
        (D(2026, 3, 1), "A", 2, 1, 3.75, 7, 50.0), (D(2026, 4, 1), "A", 2, 0, 3.5, 5, 0.0),
        (D(2026, 5, 1), "A", 2, 0, 3.5, 5, 0.0), (D(2026, 5, 1), "B", 1, 1, None, None, 0.0)]
    assert location_trend(history.limit(0)).collect() == []


def test_merge_updates_adds_and_keeps(spark):
    history = spark.createDataFrame([
        _version("a", D(2026, 1, 1), D(2026, 1, 2), votes=99), _version("a", D(2026, 1, 2), votes=7),
        _version("new", D(2026, 1, 1), votes=3), _version("same", D(2026, 1, 1), votes=4)], HISTORY)
    # The id that the added row would get first is in use.
    used = spark.range(1).select(F.xxhash64(F.lit(0), F.lit("new"), F.lit("A"), F.lit("Dining"))).first()[0]
    listings = spark.createDataFrame([
        _listing(1, " a ", rate=4.0, votes=5), _listing(1, " a ", rate=4.0, votes=5), _listing(2, "same", votes=4),
        _listing(used, None), _listing(3, "a", None), _listing(4, "A")], LISTING_SCHEMA)
    merged = merge_feed(listings, history)
    rows = sorted(((r.listing_id, r.name, r.rate, r.votes, r.change) for r in merged.where("change != 'added'").collect()),
                  key=lambda r: r[0])
    assert [r for r in rows if r[0] != used] == [(1, " a ", 4.0, 7, "updated")] * 2 + [
        (2, "same", None, 4, "kept"), (3, "a", None, None, "kept"), (4, "A", None, None, "kept")]
    added = merged.where("change = 'added'").collect()
    assert [(r.name, r.votes) for r in added] == [("new", 3)] and added[0].listing_id not in (1, 2, 3, 4, used)
    again = merge_feed(merged.drop("change"), history)
    assert {r.change for r in again.collect()} == {"kept"}
    assert again.drop("change").exceptAll(merged.drop("change")).count() == 0 and again.count() == merged.count()


def _error_share(places) -> float:
    """The mean squared error as a share of the variance of the ratings."""
    return places.where("rate IS NOT NULL").agg(
        F.avg((F.col("rate") - F.col("expected_rate")) ** 2) / F.var_pop("rate")).first()[0]


@pytest.mark.parametrize("decides, most", [("location", 0.1), ("rest_type", 0.1), ("nothing", 1.02)])
def test_expected_ratings_learn_what_decides(spark, decides, most):
    rng = random.Random(3)
    rows = []
    for i in range(10_000):
        # Types go with locations, so that one can pass for the other.
        location, kind = int(rng.paretovariate(0.5)) % 300, 0
        kind = location % 40 if rng.random() < 0.6 else rng.randrange(40)
        level = {"location": location * 7, "rest_type": kind * 11}.get(decides, rng.randrange(40))
        rate = None if rng.random() < 0.0001 else 1 + level % 40 / 10
        rows.append(_listing(i, f"place {i}", f"L{location}", f"T{kind}", f"C{rng.randrange(3000)}", rate, 1))
    places = expected_ratings(spark.createDataFrame(rows, LISTING_SCHEMA))
    assert _error_share(places) <= most


def test_expected_rating_of_few_places(spark):
    def expected(*rates):
        rows = [_listing(i, f"p{i}", rate=r, votes=1) for i, r in enumerate(rates)]
        return {r.name: r.expected_rate for r in expected_ratings(spark.createDataFrame(rows, LISTING_SCHEMA)).collect()}

    assert expected(4.0) == {"p0": None}
    assert expected(4.0, None) == {"p0": None, "p1": 4.0}
    assert expected(4.0, 2.0) == {"p0": 2.0, "p1": 4.0}
    assert expected() == {}
    # A place's own rating changes nothing for it.
    few = [3.0, 4.0, 1.5, 2.0, 5.0, 4.5, 2.5]
    assert expected(*few)["p0"] == pytest.approx(expected(1.0, *few[1:])["p0"])
