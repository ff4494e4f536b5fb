"""Reports on places and on the feed's deliveries, against plain restatements
on small tables built here. All names, votes and ratings are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from dinestat.operators.skyline import unbeaten
from dinestat.operators.spans import held_on, month_ends
from dinestat.operators.typos import one_typo_apart
from dinestat.plans import delivery_figures as figures
from dinestat.plans import feed_reports, jobs, place_reports
from dinestat.schema import LISTING_SCHEMA, RAW_FEED_SCHEMA, RAW_FIELDS
from dinestat.streaming.arrivals import arrivals, watch_arrivals

D = dt.date


def _listing(i, name, location="A", cuisines=None, rate=None, votes=None, cost=None):
    return (i, name, location, None, cuisines, None, None, rate, votes, cost, "Dining")


def _line(day, file, line_no, load, location="A", rate="4.0", votes="10", name="x"):
    values = dict.fromkeys(RAW_FIELDS) | {"name": name, "location": location, "rate": rate, "votes": votes, "listed_in_type": "Dining"}
    loaded = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=load)
    return (f"landing/2026-{day}/{file}.csv", line_no, loaded, *[values[f] for f in RAW_FIELDS])


def test_month_ends():
    assert month_ends(D(2025, 12, 31), D(2026, 2, 1)) == [D(2025, 12, 31), D(2026, 1, 31), D(2026, 2, 28)]


def test_versions_held_on_days(spark):
    spans = [("a", D(2026, 1, 5), D(2026, 1, 10)), ("a", D(2026, 1, 10), None), ("b", D(2026, 1, 1), D(2026, 1, 2)),
             ("c", D(2026, 3, 1), None), ("d", D(2025, 1, 1), D(2025, 1, 3))]
    versions = spark.createDataFrame(spans, "key string, valid_from date, valid_to date")
    # Before the first version, on a change, the day before one, long after the last, and twice.
    days = [D(2026, 1, 9), D(2026, 1, 4), D(2026, 1, 10), D(2026, 1, 9), D(2027, 1, 1), D(2026, 1, 1)]
    got = sorted((r.day, r.key, r.valid_from) for r in held_on(versions, days).collect())
    assert got == sorted((day, k, a) for day in set(days) for k, a, b in spans if a <= day and (b is None or b > day))
    assert held_on(versions, []).collect() == []
    assert held_on(versions, [D(2026, 1, 9)]).drop("day").collect() == versions.where("key = 'a' AND valid_to IS NOT NULL").collect()


def test_pairs_one_typo_apart(spark):
    rng = random.Random(1)
    names = {"".join(rng.choice("abé\U0001f35c ") for _ in range(rng.randint(1, 5))) for _ in range(150)} | {"abba" * 90, "abba" * 89 + "abb"}

    def one_typo(a: str, b: str) -> bool:
        if len(a) > len(b):
            a, b = b, a
        if len(a) < len(b):
            return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])

    rows = [(g, n) for g in ("A", "B") for n in names if g == "A" or len(n) > 3]
    got = [tuple(r) for r in one_typo_apart(spark.createDataFrame(rows, "group string, name string")).collect()]
    want = {(g, *sorted(p)) for g in ("A", "B") for p in itertools.combinations([n for h, n in rows if h == g], 2) if one_typo(*p)}
    assert len(got) == len(set(got)) and set(got) == want and want


def test_misspelt_places(spark):
    rows = [_listing(1, "Cafe Rio", votes=5), _listing(2, "Cafe Roi ", votes=9), _listing(3, "CAFE RIO", votes=7),
            _listing(4, "Cafe Rio", "B", votes=1), _listing(5, "Bar X"), _listing(6, "Bar Y"), _listing(7, "Café Rio", votes=0),
            _listing(8, "Café Rio", votes=2)]
    got = sorted(tuple(r) for r in place_reports.misspelt_places(spark.createDataFrame(rows, LISTING_SCHEMA)).collect())
    assert got == sorted([("A", "CAFE RIO", "Cafe Roi ", 7, 9), ("A", "Bar Y", "Bar X", None, None), ("A", "Café Rio", "CAFE RIO", 2, 7)],
                         key=lambda r: tuple(r))


def test_unbeaten_rows(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.randint(0, 6), rng.randint(0, 8), rng.randint(0, 8)) for _ in range(250)]
    rows += rows[:20] + [("a", None, 99, 0), ("a", 9, None, 0), ("a", 9, 99, None), (None, 1, 1, 1)]
    got = sorted(map(tuple, unbeaten(spark.createDataFrame(rows, "g string, level long, up long, down long"), ["g"],
                                     level="level", high="up", low="down").collect()), key=str)
    full = [r for r in rows if None not in r[1:]]
    beats = lambda q, p: q[0] == p[0] and q[1] >= p[1] and q[2] >= p[2] and q[3] <= p[3] and q != p
    assert got == sorted((p for p in full if not any(beats(q, p) for q in full)), key=str)


@pytest.mark.parametrize("share", ["0.1", "0.03"])
def test_cuisine_bundles(spark, share):
    rng = random.Random(3)
    offers = [rng.sample("pqrstuv", rng.randint(0, 4)) + (["w", "x"] if rng.random() < .2 else []) for _ in range(200)]
    rows = [_listing(i, f"place {i}", cuisines=", ".join(o + o[:1]) + "," or None) for i, o in enumerate(offers)]
    places = [set(o) for o in offers if o]
    want = {}
    for size in range(2, 7):
        for wanted in itertools.combinations("pqrstuvwx", size):
            n = sum(set(wanted) <= p for p in places)
            lift = n / len(places) / math.prod(sum(c in p for p in places) / len(places) for c in wanted)
            if n * 100 >= round(float(share) * 100) * len(places) and lift > 1:
                want[", ".join(wanted)] = (size, n, pytest.approx(n / len(places)), pytest.approx(lift))
    got = place_reports.cuisine_bundles(spark.createDataFrame(rows, LISTING_SCHEMA), share).collect()
    assert {r.bundle: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def _feed(spark, lines):
    return spark.createDataFrame(lines, RAW_FEED_SCHEMA)


DELIVERIES = [
    [_line("01-05", "a", 2, 0), _line("01-05", "a", 3, 0, rate="3.0", votes="1,000"), _line("01-05", "a", 3, 0, rate="3.0", votes="1,000")],
    [_line("01-05", "b", 2, 0, location="B", votes="-"), _line("01-05", "b", 3, 0, location=None, rate="NEW", votes="7")],
    [_line("01-06", "c", 2, 5, votes="4"), _line("01-06", "c", 3, 5, location="B", rate="5/5", votes="9")],
    # Delivered again: one line went to another location, one is gone.
    [_line("01-05", "a", 2, 9, location="B", rate="2.0", votes="6")]]


def _by_location(frame):
    return {r.location: tuple(r)[1:] for r in frame.collect()}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_refreshing_step_by_step_equals_all_at_once(spark, scratch, order):
    for n, i in enumerate(order):
        got = figures.refresh_location_figures(_feed(spark, DELIVERIES[i]), scratch)
        if n == 1:  # the same delivery once more, as after a stop
            figures.refresh_location_figures(_feed(spark, DELIVERIES[i]), scratch)
    assert _by_location(got) == {"A": (1, 4.0, 4, 4), "B": (3, pytest.approx(11 / 3), 15, 7)}
    before = figures.complete_folders(spark, f"{scratch}/figures")
    again = figures.refresh_location_figures(_feed(spark, []), scratch)
    assert _by_location(again) == _by_location(got) and figures.complete_folders(spark, f"{scratch}/figures") == before


def test_a_refresh_after_a_stop_catches_up(spark, scratch):
    figures.refresh_location_figures(_feed(spark, DELIVERIES[0]), scratch)
    # Stopped after the summaries were written, before the figures were.
    figures.take_in(_feed(spark, DELIVERIES[2]), f"{scratch}/deliveries", figures.location_sums())
    got = figures.refresh_location_figures(_feed(spark, []), scratch)
    assert _by_location(got) == {"A": (3, pytest.approx(11 / 3), 1014, 338), "B": (1, 5.0, 9, 9)}


def test_only_new_deliveries_are_read(spark, scratch):
    feed = _feed(spark, sum(DELIVERIES, []))
    figures.take_in(_feed(spark, DELIVERIES[0] + DELIVERIES[2]), scratch, figures.location_sums())
    assert {r.source_file[-5:] for r in figures.new_deliveries(feed, scratch).collect()} == {"a.csv"}
    figures.take_in(_feed(spark, DELIVERIES[3]), scratch, figures.location_sums())
    assert figures.new_deliveries(feed, scratch).collect() == []


def test_vote_quantiles_are_close_enough(spark, scratch):
    rng = random.Random(4)
    lines = [_line(f"{month:02}-{day:02}", "f", n, 0, location=rng.choice("AAAB"), votes=str(int(rng.paretovariate(0.6))))
             for month in (1, 2) for day in (3, 4, 28) for n in range(2, 1500)]
    days = figures.summarise_votes(_feed(spark, lines), scratch)
    ranges = [(D(2026, 1, 4), D(2026, 2, 3)), (D(2026, 2, 4), D(2026, 2, 4)), (D(2026, 3, 1), D(2026, 3, 2))]
    got = figures.vote_quantiles(days, ranges).collect()
    assert len(got) == 4
    for r in got + figures.vote_quantiles(days).collect():
        votes = [int(v[7]) for v in lines if v[10] == r.location and r.from_day <= D.fromisoformat(v[0][8:18]) <= r.to_day]
        assert r.line_count == len(votes)
        for p, value in ((.25, r.votes_p25), (.5, r.votes_p50), (.9, r.votes_p90)):
            assert value in votes
            assert sum(v < value for v in votes) / len(votes) <= p + .02 and sum(v <= value for v in votes) / len(votes) >= p - .02
    assert {(r.from_day, r.to_day) for r in figures.vote_quantiles(days).collect()} == {
        (D(2026, 1, 1), D(2026, 1, 31)), (D(2026, 2, 1), D(2026, 2, 28))}
    # A file delivered again replaces its earlier lines.
    again = figures.summarise_votes(_feed(spark, [_line("02-04", "f", 2, 7, votes="5")]), scratch)
    assert [tuple(r) for r in figures.vote_quantiles(again, ranges[1:2]).collect()] == [(D(2026, 2, 4), D(2026, 2, 4), "A", 1, 5, 5, 5)]


def test_arrivals_in_any_batches(spark, scratch):
    lines = [_line("01-05", "a", n, 0) for n in range(2, 40)] + [_line("01-05", "b", 2, 0.99), _line("01-05", "a", 2, 1), _line("01-05", "a", 40_000, 1)]
    parts = [lines[:20] + lines[5:9], lines[20:], lines[10:30]]
    for i, part in enumerate(parts):
        _feed(spark, part).coalesce(1).write.parquet(f"{scratch}/feed/part={i}")
        if i == 1:
            watch_arrivals(spark, f"{scratch}/feed", f"{scratch}/counts", max_files_per_batch=1)
    got = watch_arrivals(spark, f"{scratch}/feed", f"{scratch}/counts", max_files_per_batch=1)
    hour = spark.sql("SELECT timestamp_seconds(unix_seconds(timestamp'2026-01-01 00:00:00Z')) AS h").first().h
    want = [(hour, 39, 2), (hour + dt.timedelta(hours=1), 2, 1)]
    assert sorted(map(tuple, got.collect())) == want == sorted(map(tuple, arrivals(spark, f"{scratch}/counts").collect()))


def test_vote_jumps_by_hand(spark):
    votes = {"01-01": 10, "01-02": 12, "01-05": 12, "01-06": 17, "01-07": 18, "01-08": 40}
    lines = [_line(day, "f", 2, 0, votes=str(v)) for day, v in votes.items()] + [_line("01-02", "f", 3, 0, votes="3")]
    got = [tuple(r) for r in feed_reports.vote_jumps(_feed(spark, lines)).collect()]
    # The change of 5 is exactly five times the mean of 2 and 0, so it is none.
    assert got == [("x", "A", D(2026, 1, 8), D(2026, 1, 7), 18, 40, 2.0)]


def test_refresh_job_takes_only_what_is_new(spark, small_dir, scratch):
    first = jobs.dashboard_refresh(spark, small_dir, scratch)
    steps = figures.complete_folders(spark, f"{scratch}/deliveries")
    assert jobs.dashboard_refresh(spark, small_dir, scratch).exceptAll(first).count() == 0
    assert steps and figures.complete_folders(spark, f"{scratch}/deliveries") == steps
    assert first.agg(F.sum("rated_count")).first()[0] > 0
