"""Properties on generated listings: distributed ranks and neighbours equal
Spark's own window functions, repartitioning changes nothing, shares add
up, and cost bands and cuisine counts equal a count in plain Python.
Generated rows are small and full of ties and NULLs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dinestat.plans import reports as R
from dinestat.schema import LISTING_SCHEMA

row = st.tuples(
    st.sampled_from(["Ash", "Bay", None]),
    st.sampled_from(["BTM", "North", None]),
    st.sampled_from(["Bar", "Cafe", None]),
    st.sampled_from(["Yes", "No", None]),
    st.one_of(st.none(), st.integers(20, 50).map(lambda t: t / 10)),
    st.one_of(st.none(), st.sampled_from([0, 0, 5, 10, 10, 999, 1000])),
)
tables = st.lists(st.tuples(st.integers(1, 30), row), min_size=0, max_size=40)
SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def build(spark, rows):
    # Rows sharing an id are made identical copies, as the listings promise.
    first = {}
    for i, r in rows:
        first.setdefault(i, r)
    data = [(i, n, loc, t, "Thai", flag, "No", rate, votes, 100, "Dining")
            for i, _ in rows for (n, loc, t, flag, rate, votes) in [first[i]]]
    return spark.createDataFrame(data, LISTING_SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=tables)
def test_global_ranks_equal_native_windows(spark, rows):
    df = build(spark, rows)
    w = Window.orderBy(F.col("votes").desc_nulls_last())
    native = df.select(
        "listing_id", "name", "votes",
        F.rank().over(w).cast("long").alias("rank_no"),
        F.dense_rank().over(w).cast("long").alias("dense_rank_no"),
        F.row_number().over(w.orderBy(F.col("votes").desc_nulls_last(), "listing_id"))
        .cast("long").alias("row_number_no"))
    assert bag(R.global_vote_ranks(df)) == bag(native)


@SETTINGS
@given(rows=tables)
def test_gaps_equal_native_lag(spark, rows):
    df = build(spark, rows)
    w = Window.partitionBy("location").orderBy(F.col("votes").desc_nulls_last(), "listing_id")
    prev = F.lag("votes").over(w)
    native = df.select("listing_id", "name", "location", "votes", prev.alias("previous_votes"),
                       (F.col("votes") - prev).alias("vote_difference"))
    assert bag(R.gap_to_previous(df)) == bag(native)


@SETTINGS
@given(rows=tables)
def test_leaderboard_rank_equals_native_rank(spark, rows):
    df = build(spark, rows)
    w = Window.partitionBy("location").orderBy(F.col("votes").desc_nulls_last())
    native = df.select("listing_id", F.rank().over(w).cast("long").alias("r"))
    ours = R.location_leaderboard(df).select("listing_id", F.col("location_rank").alias("r"))
    assert bag(ours) == bag(native)


@SETTINGS
@given(rows=tables)
def test_repartitioning_changes_nothing(spark, rows):
    df = build(spark, rows)
    spread = df.repartition(5)
    for report in (R.performance_dashboard, R.vote_concentration, R.top3_by_score,
                   R.location_standouts, R.dense_low_rated):
        assert bag(report(df)) == bag(report(spread))


@SETTINGS
@given(rows=tables)
def test_window_and_join_forms_agree(spark, rows):
    df = build(spark, rows)
    window_form = R.location_avg_votes_window(df).where(F.col("location").isNotNull())
    assert bag(window_form) == bag(R.with_location_avg(df))
    assert bag(R.above_own_location(df)) == bag(R.above_location_avg_join(df))


@SETTINGS
@given(rows=tables)
def test_segment_counts_add_up(spark, rows):
    df = build(spark, rows)
    total = sum(r.restaurant_count for r in R.segment_shares(df).collect())
    assert total == df.where(F.col("rate").isNotNull()).count()


priced_row = st.tuples(
    st.one_of(st.none(), st.sampled_from([0, 299, 300, 650, 1000, 1999, 2000, 4500])),
    st.one_of(st.none(), st.sampled_from(["Thai", "Thai, Greek", " Greek ,Thai,Thai", "", " , Cafe"])),
    st.one_of(st.none(), st.integers(20, 50).map(lambda t: t / 10)),
    st.one_of(st.none(), st.sampled_from([0, 5, 10, 999, 1000])),
)


def _expected(groups):
    out = {}
    for key, members in groups.items():
        rates = [r for r, _ in members if r is not None]
        votes = [v for _, v in members if v is not None]
        out[key] = (len(members), len(rates),
                    sum(round(r * 10) for r in rates) / (10 * len(rates)) if rates else None,
                    sum(votes) // len(votes) if votes else None)
    return out


def _cost_band(cost):
    if cost is None:
        return "Unknown"
    for edge, label in zip(R.COST_BAND_EDGES, R.COST_BAND_LABELS):
        if cost < edge:
            return label
    return R.COST_BAND_LABELS[-1]


@SETTINGS
@given(rows=st.lists(priced_row, min_size=0, max_size=40))
def test_cost_bands_and_cuisines_equal_brute_force(spark, rows):
    data = [(i, "P", "L", "Cafe", cuisines, "No", "No", rate, votes, cost, "Dining")
            for i, (cost, cuisines, rate, votes) in enumerate(rows)]
    df = spark.createDataFrame(data, LISTING_SCHEMA)
    bands, cuisines = {}, {}
    for cost, text, rate, votes in rows:
        bands.setdefault(_cost_band(cost), []).append((rate, votes))
        for piece in {p.strip(" ") for p in (text or "").split(",")} - {""}:
            cuisines.setdefault(piece, []).append((rate, votes))
    assert {r.cost_band: tuple(r)[1:] for r in R.cost_bands(df).collect()} == _expected(bands)
    assert {r.cuisine: tuple(r)[1:] for r in R.cuisine_counts(df).collect()} == _expected(cuisines)
