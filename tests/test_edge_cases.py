"""Known answers on hand-written listings: ties, NULL keys, zero totals,
band edges, truncated means and exact rating means. All rows are made up
for the tests."""

from __future__ import annotations

import pytest

from dinestat.operators import alike
from dinestat.plans import reports as R
from dinestat.schema import LISTING_SCHEMA

ROWS = [
    (1, "Alder", "BTM", "Cafe", "Thai, Greek", "Yes", "Yes", 4.5, 1000, 800),
    (2, "Birch", "BTM", "Diner", "Greek, Thai", "Yes", "No", 3.9, 1000, 500),
    (3, "Cedar", "BTM", "Bar", "Thai", "No", "No", 4.0, 700, 300),
    (4, "Dune", "BTM", "Bar", "Thai", "No", "No", 3.0, 101, None),
    (5, "Elm", "BTM", None, None, "No", "No", None, 99, 200),
    (6, "Alder", "Zero", "Cafe", "Thai", "Yes", "No", 3.3, 0, 100),
    (7, "Fern", "Zero", "Cafe", "Thai", "Yes", "No", 3.3, 0, 150),
    (8, "Gale", "Zero", "Cafe", "Thai", "Yes", "No", 3.3, 0, 150),
    (9, "Heath", None, "Diner", "Grill", "No", "Yes", 3.5, 500, 400),
    (10, "Iris", None, "Diner", "Grill", "Yes", "No", 2.9, 100, 400),
    (11, "Juno", "Solo", "Bar", "Bakery", "No", "No", None, 999, None),
]


def listings(spark, rows=ROWS):
    return spark.createDataFrame([r + ("Dining",) for r in rows], LISTING_SCHEMA)


@pytest.fixture(scope="module")
def df(spark):
    return listings(spark)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_counts(df):
    assert tuple(R.duplicate_summary(df).first()) == (11, 10, 1)
    assert tuple(R.location_cardinality(df).first()) == (11, 3)
    assert R.row_count(df).first()[0] == 11
    assert R.unique_names(df).first()[0] == 10


def test_bottom_three_is_ascending(df):
    rows = R.bottom_three_per_location(df).where("location = 'BTM'").orderBy("rn").collect()
    assert [r.name for r in rows] == ["Elm", "Dune", "Cedar"]
    assert [r.rn for r in rows] == [1, 2, 3]


def test_null_location_kept_by_window_dropped_by_join(df):
    assert R.location_avg_votes_window(df).count() == 11
    assert R.with_location_avg(df).count() == 9


def test_zero_total_gives_null_share(df):
    rows = by(R.vote_contribution(df).collect(), "listing_id")
    assert [rows[i].vote_contribution_pct for i in (6, 7, 8)] == [None, None, None]
    assert rows[1].vote_contribution_pct == 34.48  # 1000 / 2900


def test_tie_goes_to_lower_id(df):
    top = by(R.top_listing_per_location(df).collect(), "location")
    assert top["BTM"].name == "Alder"


def test_truncated_means(df):
    votes = {r.location: r.avg_votes for r in R.avg_votes_by_location(df).collect()}
    assert votes == {"BTM": 580, "Zero": 0, "Solo": 999, None: 300}
    cost = {r.location: r.avg_cost for r in R.avg_cost_by_location(df).collect()}
    assert cost == {"BTM": 450, "Zero": 133, "Solo": None, None: 400}


def test_tied_winners_and_whole_cuisines(df):
    types = {(r.location, r.rest_type) for r in R.top_type_per_location(df).collect()}
    assert {t for loc, t in types if loc == "BTM"} == {"Cafe", "Diner"}
    cuisines = {r.cuisines for r in R.top_cuisine(df).collect() if r.location == "BTM"}
    assert cuisines == {"Thai, Greek", "Greek, Thai"}


def test_distinct_extremes(df):
    assert sorted(r.listing_id for r in R.highest_votes(df).collect()) == [1, 2]
    assert [r.listing_id for r in R.second_highest_votes(df).collect()] == [11]


def test_vote_band_edges(df):
    bands = {r.votes: r.vote_category for r in R.vote_bands(df).collect()}
    assert bands[99] == "Low" and bands[100] == "Medium"
    assert bands[500] == "High" and bands[999] == "High" and bands[1000] == "Very High"


def test_online_share_rounding(df):
    assert R.online_order_share(df).first()[0] == 54.55


def test_exact_rating_mean(df):
    zero = by(R.outperformer_share(df).collect(), "location")["Zero"]
    assert zero.above_average_restaurants == 0


def test_cohort_gap_needs_both_cohorts(df):
    rows = R.online_vote_gap(df).collect()
    assert [(r.location, r.online_avg_votes, r.offline_avg_votes, r.vote_difference) for r in rows] == [
        ("BTM", 1000.0, 300.0, 700.0)]


def test_dashboard_truncated_cut(df):
    rows = R.performance_dashboard(df).collect()
    assert len(rows) == 9
    cedar = by(rows, "name")["Cedar"]
    assert cedar.location_rank == 3
    assert cedar.location_avg_rating == 3.85 and cedar.location_avg_votes == 700
    assert cedar.vote_contribution_pct == 24.99
    assert cedar.performance_segment == "Star Performer"
    assert cedar.rating_difference == 0.15 and cedar.vote_difference == 0


def test_empty_table(spark):
    empty = listings(spark, [])
    assert R.row_count(empty).first()[0] == 0
    assert R.online_order_share(empty).first()[0] is None
    assert R.unique_names(empty).first()[0] == 0
    assert {r.null_count for r in R.column_profile(empty).collect()} == {0}
    assert R.performance_dashboard(empty).count() == 0
    assert R.global_vote_ranks(empty).count() == 0
    assert R.votes_above_overall(empty).count() == 0


def test_one_row(spark):
    one = listings(spark, [ROWS[0]])
    row = R.performance_dashboard(one).first()
    assert (row.location_rank, row.vote_contribution_pct, row.rating_difference) == (1, 100.0, 0.0)
    assert R.second_highest_votes(one).count() == 0


def test_all_votes_equal_has_no_second_value(spark):
    same = listings(spark, [r[:8] + (5,) + r[9:] for r in ROWS])
    assert R.second_highest_votes(same).count() == 0
    assert R.highest_votes(same).count() == 11


def test_no_benchmark_location(spark):
    rows = [r for r in ROWS if r[2] != "BTM"]
    assert R.above_btm_average(listings(spark, rows)).count() == 0


def test_null_votes_fall_to_the_last_label(spark):
    rows = [(12, None, "BTM", "Bar", "Thai", None, "No", 4.6, None, 300)]
    df = listings(spark, ROWS + rows)
    assert by(R.vote_bands(df).collect(), "listing_id")[12].vote_category == "Very High"
    seg = by(R.performance_segments(df).collect(), "listing_id")[12]
    assert seg.performance_segment == "Underperformer"
    # A NULL name is no distinct name but is a duplicate; a NULL flag stays
    # in the online share's denominator and joins neither cohort.
    assert tuple(R.duplicate_summary(df).first()) == (12, 10, 2)
    assert R.online_order_share(df).first()[0] == 50.0
    gap = R.online_vote_gap(df).collect()
    assert [(r.online_avg_votes, r.offline_avg_votes) for r in gap] == [(1000.0, 300.0)]


def test_ranks_and_gaps(df):
    ranks = by(R.global_vote_ranks(df).collect(), "listing_id")
    assert (ranks[1].rank_no, ranks[2].rank_no, ranks[2].row_number_no) == (1, 1, 2)
    assert (ranks[11].rank_no, ranks[11].dense_rank_no) == (3, 2)
    gaps = by(R.gap_to_previous(df).collect(), "listing_id")
    assert gaps[1].previous_votes is None
    assert (gaps[2].previous_votes, gaps[2].vote_difference) == (1000, 0)
    assert (gaps[3].previous_votes, gaps[3].vote_difference) == (1000, -300)


def test_gaps_with_many_copies_of_the_first_listing(spark):
    # Made-up rows: listing 1 is delivered 40 times at the top of its
    # location, listing 2 twice and listing 3 (tied with 2) once.
    rows = [ROWS[0]] * 40 + [ROWS[1][:8] + (700, 500)] * 2 + [ROWS[2]]
    key = lambda t: (t[0], t[1] is not None, t[1] or 0)
    got = sorted(((r.listing_id, r.previous_votes) for r in R.gap_to_previous(listings(spark, rows)).collect()),
                 key=key)
    # In votes order then id: the first copy of listing 1 has no row above
    # it, every later row follows a row with its own votes, except the
    # first copy of listing 2, which follows listing 1's 1000 votes.
    want = sorted([(1, None)] + [(1, 1000)] * 39 + [(2, 1000), (2, 700), (3, 700)], key=key)
    assert got == want


def test_global_ranks_with_many_copies(spark):
    # Made-up rows: listing 2 is delivered 60 times, tied in votes with listing 1.
    rows = [ROWS[0]] + [ROWS[1]] * 60 + [ROWS[2]]
    got = R.global_vote_ranks(listings(spark, rows)).collect()
    assert sorted(r.row_number_no for r in got) == list(range(1, 63))
    by_id = {}
    for r in got:
        by_id.setdefault(r.listing_id, set()).add((r.rank_no, r.dense_rank_no))
    assert by_id == {1: {(1, 1)}, 2: {(1, 1)}, 3: {(62, 2)}}
    assert [r.row_number_no for r in got if r.listing_id == 1] == [1]


def test_cost_bands(df):
    got = [tuple(r) for r in R.cost_bands(df).collect()]
    assert got == [("Under 300", 4, 3, 3.3, 24), ("300-599", 4, 4, 3.575, 575),
                   ("600-999", 1, 1, 4.5, 1000), ("Unknown", 2, 1, 3.0, 550)]


def test_cost_band_edges(spark):
    costs = [0, 299, 300, 599, 600, 999, 1000, 1999, 2000, 50000, None]
    rows = [(i, "P", "L", "Cafe", "Thai", "No", "No", None, None, c) for i, c in enumerate(costs)]
    got = {r.cost_band: r.restaurants for r in R.cost_bands(listings(spark, rows)).collect()}
    assert got == {"Under 300": 2, "300-599": 2, "600-999": 2, "1000-1999": 2,
                   "2000 and above": 2, "Unknown": 1}
    assert all(r.avg_rating is None and r.avg_votes is None
               for r in R.cost_bands(listings(spark, rows)).collect())


def test_cuisine_counts(df):
    got = {r.cuisine: tuple(r)[1:] for r in R.cuisine_counts(df).collect()}
    # Thai: ids 1-4 and 6-8; Greek: ids 1-2; Grill: ids 9-10; Bakery: id 11.
    assert got == {"Thai": (7, 7, 253 / 70, 400), "Greek": (2, 2, 4.2, 1000),
                   "Grill": (2, 2, 3.2, 300), "Bakery": (1, 0, None, 999)}


def test_cuisine_pieces_trimmed_and_counted_once(spark):
    rows = [(1, "P", "L", "Cafe", " Thai ,Thai, ,Greek", "No", "No", 4.0, 10, 100),
            (2, "Q", "L", "Cafe", "", "No", "No", 3.0, 20, 100)]
    got = [tuple(r) for r in R.cuisine_counts(listings(spark, rows)).collect()]
    assert got == [("Greek", 1, 1, 4.0, 10), ("Thai", 1, 1, 4.0, 10)]


# Worked out by hand from ROWS, as the first columns of each report.
KNOWN = {
    "total_restaurants": [(11,)],
    "count_by_location": [("BTM", 5), ("Zero", 3), (None, 2), ("Solo", 1)],
    "top_locations_by_count": [("BTM", 5), ("Zero", 3), (None, 2), ("Solo", 1)],
    "location_market_share": [("BTM", 5, 45.45), ("Zero", 3, 27.27), (None, 2, 18.18), ("Solo", 1, 9.09)],
    "max_votes_by_location": [("BTM", 1000), ("Solo", 999), (None, 500), ("Zero", 0)],
    "top_locations_by_votes": [("BTM", 2900), ("Solo", 999), (None, 600), ("Zero", 0)],
    "location_engagement": [("BTM", 5, 2900, 580), ("Solo", 1, 999, 999), (None, 2, 600, 300), ("Zero", 3, 0, 0)],
    "service_counts": [(None, 1, 1), ("BTM", 2, 1), ("Solo", 0, 0), ("Zero", 3, 0)],
    "online_adoption": [("Zero", 3, 3, 100.0), (None, 2, 1, 50.0), ("BTM", 5, 2, 40.0), ("Solo", 1, 0, 0.0)],
    "type_averages": [("Cafe", 3.6, 250), ("Bar", 3.5, 400), ("Diner", 103 / 30, 533)],
    "online_over_booking": [("BTM",), ("Zero",)],
    "online_low_rated": [("Zero",)],
    "rating_above_overall": [(1,), (2,), (3,)],
    "best_listing_per_name": [(1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Dune"), (5, "Elm"), (7, "Fern"), (8, "Gale"),
                              (9, "Heath"), (10, "Iris"), (11, "Juno")],
    "above_location_avg_window": [(1, "Alder", "BTM", 1000, 580, 420), (2, "Birch", "BTM", 1000, 580, 420),
                                  (3, "Cedar", "BTM", 700, 580, 120), (9, "Heath", None, 500, 300, 200)],
    "locations_with_both_services": [("BTM",), (None,)],
    "gap_to_type_avg": [(1, "Alder", "Cafe", 1000, 250, 750), (2, "Birch", "Diner", 1000, 533, 467),
                        (3, "Cedar", "Bar", 700, 600, 100), (4, "Dune", "Bar", 101, 600, -499),
                        (6, "Alder", "Cafe", 0, 250, -250), (7, "Fern", "Cafe", 0, 250, -250), (8, "Gale", "Cafe", 0, 250, -250),
                        (9, "Heath", "Diner", 500, 533, -33), (10, "Iris", "Diner", 100, 533, -433), (11, "Juno", "Bar", 999, 600, 399)],
    "dominant_type": [(None, "Diner", 600, 600, 100.0), ("Solo", "Bar", 999, 999, 100.0)],
    "above_location_and_type": [(1,), (2,), (3,)],
    "locations_above_overall": [("BTM", 580), ("Solo", 999)],
    "top_rated_locations": [("BTM", 3.85), ("Zero", 3.3), (None, 3.2)],
    "best_log_score": [(1, "Alder", "BTM"), (6, "Alder", "Zero"), (9, "Heath", None)],
    "rating_bands": [(1, "Alder", 4.5, "Excellent"), (2, "Birch", 3.9, "Good"), (3, "Cedar", 4.0, "Very Good"),
                     (4, "Dune", 3.0, "Average"), (6, "Alder", 3.3, "Average"), (7, "Fern", 3.3, "Average"),
                     (8, "Gale", 3.3, "Average"), (9, "Heath", 3.5, "Good"), (10, "Iris", 2.9, "Poor")],
    "booking_adoption": [("BTM", 20.0), ("Zero", 0.0), (None, 50.0), ("Solo", 0.0)],
    "above_both_location_avgs": [(1,), (2,), (9,)],
    "outperformer_share": [(None, 2, 1, 50.0), ("BTM", 4, 3, 75.0), ("Zero", 3, 0, 0.0)],
}


@pytest.mark.parametrize("name", KNOWN)
def test_known_answers(df, name):
    want = KNOWN[name]
    got = [tuple(r)[:len(want[0])] for r in getattr(R, name)(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_location_cost_value(df):
    got = {(r.location, r.cost_band): tuple(r)[2:] for r in R.location_cost_value(df).collect()}
    assert got["BTM", "300-599"] == (2, 2, 3.95, 1)      # Birch and Cedar
    assert got[None, "300-599"] == (2, 2, 3.2, 2)
    assert got["BTM", "under 300"] == (1, 0, None, None)
    assert got["Zero", "under 300"] == (3, 3, 3.3, 1)
    assert got["BTM", "unknown"] == (1, 1, 3.0, 1) and got["Solo", "unknown"] == (1, 0, None, None)
    assert sum(v[0] for v in got.values()) == 11


def test_listed_type_summary(df):
    row = R.listed_type_summary(df).first()
    assert tuple(row) == ("Dining", 11, 100.0, 9, 317 / 90, 409, 333, 54.55, 18.18)


def test_a_place_is_one_row_however_it_is_spelled(spark):
    rows = [
        (1, "Café Elm", "North", "Cafe", "Thai", "Yes", "No", 4.0, 50, 300, "Dining"),
        (1, "Café Elm", "North", "Cafe", "Thai", "Yes", "No", 4.0, 50, 300, "Dining"),
        (2, " CAFE\u0301 ELM", "north ", "Bar", "Greek", "No", "No", 3.0, 50, 200, "Buffet"),  # the accent apart
        (3, "café elm", "North", "Bar", None, "No", "No", 5.0, None, 200, None),
        (4, "Café Elm", "South", "Bar", None, "No", "No", None, None, None, None),  # another branch
        (5, " ", "South", "Bar", None, "No", "No", None, 9, None, None),
        (6, "Elm", None, "Bar", None, "No", "No", None, 9, None, None),
    ]
    places = by(R.place_directory(spark.createDataFrame(rows, LISTING_SCHEMA)).collect(), "location")
    north, south = places["North"], places["South"]
    assert len(places) == 2
    assert (north.name, north.delivered_rows, north.listings, north.listed_types) == ("Café Elm", 4, 3, ["Buffet", "Dining"])
    assert (north.rest_type, north.votes, north.rate) == ("Cafe", 50, 4.0)
    assert (south.delivered_rows, south.listings, south.listed_types, south.votes) == (1, 1, [], None)


def test_similar_places(spark, monkeypatch):
    rows = [
        (1, "Ash", "North", None, "Thai, Greek", None, None, 4.0, 5, None, None),
        (2, "Bay", "north", None, "Greek,Thai, ", None, None, 3.0, 5, None, None),
        (3, "Cob", "North", None, "Thai", None, None, None, 9, None, None),
        (4, "Dee", "North", None, "Thai, Thai", None, None, 4.5, None, None, None),
        (5, "Elm", "North", None, None, None, None, 5.0, 9, None, None),
        (6, "Fir", "North", None, "Grill", None, None, 5.0, 9, None, None),
        (7, "Gum", "South", None, "Thai", None, None, 5.0, 9, None, None),
    ]
    want = [("Ash", 1, "Bay", 1.0), ("Ash", 2, "Dee", 0.5), ("Ash", 3, "Cob", 0.5), ("Bay", 1, "Ash", 1.0), ("Bay", 2, "Dee", 0.5),
            ("Bay", 3, "Cob", 0.5), ("Cob", 1, "Dee", 1.0), ("Cob", 2, "Ash", 0.5), ("Cob", 3, "Bay", 0.5), ("Dee", 1, "Cob", 1.0),
            ("Dee", 2, "Ash", 0.5), ("Dee", 3, "Bay", 0.5)]
    for part_rows in (4096, 2):  # a location in one part and in several
        monkeypatch.setattr(alike, "PART_ROWS", part_rows)
        got = R.similar_restaurants(spark.createDataFrame(rows, LISTING_SCHEMA)).collect()
        assert sorted((r.name, r.position, r.similar_name, r.similarity) for r in got) == want
        assert {r.similar_votes for r in got if r.similar_name == "Dee"} == {None}


def test_weighted_scores(df):
    # 60 points for a rating of 5 and 40 for the most votes.
    scores = {r.listing_id: r.performance_score for r in R.weighted_score(df).collect()}
    assert scores == pytest.approx({1: 94.0, 2: 86.8, 3: 76.0, 4: 40.04, 6: 39.6, 7: 39.6, 8: 39.6, 9: 62.0, 10: 38.8})


def test_rating_and_votes_that_disagree(spark):
    # Votes 10, 20, 30 and 1000: the first quarter ends at 17.5, the mean is 265.
    rows = [(1, "Ash", "X", None, None, None, None, 4.8, 10, None), (2, "Bay", "X", None, None, None, None, 4.0, 20, None),
            (3, "Cob", "X", None, None, None, None, 3.0, 30, None), (4, "Dee", "X", None, None, None, None, 3.4, 1000, None)]
    small = listings(spark, rows)
    assert [r.name for r in R.high_rating_low_votes(small).collect()] == ["Ash"]
    assert [r.name for r in R.high_votes_low_rating(small).collect()] == ["Dee"]


def test_scan_and_preview(df):
    assert sorted(map(tuple, R.listing_scan(df).collect()), key=str) == sorted((r + ("Dining",) for r in ROWS), key=str)
    assert [r.listing_id for r in R.preview_rows(df).collect()] == [1, 2, 3, 4, 5]


def test_dense_locations(spark):
    rows = [(i, "x", "Big" if i < 501 else "Even") + (None,) * 7 for i in range(1001)]
    got = [tuple(r) for r in R.dense_locations(listings(spark, rows)).collect()]
    assert got == [("Big", 501)]


def test_types_above_overall(df):
    # Overall 28.4 / 8 = 3.55 and 3401 / 8 = 425 votes. Cafes: 14.4 / 4 = 3.6 but 250 votes. Bars: 3.5.
    # Diners: 10.3 / 3 = 3.43. With a rated bar of 4.9 and 2,000 votes, bars have 11.9 / 3 = 3.97 and 933 votes.
    assert R.types_above_overall(df).collect() == []
    more = df.union(df.sparkSession.createDataFrame(
        [(12, "Kelp", "Solo", "Bar", None, None, None, 4.9, 2000, None, "Dining")], LISTING_SCHEMA))
    assert [(r.rest_type, round(r.avg_rating, 6), r.avg_votes) for r in R.types_above_overall(more).collect()] == [
        ("Bar", round(11.9 / 3, 6), 933)]


def test_location_counts_on_rows(df):
    got = {r.listing_id: r.restaurant_count for r in R.with_location_count(df).collect()}
    assert got == {1: 5, 2: 5, 3: 5, 4: 5, 5: 5, 6: 3, 7: 3, 8: 3, 11: 1}


def test_rows_in_locations_with_most_votes(spark):
    votes = {"a": 60, "b": 50, "c": 40, "d": 30, "e": 20, "f": 10}
    rows = [(i, loc, loc) + (None,) * 5 + (v, None) for i, (loc, v) in enumerate(votes.items())] + [
        (9, "second", "f", None, None, None, None, None, 15, None)]  # f now has 25, more than e
    assert sorted(r.name for r in R.rows_in_top_vote_locations(listings(spark, rows)).collect()) == ["a", "b", "c", "d", "f", "second"]


def test_leaderboard_counts_copies_of_a_row_once_each(df):
    copies = df.union(df.where("listing_id IN (1, 3)"))
    rows = R.location_leaderboard(copies).where("location = 'BTM'").collect()
    got = sorted((r.listing_id, r.location_rank, r.difference_from_previous is None, r.difference_from_previous or 0) for r in rows)
    assert got == [(1, 1, False, 0), (1, 1, True, 0), (2, 1, False, 0), (3, 4, False, -300), (3, 4, False, 0),
                   (4, 6, False, -599), (5, 7, False, -2)]
