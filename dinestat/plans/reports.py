"""The listing analyses, each a function of the typed listings DataFrame.

Conventions shared by every report:

* One row is one listing; repeated rows count every time.
* A NULL group key is a group of its own, except where a report joins on
  the key and says it drops NULL keys.
* Text compares exactly: case, blanks and Unicode forms distinguish values.
* Integer means truncate toward zero; rating means are exact (whole tenths
  divided once); percentages are ``100 * part / whole``, NULL for a zero
  or NULL whole, and "rounded" means two places, halves away from zero.
* "Rated" reports keep rows with a rating only, for every count, sum and
  mean they compute.
* Row-level results are not globally sorted (a sort of every row is a
  full range shuffle); small grouped results are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import (above_mean, below_mean, imean, imean_of, pct, pct2,
                                  rmean, round_ratio, tenths)
from ..functions.parsing import matching_text
from ..operators.alike import most_alike
from ..operators.groups import (dominant_category, flag_count, flag_stats, group_summary, leading_categories,
                                rows_in_top_groups, top_groups)
from ..operators.joins import attach, materialize
from ..operators.peers import above_peers, baseline, share_of_total, with_group_stats
from ..operators.profile import column_profile as _column_profile
from ..operators.profile import profile
from ..operators.ranking import (concentration, global_ranks, leaderboard, rows_at_nth_highest,
                                 top_n_per_group, value_histogram, with_neighbours)
from ..operators.segments import (band, cohort_means, log_score, percentile_thresholds,
                                  quadrant)
from ..operators.segments import weighted_score as weighted_score_expr
from ..schema import LISTING_COLUMNS

# Per-location tables are joined back with attach(), which broadcasts them
# only after measuring them: nothing bounds the number of locations.
LOCATION = ["location"]

SEGMENT_LABELS = ("Star Performer", "High Rated - Low Reach",
                  "High Reach - Low Rated", "Underperformer")
VOTE_BAND_EDGES = (100, 500, 1000)
VOTE_BAND_LABELS = ("Low", "Medium", "High", "Very High")
RATING_BAND_EDGES = (4.5, 4.0, 3.5, 3.0)
RATING_BAND_LABELS = ("Excellent", "Very Good", "Good", "Average", "Poor")
# Approximate cost for two: upper edges of the price bands and their labels,
# cheapest first; listings without a cost form the "Unknown" band.
COST_BAND_EDGES = (300, 600, 1000, 2000)
COST_BAND_LABELS = ("Under 300", "300-599", "600-999", "1000-1999", "2000 and above")
UNKNOWN_COST = "Unknown"


def rated(listings: DataFrame) -> DataFrame:
    """Listings with a rating; the filter reaches the Parquet scan."""
    return listings.where(F.col("rate").isNotNull())


def _votes_desc():
    return F.col("votes").desc_nulls_last()


def _group_order(value: str):
    return [F.col(value).desc_nulls_last(), F.col("location").asc_nulls_first()]


# --- inspection and data quality ------------------------------------------

def listing_scan(listings: DataFrame) -> DataFrame:
    return listings


def row_count(listings: DataFrame) -> DataFrame:
    return listings.agg(F.count("*").alias("total_rows"))


def total_restaurants(listings: DataFrame) -> DataFrame:
    return listings.agg(F.count("*").alias("total_restaurants"))


def preview_rows(listings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the lowest ids (a bounded top-k, no full sort)."""
    return listings.orderBy("listing_id").limit(n)


def column_profile(listings: DataFrame) -> DataFrame:
    return _column_profile(listings)


def unique_names(listings: DataFrame) -> DataFrame:
    return listings.agg(F.count_distinct("name").alias("unique_restaurants"))


def duplicate_summary(listings: DataFrame) -> DataFrame:
    return profile(listings, "name", rows_name="total_records",
                   distinct_name="unique_restaurants", duplicates_name="duplicate_records")


def location_cardinality(listings: DataFrame) -> DataFrame:
    """``total_locations`` is, as in the original report, the row count."""
    return profile(listings, "location", rows_name="total_locations",
                   distinct_name="unique_locations")


# --- grouped aggregates ----------------------------------------------------

def count_by_location(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location").agg(F.count("*").alias("restaurant_count"))
            .orderBy(F.col("restaurant_count").desc(), F.col("location").asc_nulls_first()))


def top_locations_by_count(listings: DataFrame, n: int = 10) -> DataFrame:
    return top_groups(listings, LOCATION, "restaurant_count", F.count("*"), n)


def location_market_share(listings: DataFrame, n: int = 10) -> DataFrame:
    """Top locations by rows, each with its rounded share of all rows; the
    total covers every group (a window over the small grouped result)."""
    counts = listings.groupBy("location").agg(F.count("*").alias("restaurant_count"))
    shares = counts.withColumn(
        "market_share_percent",
        pct2("restaurant_count", F.sum("restaurant_count").over(Window.partitionBy())))
    return shares.orderBy(*_group_order("restaurant_count")).limit(n)


def dense_locations(listings: DataFrame, min_rows: int = 500) -> DataFrame:
    return (listings.groupBy("location").agg(F.count("*").alias("restaurant_count"))
            .where(F.col("restaurant_count") > min_rows)
            .orderBy(*_group_order("restaurant_count")))


def avg_votes_by_location(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location").agg(imean_of("votes").alias("avg_votes"))
            .orderBy(*_group_order("avg_votes")))


def max_votes_by_location(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location").agg(F.max("votes").alias("maximum_votes"))
            .orderBy(*_group_order("maximum_votes")))


def avg_cost_by_location(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location").agg(imean_of("approx_cost").alias("avg_cost"))
            .orderBy(*_group_order("avg_cost")))


def top_locations_by_votes(listings: DataFrame, n: int = 10) -> DataFrame:
    return top_groups(listings, LOCATION, "total_votes", F.sum("votes"), n)


def location_engagement(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location").agg(
        F.count("*").alias("restaurants"),
        F.sum("votes").alias("total_votes"),
        imean_of("votes").alias("avg_votes"),
    ).orderBy(*_group_order("total_votes")))


def _type_means(listings: DataFrame) -> DataFrame:
    return rated(listings).groupBy("rest_type").agg(
        F.sum(tenths("rate")).alias("_t"), F.count("rate").alias("_n"),
        F.sum("votes").alias("_vs"), F.count("votes").alias("_vn"))


def type_averages(listings: DataFrame) -> DataFrame:
    return (_type_means(listings)
            .select("rest_type", rmean("_t", "_n").alias("avg_rating"),
                    imean("_vs", "_vn").alias("avg_votes"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("rest_type").asc_nulls_first()))


def types_above_overall(listings: DataFrame) -> DataFrame:
    """Types above both overall means of rated rows (each row weighted once);
    the rating test is exact, the vote test compares truncated means."""
    r = rated(listings)
    overall = r.agg(F.struct(F.sum(tenths("rate")).alias("t"), F.count("rate").alias("n"),
                             imean_of("votes").alias("v")).alias("o")).scalar()
    g = _type_means(listings)
    return (g.where(above_mean("_t", "_n", overall.getField("t"), overall.getField("n"))
                    & (imean("_vs", "_vn") > overall.getField("v")))
            .select("rest_type", rmean("_t", "_n").alias("avg_rating"),
                    imean("_vs", "_vn").alias("avg_votes"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("rest_type").asc_nulls_first()))


# --- peer comparisons --------------------------------------------------------

def with_location_count(listings: DataFrame) -> DataFrame:
    out = with_group_stats(listings, LOCATION, {"restaurant_count": F.count("*")},
                           null_keys="drop")
    return out.select("listing_id", "name", "location", "votes", "restaurant_count")


def with_location_avg(listings: DataFrame) -> DataFrame:
    out = with_group_stats(listings, LOCATION, {"avg_votes": imean_of("votes")},
                           null_keys="drop")
    return out.select("listing_id", "name", "location", "votes", "avg_votes")


def above_location_avg_join(listings: DataFrame) -> DataFrame:
    return with_location_avg(listings).where(F.col("votes") > F.col("avg_votes"))


def above_own_location(listings: DataFrame) -> DataFrame:
    """The same question as ``above_location_avg_join``, asked again in the
    original analysis; it shares the implementation."""
    return above_location_avg_join(listings)


def location_avg_votes_window(listings: DataFrame) -> DataFrame:
    out = with_group_stats(listings, LOCATION, {"avg_votes": imean_of("votes")},
                           null_keys="keep")
    return out.select("listing_id", "name", "location", "votes", "avg_votes")


def above_location_avg_window(listings: DataFrame) -> DataFrame:
    out = with_group_stats(listings, LOCATION, {"location_avg_votes": imean_of("votes")},
                           null_keys="keep")
    return (out.where(F.col("votes") > F.col("location_avg_votes"))
            .select("listing_id", "name", "location", "votes", "location_avg_votes",
                    (F.col("votes") - F.col("location_avg_votes")).alias("difference")))


def vote_contribution(listings: DataFrame) -> DataFrame:
    out = share_of_total(listings, "votes", LOCATION, share_name="vote_contribution_pct",
                         total_name="location_total_votes")
    return out.select("listing_id", "name", "location", "votes", "location_total_votes",
                      "vote_contribution_pct")


def gap_to_type_avg(listings: DataFrame) -> DataFrame:
    out = with_group_stats(listings, ["rest_type"], {"avg_votes": imean_of("votes")},
                           null_keys="drop")
    return out.select("listing_id", "name", "rest_type", "votes", "avg_votes",
                      (F.col("votes") - F.col("avg_votes")).alias("difference"))


def above_location_and_type(listings: DataFrame) -> DataFrame:
    """Each mean covers all rows of its key, whatever the other key holds;
    rows missing either key are dropped afterwards."""
    return above_peers(listings, "votes", {"location": "avg_location_votes", "rest_type": "avg_type_votes"}).select(
        "listing_id", "name", "location", "rest_type", "votes", "avg_location_votes", "avg_type_votes")


# --- services ----------------------------------------------------------------

def locations_with_both_services(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location")
            .agg(flag_count("online_order").alias("_o"), flag_count("book_table").alias("_b"))
            .where((F.col("_o") > 0) & (F.col("_b") > 0)).select("location")
            .orderBy(F.col("location").asc_nulls_first()))


def service_counts(listings: DataFrame) -> DataFrame:
    counts = flag_stats(listings, LOCATION, {"online_order_restaurants": "online_order",
                                             "table_booking_restaurants": "book_table"})
    return counts.drop("rows").orderBy(F.col("location").asc_nulls_first())


def online_over_booking(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location").agg(
        flag_count("online_order").alias("online_count"),
        flag_count("book_table").alias("booking_count"))
        .where(F.col("online_count") > F.col("booking_count"))
        .orderBy(F.col("location").asc_nulls_first()))


def online_order_share(listings: DataFrame) -> DataFrame:
    return listings.agg(pct2(flag_count("online_order"), F.count("*"))
                        .alias("online_order_percentage"))


def online_adoption(listings: DataFrame) -> DataFrame:
    g = listings.groupBy("location").agg(
        F.count("*").alias("total_restaurants"),
        flag_count("online_order").alias("online_restaurants"))
    return (g.withColumn("online_adoption_pct", pct2("online_restaurants", "total_restaurants"))
            .orderBy(*_group_order("online_adoption_pct")))


def booking_adoption(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("location")
            .agg(pct2(flag_count("book_table"), F.count("*")).alias("table_booking_pct"))
            .orderBy(*_group_order("table_booking_pct")))


def online_low_rated(listings: DataFrame, min_online_pct: int = 70,
                     max_rating_tenths: int = 35) -> DataFrame:
    """Locations with online adoption strictly above ``min_online_pct`` and a
    mean rating strictly below ``max_rating_tenths / 10``; both tests exact."""
    g = rated(listings).groupBy("location").agg(
        F.sum(tenths("rate")).alias("_t"), F.count("*").alias("_n"),
        flag_count("online_order").alias("_o"))
    return (g.where((F.col("_o") * 100 > F.col("_n") * min_online_pct)
                    & (F.col("_t") < F.col("_n") * max_rating_tenths))
            .select("location", rmean("_t", "_n").alias("avg_rating"),
                    pct("_o", "_n").alias("online_adoption"))
            .orderBy(*_group_order("online_adoption")))


def online_vote_gap(listings: DataFrame) -> DataFrame:
    g = cohort_means(listings, LOCATION, "votes", "online_order",
                     {"online_avg_votes": "Yes", "offline_avg_votes": "No"})
    return (g.where(F.col("online_avg_votes") > F.col("offline_avg_votes"))
            .withColumn("vote_difference", F.col("online_avg_votes") - F.col("offline_avg_votes"))
            .orderBy(*_group_order("vote_difference")))


# --- baselines and extremes --------------------------------------------------

def votes_above_overall(listings: DataFrame) -> DataFrame:
    base = baseline(listings, imean_of("votes"))
    return listings.where(F.col("votes") > base).select("listing_id", "name", "location", "votes")


def rating_above_overall(listings: DataFrame) -> DataFrame:
    """Rows rated strictly above the exact mean of all ratings."""
    o = listings.agg(F.struct(F.sum(tenths("rate")).alias("t"),
                              F.count("rate").alias("n")).alias("o")).scalar()
    return (listings.where(above_mean(tenths("rate"), F.lit(1), o.getField("t"), o.getField("n")))
            .select("listing_id", "name", "location", "rate"))


def highest_votes(listings: DataFrame) -> DataFrame:
    return rows_at_nth_highest(listings, "votes", 1).select("listing_id", "name", "location", "votes")


def second_highest_votes(listings: DataFrame) -> DataFrame:
    return rows_at_nth_highest(listings, "votes", 2).select("listing_id", "name", "location", "votes")


def above_btm_average(listings: DataFrame, benchmark: str = "BTM") -> DataFrame:
    """Rows anywhere above the mean votes of one benchmark location."""
    base = baseline(listings.where(F.col("location") == benchmark), imean_of("votes"))
    return listings.where(F.col("votes") > base).select("listing_id", "name", "location", "votes")


def locations_above_overall(listings: DataFrame) -> DataFrame:
    base = baseline(listings, imean_of("votes"))
    return (listings.groupBy("location").agg(imean_of("votes").alias("avg_votes"))
            .where(F.col("avg_votes") > base).orderBy(*_group_order("avg_votes")))


def top_rated_locations(listings: DataFrame, n: int = 5) -> DataFrame:
    return (rated(listings).groupBy("location")
            .agg(rmean(F.sum(tenths("rate")), F.count("rate")).alias("avg_rating"))
            .orderBy(*_group_order("avg_rating")).limit(n))


def rows_in_top_vote_locations(listings: DataFrame, n: int = 5) -> DataFrame:
    return rows_in_top_groups(listings, LOCATION, F.sum("votes"), n).select(
        "listing_id", "name", "location", "votes")


def dense_low_rated(listings: DataFrame) -> DataFrame:
    """Locations with more rated rows than the truncated mean group size (the
    NULL group counts) and an exact mean rating below the overall one."""
    g = rated(listings).groupBy("location").agg(
        F.count("*").alias("restaurant_count"), F.sum(tenths("rate")).alias("_t"))
    everything = Window.partitionBy()
    g = (g.withColumn("_rows", F.sum("restaurant_count").over(everything))
         .withColumn("_groups", F.count("*").over(everything))
         .withColumn("_tall", F.sum("_t").over(everything)))
    return (g.where((F.col("restaurant_count") > imean("_rows", "_groups"))
                    & below_mean("_t", "restaurant_count", "_tall", "_rows"))
            .select("location", "restaurant_count",
                    rmean("_t", "restaurant_count").alias("avg_rating"))
            .orderBy(*_group_order("restaurant_count")))


# --- rankings and leaderboards -------------------------------------------------

def best_listing_per_name(listings: DataFrame) -> DataFrame:
    return top_n_per_group(listings, ["name"], [_votes_desc()], 1, rn_name="rn").select(
        "listing_id", "name", "location", "rate", "votes", "rn")


def bottom_three_per_location(listings: DataFrame, n: int = 3) -> DataFrame:
    return top_n_per_group(listings, LOCATION, [F.col("votes").asc_nulls_first()], n,
                           rn_name="rn").select("listing_id", "name", "location", "votes", "rn")


def top_listing_per_location(listings: DataFrame) -> DataFrame:
    return top_n_per_group(listings, LOCATION, [_votes_desc()], 1).select(
        "listing_id", "name", "location", "votes")


def global_vote_ranks(listings: DataFrame) -> DataFrame:
    out = global_ranks(listings.select("listing_id", "name", "votes"), "votes", "listing_id")
    return out.select("listing_id", "name", "votes", "rank_no", "dense_rank_no", "row_number_no")


def gap_to_previous(listings: DataFrame) -> DataFrame:
    out = with_neighbours(listings.select("listing_id", "name", "location", "votes"),
                          LOCATION, "votes", "listing_id", previous_name="previous_votes")
    return out.select("listing_id", "name", "location", "votes", "previous_votes",
                      (F.col("votes") - F.col("previous_votes")).alias("vote_difference"))


def location_leaderboard(listings: DataFrame) -> DataFrame:
    return leaderboard(
        listings.select("listing_id", "name", "location", "votes"), LOCATION, "votes", "listing_id", rank_name="location_rank",
        mean_name="avg_location_votes", share_name="vote_contribution_pct", gap_name="difference_from_previous")


# --- bands, segments and scores -----------------------------------------------

def vote_bands(listings: DataFrame) -> DataFrame:
    return listings.select("listing_id", "name", "votes",
                           band("votes", VOTE_BAND_EDGES, VOTE_BAND_LABELS).alias("vote_category"))


def rating_bands(listings: DataFrame) -> DataFrame:
    return rated(listings).select(
        "listing_id", "name", "rate",
        band("rate", RATING_BAND_EDGES, RATING_BAND_LABELS, descending=True).alias("rating_category"))


def _cost_band():
    cost = F.col("approx_cost")
    return F.when(cost.isNull(), UNKNOWN_COST).otherwise(band(cost, COST_BAND_EDGES, COST_BAND_LABELS))


def location_cost_value(listings: DataFrame) -> DataFrame:
    """Per location and band of cost for two: rows, rated rows, exact mean
    rating, and the location's rank by it within the band (NULL without a
    rating). The rank runs over one row per location and band."""
    g = group_summary(
        listings.withColumn("cost_band", F.lower(_cost_band())), ["location", "cost_band"],
        {"restaurant_count": F.count("*"), "rated_count": F.count("rate"), "_t": F.sum(tenths("rate"))})
    g = g.withColumn("avg_rating", rmean("_t", "rated_count"))
    best = F.rank().over(Window.partitionBy("cost_band").orderBy(F.col("avg_rating").desc_nulls_last()))
    return g.select("location", "cost_band", "restaurant_count", "rated_count", "avg_rating",
                    F.when(F.col("avg_rating").isNotNull(), best).cast("long").alias("rating_rank"))


def listed_type_summary(listings: DataFrame) -> DataFrame:
    """Per listing category: rows and their share of all, rated rows, exact
    mean rating, truncated mean votes and cost, and the shares of rows with
    online ordering and with table booking."""
    g = group_summary(listings, ["listed_type"], {
        "restaurant_count": F.count("*"), "rated_count": F.count("rate"), "_t": F.sum(tenths("rate")),
        "avg_votes": imean_of("votes"), "avg_cost": imean_of("approx_cost"),
        "_online": flag_count("online_order"), "_booking": flag_count("book_table")})
    rows = F.col("restaurant_count")
    return g.select(
        "listed_type", rows, pct2(rows, F.sum(rows).over(Window.partitionBy())).alias("share_pct"), "rated_count",
        rmean("_t", "rated_count").alias("avg_rating"), "avg_votes", "avg_cost",
        pct2("_online", rows).alias("online_pct"), pct2("_booking", rows).alias("booking_pct"))


def location_type_totals(listings: DataFrame) -> DataFrame:
    """Rows, rated rows, exact mean rating, total votes and truncated mean votes
    by location, establishment type and listing category, with every subtotal and
    the grand total. Where a row covers all values of a column, that column is NULL
    and its ``all_`` flag is true; a NULL of the data has the flag false.

    The rows are summed by all three columns first, so only these sums are
    repeated for the subtotals, not the rows."""
    keys = ["location", "rest_type", "listed_type"]
    sums = {"restaurant_count": F.count("*"), "rated_count": F.count("rate"), "_t": F.sum(tenths("rate")),
            "total_votes": F.sum("votes"), "_voted": F.count("votes")}
    cells = listings.groupBy(*keys).agg(*[c.alias(n) for n, c in sums.items()])
    totals = cells.cube(*keys).agg(
        *[(F.grouping(k) == 1).alias(f"all_{k}s") for k in keys], *[F.sum(n).alias(n) for n in sums])
    return totals.select(*keys, *[f"all_{k}s" for k in keys], "restaurant_count", "rated_count",
                         rmean("_t", "rated_count").alias("avg_rating"), "total_votes",
                         imean("total_votes", "_voted").alias("avg_votes"))


def steadied_location_ratings(listings: DataFrame) -> DataFrame:
    """Per location its rated rows, exact mean rating, and a steadied mean that is
    drawn towards the overall mean, the more the fewer rows it rests on.

    How much is learned from the table: the part of a mean's variance that the
    differences between locations explain, found from the variance within
    locations and that of their means. Without differences all locations get the
    overall mean. Whole tenths are summed exactly, and everything after the sums
    runs over one row per location."""
    whole = "decimal(38,0)"
    t, n = F.col("_t").cast(whole), F.col("rated_count").cast(whole)
    g = rated(listings).groupBy("location").agg(
        F.count("*").alias("rated_count"), F.sum(tenths("rate")).alias("_t"), F.sum(tenths("rate") * tenths("rate")).alias("_q"))
    everywhere = Window.partitionBy()
    g = g.select("*", F.sum("rated_count").over(everywhere).alias("_n"), F.sum("_t").over(everywhere).alias("_all"),
                 F.count("*").over(everywhere).alias("_groups"))
    total, groups = F.col("_n").cast("double"), F.col("_groups")
    # Differences are taken between whole numbers, so nothing is lost to rounding.
    within = (n * F.col("_q") - t * t).cast("double") / F.col("rated_count")
    from_overall = (t * F.col("_n") - n * F.col("_all")).cast("double") / total
    between = from_overall * from_overall / F.col("rated_count")
    g = g.select("*", F.sum(within).over(everywhere).alias("_ssw"), F.sum(between).over(everywhere).alias("_ssb"),
                 F.sum(F.col("rated_count").cast("double") * F.col("rated_count")).over(everywhere).alias("_squares"))
    w = F.try_divide(F.col("_ssw"), total - groups)
    spread = F.try_divide(F.try_divide("_ssb", groups - 1) - w, F.try_divide(total - F.col("_squares") / total, groups - 1))
    overall, own = rmean("_all", "_n"), rmean("_t", "rated_count")
    weight = F.when(spread > 0, F.col("rated_count") * spread / (F.col("rated_count") * spread + w)).otherwise(0.0)
    return g.select("location", "rated_count", own.alias("avg_rating"), (overall + (own - overall) * weight).alias("steadied_rating"))


def matched_places(listings: DataFrame, wanted: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """The rows of :func:`place_directory` with ``matched_name`` and
    ``matched_location``, the forms by which places are told apart. ``wanted``
    names the listings' values that are needed; the others aren't shuffled.

    The rows are dealt out by place before they are joined. To join them earlier,
    each task would sort all that it reads, more than fits its memory in large
    tables, though hardly any rows of a place lie together."""
    place = ["matched_name", "matched_location"]
    named = listings.where((F.trim("name") != "") & (F.trim("location") != ""))
    matched = named.select(matching_text("name").alias("matched_name"), matching_text("location").alias("matched_location"),
                           *LISTING_COLUMNS).repartition(*place)
    spelled = [c for c in ("name", "location") if c in wanted]
    taken = [c for c in LISTING_COLUMNS if c in wanted and c not in ("listing_id", "name", "location", "listed_type")]
    places = matched.groupBy(*place).agg(
        F.count("*").alias("delivered_rows"), F.size(F.collect_set("listing_id")).cast("long").alias("listings"),
        F.sort_array(F.collect_set("listed_type")).alias("listed_types"),
        F.max(F.struct("votes", F.bitwise_not("listing_id"), *spelled, *[c for c in taken if c != "votes"])).alias("_best"))
    return places.select(*[f"_best.{c}" for c in spelled], "delivered_rows", "listings", "listed_types",
                         *[f"_best.{c}" for c in taken], *place)


def place_directory(listings: DataFrame) -> DataFrame:
    """One row per place, a name in a location, however often it is listed or
    spelled: delivered rows, distinct listings, the categories it is listed in,
    and the other values of its listing with the most votes (then the lowest
    id). Rows without a name or a location are left out."""
    return matched_places(listings).drop("matched_name", "matched_location")


def similar_restaurants(listings: DataFrame, n: int = 5) -> DataFrame:
    """For every place the ``n`` places of its location whose cuisines are most
    alike: the number they share over the number they have together. Better
    rated places come first among equals."""
    items = F.filter(F.transform(F.split("cuisines", ","), lambda c: F.trim(c)), lambda c: c != "")
    places = materialize(matched_places(listings, ["name", "location", "cuisines", "rate", "votes"]).select(
        F.col("matched_location").alias("group"), "name", "location", "rate", "votes",
        F.coalesce(F.array_distinct(items), F.array().cast("array<string>")).alias("items")), "places")
    return most_alike(places, n, keep=["location"]).select(
        "name", "location", "position", "similar_name", "similarity", "similar_rate", "similar_votes")


def cost_bands(listings: DataFrame) -> DataFrame:
    """Per band of approximate cost for two: rows, rated rows, exact mean
    rating of the rated rows and truncated mean votes, cheapest band first.
    The bands are a fixed handful of groups, so the aggregate is combined
    map-side and only a few partial rows per task are shuffled."""
    order = F.array(*[F.lit(x) for x in (*COST_BAND_LABELS, UNKNOWN_COST)])
    g = listings.groupBy(_cost_band().alias("cost_band")).agg(
        F.count("*").alias("restaurants"), F.count("rate").alias("rated_restaurants"),
        F.sum(tenths("rate")).alias("_t"), imean_of("votes").alias("avg_votes"))
    return (g.select("cost_band", "restaurants", "rated_restaurants",
                     rmean("_t", "rated_restaurants").alias("avg_rating"), "avg_votes")
            .orderBy(F.array_position(order, F.col("cost_band"))))


def _segment(rate_cut: float, votes_cut):
    return quadrant("rate", rate_cut, "votes", votes_cut, SEGMENT_LABELS)


def performance_segments(listings: DataFrame, votes_cut: int = 1000,
                         rate_cut: float = 4.0) -> DataFrame:
    return rated(listings).select("listing_id", "name", "rate", "votes",
                                  _segment(rate_cut, votes_cut).alias("performance_segment"))


def segment_shares(listings: DataFrame, votes_cut: int = 1000, rate_cut: float = 4.0) -> DataFrame:
    g = (rated(listings).groupBy(_segment(rate_cut, votes_cut).alias("segment"))
         .agg(F.count("*").alias("restaurant_count")))
    return (g.withColumn("percentage_of_restaurants",
                         pct2("restaurant_count", F.sum("restaurant_count").over(Window.partitionBy())))
            .orderBy(F.col("restaurant_count").desc(), "segment"))


def high_rating_low_votes(listings: DataFrame, min_rate: float = 4.0, p: float = 0.25) -> DataFrame:
    r = rated(listings)
    cut = percentile_thresholds(r, [], {"p": ("votes", p)}).scalar()
    return (r.where((F.col("rate") >= min_rate) & (F.col("votes") < cut))
            .select("listing_id", "name", "location", "rate", "votes"))


def high_votes_low_rating(listings: DataFrame, max_rate: float = 3.5) -> DataFrame:
    r = rated(listings)
    base = baseline(r, imean_of("votes"))
    return (r.where((F.col("votes") > base) & (F.col("rate") < max_rate))
            .select("listing_id", "name", "location", "rate", "votes"))


def weighted_score(listings: DataFrame) -> DataFrame:
    r = rated(listings)
    mx = baseline(r, F.max("votes"))
    return r.select("listing_id", "name", "location", "rate", "votes",
                    weighted_score_of(mx).alias("performance_score"))


def weighted_score_of(mx, places: int | None = 2):
    return weighted_score_expr("rate", "votes", mx, places=places)


def top3_by_score(listings: DataFrame, n: int = 3) -> DataFrame:
    """Best ``n`` rated rows per location by the unrounded score, whose
    vote maximum is taken over the whole table."""
    r = rated(listings)
    mx = baseline(r, F.max("votes"))
    scored = r.withColumn("score", weighted_score_of(mx, places=None))
    return top_n_per_group(scored, LOCATION, [F.col("score").desc_nulls_last()], n).select(
        "listing_id", "name", "location", "rate", "votes", "score")


def best_log_score(listings: DataFrame) -> DataFrame:
    scored = rated(listings).withColumn("performance_score", log_score("rate", "votes"))
    return top_n_per_group(scored, LOCATION, [F.col("performance_score").desc_nulls_last()], 1).select(
        "listing_id", "name", "location", "rate", "votes", "performance_score")


# --- composite analyses ----------------------------------------------------------

def top_type_per_location(listings: DataFrame) -> DataFrame:
    return leading_categories(listings, LOCATION, "rest_type", "votes").select(
        "location", "rest_type", "total_votes")


def dominant_type(listings: DataFrame, min_share: float = 50.0) -> DataFrame:
    out = dominant_category(listings, LOCATION, "rest_type", "votes", min_share)
    return out.select("location", "rest_type",
                      F.col("category_total").alias("type_votes"),
                      F.col("group_total").alias("location_votes"),
                      F.col("share_pct").alias("contribution_pct"))


def top_cuisine(listings: DataFrame) -> DataFrame:
    """Whole cuisine strings, never split: another order is another value."""
    return leading_categories(listings, LOCATION, "cuisines", "votes",
                              drop_null_category=True).select("location", "cuisines", "total_votes")


def cuisine_counts(listings: DataFrame) -> DataFrame:
    """Per single cuisine: rows listing it, rated rows, exact mean rating and
    truncated mean votes, most listed first. A cuisine string is split on
    commas and trimmed; a cuisine named twice in one string counts once, and
    empty pieces are dropped. The split explodes each row in its own task and
    the aggregate is combined map-side before the shuffle."""
    names = F.array_distinct(F.transform(F.split("cuisines", ","), lambda x: F.trim(x)))
    pieces = (listings.select(F.explode(names).alias("cuisine"), "rate", "votes")
              .where(F.col("cuisine") != ""))
    g = pieces.groupBy("cuisine").agg(
        F.count("*").alias("restaurants"), F.count("rate").alias("rated_restaurants"),
        F.sum(tenths("rate")).alias("_t"), imean_of("votes").alias("avg_votes"))
    return (g.select("cuisine", "restaurants", "rated_restaurants",
                     rmean("_t", "rated_restaurants").alias("avg_rating"), "avg_votes")
            .orderBy(F.col("restaurants").desc(), F.col("cuisine").asc()))


def _rated_location_stats(listings: DataFrame) -> DataFrame:
    return rated(listings).groupBy("location").agg(
        F.sum(tenths("rate")).alias("_t"), F.count("rate").alias("_n"),
        F.sum("votes").alias("_vs"), F.count("votes").alias("_vn"))


def above_both_location_avgs(listings: DataFrame) -> DataFrame:
    r = rated(listings)
    out = attach(r, _rated_location_stats(listings), LOCATION)
    out = out.withColumn("location_avg_votes", imean("_vs", "_vn"))
    return (out.where((tenths("rate") * F.col("_n") > F.col("_t"))
                      & (F.col("votes") > F.col("location_avg_votes")))
            .select("listing_id", "name", "location", "rate", "votes",
                    rmean("_t", "_n").alias("location_avg_rating"), "location_avg_votes"))


def outperformer_share(listings: DataFrame) -> DataFrame:
    """Ratings have one decimal, so the number of listings per location and
    rating holds all that this report needs, in one scan."""
    ratings = rated(listings).groupBy("location", tenths("rate").alias("_rate")).agg(F.count("*").alias("_n"))
    own = Window.partitionBy("location")
    ratings = ratings.select("location", "_rate", "_n", F.sum("_n").over(own).alias("_all"),
                             F.sum(F.col("_rate") * F.col("_n")).over(own).alias("_sum"))
    above = F.when(F.col("_rate") * F.col("_all") > F.col("_sum"), F.col("_n")).otherwise(0)
    g = ratings.groupBy("location").agg(F.sum("_n").alias("total_restaurants"),
                                        F.sum(above).alias("above_average_restaurants"))
    return (g.withColumn("above_average_pct", pct2("above_average_restaurants", "total_restaurants"))
            .orderBy(*_group_order("above_average_pct")))


def vote_concentration(listings: DataFrame, n: int = 5, min_pct: int = 30) -> DataFrame:
    g = concentration(listings, LOCATION, "votes", n, top_name="top5_votes",
                      total_name="location_total_votes")
    return (g.where(F.col("top5_votes") * 100 > F.col("location_total_votes") * min_pct)
            .select("location", "top5_votes", "location_total_votes",
                    pct2("top5_votes", "location_total_votes").alias("top5_contribution_pct"))
            .orderBy(*_group_order("top5_contribution_pct")))


def location_standouts(listings: DataFrame, p: float = 0.9) -> DataFrame:
    r = rated(listings)
    cuts = percentile_thresholds(r, LOCATION, {"rating_90th": ("rate", p), "votes_90th": ("votes", p)})
    out = attach(r, cuts, LOCATION)
    return (out.where((F.col("rate") >= F.col("rating_90th")) & (F.col("votes") >= F.col("votes_90th")))
            .select("listing_id", "name", "location", "rate", "votes", "rating_90th", "votes_90th"))


def performance_dashboard(listings: DataFrame, rate_cut: float = 4.0) -> DataFrame:
    """The dashboard dataset: every rated listing with its vote rank in its
    location, the location's exact mean rating and truncated mean votes,
    its differences from them, its rounded share of the location's votes,
    its service flags and its segment (the vote cut being the location's
    mean votes).

    One histogram of (location, votes) carries every per-location figure:
    row counts give the ranks, and window sums over the histogram (not
    over the rows) give the location totals. It is joined back once.
    """
    r = rated(listings)
    hist = value_histogram(r, LOCATION, "votes", extra=[F.sum(tenths("rate")).alias("_t")])
    loc = Window.partitionBy("location")
    hist = hist.select(
        "location", "votes", "_above",
        F.sum("_rows").over(loc).alias("_n"),
        F.sum("_t").over(loc).alias("_tsum"),
        F.sum(F.when(F.col("votes").isNotNull(), F.col("_rows"))).over(loc).alias("_vn"),
        F.sum(F.col("votes") * F.col("_rows")).over(loc).alias("_vs"))
    out = attach(r, hist, ["location", "votes"])
    avg_votes = imean("_vs", "_vn")
    ten_n = F.col("_n") * 10
    return out.select(
        "name", "location", "rate", "votes",
        (F.col("_above") + 1).alias("location_rank"),
        round_ratio("_tsum", ten_n, 2).alias("location_avg_rating"),
        avg_votes.alias("location_avg_votes"),
        round_ratio(tenths("rate") * F.col("_n") - F.col("_tsum"), ten_n, 2).alias("rating_difference"),
        (F.col("votes") - avg_votes).alias("vote_difference"),
        pct2("votes", "_vs").alias("vote_contribution_pct"),
        "online_order", "book_table",
        _segment(rate_cut, avg_votes).alias("performance_segment"))
