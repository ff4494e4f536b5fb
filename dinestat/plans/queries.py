"""The listing analyses as jobs: each reads the listings table from a data
folder and returns its result DataFrame.

``data_dir`` is a folder holding ``restaurant_listings.parquet``. Each
function is a thin entry point over :mod:`dinestat.plans.reports`, where the
logic and its documentation live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_listings
from . import feed_reports, place_reports, reports


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row with all columns."""
    return reports.listing_scan(read_listings(spark, data_dir))

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of listing rows."""
    return reports.row_count(read_listings(spark, data_dir))

def total_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of listing rows, each listing counted (not each place)."""
    return reports.total_restaurants(read_listings(spark, data_dir))

def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows for inspection: those with the lowest listing ids."""
    return reports.preview_rows(read_listings(spark, data_dir))

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column: position, SQL type and NULL count."""
    return reports.column_profile(read_listings(spark, data_dir))

def unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct non-NULL names."""
    return reports.unique_names(read_listings(spark, data_dir))

def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct names and their difference, to size duplication."""
    return reports.duplicate_summary(read_listings(spark, data_dir))

def location_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and number of distinct locations."""
    return reports.location_cardinality(read_listings(spark, data_dir))

def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows per location."""
    return reports.count_by_location(read_listings(spark, data_dir))

def top_locations_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten locations with the most rows."""
    return reports.top_locations_by_count(read_listings(spark, data_dir))

def location_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest locations with their rounded share of all rows."""
    return reports.location_market_share(read_listings(spark, data_dir))

def dense_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with more than 500 rows."""
    return reports.dense_locations(read_listings(spark, data_dir))

def avg_votes_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean votes per location."""
    return reports.avg_votes_by_location(read_listings(spark, data_dir))

def max_votes_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest vote count per location."""
    return reports.max_votes_by_location(read_listings(spark, data_dir))

def avg_cost_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean cost for two per location."""
    return reports.avg_cost_by_location(read_listings(spark, data_dir))

def top_locations_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten locations with the most total votes."""
    return reports.top_locations_by_votes(read_listings(spark, data_dir))

def location_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total votes and truncated mean votes per location."""
    return reports.location_engagement(read_listings(spark, data_dir))

def unique_location_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total votes and truncated mean votes per location, with the
    copies of a listing counted once."""
    return reports.location_engagement(feed_reports.unique_listings(
        read_listings(spark, data_dir).select("listing_id", "location", "votes")))

def type_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean rating and truncated mean votes per establishment type, over rated rows."""
    return reports.type_averages(read_listings(spark, data_dir))

def types_above_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment types above both overall means of rated rows."""
    return reports.types_above_overall(read_listings(spark, data_dir))

def with_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its location's row count; rows without a location dropped."""
    return reports.with_location_count(read_listings(spark, data_dir))

def with_location_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its location's mean votes; rows without a location dropped."""
    return reports.with_location_avg(read_listings(spark, data_dir))

def above_location_avg_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above their location's mean votes; rows without a location dropped."""
    return reports.above_location_avg_join(read_listings(spark, data_dir))

def above_own_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above the mean votes of their own location (same as above_location_avg_join)."""
    return reports.above_own_location(read_listings(spark, data_dir))

def location_avg_votes_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its location's mean votes; a NULL location is a group."""
    return reports.location_avg_votes_window(read_listings(spark, data_dir))

def above_location_avg_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above their location's mean votes, with the margin; NULL location kept as a group."""
    return reports.above_location_avg_window(read_listings(spark, data_dir))

def vote_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's rounded percentage of its location's votes."""
    return reports.vote_contribution(read_listings(spark, data_dir))

def gap_to_type_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's votes minus its establishment type's mean; rows without a type dropped."""
    return reports.gap_to_type_avg(read_listings(spark, data_dir))

def above_location_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above both their location's and their type's mean votes."""
    return reports.above_location_and_type(read_listings(spark, data_dir))

def locations_with_both_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with an online-ordering row and a table-booking row."""
    return reports.locations_with_both_services(read_listings(spark, data_dir))

def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online-ordering and table-booking rows per location."""
    return reports.service_counts(read_listings(spark, data_dir))

def online_over_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with more online-ordering than table-booking rows."""
    return reports.online_over_booking(read_listings(spark, data_dir))

def online_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded percentage of all rows that take online orders."""
    return reports.online_order_share(read_listings(spark, data_dir))

def online_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, online rows and rounded online percentage per location."""
    return reports.online_adoption(read_listings(spark, data_dir))

def booking_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded table-booking percentage per location."""
    return reports.booking_adoption(read_listings(spark, data_dir))

def online_low_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with online adoption above 70% but mean rating below 3.5, over rated rows."""
    return reports.online_low_rated(read_listings(spark, data_dir))

def online_vote_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations where online-ordering rows average more votes than the others."""
    return reports.online_vote_gap(read_listings(spark, data_dir))

def votes_above_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with more votes than the table's truncated mean."""
    return reports.votes_above_overall(read_listings(spark, data_dir))

def rating_above_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rated above the table's exact mean rating."""
    return reports.rating_above_overall(read_listings(spark, data_dir))

def highest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row holding the highest vote count."""
    return reports.highest_votes(read_listings(spark, data_dir))

def second_highest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row holding the second-highest distinct vote count."""
    return reports.second_highest_votes(read_listings(spark, data_dir))

def above_btm_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows anywhere with more votes than the mean of the benchmark location BTM."""
    return reports.above_btm_average(read_listings(spark, data_dir))

def locations_above_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose truncated mean votes exceed the table's."""
    return reports.locations_above_overall(read_listings(spark, data_dir))

def top_rated_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five locations with the best exact mean rating, over rated rows."""
    return reports.top_rated_locations(read_listings(spark, data_dir))

def rows_in_top_vote_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the five locations with the most votes."""
    return reports.rows_in_top_vote_locations(read_listings(spark, data_dir))

def dense_low_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations larger than the average location but rated below the overall mean."""
    return reports.dense_low_rated(read_listings(spark, data_dir))

def best_listing_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-voted row of every name."""
    return reports.best_listing_per_name(read_listings(spark, data_dir))

def bottom_three_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three lowest-voted rows of every location."""
    return reports.bottom_three_per_location(read_listings(spark, data_dir))

def top_listing_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one highest-voted row per location."""
    return reports.top_listing_per_location(read_listings(spark, data_dir))

def global_vote_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide rank, dense rank and row number by votes."""
    return reports.global_vote_ranks(read_listings(spark, data_dir))

def gap_to_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's vote gap to the row ranked just above it in its location."""
    return reports.gap_to_previous(read_listings(spark, data_dir))

def location_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location rank, mean, vote share and gap to the row above."""
    return reports.location_leaderboard(read_listings(spark, data_dir))

def vote_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row labelled by vote band."""
    return reports.vote_bands(read_listings(spark, data_dir))

def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated row labelled by rating band."""
    return reports.rating_bands(read_listings(spark, data_dir))

def cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rated rows, mean rating and mean votes per band of cost for two."""
    return reports.cost_bands(read_listings(spark, data_dir))

def cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rated rows, mean rating and mean votes per single cuisine."""
    return reports.cuisine_counts(read_listings(spark, data_dir))

def performance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated row placed in one of four rating/reach segments."""
    return reports.performance_segments(read_listings(spark, data_dir))

def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and rounded share of each segment among rated rows."""
    return reports.segment_shares(read_listings(spark, data_dir))

def high_rating_low_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highly rated rows below the 25th vote percentile of rated rows."""
    return reports.high_rating_low_votes(read_listings(spark, data_dir))

def high_votes_low_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows with above-average votes but a rating below 3.5."""
    return reports.high_votes_low_rating(read_listings(spark, data_dir))

def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows scored 60% on rating and 40% on votes scaled by the maximum."""
    return reports.weighted_score(read_listings(spark, data_dir))

def top3_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best rated rows per location by the unrounded weighted score."""
    return reports.top3_by_score(read_listings(spark, data_dir))

def best_log_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the rated row with the best rating times ln(votes + 1)."""
    return reports.best_log_score(read_listings(spark, data_dir))

def top_type_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the establishment types with the most votes, ties kept."""
    return reports.top_type_per_location(read_listings(spark, data_dir))

def dominant_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose top establishment type holds over half of the votes."""
    return reports.dominant_type(read_listings(spark, data_dir))

def top_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the whole cuisine strings with the most votes, ties kept."""
    return reports.top_cuisine(read_listings(spark, data_dir))

def above_both_location_avgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows above their location's mean rating and mean votes."""
    return reports.above_both_location_avgs(read_listings(spark, data_dir))

def outperformer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, rated rows above the mean rating and their share."""
    return reports.outperformer_share(read_listings(spark, data_dir))

def vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose five highest-voted rows hold over 30% of the votes."""
    return reports.vote_concentration(read_listings(spark, data_dir))

def location_standouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows at or above their location's 90th percentile in rating and votes."""
    return reports.location_standouts(read_listings(spark, data_dir))

def performance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard dataset: every rated row with rank, means, differences, share and segment."""
    return reports.performance_dashboard(read_listings(spark, data_dir))


def location_cost_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean rating per location and band of cost, ranked in the band."""
    return reports.location_cost_value(read_listings(spark, data_dir))


def listed_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing categories compared by size, rating, votes, cost and services."""
    return reports.listed_type_summary(read_listings(spark, data_dir))

def place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place: a name in a location, however often it is listed."""
    return reports.place_directory(read_listings(spark, data_dir))

def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every place the five in its location with the most similar cuisines."""
    return reports.similar_restaurants(read_listings(spark, data_dir))

def location_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, ratings and votes by location, type and category, with all subtotals."""
    return reports.location_type_totals(read_listings(spark, data_dir))

def steadied_location_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations by mean rating, drawn towards the overall mean where few rows back it."""
    return reports.steadied_location_ratings(read_listings(spark, data_dir))

def unbeaten_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location the places that no other beats on rating, votes and price together."""
    return place_reports.unbeaten_places(read_listings(spark, data_dir))
