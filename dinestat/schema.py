"""Column names and schemas of the tables this library reads and writes."""

from pyspark.sql import types as T

# The typed listings table: one row per listing (a place may be listed
# several times, under different listing types).
LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("rest_type", T.StringType()),
    T.StructField("cuisines", T.StringType()),
    T.StructField("online_order", T.StringType()),
    T.StructField("book_table", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("votes", T.LongType()),
    T.StructField("approx_cost", T.LongType()),
    T.StructField("listed_type", T.StringType()),
])
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]

# Raw fields of the extended CSV export, all text, in header order.
RAW_FIELDS = [
    "name", "online_order", "book_table", "rate", "votes",
    "approx_cost_for_two", "listed_in_type", "location", "rest_type", "cuisines",
]
# The plain export has only the first seven of them.
PLAIN_RAW_FIELDS = RAW_FIELDS[:7]

# Free-text raw fields; the others are flags, a rating or counts.
TEXT_RAW_FIELDS = {"name", "listed_in_type", "location", "rest_type", "cuisines"}

# The landed raw feed: file metadata plus the ten fields as delivered.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
    + [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
)
RAW_FEED_COLUMNS = [f.name for f in RAW_FEED_SCHEMA.fields]

# The dashboard dataset handed to BI tools.
DASHBOARD_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("votes", T.LongType()),
    T.StructField("location_rank", T.LongType()),
    T.StructField("location_avg_rating", T.DoubleType()),
    T.StructField("location_avg_votes", T.LongType()),
    T.StructField("rating_difference", T.DoubleType()),
    T.StructField("vote_difference", T.LongType()),
    T.StructField("vote_contribution_pct", T.DoubleType()),
    T.StructField("online_order", T.StringType()),
    T.StructField("book_table", T.StringType()),
    T.StructField("performance_segment", T.StringType()),
])
DASHBOARD_COLUMNS = [f.name for f in DASHBOARD_SCHEMA.fields]
