"""dinestat: restaurant-listing analytics on Spark.

Ingests raw listing feeds, cleans them into a typed ``listings`` table and
answers the location, leaderboard, peer, share, adoption, percentile, score
and segment questions a listing analyst asks, as DataFrame functions that
Spark plans and runs.

Layout:
  schema        column names and schemas of the raw and clean tables
  functions/    column expressions: exact means, rounded ratios, parsers
  operators/    reusable DataFrame -> DataFrame building blocks
  sources/      reading, cleaning, landing and writing tables
  streaming/    incremental landing of delivered feed files
  plans/        the named analyses, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
