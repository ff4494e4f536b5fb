"""Export and catalog jobs: what is written reads back unchanged."""

from __future__ import annotations

from collections import Counter

from dinestat.plans import jobs, reports
from dinestat.schema import LISTING_SCHEMA
from dinestat.sources.sinks import read_dataset, write_dataset
from dinestat.sources.tables import read_listings

# Made-up names that stress CSV quoting: commas, quotes, blanks, empty.
TRICKY = [
    (1, 'Chez "Amber", BTM', "BTM", "Cafe", "Thai", "Yes", "No", 4.1, 120, 300, "Dining"),
    (2, "Trailing ", "BTM", "Bar", "Thai", "No", "No", 3.2, 7, 300, "Dining"),
    (3, "", "BTM", "Bar", None, None, "Yes", 3.9, None, 300, "Dining"),
    (5, "Two\nlines", "BTM", "Bar", "Thai", "Yes", None, 4.0, 3, None, "Dining"),
    (4, "Café Über", None, "Bar", "Thai", "Yes", None, 4.6, 0, None, "Dining"),
]


def test_dashboard_round_trips_in_both_formats(spark, scratch):
    df = spark.createDataFrame(TRICKY, LISTING_SCHEMA)
    dash = reports.performance_dashboard(df)
    want = Counter(tuple(r) for r in dash.collect())
    for fmt in ("parquet", "csv"):
        out = f"{scratch}/{fmt}"
        write_dataset(dash, out, fmt)
        write_dataset(dash, out, fmt)  # a second write replaces the first
        back = read_dataset(spark, out, dash.schema, fmt)
        assert Counter(tuple(r) for r in back.collect()) == want, fmt


def test_export_job(spark, small_dir, scratch):
    back = jobs.export_dashboard(spark, small_dir, f"{scratch}/out", "csv")
    want = reports.performance_dashboard(read_listings(spark, small_dir))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_register_twice_keeps_one_copy(spark, small_dir, scratch):
    first = jobs.register_listings_table(spark, small_dir, "dinestat_test", "listings", scratch)
    n = first.count()
    again = jobs.register_listings_table(spark, small_dir, "dinestat_test", "listings", scratch)
    assert again.count() == n == read_listings(spark, small_dir).count()
    assert spark.table("dinestat_test.listings").schema == read_listings(spark, small_dir).schema


def test_registering_again_replaces_the_data(spark, small_dir):
    """Also after a restart has lost the catalog but not the folder."""
    def folder():
        path = spark.table("dinestat_again.listings").select("_metadata.file_path").first()[0]
        return path.rsplit("/", 1)[0].removeprefix("file:")

    n = jobs.register_listings_table(spark, small_dir, "dinestat_again").count()
    first = folder()
    assert jobs.register_listings_table(spark, small_dir, "dinestat_again").count() == n and folder() == first
    spark.sql("DROP TABLE dinestat_again.listings")
    assert jobs.register_listings_table(spark, small_dir, "dinestat_again").count() == n and folder() == first
    assert spark.read.parquet(first).count() == n
