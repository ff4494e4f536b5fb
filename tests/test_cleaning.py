"""Cleaning rules and the raw-feed quality report on made-up raw values."""

from __future__ import annotations

from pyspark.sql import functions as F

from dinestat.sources.cleaning import clean_listings, feed_quality_report
from dinestat.schema import RAW_FIELDS, LISTING_COLUMNS

RAW = ", ".join(f"{f} string" for f in RAW_FIELDS)


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def one(name=None, online=None, book=None, rate=None, votes=None, cost=None, listed=None,
        location=None, rest=None, cuisines=None):
    return (name, online, book, rate, votes, cost, listed, location, rest, cuisines)


def test_ratings(spark):
    cases = {"4.1/5": 4.1, "3.8 /5": 3.8, "4.0/ 5": 4.0, " 4.2/5 ": 4.2, "3.9": 3.9, "4": 4.0,
             "5/5": 5.0, "0": 0.0, "NEW": None, "-": None, "n/a": None, "": None, "5.3/5": None,
             "10": None, "4.12": None, "4.1/6": None, None: None}
    df = clean_listings(raw_rows(spark, [one(rate=k) for k in cases]))
    got = [r.rate for r in df.collect()]
    assert got == list(cases.values())


def test_counts_and_flags(spark):
    counts = {"250": 250, " 250 ": 250, "1,200": 1200, "16,426": 16426, "0": 0, "-12": None,
              "12.0": None, "n/a": None, "1O0": None, "-": None, "": None, "12,00": None, None: None}
    df = clean_listings(raw_rows(spark, [one(votes=k, cost=k) for k in counts]))
    assert [r.votes for r in df.collect()] == list(counts.values())
    assert [r.approx_cost for r in df.collect()] == list(counts.values())
    flags = {"Yes": "Yes", " yes ": "Yes", "NO": "No", "no": "No", "Y": None, "N": None,
             "TRUE": None, "": None, None: None}
    df = clean_listings(raw_rows(spark, [one(online=k, book=k) for k in flags]))
    assert [r.online_order for r in df.collect()] == list(flags.values())
    assert [r.book_table for r in df.collect()] == list(flags.values())


def test_text_trimmed_and_ids_stable(spark):
    rows = [one(name="  Chez Amber  ", location=" BTM", listed="Dining "),
            one(name="  Chez Amber  ", location=" BTM", listed="Dining "),
            one(name="", location="BTM", rest="Cafe, Bar")]
    df = clean_listings(raw_rows(spark, rows)).collect()
    assert (df[0].name, df[0].location, df[0].listed_type) == ("Chez Amber", "BTM", "Dining")
    assert df[2].name is None and df[2].rest_type == "Cafe, Bar"
    assert df[0].listing_id == df[1].listing_id != df[2].listing_id


def test_null_position_changes_the_id(spark):
    rows = [one(name="A", online=None, book="B"), one(name="A", online="B", book=None)]
    ids = [r.listing_id for r in clean_listings(raw_rows(spark, rows)).collect()]
    assert ids[0] != ids[1]


def test_plain_shape_gets_null_extended_columns(spark):
    plain = spark.createDataFrame([("Fig", "yes", "No", "3.5/5", "7", "300", "Cafes")],
                                  ", ".join(f"{f} string" for f in RAW_FIELDS[:7]))
    out = clean_listings(plain)
    assert out.columns == LISTING_COLUMNS
    r = out.first()
    assert (r.location, r.rest_type, r.cuisines, r.online_order, r.rate) == (None, None, None, "Yes", 3.5)


def test_no_row_dropped(spark):
    rows = [one()] * 3 + [one(name="x", rate="bad")]
    assert clean_listings(raw_rows(spark, rows)).count() == 4


def test_quality_report(spark):
    rows = [one(name="A", rate="4.1/5", votes="1,200", online="Yes"),
            one(name=" ", rate="NEW", votes="-12", online="Y"),
            one(name=None, rate="", votes=None, online=None)]
    report = {r.field: r for r in feed_quality_report(raw_rows(spark, rows)).collect()}
    assert set(report) == set(RAW_FIELDS)
    assert tuple(report["name"])[1:] == (3, 2, 0, 1)
    assert tuple(report["rate"])[1:] == (3, 1, 1, 1)
    assert tuple(report["votes"])[1:] == (3, 1, 1, 1)
    assert tuple(report["online_order"])[1:] == (3, 1, 1, 1)
    assert tuple(report["cuisines"])[1:] == (3, 3, 0, 0)
