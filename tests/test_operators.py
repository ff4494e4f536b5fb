"""Operators under settings and sizes that change how Spark runs them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dinestat.functions.parsing import clean_count, clean_rating
from dinestat.operators.joins import attach, materialize
from dinestat.operators.ranking import global_ranks
from dinestat.plans.feed_reports import feed_delivery_report
from dinestat.session import drop_intermediates


def test_row_numbers_hold_when_tasks_write_several_files(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("votes"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        ranked = global_ranks(rows, "votes", "id").orderBy("row_number_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert [r.row_number_no for r in ranked] == list(range(1, 1001))
    assert [r.id for r in ranked] == sorted(range(1000), key=lambda i: (-(i % 7), i))


def test_attach_gives_the_same_rows_with_and_without_broadcast(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate("aabbbc")] + [(None, 9)], "k string, v int")
    stats = rows.groupBy("k").agg(F.sum("v").alias("s"))
    small, large = attach(rows, stats, ["k"]), attach(rows, stats, ["k"], max_broadcast_rows=0)
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))
    assert small.count() == 7


def test_intermediate_tables_can_be_dropped(spark):
    drop_intermediates(spark)
    path = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    assert drop_intermediates(spark) == 1 and not os.path.exists(os.path.dirname(path))


def test_a_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("250\n", "4.1/5\n", "250", "4.1/5")], "a string, b string, c string, d string").select(
        clean_count("a"), clean_rating("b"), clean_count("c"), clean_rating("d")).first()
    assert tuple(row) == (None, None, 250, 4.1)


def test_lateness_counts_days_in_utc(spark):
    feed = spark.sql("""SELECT 'drops/2026-01-01/a.csv' AS source_file, 2L AS line_no,
                               timestamp'2026-01-01T20:00:00Z' AS loaded_at""")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert feed_delivery_report(feed).first().days_late == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
