"""Landing delivered CSV files: header matching, quoting, line numbers,
re-sent lines and reruns. All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import time

from pyspark.sql import functions as F

from dinestat.plans.jobs import land_listing_feed
from dinestat.sources.landing import LANDING_SCHEMA, number_lines
from dinestat.streaming.feed_landing import read_raw_feed

HEADER = "name,online_order,book_table,rate,votes,approx_cost(for two people),listed_in(type),location,rest_type,cuisines"
# The second file orders its columns differently and has no cuisines column.
OTHER_HEADER = "votes,name,location,rate,online_order,book_table,approx_cost_for_two,listed_in_type,rest_type"

FILES = {
    (1767225600000000, 0, "drops/2026-01-01/a.csv"): [
        HEADER,
        '"Chez ""Amber"", BTM",Yes,No,4.1/5,"1,200",800,Dining,BTM,"Cafe, Bar","Thai, Greek"',
        'Fig,, ,NEW,,"",Cafes,,,',
        ' Padded ,yes,no, 3.9 /5 , 12 ,300,Delivery,Indiranagar,Quick Bites,Mughlai',
    ],
    # Line 3 of a.csv landed a second time within the same load.
    (1767225600000000, 1, "drops/2026-01-01/a.csv"): [HEADER, "", 'Fig,, ,NEW,,"",Cafes,,,'],
    (1767312000000000, 0, "drops/2026-01-02/b.csv"): [
        OTHER_HEADER,
        "7,Gale,Koramangala,4.5/5,No,Yes,400,Buffet,Bakery",
    ],
}


def write_landing(spark, root, files):
    rows = [(ts, part, src, i + 1, line) for (ts, part, src), lines in files.items()
            for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "load_ts long, part int, source_file string, line_no long, value string")
    (df.repartition("load_ts", "part", "source_file")
     .sortWithinPartitions("load_ts", "part", "source_file", "line_no")
     .select("load_ts", "part", "source_file", "value")
     .write.mode("append").partitionBy("load_ts", "part", "source_file").text(root))


def test_landing_by_header_with_quotes_and_resends(spark, scratch):
    write_landing(spark, f"{scratch}/landing", FILES)
    raw = land_listing_feed(spark, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt")
    rows = sorted(raw.collect(), key=lambda r: (r.source_file, r.line_no))
    assert len(rows) == 5
    a2, a3, a3again, a4, b2 = rows
    assert a2.source_file == "drops/2026-01-01/a.csv" and a2.line_no == 2
    assert a2.loaded_at == dt.datetime(2026, 1, 1)
    assert a2.name == 'Chez "Amber", BTM' and a2.votes == "1,200" and a2.rest_type == "Cafe, Bar"
    assert a3 == a3again and a3.line_no == 3
    assert (a3.online_order, a3.book_table, a3.votes, a3.approx_cost_for_two) == (None, " ", None, "")
    assert a4.name == " Padded " and a4.rate == " 3.9 /5 " and a4.votes == " 12 "
    assert (b2.line_no, b2.name, b2.votes, b2.location, b2.cuisines) == (2, "Gale", "7", "Koramangala", None)
    assert b2.approx_cost_for_two == "400" and b2.listed_in_type == "Buffet"


def test_delivered_files_are_opened_once(spark, scratch):
    write_landing(spark, f"{scratch}/landing", FILES)
    numbered = number_lines(spark.read.schema(LANDING_SCHEMA).text(f"{scratch}/landing").select("*", "_metadata"))
    assert "FileScan text" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line_no for r in numbered.collect()) == [1, 1, 1, 2, 2, 2, 3, 3, 4]


def test_rerun_lands_nothing_twice(spark, scratch):
    first = dict(list(FILES.items())[:2])
    write_landing(spark, f"{scratch}/landing", first)
    args = (f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt")
    assert land_listing_feed(spark, *args).count() == 4
    assert land_listing_feed(spark, *args).count() == 4
    write_landing(spark, f"{scratch}/landing", dict(list(FILES.items())[2:]))
    raw = land_listing_feed(spark, *args)
    assert raw.count() == 5
    assert raw.groupBy("source_file", "line_no", "loaded_at").count().where(F.col("count") > 1).count() == 1
    assert read_raw_feed(spark, f"{scratch}/raw").count() == 5


def test_late_files_land_whatever_their_age(spark, scratch):
    args = (f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt")
    write_landing(spark, args[0], dict(list(FILES.items())[:1]))
    assert land_listing_feed(spark, *args).count() == 3
    late = {(1767398400000000, 0, "drops/2025-12-20/c.csv"): [HEADER, "Late,Yes,No,4.0/5,3,200,Cafes,BTM,Bar,Thai"]}
    write_landing(spark, args[0], late)
    for path in pathlib.Path(args[0]).rglob("load_ts=1767398400000000/**/*.txt"):
        os.utime(path, (time.time() - 10 * 86400,) * 2)
    assert land_listing_feed(spark, *args).where("name = 'Late'").count() == 1
    assert land_listing_feed(spark, *args).count() == 4


def test_columns_are_found_however_wide_the_file_is(spark, scratch):
    wide = ",".join(f"extra{i}" for i in range(70))
    files = {(1767225600000000, 0, "drops/2026-01-01/w.csv"): [f"{wide},name,votes", "," * 70 + "Far,12"]}
    write_landing(spark, f"{scratch}/landing", files)
    row = land_listing_feed(spark, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt").first()
    assert (row.name, row.votes, row.location) == ("Far", "12", None)
