"""Landing delivered CSV files as raw text rows.

The landing zone is a partitioned folder written by the file loader::

    <landing>/load_ts=<UTC microseconds>/part=<k>/source_file=<delivered path>/<file>

One ``load_ts`` folder per load of a delivered file; a file delivered again
is simply loaded again under a later ``load_ts``. ``part=0`` holds the file
as received. A loader that re-sends some lines within the same load writes
them to ``part=1, 2, ...`` with blank lines holding the place of the lines
not re-sent, so that every line keeps its line number. Each file is UTF-8,
comma-separated, double-quote quoted (a quote inside a value doubled), with
a header line first; records do not span lines. An empty field is NULL and
a quoted empty field (``""``) is the empty string.

Fields are matched to columns by header name, so files may order or omit
columns; an absent column is NULL. Nothing is trimmed or converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import attach, materialize
from ..schema import RAW_FEED_COLUMNS, RAW_FIELDS

# The text landing table: one row per physical line, plus the folder keys.
LANDING_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("load_ts", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

# Header names of the export, mapped to raw column names. The export writes
# the cost and listing-type headers in their long form; the short column
# names are accepted too.
HEADER_NAMES = {
    "name": "name",
    "online_order": "online_order",
    "book_table": "book_table",
    "rate": "rate",
    "votes": "votes",
    "approx_cost(for two people)": "approx_cost_for_two",
    "approx_cost_for_two": "approx_cost_for_two",
    "listed_in(type)": "listed_in_type",
    "listed_in_type": "listed_in_type",
    "location": "location",
    "rest_type": "rest_type",
    "cuisines": "cuisines",
}
EXPORT_HEADER = ["name", "online_order", "book_table", "rate", "votes",
                 "approx_cost(for two people)", "listed_in(type)", "location", "rest_type", "cuisines"]

# The NUL character never occurs in the feed; as the null marker it makes
# only a truly empty field NULL and keeps a quoted "" as the empty string.
CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "\u0000",
                    "mode": "PERMISSIVE"}
CSV_WRITE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "",
                     "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}


def _with_fields(df: DataFrame, line: str, name: str, width: int) -> DataFrame:
    """Add ``name``, the array of the first ``width`` CSV fields of ``line``.
    The line is parsed once, in its own projection, and the fields are read
    from the result."""
    wide = ", ".join(f"c{i} string" for i in range(width))
    parsed = df.withColumn("__parsed", F.from_csv(F.col(line), wide, CSV_READ_OPTIONS))
    fields = F.array(*[F.col("__parsed").getField(f"c{i}") for i in range(width)])
    return parsed.withColumn(name, fields).drop("__parsed")


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``_path`` and ``line_no`` (1-based physical line within its file).

    Lines of one file split arrive in order within one task, so a line's
    number is its position in the split plus the lines of the file's
    earlier splits. The split table (one row per split) is aggregated and
    joined back; no window runs over the lines themselves. The lines are written
    out first, so the files, many and small, are opened once.
    """
    part = F.spark_partition_id()
    tagged = materialize(lines.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_pos"),
    ).drop("_metadata"), "feed-lines")
    splits = tagged.groupBy("_path", "_block").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    out = attach(tagged, splits, ["_path", "_block"], null_safe=False)
    return out.withColumn("line_no", F.col("_before") + F.col("_pos") - F.col("_first") + 1).drop(
        "_block", "_pos", "_first", "_before")


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Raw feed rows from landed text lines (see the module docstring).

    ``lines`` has the landing columns and ``_metadata``. Header positions
    are read once per file and joined back (a table of one row per file), and
    lines are parsed as wide as the widest header.
    """
    numbered = number_lines(lines).withColumn("value", F.regexp_replace("value", "\r$", ""))
    headers = numbered.where(F.col("line_no") == 1)
    # A header has at most one field more than it has commas.
    width = 1 + (headers.agg(F.max(F.regexp_count("value", F.lit(",")))).first()[0] or 0)
    headers = _with_fields(headers, "value", "_header", width)
    mapping = F.create_map(*[x for k, v in HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    headers = headers.select(
        "_path", F.transform("_header", lambda h: F.try_element_at(mapping, F.trim(h))).alias("_cols"))
    data = numbered.where((F.col("line_no") > 1) & (F.col("value") != ""))
    data = _with_fields(attach(data, headers, ["_path"], null_safe=False), "value", "_values", width)
    values = F.col("_values")
    out = data.select(
        "source_file", "line_no", F.timestamp_micros("load_ts").alias("loaded_at"),
        *[_pick(values, field).alias(field) for field in RAW_FIELDS])
    return out.select(*RAW_FEED_COLUMNS)


def _pick(values: Column, field: str) -> Column:
    pos = F.array_position(F.col("_cols"), F.lit(field))
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def render_line(fields: list[Column | str]) -> Column:
    """One CSV line for the given fields, in the landing zone's quoting."""
    return F.to_csv(F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields]),
                    CSV_WRITE_OPTIONS)
