"""Cleaning raw feed rows into typed listings, and checking raw quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (RATING_PATTERN, clean_count, clean_flag, clean_rating, clean_text,
                                 is_missing, row_hash)
from ..schema import LISTING_COLUMNS, RAW_FIELDS, TEXT_RAW_FIELDS

# Raw field -> (clean column, rule).
CLEAN_RULES = {
    "name": ("name", clean_text),
    "location": ("location", clean_text),
    "rest_type": ("rest_type", clean_text),
    "cuisines": ("cuisines", clean_text),
    "online_order": ("online_order", clean_flag),
    "book_table": ("book_table", clean_flag),
    "rate": ("rate", clean_rating),
    "votes": ("votes", clean_count),
    "approx_cost_for_two": ("approx_cost", clean_count),
    "listed_in_type": ("listed_type", clean_text),
}

_CLEAN_TYPES = {"rate": "double", "votes": "long", "approx_cost": "long"}


def clean_listings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed listings from raw text rows, one output row per input row.

    Works on either export shape: raw fields missing from ``raw`` (the plain
    export lacks location, rest_type and cuisines) become NULL columns. The
    listing id hashes the raw fields present, so identical raw rows share it.
    Columns named in ``keep`` come first, unchanged.
    A pure projection: no shuffle, no row dropped.
    """
    present = [f for f in RAW_FIELDS if f in raw.columns]
    cols: dict[str, Column] = {"listing_id": row_hash(present)}
    for field, (name, rule) in CLEAN_RULES.items():
        if field in present:
            cols[name] = rule(field)
        else:
            cols[name] = F.lit(None).cast(_CLEAN_TYPES.get(name, "string"))
    return raw.select(*keep, *[cols[c].alias(c) for c in LISTING_COLUMNS])


def _invalid(field: str) -> Column:
    name, rule = CLEAN_RULES[field]
    if field in TEXT_RAW_FIELDS:
        return F.lit(False)
    return ~is_missing(field) & rule(field).isNull()


def feed_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw field: all rows, missing values (NULL or blank), values the
    cleaning rules reject (never for free text) and valid values.

    One pass over the feed: every count is a conditional count of a single
    global aggregate, then the one-row result is unpivoted.
    """
    present = [f for f in RAW_FIELDS if f in raw.columns]
    aggs = [F.count("*").alias("total")]
    for i, f in enumerate(present):
        aggs += [F.count_if(is_missing(f)).alias(f"m{i}"), F.count_if(_invalid(f)).alias(f"i{i}")]
    counts = raw.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("field"), F.col("total").alias("total_rows"),
                        F.col(f"m{i}").alias("missing_rows"), F.col(f"i{i}").alias("invalid_rows"))
               for i, f in enumerate(present)]
    out = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.select(
        "field",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("missing_rows").cast("long").alias("missing_rows"),
        F.col("invalid_rows").cast("long").alias("invalid_rows"),
        (F.col("total_rows") - F.col("missing_rows") - F.col("invalid_rows")).cast("long").alias("valid_rows"),
    )


def rejected_values(lines: DataFrame) -> DataFrame:
    """The delivered values that cleaning turns into NULL though they aren't
    blank: one row per line and field, with the text as delivered and the
    reason: 'unrated' for a rating that says there is none, 'out of range' for
    one that is not within 0 to 5, and 'malformed' for anything else."""
    rate = F.lower(F.trim("rate"))
    why_no_rating = F.when(rate.isin("new", "-", "n/a"), "unrated").when(
        rate.rlike(RATING_PATTERN), "out of range").otherwise("malformed")
    checked = [f for f in RAW_FIELDS if f not in TEXT_RAW_FIELDS]
    values = F.array(*[F.when(_invalid(f), F.struct(
        F.lit(f).alias("field"), F.col(f).alias("raw_value"),
        (why_no_rating if f == "rate" else F.lit("malformed")).alias("reason"))) for f in checked])
    found = lines.select("source_file", "line_no", "loaded_at", F.explode(F.array_compact(values)).alias("value"))
    return found.select("source_file", "line_no", "value.field", "loaded_at", "value.raw_value", "value.reason")
