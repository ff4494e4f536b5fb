"""Table profiles: row, distinct and NULL counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, key: str, *, rows_name: str = "total_rows",
            distinct_name: str = "distinct_values",
            duplicates_name: str | None = None) -> DataFrame:
    """One row: all rows, distinct non-NULL ``key`` values and, optionally,
    rows minus distinct values (so NULL keys count as duplicates)."""
    out = df.agg(F.count("*").alias(rows_name), F.count_distinct(key).alias(distinct_name))
    if duplicates_name:
        out = out.withColumn(duplicates_name, F.col(rows_name) - F.col(distinct_name))
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, SQL type name and NULL count.

    All NULL counts come from a single aggregate over the table, then the
    one-row result is unpivoted.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}")
                      for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("long").alias("ordinal"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col(f"n{i}").cast("long").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("c")).select("c.*")
