"""Writing result datasets for BI tools and registering catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .landing import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

FORMATS = ("parquet", "csv")


def write_dataset(df: DataFrame, out_dir: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``out_dir`` in Parquet or headed CSV, replacing what
    the folder held. Every task writes its own file; nothing is funnelled
    through a single writer."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(header="true", **CSV_WRITE_OPTIONS).csv(out_dir)
    else:
        writer.parquet(out_dir)


def read_dataset(spark: SparkSession, out_dir: str, schema: StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read a written dataset back with its declared schema (CSV is never
    type-inferred)."""
    if fmt == "csv":
        opts = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "mode"}
        df = spark.read.schema(schema).options(header="true", multiLine="true", **opts).csv(out_dir)
    else:
        df = spark.read.schema(schema).parquet(out_dir)
    return df.select(*schema.fieldNames())


def register_table(df: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """Save ``df`` as table ``database.table`` stored at ``location``,
    creating the database if it is missing and replacing the table's
    earlier content; return the table as read back by name."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    return spark.table(name)
