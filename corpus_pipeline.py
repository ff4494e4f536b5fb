"""From raw documents to training shards: toxic texts go, one of each group of
near copies stays, texts that hold benchmark passages go, sources are mixed to
target weights, and the rest is dealt into shards.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. ``run`` writes each stage's result as a table
under the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinestat.llm.decontamination import find_benchmark_passages
from dinestat.llm.mixing import cycled_weights, mix_sources
from dinestat.llm.queries import SHARDS, SOURCE_WEIGHTS, TOXIC_FROM
from dinestat.llm.sharding import shard_documents
from dinestat.llm.simhash_groups import simhash_groups
from dinestat.llm.toxicity import score_toxicity
from dinestat.operators.joins import materialize
from dinestat.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score below ``TOXIC_FROM``; null and empty texts stay."""
    scored = score_toxicity(docs, read_table(spark, data_dir, "labels"), keep=docs.columns)
    return scored.where(F.col("score") < TOXIC_FROM).select("kept.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the table. Rows
    are told apart by their place there, so different texts that share an id, or
    have none, are judged each for itself. ``docs`` must be read from files."""
    placed = docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row"))
    groups = simhash_groups(placed.select("place", F.col("row.text").alias("text")), id_col="place")
    copies = groups.where(F.col("place") != F.col("component_id")).select("place")
    return placed.join(copies, "place", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that don't consist of benchmark passages to a notable part."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), keep=docs.columns)
    return found.where(~F.col("contaminated")).select("kept.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, in whole documents. One
    without words is never taken."""
    taken = mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS), keep=docs.columns).where("size > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return taken.select("kept", F.explode(F.array_repeat(F.lit(True), times))).select("kept.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document with its ``shard`` and its ``slot`` there."""
    dealt = shard_documents(docs, SHARDS, keep=docs.columns)
    return dealt.select(*[F.col("kept").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")],
                        "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
