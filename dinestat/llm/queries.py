"""The corpus jobs applied to a folder of tables, with production settings.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``. The
environment variable TOKENIZER_DIR names the folder of the tokenizers' files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .decontamination import find_benchmark_passages
from .embedding_groups import embedding_groups
from .language import identify_languages
from .licences import find_licences
from .mixing import cycled_weights, mix_sources
from .packing import pack_documents
from .phrases import mine_phrases
from .quality import score_quality
from .secrets import find_secrets
from .sharding import shard_documents
from .simhash_groups import simhash_groups
from .toxicity import score_toxicity
from .whitening import whiten

TOXIC_FROM = 0.7
GOOD_FROM = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16


def _fold(parts: int) -> Column:
    """A document's fold: the CRC32 of its id, written as text, modulo ``parts``.
    Documents without an id are in fold 0."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links and near-duplicate group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words it shares with benchmark items."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; one fold of three is held out of learning."""
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1)
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; one fold of five is held out of learning."""
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0)
    scores = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many of its words a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licences that its sentences show."""
    return find_licences(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; one fold of five is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(_fold(5) != 0))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "cross_entropy", "unlike")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot. The shards are balanced by bytes, and
    a further shard would move documents, so ``grown_shard`` is null."""
    return shard_documents(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's credentials, told apart by how many sources hold them."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2,000 collocations of every language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the first four principal components."""
    white = whiten(read_table(spark, data_dir, "embeddings"))
    return white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        "col.whitened", "col.explained", "identity_error")
