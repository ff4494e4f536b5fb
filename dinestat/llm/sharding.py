"""Dealing documents into shards of equal weight by vector bin packing.

Every group of equal texts has a weight in three dimensions: bytes, words and
rows. Groups are packed one after another, heaviest first, each into the shard
whose remaining room points most in the group's direction (the highest dot
product) among those with room for it, or else where it exceeds the room least.
To make that possible for any number of groups, light ones are first gathered
into a bounded number of parcels, each of texts of similar length, so that long
texts can fill a shard that has its rows from a group of short ones.
A heavy group is numbered in several pieces but packed whole, unless it weighs
more than a shard's fair share.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .carried import carried
from .mixing import WORD

# Parcels that light groups are gathered into, for each class of lengths: so many,
# or so many for each shard if that is more. Their number bounds what the packing
# sees, and the size of the table that says where each parcel goes.
PARCELS = 1 << 13
SHARD_PARCELS = 1 << 6
# Bytes from which a text belongs to the next class of lengths.
LENGTHS = (1 << 7, 1 << 9, 1 << 11, 1 << 13)
# A group heavier than one part in so many of all documents is numbered in pieces;
# the second number is for each shard, and again the larger one counts.
PIECES = 1 << 10
SHARD_PIECES = 1 << 3


def pack(weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``weights`` (one column for each dimension)."""
    totals = weights.sum(0)
    items = weights / np.where(totals > 0, totals, 1)
    room = np.full((shards, items.shape[1]), 1 / shards)
    out = np.zeros(len(items), "i4")
    for i in np.argsort(-items.max(1), kind="stable").tolist():
        fits = (room >= items[i]).all(1)
        best = np.where(fits, room @ items[i], -np.inf) if fits.any() else (room - items[i]).min(1)
        out[i] = shard = int(best.argmax())
        room[shard] -= items[i]
    return out


def shard_documents(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, ``size`` (UTF-8 bytes and one more),
    ``text_crc32``, ``shard`` (from 0) and ``slot``, its place in the shard
    (from 0, without gaps). ``kept`` holds the columns named in ``keep`` as a
    struct, if there are any.

    Bytes, words and rows are nearly equal in all shards. Equal texts go to
    one shard unless they make up more than a shard's fair share of the bytes,
    words or rows. A null text counts as an empty one. Rows may repeat, and reruns
    agree. With fewer documents than shards some shards stay empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # A group's number modulo the count of classes is the class of its texts' length.
    length = sum((F.octet_length(text) >= n).cast("long") for n in LENGTHS)
    classes = len(LENGTHS) + 1
    parcels_each, most_pieces = max(PARCELS, SHARD_PARCELS * shards), max(PIECES, SHARD_PIECES * shards)
    group = F.shiftright(F.xxhash64(text), 3) * classes + length
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), group.alias("group"),
        F.xxhash64(F.col(id_col), F.lit(1)).alias("turn"),
        *carried(keep))
    sizes = docs.select(group.alias("group"), F.octet_length(text).cast("long").alias("size"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    groups = materialize(sizes.groupBy("group").agg(
        F.sum(F.col("size") + 1).alias("bytes"), F.sum("words").alias("words"), F.count("*").alias("rows")), "shard-groups")
    total = groups.agg(F.sum("bytes").alias("bytes"), F.sum("words").alias("words"), F.sum("rows").alias("rows")).first()
    share = F.greatest(*[F.col(c) / max(1, total[c] or 0) for c in ("bytes", "words", "rows")])
    # A group of one row is one piece. At most 3 * most_pieces groups can be this heavy.
    heavy = materialize(groups.where((share > 1 / most_pieces) & (F.col("rows") > 1)).select(
        F.col("group").alias("heavy"), F.least(F.ceil(share * most_pieces), F.col("rows")).alias("pieces")), "heavy-groups")

    def with_parcel(of: DataFrame, piece) -> DataFrame:
        light = F.pmod("group", F.lit(parcels_each * classes))
        return of.join(F.broadcast(heavy), F.col("group") == F.col("heavy"), "left").withColumn(
            "parcel", F.when(F.col("pieces").isNull(), light).otherwise(F.xxhash64("group", piece)))

    placed = with_parcel(rows, F.pmod("turn", F.col("pieces")))
    # Pieces are weighed by the rows that they get; rows of one text weigh the same.
    counts = placed.where(F.col("pieces").isNotNull()).groupBy("parcel", "group").agg(F.count("*").alias("n"))
    whole = groups.select(F.col("group").alias("whole"), "bytes", "words", "rows")
    pieces = counts.join(whole, F.col("group") == F.col("whole")).select(
        "parcel", "group", *[(F.col(c) * F.col("n") / F.col("rows")).cast("long").alias(c) for c in ("bytes", "words")],
        F.col("n").alias("rows"))
    light = with_parcel(groups, F.lit(0)).where(F.col("pieces").isNull()).groupBy("parcel").agg(
        *[F.sum(c).alias(c) for c in ("bytes", "words", "rows")])
    parcels = light.withColumn("group", F.col("parcel")).unionByName(pieces).toPandas().sort_values(
        "parcel", ignore_index=True)
    weights = parcels[["bytes", "words", "rows"]]
    fair = np.maximum(weights.sum(), 1) / shards
    whole_fits = (weights.groupby(parcels["group"]).transform("sum") <= fair).all(axis=1)
    item, _ = pd.factorize(parcels["group"].where(whole_fits, parcels["parcel"]))
    parcels["shard"] = pack(weights.groupby(item).sum().to_numpy(float), shards)[item]
    parcels["first_slot"] = parcels.groupby("shard")["rows"].cumsum() - parcels["rows"]
    where = spark.createDataFrame(parcels[["parcel", "shard", "first_slot"]],
                                  "to_parcel long, shard int, first_slot long")
    within = Window.partitionBy("parcel").orderBy("turn", "id", "group")
    return placed.withColumn("nth", F.row_number().over(within) - 1).join(
        F.broadcast(where), F.col("parcel") == F.col("to_parcel")).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).alias("slot"),
        *(["kept"] if keep else []))
