"""Pairs of names that differ by one typing error, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import materialize


def _without(name: Column, place: Column) -> Column:
    """The name without the character at ``place`` (from 1; 0 takes none away)."""
    return F.when(place == 0, name).otherwise(F.concat(
        F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.char_length(name))))


def one_typo_apart(names: DataFrame) -> DataFrame:
    """Every pair of different ``name``s in one ``group`` that differ by one
    character added, left out or replaced, or by two neighbours swapped, as
    ``group``, ``one`` and ``two`` with ``one`` first by code point. No row of
    ``names`` may repeat or hold a NULL in these columns. What else ``names`` holds
    of the two comes as the structs ``of_one`` and ``of_two``.

    Two such names agree once a character is taken out of either or both. So
    each name is listed by what is left after taking out each of its
    characters, and once as it is, and entries that agree are joined. What was taken out, and where, then
    tells a typing error from two. The lists grow with the names' lengths, not
    with the size of a group. As they are much longer than ``names``, they hold
    numbers only: a hash of what is left, and the name's own number. The names
    themselves are compared for the pairs that are found.
    """
    others = [c for c in names.columns if c not in ("group", "name")]
    numbered = materialize(names.withColumn("_id", F.monotonically_increasing_id()), "typo-names")
    name, place = F.col("name"), F.col("_place")
    entries = numbered.select("_id", "group", "name", F.explode(F.sequence(F.lit(0), F.char_length(name))).alias("_place")).select(
        F.xxhash64("group", _without(name, place)).alias("_left"), "_id", "_place",
        F.when(place > 0, F.ascii(F.substring(name, place, F.lit(1)))).otherwise(0).alias("_taken"))
    a, b = entries.alias("a"), entries.alias("b")
    at, other = F.col("a._place"), F.col("b._place")
    one_error = ((at == 0) | (other == 0) | (at == other)
                 | ((F.abs(at - other) == 1) & (F.col("a._taken") == F.col("b._taken"))))
    pairs = a.join(b, (F.col("a._left") == F.col("b._left")) & (F.col("a._id") < F.col("b._id")) & one_error).select(
        F.col("a._id").alias("_a"), at.alias("_at_a"), F.col("b._id").alias("_b"), other.alias("_at_b"))
    rows = numbered.select("_id", F.struct("group", "name", *others).alias("row"))
    for side in ("a", "b"):
        pairs = pairs.join(rows.alias(f"rows_{side}"), F.col(f"_{side}") == F.col(f"rows_{side}._id")).select(
            *pairs.columns, F.col("row").alias(side))
    # Different texts may share a hash.
    agree = (F.col("a.group") == F.col("b.group")) & (
        _without(F.col("a.name"), F.col("_at_a")) == _without(F.col("b.name"), F.col("_at_b")))
    first = F.col("a.name") < F.col("b.name")
    pairs = pairs.where(agree).select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("one"),
                                      F.when(first, F.col("b")).otherwise(F.col("a")).alias("two")).distinct()
    of = [F.struct(*[F.col(f"{side}.{c}").alias(c) for c in others]).alias(f"of_{side}") for side in ("one", "two")] if others else []
    return pairs.select("one.group", F.col("one.name").alias("one"), F.col("two.name").alias("two"), *of)
