"""Mixing text sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each of which takes one block of words. The golden
ratio, stepped around a ring on which every source holds as many places as it is to
give blocks, says which source a slot belongs to. That spreads every source evenly
over the whole sequence and gives it exactly its places. A source's documents, in
shuffled order, form one line of words that is cut into blocks of equal length. Its
slots take these blocks in turn and start anew at the end of the line. Blocks are
shorter in a small source, so it meets its target however large the others are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import attach, materialize
from .carried import carried

# Blocks that all words would make if every source had blocks of one length. A
# larger corpus has longer blocks, not more of them.
BLOCKS = 1 << 16
# A source takes at least about so many blocks, unless it is to give fewer words, so
# half a block too many or too few is less than a thousandth of it.
LEAST_BLOCKS = 1 << 10
WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(docs: DataFrame, weights: Sequence[float], source_col: str = "source") -> DataFrame:
    """``source`` and ``weight`` for every source of ``docs``: the given
    weights in turn, by the sources' code points, the null source last."""
    sources = docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (turn % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every row of ``sizes``.

    The targets share the size of all sources by weight. A target stops at
    ``max_repeats`` times its source's size; what is above goes to the others
    by weight, until no target is above. That makes every target the smaller
    of its limit and a common level times its weight, and the level is the
    largest that any number of stopped sources asks for.
    """
    known = sizes.join(weights.select(F.col("source").alias("named"), "weight"),
                       F.col("source").eqNullSafe(F.col("named")), "left").select(
        "source", "source_size", (F.col("source_size") * max_repeats).alias("most"),
        F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    # One row per source, so one task can hold all of them in order.
    together = Window.partitionBy()
    stops = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).asc_nulls_last(), "source")
    before = F.coalesce(F.sum("most").over(stops.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(stops.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    asked = F.when(F.col("weight") > 0, (F.sum("source_size").over(together) - before) / rest)
    return known.withColumn("asked", asked).withColumn("level", F.max("asked").over(together)).select(
        "source", "source_size",
        F.least(F.col("most").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))


def _scheduled(targets: DataFrame) -> DataFrame:
    """The mix as a sequence: each ``slot`` with the ``source`` it takes a block
    from and its ``turn`` among that source's slots, from 0. Some slot numbers are
    left out."""
    wanted = targets.select("source", F.round(F.col("target") / F.col("block")).cast("long").alias("wanted")).where("wanted > 0")
    total, sources = wanted.agg(F.coalesce(F.sum("wanted"), F.lit(0)), F.count("*")).first()
    # Two neighbouring Fibonacci numbers are as near to the golden ratio as whole
    # numbers get, and steps of the one meet each place on a ring of the other once.
    step, ring = 1, 1
    while ring < total:
        step, ring = ring, step + ring
    # One row per source, so one task can hold all of them in order.
    line = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    held = wanted.withColumn("begins", F.coalesce(F.sum("wanted").over(line), F.lit(0))).withColumn(
        "ends", F.col("begins") + F.col("wanted"))
    # Slots and sources meet in cells, of which a source has few, so none is tried against all.
    cell = lambda place: F.floor(place / max(1, ring // (4 * max(1, sources))))
    held = held.select("*", F.explode(F.sequence(cell(F.col("begins")), cell(F.col("ends") - 1))).alias("cell"))
    slots = targets.sparkSession.range(ring).select(F.col("id").alias("slot"), (F.col("id") * step % ring).alias("place"))
    taken = slots.withColumn("cell", cell(F.col("place"))).join(held, "cell").where(
        (F.col("place") >= F.col("begins")) & (F.col("place") < F.col("ends")))
    return taken.select("source", "slot", (F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1).cast("long").alias("turn"))


def mix_sources(docs: DataFrame, weights: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", max_repeats: int = 3,
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, ``size`` in words, its source's
    ``source_size`` and ``target`` in words, ``taken``: how many of its words the
    mix takes, repeats counted, and ``slot``: where in the mix it first comes, NULL
    if it never does. ``kept`` holds the columns named in ``keep`` as a struct, if
    there are any.

    ``weights`` has a ``source`` and a ``weight`` for each source; others get
    nothing. No document is taken more than ``max_repeats`` times. Documents
    are taken whole, but for the one at which a source's part ends. Null and
    blank texts have no words. A null source is a source of its own. Rows may
    repeat, and reruns agree. An empty table gives an empty result.

    A source's line of words is laid out in two steps, over about the square
    root of all rows each, so that no source has to fit one task.
    """
    parts = int(docs.count() ** 0.5) + 1
    text = F.col(text_col).cast("string")
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), F.lit(1)).alias("turn"),
        *carried(keep))
    sized = sized.withColumn("part", F.pmod("turn", F.lit(parts)))
    if not keep:  # else whole texts may be kept, which are better read twice than written
        sized = materialize(sized, "mix-sizes")
    by_part = materialize(sized.groupBy("source", "part").agg(F.sum("size").alias("words")), "mix-parts")
    targets = materialize(source_targets(by_part.groupBy("source").agg(F.sum("words").alias("source_size")),
                                         weights, max_repeats), "mix-targets")
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    block = F.greatest(F.lit(1), F.least(F.lit(-(-int(total) // BLOCKS)), F.ceil(F.least("source_size", "target") / LEAST_BLOCKS)))
    targets = targets.withColumn("block", block.cast("long"))
    schedule = materialize(_scheduled(targets), "mix-schedule")
    slots = schedule.groupBy(F.col("source").alias("scheduled")).agg(F.count("*").alias("slots"))
    goals = materialize(targets.join(slots, F.col("source").eqNullSafe(F.col("scheduled")), "left").select(
        F.col("source").alias("goal_source"), "source_size", "target", "block", F.coalesce("slots", F.lit(0)).alias("slots")),
        "mix-goals")

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select(F.col("source").alias("part_source"), F.col("part").alias("part_no"),
                             F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "part").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("upto", F.sum("size").over(within)).join(
        offsets, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no")))
    placed = placed.withColumn("ends", F.col("offset") + F.col("upto")).withColumn("begins", F.col("ends") - F.col("size"))
    # With more slots than blocks, every block is taken some times, and the first ones once more.
    blocks = F.greatest(F.ceil(F.col("source_size") / F.col("block")), F.lit(1))
    rounds, more = F.floor(F.col("slots") / blocks), F.col("slots") % blocks * F.col("block")

    def taken_upto(edge: str):
        return F.col(edge) * rounds + F.least(F.col(edge), more)

    mixed = placed.join(goals, F.col("source").eqNullSafe(F.col("goal_source"))).withColumn(
        "first_block", F.when(F.col("size") > 0, F.floor(F.col("begins") / F.col("block"))))
    # The first time round, a source's slot takes the block that has the number of its turn.
    mixed = attach(mixed, schedule.withColumnRenamed("turn", "first_block"), ["source", "first_block"], how="left")
    return mixed.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (taken_upto("ends") - taken_upto("begins")).cast("long").alias("taken"), "slot", *(["kept"] if keep else []))
