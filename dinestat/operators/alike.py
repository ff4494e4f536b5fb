"""The most alike members of a group, by the items they share."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import attach, materialize
from .ranking import top_n_per_group

# Members of a group that one task compares with as many others.
PART_ROWS = 4096
_ROWS_AT_ONCE = 256


def _flags(items: pd.Series, columns: pd.Index) -> np.ndarray:
    """A row for each member, with a 1 for each of its items."""
    flags = np.zeros((len(items), len(columns)), "f4")
    flags[np.repeat(np.arange(len(items)), items.str.len()), columns.get_indexer(items.explode())] = 1
    return flags


def _compare(n: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asking = rows[rows["asks"]]
        offered = rows[~rows["asks"]].sort_values(["rate", "votes", "name"], ascending=[False, False, True])
        columns = pd.Index(rows["items"].explode().unique())
        ours, theirs = _flags(asking["items"], columns), _flags(offered["items"], columns)
        found = []
        for first in range(0, len(asking), _ROWS_AT_ONCE):
            part = ours[first:first + _ROWS_AT_ONCE]
            at = np.arange(len(part))
            shared = (part @ theirs.T).astype("f8")
            alike = shared / (part.sum(1)[:, None] + theirs.sum(1) - shared)
            for _ in range(min(n, len(offered))):
                best = alike.argmax(1)  # of equal ones the first, so the best rated
                found.append(pd.DataFrame({"row": first + at, "other": best, "similarity": alike[at, best]}))
                alike[at, best] = 0
        pairs = pd.concat(found) if found else pd.DataFrame({"row": [], "other": [], "similarity": []}, dtype="i8")
        pairs = pairs[pairs["similarity"] > 0]
        asking, offered = asking.iloc[pairs["row"]], offered.iloc[pairs["other"]]
        return pd.DataFrame({
            "group": asking["group"].to_numpy(), "items": asking["items"].to_numpy(), "similar_name": offered["name"].to_numpy(),
            "similarity": pairs["similarity"].to_numpy(), "similar_rate": offered["rate"].to_numpy(),
            "similar_votes": offered["votes"].astype("Int64").to_numpy()})
    return run


def most_alike(members: DataFrame, n: int, keep: Sequence[str] = ()) -> DataFrame:
    """For each member of a group its ``n`` most similar others, with their
    ``position``: those that share the largest part of the items that the two
    have together, then the better rated, the more voted, the first by name.

    ``members`` has the columns ``group``, ``name`` (unique in its group),
    ``items`` (distinct, no NULL), ``rate`` and ``votes``. Members without
    items neither get nor are suggestions. The columns named in ``keep`` are
    returned with each member.

    Members with the same items get the same suggestions, but for themselves. So
    only different sets of items are compared, each with the best ``n + 1`` members
    of every set. A large group is cut into parts, and each task compares two of
    them, so no task holds a whole group. The comparisons still grow with the
    square of a group's different sets.
    """
    members = members.where(F.size("items") > 0).withColumn("items", F.sort_array("items"))
    best_first = [F.col("rate").desc_nulls_last(), F.col("votes").desc_nulls_last(), F.col("name")]
    offered = materialize(top_n_per_group(members.drop(*keep), ["group", "items"], best_first, n + 1, tiebreak=None), "alike-offered")
    parts = offered.groupBy("group").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    columns = ["group", "name", "items", "rate", "votes"]
    asking = offered.select("group", "items").distinct().select(
        "group", F.lit(None).cast("string").alias("name"), "items", F.lit(None).cast("double").alias("rate"),
        F.lit(None).cast("long").alias("votes"), F.lit(True).alias("asks"))
    dealt = attach(asking.union(offered.select(*columns, F.lit(False).alias("asks"))), parts, ["group"]).select(
        *columns, "asks", F.pmod(F.xxhash64("items"), F.col("parts")).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    one, two = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own")))
    found = dealt.groupBy("group", one.alias("one"), two.alias("two")).applyInPandas(
        _compare(n + 1), "group string, items array<string>, similar_name string, similarity double, similar_rate double, similar_votes long")
    order = F.struct((-F.col("similarity")).alias("a"), (-F.coalesce("similar_rate", F.lit(-1.0))).alias("b"),
                     (-F.coalesce("similar_votes", F.lit(-1))).alias("c"), "similar_name", "similarity", "similar_rate", "similar_votes")
    # At most n + 1 for each part of the group.
    suggested = found.groupBy("group", "items").agg(F.slice(F.sort_array(F.collect_list(order)), 1, n + 1).alias("all"))
    others = F.slice(F.filter("all", lambda s: s["similar_name"] != F.col("name")), 1, n)
    return members.select("group", "name", "items", *keep).join(suggested, ["group", "items"]).select(
        "group", "name", *keep, F.posexplode(others)).select(
        "group", "name", "col.similar_name", "col.similarity", "col.similar_rate", "col.similar_votes",
        (F.col("pos") + 1).cast("long").alias("position"), *keep)
