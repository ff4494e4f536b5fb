"""Connected components of a graph whose links lie in a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Tie each node of ``links`` (``hub``, ``node``) to its hub's smallest
    neighbour. The minimum is aggregated map-side and joined back, so the
    neighbours of a hub are never gathered in one task."""
    smallest = links.groupBy(F.col("hub").alias("h")).agg(F.min("node").alias("low"))
    return links.join(smallest, F.col("hub") == F.col("h")).select(
        "hub", "node", F.least("hub", "low").alias("low"))


def _links(left, right) -> list:
    return [F.greatest(left, right).alias("a"), F.least(left, right).alias("b")]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable, itself
    included) for every node of ``links``, which has two long columns ``a``
    and ``b``. Links may repeat, point either way or join a node to itself.
    Nodes without a link to another do not appear. No links: no rows.

    Each round ties every node's larger neighbours to its smallest one, then
    does the same with the smaller neighbours, which ends in one star around
    the smallest node of each component after about log2(n) rounds. Every
    round is written out, which cuts the lineage.
    """
    a, b = F.col("a"), F.col("b")
    links = materialize(links.where(a != b).select(*_links(a, b)).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("double"))).first()
        if state == seen or not state[0]:
            return links.select(a.alias("node"), b.alias("component"))
        seen = state
        both = links.select(a.alias("hub"), b.alias("node")).union(links.select(b, a))
        larger = _toward_smallest(both).where(F.col("node") > F.col("hub")).select(
            *_links(F.col("node"), F.col("low"))).distinct()
        smaller = _toward_smallest(larger.select(a.alias("hub"), b.alias("node")))
        tied = smaller.select("node", "low").union(smaller.select("hub", "low"))
        links = materialize(tied.where(F.col("node") != F.col("low")).select(
            *_links(F.col("node"), F.col("low"))).distinct(), "links")
