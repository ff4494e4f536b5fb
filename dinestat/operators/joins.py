"""Attaching per-key tables back onto rows.

Statistics per group are computed with a partial (map-side) aggregate and
joined back rather than with a window partitioned by the group, because a
window moves every row of a group into one task and one group may hold a
large share of all rows. The small side is broadcast only when its size is
known to be bounded: either the key has a fixed domain (``bounded=True``) or
the materialised table is counted and found below ``max_broadcast_rows``.
Otherwise Spark shuffles both sides and adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import intermediate_folder

# Largest per-key table broadcast after measuring it: rows, and bytes of text.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_TEXT = 64 << 20


def materialize(df: DataFrame, purpose: str = "stage", **options: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table under the shared
    checkpoint folder and read it back, cutting lineage. One job computes
    and writes it; later reads (and counts, from file footers) are cheap.
    Each task writes one file, so file names tell the order of a sort.
    ``options`` are those of Spark's Parquet writer.
    ``session.drop_intermediates`` removes these tables."""
    path = intermediate_folder(df.sparkSession, purpose)
    df.write.options(maxRecordsPerFile=0, **options).parquet(path)
    return df.sparkSession.read.parquet(path)


def measured_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialise a derived table and report whether it is small enough to
    broadcast, in rows and in bytes of its text columns."""
    snap = materialize(df)
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in snap.dtypes if kind == "string"]
    rows, size = snap.agg(F.count("*"), F.coalesce(F.sum(sum(text, F.lit(0))), F.lit(0))).first()
    return snap, rows <= max_rows and size <= MAX_BROADCAST_TEXT


def attach(rows: DataFrame, stats: DataFrame, keys: Sequence[str], *,
           how: str = "inner", null_safe: bool = True, bounded: bool = False,
           max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``stats`` (one row per key) onto ``rows`` by ``keys``.

    ``null_safe`` matches NULL keys to the NULL group (a NULL location is a
    group of its own); otherwise rows with a NULL key find no partner.
    ``bounded`` declares that the key domain is fixed and small, so the
    table is broadcast without counting it.
    """
    keys = list(keys)
    tmp = {k: f"__key_{i}" for i, k in enumerate(keys)}
    right = stats.select(*[F.col(k).alias(tmp[k]) for k in keys],
                         *[c for c in stats.columns if c not in keys])
    if bounded:
        small = True
    else:
        right, small = measured_small(right, max_broadcast_rows)
    if small:
        right = F.broadcast(right)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(tmp[k])) if null_safe else F.col(k) == F.col(tmp[k])
        cond = c if cond is None else cond & c
    return rows.join(right, cond, how).drop(*tmp.values())
