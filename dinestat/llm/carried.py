"""Columns that an operator hands on untouched beside its results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def carried(keep: Sequence[str]) -> list[Column]:
    """The columns named in ``keep`` as one struct, ``kept``, whose fields
    can't clash with anything; nothing if there are none."""
    return [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")] if keep else []
