"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint is cut into two-bit segments, and each segment is described by
how many of its bits are set. Two fingerprints at a Hamming distance of d lie
at a Manhattan distance of at most d in these counts. That gives a grid to
search: with the segments dealt into more blocks than bits may differ, some
blocks of any linked pair have equal counts, so the pair meets in a grid cell
named by those blocks. Inside a cell the Manhattan distance filters and the
exact distance decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .components import connected_components
from .text_arrays import fold_table

SEED = 42
SEGMENTS = 32
# Shingles of one text that are hashed at a time, which bounds the memory of a
# very long one.
VOTE_SHINGLES = 1 << 16
# Cells with more fingerprints than this are split over several tasks.
CELL_ROWS = 1 << 14
# Comparisons that cost as much as moving a fingerprint to one more cell.
MOVED_ROW = 1000
# Cells up to this size are compared together, shifted against themselves.
_SMALL_CELL = 24
_EVEN = np.uint64(0x5555555555555555)
_FOLD = bytes(fold_table())


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text's word shingles, as a signed number."""
    words = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(line, "u1") == 32), len(line))
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, "i8")
    for first in range(0, len(last), VOTE_SHINGLES):
        spans = zip(starts[first:first + VOTE_SHINGLES].tolist(), last[first:first + VOTE_SHINGLES].tolist())
        hashes = np.array([digest(line[s:e], SEED) for s, e in spans], "<u8")
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
                       ).mapInArrow(run, "id long, fingerprint long")


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The bit count of every two-bit segment, written as that many low bits
    (0, 1 or 3), so that differing bits add up to the Manhattan distance."""
    moved = prints >> np.uint64(1)
    return ((prints | moved) & _EVEN) | ((prints & moved & _EVEN) << np.uint64(1))


def _segment_counts(prints: Column) -> Column:
    """The same as a column expression."""
    moved, even = F.shiftrightunsigned(prints, 1), F.lit(int(_EVEN))
    return prints.bitwiseOR(moved).bitwiseAND(even).bitwiseOR(
        F.shiftleft(prints.bitwiseAND(moved).bitwiseAND(even), 1))


def block_count(prints: int, max_bits: int) -> int:
    """How many blocks take the least work for so many different fingerprints:
    more blocks make smaller cells, but more of them for each fingerprint."""
    def work(blocks: int) -> float:
        # A segment's count tells 1.5 bits.
        cells = 2 ** (1.5 * SEGMENTS * (blocks - max_bits) / blocks)
        return comb(blocks, max_bits) * (MOVED_ROW + prints / cells)
    return min(range(max_bits + 2, max_bits + 6), key=work)


def grid_masks(max_bits: int, blocks: int) -> list[int]:
    """Bit masks over the segment counts, one for each choice of blocks that
    a pair within ``max_bits`` may agree in; every such pair agrees in one."""
    dealt = [sum(3 << (2 * s) for s in range(b, SEGMENTS, blocks)) for b in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(dealt, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints are within ``max_bits``: by segment counts first."""
    near = np.bitwise_count(segment_counts(one) ^ segment_counts(other)) <= max_bits
    return near & (np.bitwise_count(one ^ other) <= max_bits)


def _cell_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join each connected group of one large cell in a star, so
    their number never exceeds the cell's rows."""
    counts, left, links = segment_counts(prints), np.arange(len(prints)), []
    while len(left):
        hub, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(counts[left] ^ counts[at]) <= max_bits
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found.tolist())
                links.append((ids[found], np.full(len(found), ids[hub])))
    return links


def cell_links(cells: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within the cells of rows sorted by cell."""
    links = []
    first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    sizes = np.diff(np.append(first, len(cells)))
    for at, n in zip(first[sizes > _SMALL_CELL], sizes[sizes > _SMALL_CELL]):
        links += _cell_links(prints[at:at + n], ids[at:at + n], max_bits)
    to_end = np.repeat(first + sizes, sizes) - np.arange(len(cells))
    rows = np.flatnonzero(np.repeat(sizes <= _SMALL_CELL, sizes))
    for shift in range(1, _SMALL_CELL):
        rows = rows[to_end[rows] > shift]
        near = rows[_near(prints[rows], prints[rows + shift], max_bits)]
        links.append((ids[near], ids[near + shift]))
    return links


def _link_sorted(max_bits: int):
    def emit(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        links = cell_links(rows[0], rows[1].view("u8"), rows[2], max_bits) if len(rows[0]) else []
        if links:
            a, b = (np.concatenate(side) for side in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, "i8")] * 3
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            if not len(rows[0]):
                continue
            whole = int(np.searchsorted(rows[0], rows[0][-1]))  # the last cell may go on
            yield from emit([r[:whole] for r in rows])
            held = [r[whole:] for r in rows]
        yield from emit(held)
    return run


def fingerprint_links(classes: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (columns
    ``fingerprint`` and ``first_id``) that connect all pairs within
    ``max_bits``, directly or over others of the same cell."""
    counts = _segment_counts(F.col("fingerprint"))
    cells = classes.select(
        F.explode(F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(m)))
                            for i, m in enumerate(grid_masks(max_bits, blocks))])).alias("cell"),
        "fingerprint", "first_id")
    # A cell of p parts becomes one task group for each two parts, so that all
    # its pairs still meet and no group exceeds two parts.
    full = cells.groupBy(F.col("cell").alias("full_cell")).agg(F.count("*").alias("n")).where(
        F.col("n") > CELL_ROWS).select("full_cell", F.ceil(F.col("n") * 2 / CELL_ROWS).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    groups = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                         lambda p: F.xxhash64("cell", F.least(p, own), F.greatest(p, own)))
    dealt = cells.join(full, F.col("cell") == F.col("full_cell"), "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("cell")).otherwise(groups)).alias("cell"),
        "fingerprint", "first_id")
    return dealt.repartition("cell").sortWithinPartitions("cell", "first_id").mapInArrow(
        _link_sorted(max_bits), "a long, b long")


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 4, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits.

    Texts with fewer words than a shingle have one shingle of all their
    words; null texts and texts without words have fingerprint zero, which is
    linked like any other. Documents with equal fingerprints are one class
    from the start, so any number of copies costs one row in the search. A
    row without an id keeps its fingerprint and takes its class's component
    (null if no row of the class has an id). ``blocks`` is the number of blocks
    that a fingerprint is cut into; by default :func:`block_count` chooses it.
    It changes the work, not the result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).where(
        F.col("first_id").isNotNull()), "fingerprint-classes")
    linked = connected_components(fingerprint_links(classes, max_bits, blocks or block_count(classes.count(), max_bits)))
    groups = classes.join(linked, F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("class_print"), F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, F.col("fingerprint") == F.col("class_print"), "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
