"""Packing documents into token sequences of a fixed length, by the
sum-of-squares rule.

A text becomes token ids, ends with an end id, and is cut only if it is longer
than a sequence. Pieces are then placed one after another, long ones first. Each
goes into the open sequence that leaves the smallest sum of squares of the
numbers of open sequences for each amount of room left. That keeps many
different rooms open, so that later pieces find one that they fill exactly. A
new sequence starts only where no open one has room.

Every task packs the texts that it reads, a bounded number of pieces at a time.
Pieces of sequences that stay notably short of full are packed again, together
with those of other tasks, so many small tasks waste no more than a few large ones.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import materialize

# Pieces that one task packs together. It holds their ids meanwhile: 8 KB for a
# piece of 2,048 tokens, so up to 64 MB.
TOGETHER = 1 << 13
# A sequence with more than this part of it empty is packed again.
SHORT_OF_FULL = 1 / 64
# Longer texts are turned into ids in parts of about so many characters.
PART_CHARS = 1 << 16

# How the byte-level vocabularies split a text into the units that they encode.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text can be cut before a single space: no unit reaches over it.
_CUT = re.compile(r"(?<=\S)(?= \S)")


def read_vocabulary(path: str) -> tuple[str, bytes]:
    """The two files of a byte-level vocabulary, ``path`` and its ending:
    ``.json`` for the tokenizers library, and ``.tiktoken``, the same as ranks."""
    return Path(f"{path}.json").read_text(encoding="utf-8"), Path(f"{path}.tiktoken").read_bytes()


def encoder(vocabulary: tuple[str, bytes]) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, as the tokenizers library gives them
    without adding special tokens. The same ids come several times faster from
    the ranks, so that library only encodes what the fast one refuses, such as
    very long runs of blanks."""
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(vocabulary[0])
    special = {token.content: number for number, token in exact.get_added_tokens_decoder().items()}
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary[1].splitlines())}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(part: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(part, allowed_special="all")
        except ValueError:
            return np.array(exact.encode(part, add_special_tokens=False).ids, "u4")

    def run(text: str) -> np.ndarray:
        parts, at = [], 0
        while len(text) - at > PART_CHARS:
            cut = _CUT.search(text, at + PART_CHARS)
            if not cut:
                break
            parts.append(encode(text[at:cut.start()]))
            at = cut.start()
        return np.concatenate([*parts, encode(text[at:] if at else text)]).astype("<u4", copy=False)

    return run


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, and the room left in
    each sequence. No size may be 0 or above ``length``."""
    # Open sequences by the room they have left; full ones are not counted.
    count = np.zeros(length + 1, "i8")
    having: list[list[int]] = [[] for _ in range(length + 1)]
    sequence, offset, room = np.zeros(len(sizes), "i8"), np.zeros(len(sizes), "i8"), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        before, after = count[size:], count[:length + 1 - size]
        # Half the change of the sum if a sequence goes from one room to the other.
        change = np.where(before > 0, after - before, len(sizes) + 1)
        left = int(change.argmin())
        if before[left]:
            own = having[size + left].pop()
            count[size + left] -= 1
        else:
            own, left = len(room), length - size
            room.append(length)
        sequence[i], offset[i] = own, length - size - left
        room[own] = left
        if left:
            having[left].append(own)
            count[left] += 1
    return sequence, offset, np.array(room, "i8")


def _packed(pieces: pa.Table, length: int, numbered_from: int, settle: bool) -> pa.Table:
    """``pieces`` with their places. Unless they ``settle``, those of sequences
    well short of full get null."""
    sequence, offset, room = place(pieces.column("length").to_numpy(), length)
    open_ = np.zeros(len(sequence), bool) if settle else (room > length * SHORT_OF_FULL)[sequence]
    return pieces.append_column("sequence_id", pa.array(sequence + numbered_from, pa.int64(), mask=open_)).append_column(
        "offset", pa.array(offset, pa.int64(), mask=open_))


def pack_documents(docs: DataFrame, vocabulary: str, *, length: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its id, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset``, its place there.

    ``vocabulary`` is a path for ``read_vocabulary``; only the calling process
    reads it. Offsets have no gaps. A document longer than ``length`` is cut into
    pieces of that length; the first may be shorter. A null or empty text is the
    end id alone. Rows may repeat, and each gets a place. An empty table gives an
    empty result. A very long text is encoded in parts, so it needs memory for
    itself and its ids only.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = T.StructType([rows.schema["id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
                        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        number = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            types = {"id": id_type, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
            table = pa.table({name: pa.array(column, types[name]) for name, column in zip(types, zip(*waiting))})
            waiting.clear()
            yield from _packed(table, length, number, settle=False).to_batches(max_chunksize=1024)
            number += len(table)

        for batch in batches:
            id_type = batch.column("id").type
            for at, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                key = batch.column("id")[at].as_py()
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    waiting.append((key, piece, start, end - start, ids[start:end].tobytes()))
                    if len(waiting) == TOGETHER:
                        yield from packed()
        if waiting:
            yield from packed()

    pieces = materialize(rows.mapInArrow(run, out), "packed-pieces", compression="zstd")
    again = pieces.where(F.col("sequence_id").isNull()).drop("sequence_id", "offset")
    groups = max(1, -(-again.count() // TOGETHER))

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        # Below zero, where no task of the first pass numbers sequences.
        return _packed(table.drop_columns(["group"]), length, -(key[0].as_py() + 1) << 40, settle=True)

    # Dealt by the ids' content and place, so that one document's pieces part.
    rest = again.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids"), F.lit(groups))).groupBy("group").applyInArrow(
        settle, out)
    return pieces.where(F.col("sequence_id").isNotNull()).unionByName(rest).withColumnRenamed("id", id_col)
