"""Benchmark passages in training documents, found by winnowing.

Of every ``WINDOW_WORDS`` consecutive words, the smallest hash of a run of
``GRAM_WORDS`` words is kept as a fingerprint. Both sides keep the same one
for a passage they share, so no shared passage of that length is missed.
Where fingerprints meet, the passage is extended word by word in both
directions.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import materialize
from .carried import carried
from .text_arrays import byte_class, combine, fold_table, hash_words, text_pieces, word_bounds

WINDOW_WORDS = 13
GRAM_WORDS = 5
# Benchmark text held in memory at once; a larger benchmark takes more passes.
BLOCK_BYTES = 64 << 20

_FOLD = fold_table()
# Letters and digits, and every character outside ASCII.
_WORD = byte_class((48, 57), (97, 122), (128, 255))


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text's index, the hash of every word, and
    where each text starts in them. Of a long text only the hashes are held whole."""
    for first, pieces in groupby(text_pieces(texts, _WORD[_FOLD]), key=itemgetter(0)):
        words = []
        for _, data, at in pieces:
            data = _FOLD[data]
            starts, ends, words_at = word_bounds(data, at, _WORD)
            words.append(hash_words(data, starts, ends))
        if len(words) > 1:
            words_at = np.array([0, sum(map(len, words))])
        yield first, np.concatenate(words), words_at


def _gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    n = len(words) - length + 1
    return combine(*[words[i:i + n] for i in range(length)]) if n > 0 else np.zeros(0, "u8")


def winnow(grams: np.ndarray) -> np.ndarray:
    """Positions of the fingerprints: the last smallest hash of every full
    window of gram hashes."""
    width = WINDOW_WORDS - GRAM_WORDS + 1
    if len(grams) < width:
        return np.zeros(0, "i8")
    windows = np.lib.stride_tricks.sliding_window_view(grams[::-1], width)
    last = len(grams) - 1 - (np.arange(len(windows)) + windows.argmin(1))
    return np.unique(last)


class Passages:
    """Benchmark items as word hashes, with their fingerprints sorted."""

    def __init__(self, ids: list[str], texts: pa.Array):
        self.ids, self.words = ids, []
        for _, words, at in _word_hashes(texts):
            self.words += np.split(words, at[1:-1])
        prints, places, short = [], [], defaultdict(lambda: defaultdict(list))
        for item, words in enumerate(self.words):
            if len(words) >= WINDOW_WORDS:
                grams = _gram_hashes(words, GRAM_WORDS)
                at = winnow(grams)
                prints.append(grams[at])
                places.append(np.stack([np.full(len(at), item), at], axis=1))
            elif len(words):
                short[len(words)][int(_gram_hashes(words, len(words))[0])].append(item)
        self.prints = np.concatenate(prints) if prints else np.zeros(0, "u8")
        self.places = np.concatenate(places) if places else np.zeros((0, 2), "i8")
        order = np.argsort(self.prints, kind="stable")
        self.prints, self.places = self.prints[order], self.places[order]
        # Items shorter than a window count as one window: by length, then hash.
        self.short = {n: (np.sort(np.fromiter(found, "u8")), dict(found)) for n, found in short.items()}

    def spans(self, words: np.ndarray, at: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Per text of a run, the word spans (start, end, item) that hold a
        window of an item."""
        found = defaultdict(list)
        for length, (hashes, items) in self.short.items():
            grams = _gram_hashes(words, length)
            for start in np.flatnonzero(_contains(hashes, grams)).tolist():
                text = int(np.searchsorted(at, start, "right")) - 1
                if start + length <= at[text + 1]:
                    found[text] += [(start - at[text], start - at[text] + length, i) for i in items[int(grams[start])]]
        grams = _gram_hashes(words, GRAM_WORDS)
        # Only texts with any gram that is a benchmark fingerprint can hold a window.
        maybe = np.flatnonzero(_contains(self.prints, grams))
        for text in np.unique(np.searchsorted(at, maybe, "right") - 1).tolist():
            own = words[at[text]:at[text + 1]]
            grams = _gram_hashes(own, GRAM_WORDS)
            starts = winnow(grams)
            starts = starts[_contains(self.prints, grams[starts])]
            reached: dict[tuple[int, int], int] = {}  # by item and offset, the end of the last passage
            for start in starts.tolist():
                low, high = (np.searchsorted(self.prints, grams[start], side) for side in ("left", "right"))
                for item, place in self.places[low:high].tolist():
                    if reached.get((item, start - place), 0) <= start:
                        begin, end = _extend(own, start, self.words[item], place)
                        reached[item, start - place] = end
                        if end - begin >= WINDOW_WORDS:
                            found[text].append((begin, end, item))
        return found


def _contains(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes) or not len(hashes):
        return np.zeros(len(hashes), bool)
    # A small table of low bits spares most searches.
    seen = np.zeros(1 << 16, bool)
    seen[(sorted_hashes & np.uint64(0xFFFF)).astype("i8")] = True
    out = seen[(hashes & np.uint64(0xFFFF)).astype("i8")]
    maybe = np.flatnonzero(out)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes[maybe]), len(sorted_hashes) - 1)
    out[maybe] = sorted_hashes[at] == hashes[maybe]
    return out


def _extend(text: np.ndarray, start: int, item: np.ndarray, place: int) -> tuple[int, int]:
    """The longest run of equal words around a meeting of fingerprints."""
    back, ahead = min(start, place), min(len(text) - start, len(item) - place)
    same = text[start - back:start + ahead] == item[place - back:place + ahead]
    if not same[back]:
        return start, start
    breaks = np.flatnonzero(~same)
    left, right = breaks[breaks < back], breaks[breaks > back]
    return (start - back + (int(left[-1]) + 1 if len(left) else 0),
            start - back + (int(right[0]) if len(right) else len(same)))


_SPANS = T.StructField("spans", T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("item", T.StringType())])))
_RESULT = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
           T.StructField("items", T.ArrayType(T.StringType())), T.StructField("items_sha256", T.StringType())]
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string())]))


def _find(block: Passages, texts: pa.Array) -> tuple[np.ndarray, dict[int, list[dict]]]:
    """The number of words of each text, and the spans of those that have any."""
    counts, spans = np.zeros(len(texts), "i8"), {}
    for first, words, at in _word_hashes(texts):
        counts[first:first + len(at) - 1] = np.diff(at)
        for text, found in block.spans(words, at).items():
            spans[first + text] = [{"start": s, "end": e, "item": block.ids[i]} for s, e, i in found]
    return counts, spans


def _texts_with_passages(passages):
    """``text_md5`` and ``spans`` of the texts that hold a passage of this block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, spans = _find(passages.value, batch.column("text"))
            texts = batch.column("text").cast(pa.binary()).take(pa.array(list(spans), pa.int64()))
            keys = [hashlib.md5(t).hexdigest() for t in texts.to_pylist()]
            yield pa.RecordBatch.from_pydict({"text_md5": pa.array(keys, pa.string()),
                                              "spans": pa.array(list(spans.values()), _ARROW_SPANS)})
    return run


def _mark(passages):
    """``n_words`` and all spans of every row, those of earlier blocks included."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans = _find(passages.value, batch.column("text"))
            spans = [(earlier or []) + spans.get(i, []) for i, earlier in enumerate(batch.column("spans").to_pylist())]
            passed = {n: batch.column(n) for n in batch.schema.names if n not in ("text", "spans")}
            yield pa.RecordBatch.from_pydict(passed | {"n_words": pa.array(counts), "spans": pa.array(spans, _ARROW_SPANS)})
    return run


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans."""
    for batch in batches:
        hits, items = [], []
        for spans in batch.column("spans").to_pylist():
            reached = hit = 0
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                hit += max(0, end - max(start, reached))
                reached = max(reached, end)
            hits.append(hit)
            items.append(sorted({s["item"] for s in spans}))
        passed = {n: batch.column(n) for n in batch.schema.names if n != "spans"}
        yield pa.RecordBatch.from_pydict(passed | {
            "n_hit": pa.array(hits, pa.int64()),
            "items": pa.array(items, pa.list_(pa.string())),
            "items_sha256": pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() for i in items], pa.string())})


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            min_share: float = 0.05, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a
    passage of ``WINDOW_WORDS`` words that a benchmark item holds too),
    ``n_items``, ``items`` (their ids as sorted text), ``items_sha256`` of
    those ids joined by commas, and ``contaminated``: hit words make up at
    least ``min_share`` of the document. ``kept`` holds the columns named in
    ``keep`` as a struct, if there are any.

    Letters A-Z match in either case. An item with fewer words is one passage
    as a whole. Null and empty texts have no words on either side; an item
    without an id is skipped. Rows that repeat, ids included, each get their
    own result. The benchmark is taken in blocks of bounded size, so it may be
    of any size: each block reads the documents' texts once, and only the spans
    found are kept from one to the next. Without documents the result is empty.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).cast("string").alias("text")).where(
        F.col("item").isNotNull() & (F.length("text") > 0))
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        passages = spark.sparkContext.broadcast(Passages(part.column("item").to_pylist(), part.column("text")))
        if block < blocks - 1:
            spans = texts.mapInArrow(_texts_with_passages(passages), T.StructType([T.StructField("text_md5", T.StringType()), _SPANS]))
            found.append(materialize(spans.groupBy("text_md5").agg(F.first("spans").alias("spans")), "passages"))
            passages.unpersist()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *carried(keep))
    if found:
        earlier = reduce(DataFrame.unionByName, found).groupBy("text_md5").agg(F.flatten(F.collect_list("spans")).alias("spans"))
        rows = rows.join(earlier, F.md5(F.col("text").cast("binary")) == F.col("text_md5"), "left").drop("text_md5")
    else:
        rows = rows.withColumn("spans", F.lit(None).cast(_SPANS.dataType))
    passed = [f for f in rows.schema.fields if f.name in ("id", "kept")]
    mark = _mark(passages)
    rows = rows.select("text", "spans", *[f.name for f in passed]).mapInArrow(
        lambda batches: _digest(mark(batches)), T.StructType([*passed, *_RESULT]))
    hit = F.col("n_hit")
    return rows.select(
        F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256",
        ((hit > 0) & (hit >= F.lit(min_share).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"), "items",
        *(["kept"] if keep else []))
