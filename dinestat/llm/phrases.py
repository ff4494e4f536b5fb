"""Mining collocations: phrases of two or three words that occur together far
more often than their parts would by chance.

Words that occur often enough to be part of a phrase get numbers. Every task
counts its word groups in counting quotient filters (``phrase_filter``), one for
each range of keys, and the filters of one range are merged. Phrases with a word
that got no number, as there are too many words or it is too long, are counted
by their text instead.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import materialize
from . import phrase_filter as pf

# At most so many words get numbers, the most frequent ones, and none longer than
# this many bytes. Every task holds these words.
NUMBERED = 1 << 20
NUMBERED_BYTES = 64
# Different words, and words in a row, that a task holds before it hands them on.
HELD_WORDS = 1 << 18
HELD_NUMBERS = 1 << 20
# Word groups for each merged filter, counted with repeats.
FILTER_GROUPS = 1 << 22
# Longer texts are taken in parts of about this many bytes.
PART_BYTES = 1 << 20

_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
_BLANK = re.compile(rb"[ \t\n]")


def _parts(text: bytes) -> Iterator[bytes]:
    """The text with folded letters, blanks as spaces and ends of pieces as
    line feeds, cut between words if it is very long."""
    at = 0
    while len(text) - at > PART_BYTES:
        cut = _BLANK.search(text, at + PART_BYTES)
        if not cut:
            break
        yield text[at:cut.start()].translate(_FOLD)
        at = cut.start()
    yield text[at:].translate(_FOLD)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        yield from zip(batch.column("lang").to_pylist(), (t.as_py() for t in batch.column("text").cast(pa.large_binary())))


def _counted(counts: dict[str, Counter]) -> pa.RecordBatch:
    rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
    lang, word, n = zip(*rows) if rows else ((), (), ())
    counts.clear()
    return pa.RecordBatch.from_pydict({"lang": pa.array(lang, pa.string()), "phrase": pa.array(word, pa.binary()).cast(
        pa.string()), "n": pa.array(n, pa.int64())})


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in _texts(batches):
        own = counts[lang]
        for part in _parts(text):
            words = part.split()
            own.update(words)
            own[None] += len(words)
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield _counted(counts)
                own = counts[lang]
    yield _counted(counts)


def _numbers(words: pa.Table) -> dict[str, dict[bytes, int]]:
    """Each language's words with their numbers, from 1."""
    numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
    for number, (lang, word) in enumerate(zip(words["lang"].to_pylist(), words["phrase"].cast(pa.binary()).to_pylist()), 1):
        numbers[lang][word] = number
    return numbers


def _in_a_row(text: bytes, numbers: dict[bytes, int]) -> Iterator[np.ndarray]:
    """The text's words as numbers; 0 stands for a word without one and for the
    end of a piece."""
    number = numbers.get
    for part in _parts(text):
        found: list[int] = []
        for piece in part.split(b"\n"):
            found += [number(word, 0) for word in piece.split()]
            found.append(0)
        yield np.array(found[:-1], "i4")
    yield np.zeros(1, "i4")


def _filters(numbers: np.ndarray, bits: int, range_bits: int) -> pa.RecordBatch:
    """A filter for each range of keys with the groups of words in a row."""
    two = (numbers[:-1] > 0) & (numbers[1:] > 0)
    three = two[:-1] & two[1:]
    keys = np.concatenate([
        pf.pack(np.stack([numbers[:-1][two], numbers[1:][two]], 1), bits),
        pf.pack(np.stack([numbers[i:len(numbers) - 2 + i][three] for i in range(3)], 1), bits)])
    keys, counts = pf.count(pf.permute(keys, pf.WORDS * bits))
    rest = pf.WORDS * bits - range_bits
    ends = np.searchsorted(keys, np.arange(1, 1 << range_bits, dtype="u8") << np.uint64(rest))
    rows = [(at, *pf.to_filter(k & np.uint64((1 << rest) - 1), c, rest))
            for at, (k, c) in enumerate(zip(np.split(keys, ends), np.split(counts, ends))) if len(k)]
    return pa.RecordBatch.from_pylist([dict(zip(_FILTER.names, row)) for row in rows], _FILTER)


_FILTER = pa.schema([("range", pa.int32()), ("quotient_bits", pa.int32()), ("runs", pa.binary()),
                     ("remainders", pa.binary()), ("counts", pa.binary())])
_COUNTS = "lang string, phrase string, n long"


def _numbered_phrases(docs: DataFrame, words: pa.Table, total: int, min_count: int) -> DataFrame:
    """Phrases of numbered words that occur often enough: lang, phrase, n."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(words)
    bits = pf.word_bits(len(words))
    ranges = max(2 * total / FILTER_GROUPS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    range_bits = min(pf.WORDS * bits - 1, int(np.ceil(np.log2(ranges))))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _numbers(shared.value)
        held: list[np.ndarray] = []
        size = 0
        for lang, text in _texts(batches):
            for row in _in_a_row(text, numbers[lang]):
                held.append(row)
                size += len(row)
            if size > HELD_NUMBERS:
                yield _filters(np.concatenate(held), bits, range_bits)
                held, size = [], 0
        if held:
            yield _filters(np.concatenate(held), bits, range_bits)

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        rest = pf.WORDS * bits - range_bits
        keys, counts = pf.merge([pf.from_filter(*row, rest) for row in zip(
            *(filters[c].to_pylist() for c in _FILTER.names[1:]))])
        often = counts >= min_count
        keys = keys[often] | (np.uint64(key[0].as_py()) << np.uint64(rest))
        numbers = pf.unpack(pf.permute(keys, pf.WORDS * bits, back=True), bits)
        langs, spelled = (shared.value[c].combine_chunks() for c in ("lang", "phrase"))
        texts = [" ".join(w for w in row if w) for row in zip(*(spelled.take(
            pa.array(column - 1, mask=column == 0)).to_pylist() for column in numbers.T))]
        return pa.table({"lang": langs.take(pa.array(numbers[:, 0] - 1)), "phrase": pa.array(texts, pa.string()),
                         "n": pa.array(counts[often])})

    filters = docs.mapInArrow(fill, "range int, quotient_bits int, runs binary, remainders binary, counts binary")
    return filters.groupBy("range").applyInArrow(merge, _COUNTS)


def _spelled_phrases(docs: DataFrame, words: pa.Table, min_count: int) -> DataFrame:
    """Phrases with a word that has no number, counted by their text."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts = _numbers(shared.value), defaultdict(Counter)
        for lang, text in _texts(batches):
            known, before = numbers[lang], []
            for part in _parts(text):
                for at, piece in enumerate(part.split(b"\n")):
                    own = piece.split()
                    # A part goes on where the last one ended.
                    row = before[-2:] + own if at == 0 else own
                    new = len(row) - len(own)
                    counts[lang].update(
                        b" ".join(row[i:i + size]) for size in (2, 3) for i in range(max(0, new + 1 - size), len(row) + 1 - size)
                        if not all(w in known for w in row[i:i + size]))
                    before = row
                if sum(map(len, counts.values())) > HELD_WORDS:
                    yield _counted(counts)
        yield _counted(counts)

    return _often(docs.mapInArrow(run, _COUNTS), min_count)


def _often(counts: DataFrame, min_count: int) -> DataFrame:
    total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return total.where((F.col("n") >= min_count) | F.col("phrase").isNull())


def mine_phrases(docs: DataFrame, *, min_count: int = 10, covered_from: float = 0.5, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank`` (from 1),
    ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two
    parts), ``n`` (all words of the language) and ``score``.

    Texts are folded to lower case (A-Z only) and cut into pieces at ``.,;:!?``
    and line ends, and those into words at spaces and tabs. A phrase has two or
    three words of one piece and occurs ``min_count`` times or more. ``score`` is
    a million times a * a / (l * r), rounded down, for the cut into two parts
    that gives least; the earlier one of two equals. A phrase within a longer one
    that covers at least ``covered_from`` of its occurrences is left out. Ties go
    to the more frequent phrase, then to the first by UTF-8 bytes.

    A null language counts as ``und``, a null text as empty. Repeated rows count
    each time. An empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # The row without a word holds the number of all words of its language.
    words = materialize(_often(rows.mapInArrow(_count_words, _COUNTS), min_count), "words")
    totals = words.where(F.col("phrase").isNull())
    words = words.where(F.col("phrase").isNotNull())
    numbered = words.where(F.octet_length("phrase") <= NUMBERED_BYTES)
    known = words.count()
    if known > NUMBERED:
        numbered = numbered.orderBy(F.desc("n"), "lang", "phrase").limit(NUMBERED)
    numbered = numbered.select("lang", "phrase").toArrow()
    found = _numbered_phrases(rows, numbered, totals.agg(F.sum("n")).first()[0] or 0, min_count)
    if len(numbered) < known:
        found = found.union(_spelled_phrases(rows, numbered, min_count).where(F.col("phrase").isNotNull()))
    phrases = materialize(found.withColumn("words", F.split("phrase", " ")), "phrases")

    def text(*places: int):
        return F.concat_ws(" ", *[F.col("words")[p] for p in places])

    # Every part of a frequent phrase is itself frequent, so it is in one of the tables.
    part_counts = words.union(phrases.where(F.size("words") == 2).select("lang", "phrase", "n"))
    cut = lambda after, left, right: F.struct(F.lit(after).alias("after"), text(*left).alias("left"), text(*right).alias("right"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(
        F.when(F.size("words") == 2, F.array(cut(1, [0], [1]))).otherwise(
            F.array(cut(1, [0], [1, 2]), cut(2, [0, 1], [2])))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(part_counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products may pass 64 bits; decimals hold 38 digits.
    score = F.expr("cast(1000000 as decimal(38,0)) * a * a div (cast(l as decimal(38,0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(
        score.alias("score"), "after", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")
    longer = phrases.where(F.size("words") == 3).select(
        "lang", F.explode(F.array(text(0, 1), text(1, 2))).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") < covered_from * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals.select("lang", F.col("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
