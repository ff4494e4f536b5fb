"""Words of many texts as one array of 64-bit hashes.

Scans that look at every word of a corpus spend most of their time turning
text into numbers. Here a whole Arrow column is treated as one byte array:
byte tables say which bytes belong to words and how they are folded, and a
rolling polynomial hash gives every word's hash in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken in runs of about this many bytes, which bounds the working
# arrays; a longer text makes a run of its own, or several pieces.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, "u8"), np.ones(1, "u8"))


def fold_table() -> np.ndarray:
    """Bytes as they are, but A-Z as a-z."""
    table = np.arange(256, dtype="u1")
    table[65:91] += 32
    return table


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def combine(*columns: np.ndarray) -> np.ndarray:
    """One hash for each row of several hash arrays; the order counts."""
    out = np.zeros(len(columns[0]), "u8")
    for column in columns:
        out = mix(out * np.uint64(31) + column)
    return out


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, RUN_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, "u8")
            steps[0] = 1
            both.append(np.cumprod(steps, dtype="u8"))
        if n > 16 * RUN_BYTES:
            return both[0], both[1]  # for one very long text; not kept
        _powers = (both[0], both[1])
    return _powers


def text_runs(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of ``texts`` in runs of whole texts: the first text's
    index, the bytes, and where each text starts in them (with the end as
    last entry). A null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, "u1") if data is not None and data.size else np.zeros(0, "u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + RUN_BYTES, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def _gap(data: np.ndarray, at: int, is_word: np.ndarray) -> int:
    """The first byte from ``at`` on that is in no word, or the end."""
    for at in range(at, len(data), 4096):
        inside = is_word[data[at:at + 4096]]
        if not inside.all():
            return at + int(inside.argmin())
    return len(data)


def _words_back(data: np.ndarray, begin: int, end: int, is_word: np.ndarray, words: int) -> int:
    """Where the last ``words`` words before ``end`` start; ``begin`` if there
    are no more than these from there on."""
    size = 4096
    while words:
        low = max(begin, end - size)
        inside = is_word[data[low:end]]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(starts) >= words:
            return low + int(starts[-words])
        if low == begin:
            return begin
        size *= 2
    return end


def text_pieces(texts: pa.Array, is_word: np.ndarray, overlap: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As :func:`text_runs`, but a text longer than a run comes in pieces, each a
    run of its own with the same first text. They are cut between words, and each
    begins with the last ``overlap`` words of the one before, so that no
    combination of words is lost. Only very long words make longer pieces."""
    for first, data, at in text_runs(texts):
        if len(data) <= RUN_BYTES:
            yield first, data, at
            continue
        begin = end = 0
        while end < len(data):
            end = _gap(data, end + RUN_BYTES, is_word)
            following = _words_back(data, begin, end, is_word, overlap)
            if following > begin or end == len(data):
                yield first, data[begin:end], np.array([0, end - begin])
                begin = following


def word_bounds(data: np.ndarray, at: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word of a run, and for each text the number
    of words before it. ``is_word`` is a table of 256 flags. A word never
    reaches into the next text."""
    inside = is_word[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, inside
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.append(inside[1:], False) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes in any
    run, task or session."""
    powers, inverse = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum((data.astype("u8") + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def grams(words: np.ndarray, at: np.ndarray, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word combinations: a word and those ``steps`` further on,
    within one text. Returns the hashes and the index of each first word."""
    reach = max(steps)
    if len(words) <= reach:
        return np.zeros(0, "u8"), np.zeros(0, "i8")
    first = np.arange(len(words) - reach)
    text_end = np.repeat(at[1:], np.diff(at))[:len(first)]
    first = first[first + reach < text_end]
    return combine(np.full(len(first), len(steps), "u8"), words[first], *[words[first + s] for s in steps]), first
