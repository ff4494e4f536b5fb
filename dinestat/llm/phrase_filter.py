"""Counting quotient filters without loss: compact, sorted counters of word
groups that merge by going through them side by side.

A group of up to three word numbers is packed into one key. An invertible
permutation spreads the keys evenly. Their top bits, the quotient, aren't
stored; the filter says how many keys each quotient has. The rest, the
remainder, is stored in full, so every key can be recovered and no two are
ever taken for each other.
"""

from __future__ import annotations

import numpy as np

WORDS = 3
_ODD = 0x9E3779B97F4A7C15


def word_bits(words: int) -> int:
    """Bits for numbers from 0, which means no word, to ``words``; 21 at most,
    so that three fit a key."""
    if words >= 1 << 21:
        raise ValueError("too many words for one key")
    return max(1, words.bit_length())


def pack(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The key of each row of up to three word numbers."""
    keys = np.zeros(len(numbers), "u8")
    for column in range(WORDS):
        keys <<= np.uint64(bits)
        if column < numbers.shape[1]:
            keys |= numbers[:, column].astype("u8")
    return keys


def unpack(keys: np.ndarray, bits: int) -> np.ndarray:
    """Three word numbers for each key; 0 where it has fewer words."""
    shifts = np.arange(WORDS - 1, -1, -1, dtype="u8") * np.uint64(bits)
    return ((keys[:, None] >> shifts) & np.uint64((1 << bits) - 1)).astype("i8")


def permute(keys: np.ndarray, size: int, back: bool = False) -> np.ndarray:
    """Spread keys of ``size`` bits over all numbers of that size, one to one,
    or turn such numbers ``back`` into the keys."""
    mask, half = np.uint64((1 << size) - 1), np.uint64((size + 1) // 2)
    odd = np.uint64((pow(_ODD, -1, 1 << size) if back else _ODD) & int(mask))
    keys = keys ^ (keys >> half)
    keys = (keys * odd) & mask
    return keys ^ (keys >> half)


def count(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and how often each occurs or the sum of its ``counts``."""
    order = np.argsort(keys, kind="stable") if counts is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, "i8")
    if order is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _narrow(values: np.ndarray) -> bytes:
    """The values in as few whole bytes each as the largest needs, after that number."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view("u1").reshape(-1, 8)[:, :width].tobytes()


def _wide(data: bytes) -> np.ndarray:
    width = data[0]
    out = np.zeros(((len(data) - 1) // width, 8), "u1")
    out[:, :width] = np.frombuffer(data, "u1", offset=1).reshape(-1, width)
    return out.view("<u8").ravel()


def to_filter(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[int, bytes, bytes, bytes]:
    """Sorted different numbers of ``size`` bits as a filter: the quotient's
    bits, the number of keys for each quotient, remainders and counts."""
    quotient_bits = min(size, max(0, len(keys).bit_length() - 3))
    rest = np.uint64(size - quotient_bits)
    quotients = (keys >> rest).astype("i8") if quotient_bits else np.zeros(len(keys), "i8")
    remainders = keys & np.uint64((1 << int(rest)) - 1)
    return (quotient_bits, _narrow(np.bincount(quotients, minlength=1 << quotient_bits)), _narrow(remainders),
            _narrow(counts))


def from_filter(quotient_bits: int, runs: bytes, remainders: bytes, counts: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and counts that ``to_filter`` was given."""
    run = _wide(runs).astype("i8")
    quotients = np.repeat(np.arange(len(run), dtype="u8"), run)
    if quotient_bits:
        quotients <<= np.uint64(size - quotient_bits)
    return quotients | _wide(remainders), _wide(counts).astype("i8")


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several sorted filters, each once, with the sums of their
    counts. A stable sort takes runs that are in order as they are, so this is a merge."""
    return count(np.concatenate([k for k, _ in filters]), np.concatenate([c for _, c in filters]))
