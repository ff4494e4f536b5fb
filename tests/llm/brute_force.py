"""Plain restatements of what the corpus jobs compute, for small tables."""

from __future__ import annotations

import re

import numpy as np
import xxhash


def components(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that each id reaches over pairs for which ``linked`` holds."""
    low = {i: i for i in ids}
    pairs = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:] if linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def simhash(text: str | None, shingle_words: int = 4) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    n = min(shingle_words, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def usable(vector) -> bool:
    return bool(vector is not None and len(vector) and all(v is not None and np.isfinite(v) for v in vector)
                and any(vector))


def cosines(vectors: list) -> np.ndarray:
    rows = np.array(vectors, float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


def passages(text: str | None, items: dict[str, str | None], window: int = 13) -> tuple[int, int, list[str]]:
    """Words of the text, words inside a window of an item, and those items."""
    def words(of):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), of or ""))
    own, hit, found = words(text), set(), []
    for item, item_text in items.items():
        other = words(item_text)
        n = min(window, len(other))
        windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        at = [i for i in range(len(own) - n + 1) if tuple(own[i:i + n]) in windows] if n else []
        hit.update(j for i in at for j in range(i, i + n))
        found += [item] if at else []
    return len(own), len(hit), sorted(found)
