"""Credentials in documents, told apart by who else holds them.

Patterns find what looks like a credential. How many owners and how many
repositories hold the same value, over the whole corpus, then separates examples
that are copied around from values that few have and that may still work.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize

# In the order in which kinds that begin at one place are listed. All patterns
# are ASCII, so they find the same in a text's UTF-8 bytes. Where a run is too
# short, no part of it is long enough, so only the first pattern has to be
# matched first and measured afterwards.
PATTERNS = {
    "assign": re.compile(
        rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE),
    "access": re.compile(rb"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(rb"(?<![0-9a-f])([0-9a-f]{24,})"),
}
MIN_ASSIGNED = 6
# Credentials known by their own form, where none of the above finds them.
FURTHER = {
    "key": re.compile(rb"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----((?:(?!-----).)++)"
                      rb"-----END (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----", re.DOTALL),
    "vendor": re.compile(
        rb"(?<![\w-])(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}|"
        rb"[sr]k_(?:live|test)_[A-Za-z0-9]{16,}|sk-(?=[\w-]*[0-9])[\w-]{20,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{36}|"
        rb"hf_[A-Za-z0-9]{30,}|pypi-[\w-]{50,}|SG\.[\w-]{16,}\.[\w-]{16,}|ASIA[A-Z0-9]{16,}|"
        rb"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+)"),
}
_FURTHER_SIGNS = {
    "key": (b"PRIVATE KEY",),
    "vendor": (b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_", b"github_pat_", b"glpat-", b"xox", b"k_live_", b"k_test_",
               b"sk-", b"AIza", b"npm_", b"hf_", b"pypi-", b"SG.", b"ASIA", b"eyJ"),
}
# A run that may repeat, without its keyword, a credential found elsewhere. It is
# long and holds a digit, so that words of prose are never taken for one.
_BARE = re.compile(rb"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{12,}={0,2}")
MIN_BARE = 12
# In the order in which kinds that begin at one place are listed.
KINDS = [*PATTERNS, *FURTHER, "repeat"]
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "kind": pa.int64(), "end": pa.int64(), "value": pa.int64()}))
_NAMES = (b"password", b"passwd", b"secret", b"token", b"api")
_HEX_AS_0 = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
# A value held by this many owners is an example.
COPIED_OWNERS = 3
# So is one in this many repositories, even if they all have one owner, who may
# well use a live value in a few of them.
COPIED_REPOSITORIES = 10


def _may_hold(text: bytes) -> dict[str, bool]:
    """Which kinds a text can hold, by plain searches that are much faster
    than the patterns. Most texts hold none."""
    lower = text.lower()
    return {"assign": any(name in lower for name in _NAMES), "access": b"AKIA" in text,
            "hex": b"0" * 24 in text.translate(_HEX_AS_0)}


def _base_spans(text: bytes) -> list[tuple[int, int, str, bytes]]:
    may_hold = _may_hold(text)
    found = [(m.start(), m.end(), kind, m[1]) for kind, pattern in PATTERNS.items() if may_hold[kind]
             for m in pattern.finditer(text)
             if kind != "assign" or len(m[1]) >= MIN_ASSIGNED]
    return sorted(found, key=lambda f: f[0])


def _apart(spans: list[tuple], others: list[tuple]) -> list[tuple]:
    """The ``spans`` that overlap none of ``others``."""
    others = sorted(others, key=lambda f: f[0])
    starts, ends = [f[0] for f in others], list(accumulate((f[1] for f in others), max))
    return [f for f in spans if not (n := bisect_left(starts, f[1])) or ends[n - 1] <= f[0]]


def _further_spans(text: bytes, base: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Spans of the ``FURTHER`` kinds, and runs that may repeat a credential."""
    found = [(m.start(), m.end(), kind, b"".join(m[1].split())) for kind, pattern in FURTHER.items()
             if any(sign in text for sign in _FURTHER_SIGNS[kind]) for m in pattern.finditer(text)]
    found = _apart(found, base)
    runs = ((m.start(), m[0].rstrip(b".")) for m in _BARE.finditer(text))
    bare = [(start, start + len(value), "repeat", value) for start, value in runs if len(value) >= MIN_BARE]
    return found, _apart(bare, base + found)


def _in_characters(text: bytes, found: list[tuple]) -> list[tuple]:
    if found and not text.isascii():
        before = np.append(0, np.cumsum((np.frombuffer(text, "u1") & 0xC0) != 0x80))
        found = [(int(before[start]), int(before[end]), kind, value) for start, end, kind, value in found]
    return found


def find_spans(text: bytes) -> list[tuple[int, int, str, bytes]]:
    """Start, end, kind and value of what ``PATTERNS`` find, by start. Places
    are counted in characters."""
    return _in_characters(text, _base_spans(text))


def _rows(found: list[tuple]) -> list[dict]:
    # A full stop behind a value ends the sentence that it is in.
    return [{"start": start, "kind": KINDS.index(kind), "end": end,
             "value": int.from_bytes(xxhash.xxh64_digest(value.rstrip(b".")), "big", signed=True)}
            for start, end, kind, value in found]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, spans, bare, counts = [], [], [], {kind: [] for kind in PATTERNS}
        for text in batch.column("text").cast(pa.large_binary()):
            text = text.as_py() or b""
            base = _base_spans(text)
            further, runs = _further_spans(text, base)
            placed = _in_characters(text, base + further + runs)
            n_base, n_found = len(base), len(base) + len(further)
            listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in placed[:n_base])
            hashes.append(hashlib.sha256(listed.encode()).hexdigest())
            spans.append(_rows(placed[:n_found]))
            bare.append(_rows(placed[n_found:]))
            for kind, n in counts.items():
                n.append(sum(f[2] == kind for f in base))
        yield pa.RecordBatch.from_pydict(
            {"id": batch.column("id"), "owner": batch.column("owner"), "repository": batch.column("repository")} |
            {f"n_{kind}": pa.array(n, pa.int64()) for kind, n in counts.items()} |
            {"base_sha256": pa.array(hashes, pa.string()), "found": pa.array(spans, _SPANS), "bare": pa.array(bare, _SPANS)})


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None, copied_owners: int = COPIED_OWNERS,
                 copied_repositories: int = COPIED_REPOSITORIES) -> DataFrame:
    """One row per document: its id, the number of spans of each kind of
    ``PATTERNS`` (``n_assign``, ``n_access``, ``n_hex``), the hash of these spans
    ``base_sha256``, ``spans`` of all kinds as ``kind:start:end`` joined by
    commas, and how many of all spans hold
    a value that ``copied_owners`` or more owners or ``copied_repositories`` or
    more repositories have (``n_copied``) and how many another one (``n_live``).

    Further kinds are private keys (``key``), tokens in the form of a known
    vendor (``vendor``) and values found elsewhere in ``docs`` that stand here
    without their keyword (``repeat``), if they are long and hold a digit.

    Without a ``repository_col`` each document is a repository of its own. A
    null text is empty. A null owner or repository counts as one. Rows may repeat.
    Only the rows that hold a credential take part in the counts, and repeats of
    a value within an owner and repository are removed before they are counted.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
                          F.col(repository_col or id_col).cast("string").alias("repository"),
                          F.col(text_col).cast("string").alias("text")).mapInArrow(
        _scan, f"id {kind}, owner string, repository string, n_assign long, n_access long, n_hex long, base_sha256 string, "
               "found array<struct<start:long,kind:long,end:long,value:long>>, "
               "bare array<struct<start:long,kind:long,end:long,value:long>>")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-spans")

    def each(spans: str) -> DataFrame:
        return scanned.select("row", "owner", "repository", F.explode(spans).alias("span")).withColumn("value", F.col("span.value"))

    known = materialize(each("found").select("value").distinct(), "known-secrets")
    hits = materialize(each("found").unionByName(each("bare").join(known, "value", "left_semi")), "secret-hits")
    holders = hits.groupBy(F.col("value").alias("copied")).agg(
        F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("repository")).alias("repositories"))
    copied = materialize(holders.where((F.col("owners") >= copied_owners) | (F.col("repositories") >= copied_repositories))
                         .select("copied"), "copied-secrets")
    by_row = hits.join(copied, F.col("value") == F.col("copied"), "left").groupBy(F.col("row").alias("hit_row")).agg(
        F.count("copied").alias("n_copied"), F.count("*").alias("n"), F.array_sort(F.collect_list("span")).alias("all"))
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.array_join(F.transform("all", lambda s: F.concat_ws(
        ":", F.get(names, s["kind"].cast("int")), s["start"].cast("string"), s["end"].cast("string"))), ",")
    columns = [F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256"]
    may_hold = F.size("found") + F.size("bare") > 0
    none = F.lit(0).cast("long")
    return scanned.where(may_hold).join(by_row, F.col("row") == F.col("hit_row"), "left").select(
        *columns, F.coalesce(spans, F.lit("")).alias("spans"), F.coalesce(F.col("n") - F.col("n_copied"), none).alias("n_live"),
        F.coalesce("n_copied", none).alias("n_copied")).union(
        scanned.where(~may_hold).select(*columns, F.lit(""), none, none))
