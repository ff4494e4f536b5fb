"""Near-duplicate groups and benchmark passages against plain restatements,
on small made-up rows with nulls, empty texts, repeats and ties."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from dinestat.llm import decontamination
from dinestat.llm import embedding_groups as embedding_module
from dinestat.llm import simhash_groups as simhash_module
from dinestat.llm.components import connected_components
from dinestat.llm.decontamination import find_benchmark_passages
from dinestat.llm.embedding_groups import choose_pivots, embedding_groups, nearest_pivots, pivot_count
from dinestat.llm.simhash_groups import (
    VOTE_SHINGLES, block_count, cell_links, fingerprint, grid_masks, segment_counts, simhash_groups)

from .brute_force import components, cosines, passages, simhash, usable

WORDS = "the red fox runs over wet hills Äpfel 中文 end. to a BAR, café's 42".split(" ")


def text_of(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (2, 1)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("cell_rows", [simhash_module.CELL_ROWS, 6])
def test_simhash_groups(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(simhash_module, "CELL_ROWS", cell_rows)
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "One two", "\xa0", "x\x1cy z"]
    for _ in range(25):
        long = text_of(rng, 400).split(" ")
        texts += [" ".join(long), " ".join(long), " ".join(long[:200] + ["new"] + long[200:])]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: simhash(t) for i, t, _ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    low = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == low
    assert len(set(low.values())) < len(rows) - 30
    assert simhash_groups(docs.where("false")).count() == 0


def test_a_very_long_text_has_the_same_fingerprint_as_in_one_piece():
    text = text_of(random.Random(9), VOTE_SHINGLES + 500)
    assert fingerprint(text, 4) % (1 << 64) == simhash(text)


def test_rows_without_an_id_take_their_class(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "alone")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()), key=str) == [
        (5, 5), (5, 5), (None, 5), (None, None)]


def test_more_fingerprints_get_more_blocks():
    counts = [block_count(10 ** n, 4) for n in range(13)]
    assert counts[0] == 6 and counts[-1] > 6 and counts == sorted(counts)


@pytest.mark.parametrize("blocks", [6, 7, 8])
def test_pairs_within_the_distance_agree_in_some_blocks(blocks):
    rng = random.Random(blocks)
    for _ in range(200):
        one = rng.getrandbits(64)
        other = one ^ sum(1 << b for b in rng.sample(range(64), 4))
        a, b = (int(c) for c in segment_counts(np.array([one, other], "u8")))
        assert any((a ^ b) & mask == 0 for mask in grid_masks(4, blocks))


def test_large_and_small_cells_link_the_same_groups():
    rng = np.random.default_rng(3)
    prints = np.repeat(rng.integers(0, 1 << 63, 20).astype("u8"), 3) ^ (np.uint64(1) << rng.integers(0, 64, 60).astype("u8"))
    ids = np.arange(60)
    groups = []
    for cells in (np.zeros(60, "i8"), ids // 3):
        low = ids.copy()
        for a, b in cell_links(cells, prints, ids, 4):
            for x, y in zip(a, b):
                low[low == max(low[x], low[y])] = min(low[x], low[y])
        groups.append(low.tolist())
    assert groups[0] == groups[1] == (ids // 3 * 3).tolist()


@pytest.mark.parametrize("part_rows", [embedding_module.PART_ROWS, 9])
def test_embedding_groups(spark, monkeypatch, part_rows):
    monkeypatch.setattr(embedding_module, "PART_ROWS", part_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + 0.12 * rng.normal(size=16)).tolist() for i in range(300)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [1.0, None] + [0.0] * 14,
                [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1e300] * 16, [1e-300] * 16]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, kept int")
    got = {r.vec_id: r for r in embedding_groups(rows).collect()}
    ids = [i for i, v in enumerate(vectors) if usable(v)]
    scaled = [np.array(vectors[i]) / np.abs(vectors[i]).max() for i in ids]
    near = cosines(scaled) >= 0.9
    links = {i: int(near[n].sum()) - 1 for n, i in enumerate(ids)}
    found, expected = sum(got[i].n_links for i in ids), sum(links.values())
    assert expected > 1000 and 0.97 * expected <= found <= expected
    assert all(got[i].n_links <= links[i] for i in ids)
    at = {i: n for n, i in enumerate(ids)}
    low = components(ids, lambda a, b: near[at[a], at[b]])
    assert np.mean([got[i].component_id == low[i] for i in ids]) > 0.98
    for i in set(range(len(vectors))) - set(ids):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert embedding_groups(rows.where("false")).count() == 0


@pytest.mark.parametrize("common", [0.0, 0.6])
def test_pivot_lists_stay_short_and_find_close_pairs(common):
    # A share of every vector may lie in one common direction.
    rng = np.random.default_rng(5)

    def unit(v):
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    def draw(n):
        own = unit(np.append(np.zeros((n, 1)), rng.normal(size=(n, 63)), axis=1))
        return unit(common * np.eye(1, 64) + np.sqrt(1 - common ** 2) * own)

    for n in (4_000, 64_000):
        count = pivot_count(n)
        sample = draw(embedding_module.SAMPLE_ROWS * count)
        centre = sample.mean(0)
        pivots = choose_pivots(unit(sample - centre), count)
        lists = nearest_pivots(draw(n), pivots, centre)[:, :embedding_module.LISTS]
        assert np.bincount(lists.ravel()).max() < 12 * np.sqrt(n)
        one = draw(500)
        aside = rng.normal(size=one.shape)
        aside[:, 0] = 0 if common else aside[:, 0]
        aside = unit(aside - one * (aside * one).sum(1, keepdims=True))
        near = [nearest_pivots(v, pivots, centre) for v in (one, 0.9 * one + np.sqrt(0.19) * aside)]
        found = [len(set(a[:embedding_module.LISTS]) & set(b[:embedding_module.LISTS])) > 0
                 and len(set(a) & set(b)) >= embedding_module.SHARED for a, b in zip(*map(np.ndarray.tolist, near))]
        assert np.mean(found) > 0.94


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_benchmark_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    items = {"b2": text_of(rng, 60), "b10": text_of(rng, 13), "b1": "Short item here", "b0": "", "bn": None,
             "same": "lo " * 40, "copy": text_of(rng, 5)}
    texts = [None, "", "...", "lo " * 30, "lo " * 12, items["b10"].upper(), "say SHORT item, here now",
             " ".join(items["b2"].split(" ")[20:33]), " ".join(items["b2"].split(" ")[20:32]), text_of(rng, 900)]
    texts += [f"{text_of(rng, 30)} {items['b2']} {text_of(rng, n)} {items['b10']}" for n in (0, 300, 3000)]
    texts += [texts[-1]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    for r in find_benchmark_passages(docs, bench).collect():
        n, hit, found = passages(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hit, found), r.doc_id
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    clean = find_benchmark_passages(docs, bench.where("false"), keep=["text"]).collect()
    assert len(clean) == len(texts) and not any(r.contaminated for r in clean)
    assert {r.kept.text for r in clean} == set(texts)
