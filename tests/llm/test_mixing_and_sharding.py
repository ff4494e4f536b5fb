"""Mixes and shards of small made-up corpora, with a source and a text that
hold a third of all rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dinestat.llm.mixing import cycled_weights, mix_sources
from dinestat.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, part int, taken string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 80), rng.choice(["hot", "hot", "a", "b", None, "é"]), i, "x") for i in range(900)]
    rows += [(1000 + i, "same text", "hot", i, "x") for i in range(450)]
    rows += [(2000, None, "a", 1, "x"), (2001, "", "empty", 1, "x"), (5, rows[5][1], rows[5][2], 5, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def level_targets(sizes: dict, weights: dict, limit: int) -> dict:
    """Share by weight, stop what is above its limit, share the rest again."""
    stopped, total = {}, sum(sizes.values())
    while True:
        left = {s: w for s, w in weights.items() if s not in stopped}
        rest = total - sum(stopped.values())
        shares = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = {s: limit * sizes[s] for s in left if shares[s] > limit * sizes[s]}
        if not above:
            return stopped | shares
        stopped |= above


def test_mix(docs):
    weights = cycled_weights(docs, (1, 2, 3))
    known = dict(weights.collect())
    assert known == {"a": 1, "b": 2, "empty": 3, "hot": 1, "é": 2, None: 3}
    rows = mix_sources(docs, weights, keep=["source", "taken"]).collect()
    assert len(rows) == docs.count() == len(docs.collect())
    sizes, taken, source_size, target = defaultdict(int), defaultdict(int), {}, {}
    for r in rows:
        sizes[r.kept.source] += r["size"]
        taken[r.kept.source] += r.taken
        source_size[r.kept.source], target[r.kept.source] = r.source_size, r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert source_size == dict(sizes)
    assert target == pytest.approx(level_targets(sizes, known, 3))
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.01, abs=5)
    again = mix_sources(docs.repartition(5), weights, keep=["source"]).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in rows)


def test_small_sources_meet_their_targets_beside_a_very_large_one(spark):
    sources = [("large", 200, 50_000, 1.0), ("tiny", 5, 4, 1.0), ("short", 17, 10, 1.0), ("rare", 300, 2, 3e-5)]
    rows = [(i, source, words) for source, n, words, _ in sources for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int").select(
        "doc_id", "source", F.expr("repeat('w ', words)").alias("text"))
    weights = spark.createDataFrame([(source, weight) for source, *_, weight in sources], "source string, weight double")
    got = {r.source: r for r in mix_sources(docs, weights, keep=["source"]).groupBy("kept.source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert (got["tiny"].taken, got["short"].taken) == (60, 510)
    assert 250 < got["rare"].target < 350 and abs(got["rare"].taken - got["rare"].target) <= 1
    assert got["large"].taken == pytest.approx(got["large"].target, rel=0.001)


def test_every_source_is_spread_over_the_whole_mix(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                    F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 4, "middle").alias("source"))
    rows = mix_sources(docs, cycled_weights(docs, (1, 2, 3)), keep=["source"]).collect()
    assert all((r.slot is None) == (r.taken == 0) for r in rows)
    last = max(r.slot for r in rows if r.slot is not None)
    for source in ("small", "middle", None):
        slots = sorted({r.slot for r in rows if r.kept.source == source and r.slot is not None})
        times = max(1, max(r.taken / r["size"] for r in rows if r.kept.source == source) // 1)
        # Its documents first come in the first of its rounds, and evenly in that.
        assert len(slots) > 250 and slots[0] < last / 100 and slots[-1] >= last / times / 2
        gaps = [b - a for a, b in zip(slots, slots[1:])]
        assert max(gaps) <= 6 * sum(gaps) / len(gaps)


def test_mix_of_nothing(docs):
    none = docs.where("false")
    assert mix_sources(none, cycled_weights(none, (1, 2))).count() == 0
    blank = docs.where("doc_id = 2001")
    assert [(r["size"], r.target, r.taken) for r in mix_sources(blank, cycled_weights(blank, (1,))).collect()] == [(0, 0, 0)]


def test_shards(docs):
    rows = shard_documents(docs, 8).collect()
    assert len(rows) == docs.count()
    slots, size, count = defaultdict(list), Counter(), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
        count[r.shard] += 1
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    for of in (size, count):
        assert max(of.values()) <= 1.05 * sum(of.values()) / 8
    again = shard_documents(docs.repartition(3), 8).collect()
    assert Counter((r.doc_id, r.shard) for r in again) == Counter((r.doc_id, r.shard) for r in rows)
    assert shard_documents(docs.where("false"), 8).count() == 0


def test_equal_texts_share_a_shard_that_has_room_for_them(spark):
    rng = random.Random(3)
    texts = ["w " * round(rng.lognormvariate(4, 1.2)) + str(i) for i in range(6000)] + ["short text"] * 300 + ["long text " * 3000] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, 16).collect()
    shards, size, count = defaultdict(set), Counter(), Counter()
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r["size"]
        count[r.shard] += 1
    assert len(shards["short text"]) == len(shards["long text " * 3000]) == 1
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) == len(texts)
    assert all(max(of.values()) <= 1.05 * sum(of.values()) / 16 for of in (size, count))


def test_many_shards_share_a_large_group(spark):
    texts = [f"text {i:05}" for i in range(12_000)] + ["text equal"] * 6_000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = Counter(r.shard for r in shard_documents(docs, 1500).collect())
    assert len(count) == 1500 and max(count.values()) <= 14


def test_pipeline_keeps_columns_and_one_of_each_copy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("shard", F.lit("clash"))
    odd = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                               *[c for c in docs.columns if c not in ("doc_id", "text")])
    given = docs.union(docs.limit(3)).union(odd)
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, given, small_dir)
    assert clean.columns == docs.columns and clean.where("doc_id IS NULL").count() == 1
    single = stages["near_copies"](spark, given, small_dir)
    assert single.columns == docs.columns and single.groupBy("doc_id").count().where("count > 1").count() == 0
    assert single.select("text").distinct().count() == single.count()
    for name in ("decontamination", "mixing"):
        assert stages[name](spark, given, small_dir).columns == docs.columns
    dealt = stages["sharding"](spark, given, small_dir)
    assert dealt.count() == given.count() and dealt.columns.count("shard") == 1
    assert stages["sharding"](spark, docs.where("false"), small_dir).count() == 0
