"""Source mixing by its schedule's guarantees, vector search by brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from scorewell.llm import top_k
from scorewell.llm.mixing import in_mixed_order, mix_sources, schedule
from scorewell.llm.top_k import nearest_vectors


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {str(i): 1 + i * i for i in range(15)}])
def test_schedule_is_never_a_block_away_from_the_shares(shares):
    slots = schedule(shares)
    period = sum(shares.values())
    served = dict.fromkeys(shares, 0)
    for slot, (source, block) in enumerate(slots, 1):
        assert served[source] == block
        served[source] += 1
        assert all(abs(served[s] - slot * shares[s] / period) < 1 for s in shares)
    assert served == shares


def test_mix_follows_the_shares(documents):
    sources = ["big"] * 300 + ["small"] * 100 + [None] * 50
    texts = ["x" * 10] * 449 + [None]
    shares = {"big": 2, "small": 1, "\0": 1}
    rows = mix_sources(documents(texts, sources=sources), shares, block_chars=10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(450))
    ordered = [r.source for r in sorted(rows, key=lambda r: (r.mix_slot, r.mix_start))]
    assert all(abs(ordered[: 4 * i].count("big") - 2 * i) <= 2 for i in range(40))
    in_order = in_mixed_order(documents(texts, sources=sources), shares)
    assert in_order.columns == documents([]).columns and in_order.count() == 450
    assert mix_sources(documents([])).count() == 0
    assert in_mixed_order(documents([])).count() == 0


@pytest.mark.parametrize("part_chars", [50, 700, 1 << 30])
def test_mixed_order_is_that_of_the_places(documents, part_chars):
    chance = random.Random(2)
    texts = ["x" * chance.randrange(30) for _ in range(400)] + [None, ""]
    sources = [chance.choice(["big", "big", "big", "small", None]) for _ in texts]
    docs = documents(texts, sources=sources)
    places = {r.doc_id: (r.mix_slot, r.mix_start) for r in mix_sources(docs, block_chars=40).collect()}
    rows = in_mixed_order(docs, block_chars=40, part_chars=part_chars).collect()
    assert sorted(r.doc_id for r in rows) == list(range(402))
    assert [places[r.doc_id] for r in rows] == sorted(places.values())


def test_mixed_order_moves_texts_once(documents):
    plan = in_mixed_order(documents(["a b", "c"]), part_chars=1)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(") == 1 and "hashpartitioning(" not in plan


def brute_force_nearest(rows, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for query in (i for i in whole if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query]
        result += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("block", [64, 1 << 16])
def test_nearest_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 4)
    chance = random.Random(1)
    rows = [(i, [chance.uniform(-1, 1) for _ in range(6)]) for i in range(200)]
    rows += [(i, [0.5, 0.5, -0.5, 0.0, 0.25, -1.0]) for i in range(200, 260)]  # all tie
    rows += [(300, None), (320, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (340, [float("nan")] * 6), (360, [float("inf")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, F.col("vec_id") % 20 == 0, k=5)
    assert sorted(tuple(r) for r in found.collect()) == brute_force_nearest(rows, 5)
    few = nearest_vectors(df.where("vec_id < 3"), F.col("vec_id") % 20 == 0, k=5)
    assert few.count() == 2
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_huge_and_empty_vectors_and_repeated_ids(spark):
    huge = [[1e17, -1e17], [-1e17, 1e17], [9e16, -1e17], [1.0, 2.0], [0.5, -3.0], []]
    rows = [(i, v, "x", 1) for i, v in enumerate(huge)]
    schema = "vec_id long, embedding array<double>, id string, block int"
    df = spark.createDataFrame(rows + rows[3:], schema)
    whole = [[math.floor(64 * x) for x in v] for v in huge]
    found = nearest_vectors(df, F.lit(True), k=4).orderBy("query_id", "rank").collect()
    for query, mine in enumerate(whole):
        scores = [(-sum(a * b for a, b in zip(mine, v)), i) for i, v in enumerate(whole) if i != query]
        best = [(i, min(max(-s, -(2**63)), 2**63 - 1)) for s, i in sorted(scores)[:4]]
        assert [(r.vec_id, r.score) for r in found if r.query_id == query] == best
    empty = spark.createDataFrame([(1, []), (2, [])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(empty, F.col("vec_id") == 1).collect()] == [(1, 1, 2, 0)]


def test_the_index_is_copied_no_more_often_than_cores_need():
    assert top_k.query_blocks(2_000, 1, 8) == 8
    assert top_k.query_blocks(50_000_000, 15_259, 4_000) == 1526
    assert top_k.query_blocks(0, 1, 8) == 1
