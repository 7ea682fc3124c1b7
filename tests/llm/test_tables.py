"""Sharding and vector searches against brute force on small made-up tables."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ludex.llm import ann, sharding, topk


def test_shards_are_even_and_keep_copies(spark):
    texts = [f"text {i // 3}" for i in range(90)] + ["same"] * 60 + [None, None, ""] + [f"single {i}" for i in range(200)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs, shards=8).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        groups[texts[r.doc_id]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(groups[f"text {i}"]) == 1 for i in range(30)) >= 20
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_pairs_of_copies_stay_together(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id div 2) as text")  # every document has one copy
    rows = sharding.shard_documents(docs, shards=8).collect()
    sizes, homes = Counter(r.shard for r in rows), defaultdict(set)
    for r in rows:
        homes[r.doc_id // 2].add(r.shard)
    assert set(sizes.values()) == {500}
    assert sum(len(h) == 2 for h in homes.values()) <= 40  # of 2000; 1750 of them start apart


def test_repeated_rows_fill_shards_evenly(spark):
    docs = spark.createDataFrame([(5, "same " * 20_000)] * 30 + [(6, None)] * 11, "doc_id long, text string")
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [10, 10, 10, 11]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "kept") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, rank string")


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)).round(2)
    x[50:90] = x[50]  # repeated vectors tie
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    found = defaultdict(list)
    for r in topk.top_scores(vectors(spark, [*x.tolist(), *odd]), F.col("id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(1024 * x).astype(int)
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        assert found[q] == sorted(((i, s) for i, s in enumerate(scores.tolist()) if i != q), key=lambda p: (-p[1], p[0]))[:7]
    assert set(found) == set(range(0, 300, 10))
    assert topk.top_scores(vectors(spark, odd[:1]), F.lit(True)).count() == 0


def test_nearest_vectors_recall(spark, monkeypatch):
    monkeypatch.setattr(ann, "VECTORS_PER_LIST", 64)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(20, 8))[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 8))
    found = defaultdict(set)
    for r in ann.nearest_vectors(vectors(spark, [*x.tolist(), [0.0] * 8, None]), F.col("id") % 20 == 0, k=10, ratio=1.5).collect():
        found[r.query_id].add(r.vec_id)
    hits = []
    for q in range(0, 1500, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert len(found[q]) == 10
        hits.append(len(found[q] & set(np.argsort(-scores)[:10].tolist())) / 10)
    assert np.mean(hits) >= 0.9
    assert ann.nearest_vectors(vectors(spark, [None]), F.lit(True)).count() == 0


def test_nearest_vectors_recall_with_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(ann, "VECTORS_PER_LIST", 16)
    x = np.random.default_rng(7).normal(size=(6400, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]  # no structure that lists could follow
    found = defaultdict(set)
    for r in ann.nearest_vectors(vectors(spark, x.tolist()), F.col("id") % 20 == 0).collect():
        found[r.query_id].add(r.vec_id)
    hits = []
    for q in range(0, 6400, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits.append(len(found[q] & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(hits) >= 0.9


def test_repeated_rows_are_asked_once_and_found_each(spark, monkeypatch):
    monkeypatch.setattr(ann, "VECTORS_PER_LIST", 16)
    x = np.random.default_rng(8).normal(size=(200, 4)).round(2).tolist()
    rows = [(i, v) for i, v in enumerate(x)] + [(0, x[0]), (7, x[7]), (7, x[7]), (9, x[10])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * np.array(x))
    score = {"exact": lambda a: int(np.floor(1024 * np.array(a)) @ whole[0]), "near": lambda a: round(float(np.dot(a, x[0])), 9)}
    found = {"exact": topk.top_scores(table, F.col("id") == 0, k=210), "near": ann.nearest_vectors(table, F.col("id") == 0, k=210, ratio=1e6)}
    for name, result in found.items():
        got = [(r.vec_id, round(r.score, 9)) for r in result.orderBy("rank").collect()]
        assert sorted(got) == sorted((i, score[name](v)) for i, v in rows if i)
