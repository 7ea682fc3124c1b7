"""Ranked search, infilling and fingerprints against brute force and SQL on small made-up texts."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import fingerprints, infilling, lexical
from ludex.llm.simhash import joined_labels

ODD = [None, "", " \n", "Hello, world!", "Hello, world!", "hello HELLO wörld 日本語 😀", "a <P> mark", "x" * 3000, "one two " * 4000, "<", "P>", "<P"]


def random_texts(n, seed=3):
    rng = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(300)]
    share = 1 / np.arange(1, 301)
    return [" ".join(rng.choice(words, rng.integers(1, 60), p=share / share.sum())) for _ in range(n)]


def sql_rows(sql, **tables):
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toPandas())
    return sorted(con.execute(sql).fetchall(), key=repr)


def spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def docs(spark):
    texts = [*ODD, *random_texts(900)]
    return spark.createDataFrame([(i, t, 1, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n int, rank string").repartition(3)


def test_search_equals_sql(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical, "PART_DOCS", 200)  # several indexes in a task
    monkeypatch.setattr(lexical, "BLOCK", 8)
    texts = ["Hello world", "HELLO, 日本語", None, "", "unheard of", *random_texts(20, 8)]
    items = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "item_id int, text string, score string")
    found = lexical.best_documents(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert spark_rows(found) == sql_rows(lexical.BEST_DOCUMENTS_SQL, documents=docs, benchmark=items)
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 7)
    assert spark_rows(lexical.best_documents(docs, items)) == spark_rows(found)


def test_search_of_odd_rows(spark, docs):
    items = spark.createDataFrame([(1, "hello"), (1, "world")], "item_id long, text string")
    twice = spark.createDataFrame([(5, "hello world"), (5, "hello world"), (None, "hello"), (4, "hello world"), (6, "other")], "doc_id long, text string")
    rows = lexical.best_documents(twice, items).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in rows] == [(1, 4), (2, 5), (3, 5)] and len({r.score for r in rows}) == 1
    assert lexical.best_documents(docs.limit(0), items).count() == 0
    assert lexical.best_documents(docs, items.limit(0)).count() == 0


def test_infilling_equals_sql_and_restores(spark, docs, monkeypatch):
    monkeypatch.setattr(infilling, "BYTES_AT_ONCE", 100)  # texts go on from stretch to stretch
    filled = infilling.restore_texts(infilling.fill_in_middle(docs))
    digests = filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256), F.sha2("restored", 256))
    assert spark_rows(digests) == sql_rows(infilling.INFILLING_SQL, documents=docs)
    forms = {r.form: r["count"] for r in filled.groupBy("form").count().collect()}
    assert forms["psm"] > forms["spm"] > 50 and forms["plain"] > 50
    assert infilling.restore_texts(infilling.fill_in_middle(docs.limit(0))).count() == 0


def test_infilling_of_rows_without_id(spark):
    rows = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    outputs = infilling.restore_texts(infilling.fill_in_middle(rows, changed=100)).collect()
    assert outputs[0] == outputs[1] and outputs[0].restored == "some text" and outputs[0].form != "plain"


def plain_fingerprint(text):
    """The weighted vote, bit by bit."""
    words = np.array([fingerprints.word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())]))[0][0]
                      for w in (text or "").split()], np.uint64)
    terms = [int(fingerprints.mix(a[None] * np.uint64(3) + b)[0]) for a, b in zip(words, words[1:])] if len(words) != 1 else [int(words[0])]
    weight = {t: round(64 * (1 + np.log(terms.count(t)))) for t in terms}
    return sum(1 << bit for bit in range(64) if sum(w if t >> bit & 1 else -w for t, w in weight.items()) > 0)


def test_fingerprints_equal_plain_vote(docs):
    rows = fingerprints.with_fingerprint(docs.where("doc_id < 60 and doc_id <> 8").withColumn("fingerprint", F.lit("old"))).collect()
    assert len(rows) == 59 and all(r.fingerprint % (1 << 64) == plain_fingerprint(r.text) for r in rows)


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    data = np.frombuffer(b"some words of a text " * 500, np.uint8)
    whole = fingerprints.fingerprints(data, np.array([0, len(data)]))
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 64)
    assert fingerprints.fingerprints(data, np.array([0, len(data)])) == whole


@pytest.mark.parametrize("group_size", [4096, 3])
def test_near_fingerprints_equal_all_pairs(spark, monkeypatch, group_size):
    monkeypatch.setattr(fingerprints, "GROUP_SIZE", group_size)  # the small one cuts groups again
    rng = np.random.default_rng(9)
    prints = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    for _ in range(5):
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (2, len(prints))).astype(np.uint64))
        prints = np.concatenate([prints, (prints ^ flips)[:40]])
    prints = np.concatenate([prints, prints[:20]])
    table = spark.createDataFrame([*enumerate(prints.view(np.int64).tolist()), (None, 5)], "doc_id long, fingerprint long")
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    labels = joined_labels(np.arange(len(prints)), *np.nonzero(near))
    found = {r.fingerprint: (r.class_id, r.links) for r in fingerprints.near_fingerprints(table).collect()}
    assert [found[p] for p in prints.view(np.int64).tolist()] == list(zip(labels.tolist(), (near.sum(axis=1) - 1).tolist()))
    assert fingerprints.near_fingerprints(table.limit(0)).count() == 0
