"""Tokenizing, packing, language, toxicity, licences and near-duplicates on small made-up texts."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludex.llm import bpe, language, licenses, ngram_lm, packing, simhash, toxicity

TEXTS = [None, "", "  \n\t", "Hello, world! It's 2024.", "Hello, world! It's 2024.", "straße élan 日本語 😀", "<|endoftext|> a  b\n\n c ", "word " * 3000, "x" * 3000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, 1.0, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, score double, ids string")


@pytest.fixture
def no_docs(docs):
    return docs.limit(0)


def test_bpe_equals_library(docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    for r in bpe.encode_texts(docs, path).collect():
        expected = own.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected and r.decoded == own.decode(expected, skip_special_tokens=False)
    assert bpe.encoding_digests(no_docs, path).count() == 0


def test_packing_keeps_every_token_and_capacity(docs, no_docs):
    path, limits = tokenizer_file("word_bpe_49k.json"), packing.Capacity(tokens=64, documents=3, attention=64 ** 2)
    rows = packing.packed_pieces(docs, path, limits).toPandas()
    own = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = rows[rows.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids)
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert len(bin_) <= 3 and bin_.length.sum() <= 64
        assert bin_.offset.tolist() == [0, *bin_.length.cumsum()[:-1]]
    assert packing.packed_pieces(no_docs, path).count() == 0


def test_packing_deals_equal_rows_to_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCS_PER_GROUP", 100)
    docs = spark.range(800).selectExpr("7L as doc_id", "'the same text' as text")
    rows = packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json")).toPandas()
    groups = (rows.sequence_id // (1 << 40)).value_counts()
    assert len(rows) == 800 and len(groups) == 8 and groups.max() < 150


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_best_fit_fills_bins(rule):
    lengths = np.array([60, 50, 40, 30, 20, 10, 6, 5, 4, 3])
    bins = packing.best_fit(lengths, packing.Capacity(64, 100, 64 ** 2), rule)
    assert np.bincount(bins, lengths).max() <= 64 and len(set(bins)) == 4


def plain_ngrams(train, order):
    """Interpolated modified Kneser-Ney log probability of a text, from its definition."""
    split = lambda t: [*["<start>"] * (order - 1), *(t or "").lower().split(), None]
    grams = lambda t: [tuple(split(t)[i:i + order]) for i in range(len(split(t)) - order + 1)]
    counts = {order: Counter(g for t in train for g in grams(t))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])  # different words before
    take = {n: (0, *ngram_lm.discounts(np.array([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]))) for n, c in counts.items()}
    follow = {}
    for n, c in counts.items():
        for g, v in c.items():
            follow.setdefault(g[:-1], []).append(v)

    def chance(g):
        if not g:
            return 1 / (len(counts[1]) + 1)
        after, d = follow.get(g[:-1], []), take[len(g)]
        lower = chance(g[1:])
        seen = counts[len(g)][g]
        return (seen - d[min(seen, 3)] + sum(d[min(v, 3)] for v in after) * lower) / sum(after) if after else lower

    return lambda text: sum(np.log10(chance(g)) for g in grams(text))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_ngram_scores_equal_definition(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_lm, "TOKENS_PER_FILE", 100)
    rng = np.random.default_rng(5)
    texts = [None, "", *(" ".join(rng.choice(list("abcdefgh"), rng.integers(1, 12))) for _ in range(60)), "a new\tWORD a", "a b c", "a b c", "a b " * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    model = ngram_lm.train_ngrams(docs, docs.doc_id % 4 != 0, order)
    plain = plain_ngrams([t for i, t in enumerate(texts) if i % 4], order)
    for r in ngram_lm.score_texts(docs, model).collect():
        assert r.score == pytest.approx(plain(texts[r.doc_id]))
    assert ngram_lm.score_texts(docs.limit(0), model).count() == 0
    empty = ngram_lm.train_ngrams(docs.limit(0))
    assert {r.score for r in ngram_lm.score_texts(docs, empty).collect()} == {0.0}


def test_language_from_letters_alone(spark, docs, no_docs):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog with that thing", "en"), ("der Hund und die Katze nicht über das", "de")] * 20)]
    model = language.train_languages(spark.createDataFrame([*rows, (99, None, None)], "doc_id long, text string, lang string"), tokenizer_file("piece_bpe_32k.model"))
    asked = spark.createDataFrame([(0, "the thing and that"), (1, "und die Katze"), (2, "12 !"), (3, None), (4, "und" * 2000)], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(asked, model).collect()}
    assert [found[i][0] for i in range(5)] == ["en", "de", "und", "und", "de"] and found[2][1] == 0
    unlabelled = no_docs.selectExpr("doc_id", "text", "ids as lang")
    assert {r.lang_pred for r in language.identify_languages(docs, language.train_languages(unlabelled, tokenizer_file("piece_bpe_32k.model"))).collect()} == {"und"}


def test_long_words_sum_all_cuts():
    rng = np.random.default_rng(1)
    pieces = sorted({"".join(rng.choice(list("abc▁"), rng.integers(1, 6))) for _ in range(150)})
    chances = rng.random((len(pieces), 2)) / 1000
    scorer = language.LanguageScorer(language.LanguageModel(("x", "y"), np.zeros(2), tuple(pieces), chances))
    chance = dict(zip(pieces, chances))

    def plain(word):
        before, log = [np.ones(2)], np.zeros(2)  # sums up to each place, the nearest first
        for end in range(1, len(word) + 1):
            here = before[0] * language.CHAR_CHANCE + sum(b * chance.get(word[end - k:end], 0) for k, b in enumerate(before, 1))
            before, log = [np.ones(2), *(b / here for b in before[:4])], log + np.log(here)
        return log

    words = ["".join(rng.choice(list("abc"), n)) for n in (1, 23, 24, 40, 47, 48, 120, 400)]
    scorer.learn(words)
    for word in words:
        assert scorer.scores[scorer.places[word]] == pytest.approx(plain("▁" + word))


def test_toxicity_folds_and_spares_exceptions(spark, docs, no_docs):
    model = toxicity.ToxicityModel({"idiot": 5.0}, ("idiot proof",))
    found = toxicity.automaton(model)
    weight = lambda t: toxicity.matched_weight(found, toxicity.fold(t))
    assert weight("You 1D10TS!") == weight("an іdiоt") == 5.0  # digits and Cyrillic letters, made up for the test
    assert weight("an idiot-proof tool") == weight(None) == 0.0
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    texts = spark.createDataFrame([(i, f"text {i} of " + ("a rotten scoundrel" if i % 2 else "a kind neighbour")) for i in range(40)], "doc_id long, text string")
    learned = toxicity.train_toxicity(texts, labels)
    assert {r.predicted == r.doc_id % 2 for r in toxicity.score_toxicity(texts, learned).collect()} == {True}
    assert toxicity.train_toxicity(no_docs, labels).entries == {}
    assert toxicity.score_toxicity(docs, learned).count() == len(TEXTS)


def test_toxicity_learns_below_a_shared_header(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    header = "All pages of this site begin with the same long line. " * 3
    texts = spark.createDataFrame([(i, f"{header} Text {i} of " + ("a rotten scoundrel" if i % 2 else "a kind neighbour")) for i in range(40)], "doc_id long, text string")
    learned = toxicity.train_toxicity(texts, labels)
    assert {r.predicted == r.doc_id % 2 for r in toxicity.score_toxicity(texts, learned).collect()} == {True}


def test_toxicity_learns_rare_words(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(4000)], "doc_id long, toxic int")
    word = lambda i: "a kind neighbour" if i % 2 == 0 else "a scoundrel" if i % 200 == 1 else "a rotten fellow"
    texts = spark.createDataFrame([(i, f"text {i} of {word(i)}") for i in range(4000)], "doc_id long, text string")
    learned = toxicity.train_toxicity(texts, labels)  # one toxic text in a hundred has the rare word
    asked = spark.createDataFrame([(0, "what a scoundrel"), (1, "what a neighbour")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(asked, learned).collect()} == {0: 1, 1: 0}


def test_licence_forms(spark):
    text = "Copyright (c) 2001 A. Person\n\nReleased under the\nMIT licence!"
    docs = spark.createDataFrame([(0, "released  under the MIT-License"), (1, text.replace("the\n", "the ")), (2, "My page. Released under the MIT License. Bye"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: (r.license_id, r.notices) for r in licenses.license_notices(docs, licenses.known_licenses(spark)).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_full_licence_texts(spark):
    texts = {f.stem: f.read_text(encoding="utf-8").strip() for f in licenses.FULL_TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= texts.keys()
    texts |= {name: f"{name} License\n\nCopyright (c) 2001 A. Person\n\n" + next(t for i, t in licenses.KNOWN_TEXTS if i == name and t.startswith("Permission")) for name in ("ISC", "MIT")}
    rows = [(name, form) for name, text in texts.items() for form in (text.replace("\n", "\r\n  "), text.split("\n\n", 1)[1])]
    docs = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(rows)], "doc_id long, name string, text string")
    found = {r.doc_id: r.license_id for r in licenses.license_notices(docs, licenses.known_licenses(spark)).collect()}
    assert found == {i: name for i, (name, _) in enumerate(rows)}


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs, monkeypatch):
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.concatenate([prints, *(prints ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(4))])
    for i in range(40, 200, 3):
        prints[i] = prints[i - 1] ^ np.uint64(1 << int(rng.integers(0, 63)))
    labels = np.arange(200)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    labels = simhash.joined_labels(labels, a, b)
    monkeypatch.setattr(simhash, "TREE_SIZE", 3)  # so that shards are cut again
    table = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "id long, simhash long").dropDuplicates(["simhash"])
    root = {r.node: r.root for r in simhash.components(simhash.tree_links(simhash.shards(table, 2), 2)).collect()}
    assert all(root.get(r.id, r.id) == labels[r.id] for r in table.collect() if labels[r.id] in {x.id for x in table.select("id").collect()})
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert [found[i] for i in range(5)] == [0, 0, 0, 3, 3]
    assert simhash.near_duplicates(no_docs).count() == 0
