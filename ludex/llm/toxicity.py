"""Toxic texts by a weighted lexicon that is learned from labelled ones.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters become plain letters, everything else between words
becomes a space.  An Aho-Corasick automaton then finds all lexicon entries in
one pass.  An entry is the start of a word, so that it also covers inflected
forms.  Exceptions are words or phrases that contain an entry but are harmless.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.llm.sampling import sample_per_label
from ludex.llm.texts import map_texts, text_slices

# Letters that look like Latin ones (Cyrillic, Greek), and the signs written in their place.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "ё": "e", "н": "h", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ɡ": "g", "ո": "n", "ս": "u",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a",
}
FOLDED = {c: " " for c in range(0x3100) if unicodedata.category(chr(c))[0] in "PSZC"} | {ord(a): b for a, b in LOOKALIKES.items()}

SHORTEST, LONGEST = 3, 12  # characters of a learned word start
FEWEST = 3  # toxic texts with a learned word start


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries with their weights, harmless phrases, and the fit from matches to a probability."""

    entries: dict[str, float]
    exceptions: tuple[str, ...] = ()
    fit: tuple[float, ...] = (-3.0, 1.0, 0.0)  # of a constant, the log of matched weight, the same relative to length


def fold(text: str | None) -> str:
    """The text in folded letters, with a space at each end."""
    return f" {(text or '').lower().translate(FOLDED)} "


def automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in model.entries.items():
        found.add_word(f" {entry}", (len(entry) + 1, weight))
    for phrase in model.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
    if len(found):
        found.make_automaton()
    return found


def matched_weight(found: ahocorasick.Automaton, folded: str) -> float:
    """Summed weight of the entries in a text, without those inside a harmless phrase."""
    if not len(found):
        return 0.0
    hits = [(end - size + 1, end, weight) for end, (size, weight) in found.iter(folded)]
    harmless = [(a, b) for a, b, weight in hits if not weight]
    if not harmless:
        return sum(weight for _, _, weight in hits)
    ends = {a: b for a, b in sorted(harmless)}
    total, covered = 0.0, -1
    for a, b, weight in sorted(hits):
        covered = max(covered, ends.get(a, -1))
        if weight and b > covered:
            total += weight
    return total


def measures(found: ahocorasick.Automaton, text: str | None) -> tuple[float, float, float]:
    """What the fit weighs: a constant, the log of the matched weight, and that weight relative to length."""
    folded = fold(text)
    weight = matched_weight(found, folded)
    return 1.0, float(np.log1p(weight)), float(np.log1p(1000 * weight / (len(folded) + 200)))


def probability(fit: Sequence[float], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.array(fit), -30, 30)))


def word_starts(text: str | None) -> set[str]:
    """Starts of the text's words, and whole words with a space behind."""
    words = {w for w in fold(text).split() if len(w) >= SHORTEST}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)} | {f"{w} " for w in words}


def beyond_chance(x: Column, y: Column, toxic: int, clean: int, terms: int) -> Column:
    """Whether the log odds of a term in x toxic and y clean texts are above 0 at their lower confidence bound.

    The bound is that of the likelihood ratio.  It is so strict that among
    ``terms`` harmless ones hardly any passes by chance.
    """
    part = lambda n, share: F.when(n > 0, n * F.log(n / ((x + y) * share))).otherwise(0.0)
    ratio = part(x, toxic / (toxic + clean)) + part(y, clean / (toxic + clean))
    return (x * clean > y * toxic) & (ratio > float(np.log(max(terms, 1))))


def choose_entries(rows: list, toxic: int, clean: int, least_weight: float) -> dict[str, float]:
    """Word starts that mark toxic texts best, with their log odds.

    The clearest one is taken first and rules out its own starts and longer
    forms.  A start that occurs in just the same texts as a longer one is only
    a part of it, so the longer one stands.
    """
    counts = {r.term: (r.toxic, r.clean) for r in rows}
    weight = {t: float(np.log((x + 0.5) / (toxic + 1)) - np.log((y + 0.5) / (clean + 1))) for t, (x, y) in counts.items()}
    parts = {(t[:-1], n) for t, n in counts.items()}
    entries: dict[str, float] = {}
    covered: set[str] = set()
    for term in sorted(weight, key=lambda t: (-weight[t], len(t), t)):
        starts = {term[:n] for n in range(SHORTEST, len(term) + 1)}
        if weight[term] >= least_weight and (term, counts[term]) not in parts and term not in covered and not starts & entries.keys():
            entries[term] = weight[term]
            covered |= starts
    return entries


def fit_probability(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a light ridge, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = probability(w, x)
        slope = x.T @ (p - y) + 0.1 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(curve, slope), -3, 3)
    return tuple(w.tolist())


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                   texts_per_label: int = 6000, most_entries: int = 5000, least_weight: float = 2.5,
                   exceptions: Sequence[str] = ()) -> ToxicityModel:
    """Learn the lexicon and its fit from the texts whose ids ``labels`` marks 0 or 1.

    About ``texts_per_label`` texts of each label are used, which bounds the
    work.  An entry must occur in 3 toxic ones at least, and mark them beyond
    chance, so that rare words count as soon as there is evidence for them.
    Equal texts with the same label count once, for the rare words of a text
    with many copies would look toxic or clean.
    Harmless words that begin with an entry become exceptions, beside the
    phrases given.  Without toxic or clean examples the lexicon is empty.
    """
    rows = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label")).dropDuplicates([id_col])
    picked = sample_per_label(rows, "label", id_col, texts_per_label)
    sample = (docs.join(F.broadcast(picked), id_col).where(F.col(text_col).isNotNull())  # bounded by texts_per_label
              .select("label", F.col(text_col).cast("string").alias("text")).groupBy("label", F.xxhash64("text")).agg(F.min("text").alias("text"))
              .select("label", "text"))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, tuple(exceptions))

    def count(batches):
        for part in text_slices(batches, 2000):
            sums = (Counter(), Counter())
            for label, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                sums[label].update(word_starts(text))
            for label in (0, 1):
                yield pa.RecordBatch.from_arrays([pa.array(sums[label].keys(), pa.string()),
                                                  *(pa.array([n * (label == x) for n in sums[label].values()], pa.int64()) for x in (1, 0))],
                                                 ["term", "toxic", "clean"])

    terms = (sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    terms = terms.where((F.col("toxic") >= FEWEST) | F.col("term").endswith(" ")).persist()
    tested = terms.where(~F.col("term").endswith(" ")).count()
    whole = F.col("term").endswith(" ")
    marking = (F.col("toxic") + 0.5) * (clean + 1) / ((F.col("clean") + 0.5) * (toxic + 1)) >= float(np.exp(least_weight))
    likely = terms.where(~whole & marking & beyond_chance(F.col("toxic"), F.col("clean"), toxic, clean, tested)).orderBy(F.desc("toxic"), "term").limit(8 * most_entries).collect()
    entries = choose_entries(likely, toxic, clean, least_weight)
    entries = dict(sorted(entries.items(), key=lambda e: -e[1])[:most_entries])
    starts = docs.sparkSession.createDataFrame([(e,) for e in entries], "entry string")
    harmless = (terms.where(whole & (F.col("clean") * (toxic + 1) > F.col("toxic") * (clean + 1)))
                .select(F.rtrim("term").alias("word"), "clean")
                .withColumn("entry", F.explode(F.transform(F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.length("word"))), lambda n: F.substring("word", F.lit(1), n))))
                .join(starts, "entry").groupBy("word").agg(F.max("clean").alias("clean")).orderBy(F.desc("clean"), "word").limit(most_entries).collect())
    terms.unpersist()
    model = ToxicityModel(entries, tuple({*(fold(e).strip() for e in exceptions), *(r.word for r in harmless)}))

    def measure(batches):
        found = automaton(model)
        for part in text_slices(batches):
            x = [measures(found, t) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.float64()) for c in zip(*x))], ["label", "a", "b", "c"])

    seen = sample.mapInArrow(measure, "label int, a double, b double, c double").toPandas()  # bounded by texts_per_label
    return replace(model, fit=fit_probability(seen[["a", "b", "c"]].to_numpy(), seen["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with ``score`` (0 to 1) and ``predicted`` (1 from 0.5), from its whole text alone.

    Null and empty texts match nothing and get the score of a text without
    any lexicon entry.
    """
    def make():
        found = automaton(model)

        def compute(texts):
            scores = probability(model.fit, np.array([measures(found, t) for t in texts]))
            return None, [scores, (scores >= 0.5).astype(np.int32)]
        return compute

    return map_texts(docs, keep, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], make, text_col)
