"""Language identification with unigram models over the pieces of a public vocabulary.

Each language has a probability for every piece.  The probability of a word is
the sum over all ways to cut it into pieces, which a forward pass along the
word adds up; that of a text is the product over its words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ludex.llm.sampling import sample_per_label
from ludex.llm.texts import map_texts, text_slices

LETTERS = regex.compile(r"\p{L}+")
START = "▁"  # marks the start of a word in the vocabulary
UNKNOWN = "und"
STRETCH = 24      # characters of a word summed at once; longer words carry their sums on
LONG_WORDS = 1000  # of them summed side by side
CHAR_CHANCE = 1e-7  # of any single character, known piece or not
SMOOTHING = 0.1
CACHED_WORDS = 600_000
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language, and the probability of each piece (a row) in each language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    pieces: tuple[str, ...]
    chances: np.ndarray


@lru_cache(maxsize=2)
def vocabulary(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def train_languages(docs: DataFrame, vocabulary_path: str, texts_per_language: int = 2000, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Piece probabilities per language from labelled texts.

    About ``texts_per_language`` texts of each language are used, which bounds
    the work however large the table is.  Their words are cut into pieces by
    the vocabulary's own rule and counted in Spark.  Rows without a language
    are left out; without any labelled row the model knows no language.
    """
    sample = sample_per_label(docs.select(id_col, text_col, lang_col), lang_col, id_col, texts_per_language)

    def count(batches):
        pieces = vocabulary(vocabulary_path)
        for part in text_slices(batches, 2000):
            words: dict[str, Counter] = {}
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(LETTERS.findall((text or "").lower()))
            for lang, counted in words.items():
                sums = Counter()
                for n, ids in zip(counted.values(), pieces.encode(list(counted), num_threads=1)):
                    for i in ids:
                        sums[i] += n
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sums), pa.string()), pa.array(sums.keys(), pa.int32()),
                                                  pa.array(sums.values(), pa.int64())], ["lang", "piece", "n"])

    counted = (sample.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
               .mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")))
    rows = counted.toPandas()  # at most one row for each language and piece of the vocabulary
    own = vocabulary(vocabulary_path)
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((own.get_piece_size(), len(languages)))
    counts[rows["piece"].to_numpy(int), [languages.index(x) for x in rows["lang"]]] = rows["n"]
    used = np.array([not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i)) for i in range(len(counts))], bool)
    counts = counts[used] + SMOOTHING
    pieces = tuple(own.id_to_piece(int(i)) for i in np.flatnonzero(used))
    return LanguageModel(tuple(languages), np.full(len(languages), -np.log(max(1, len(languages)))), pieces, counts / counts.sum(axis=0))


class LanguageScorer:
    """Log probabilities of words in every language, with the words seen so far."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.longest = min(STRETCH, max(map(len, model.pieces), default=1))
        hashes = self.hashed(model.pieces)
        order = np.argsort(hashes)
        self.hashes, self.chances = hashes[order], model.chances[order]
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.empty((1 << 14, len(self.model.languages)))

    @staticmethod
    def hashed(pieces) -> np.ndarray:
        out = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * int(HASH_STEP) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            out[i] = h
        return out

    def all_cuts(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all ways to cut each word; words of at most ``STRETCH`` characters."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        chars = np.array(words, f"U{STRETCH}").view(np.uint32).reshape(len(words), STRETCH)[order].astype(np.uint64) + np.uint64(1)
        total = np.zeros((STRETCH + 1, len(words), len(self.model.languages)))
        total[0] = 1.0
        longer = np.searchsorted(-sizes, -np.arange(STRETCH + 2), "right")  # words with at least so many characters
        for start in range(int(sizes.max(initial=0))):
            h = np.zeros(longer[start + 1], np.uint64)
            total[start + 1, :len(h)] += total[start, :len(h)] * CHAR_CHANCE
            for end in range(start + 1, min(start + self.longest, int(sizes[0])) + 1):
                h = h[:longer[end]] * HASH_STEP + chars[:longer[end], end - 1]
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                hit = np.flatnonzero(self.hashes[at] == h)
                total[end, hit] += total[start, hit] * self.chances[at[hit]]
        out = np.empty((len(words), total.shape[2]))
        out[order] = np.log(total[sizes, np.arange(len(words))])
        return out

    def all_cuts_of_long(self, words: list[str]) -> np.ndarray:
        """The same for words of any length.

        Works through ``STRETCH`` characters at a time.  The sums up to the
        last places, from which a piece may still reach on, are kept and scaled
        so that they don't vanish.
        """
        back, languages = self.longest, len(self.model.languages)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        codes = [np.frombuffer(words[i].encode("utf-32-le", "surrogatepass"), np.uint32) for i in order]
        sizes = sizes[order]
        out, scale = np.empty((len(words), languages)), np.zeros((len(words), languages))
        total = np.zeros((back + STRETCH, len(words), languages))  # up to places first - back + 1 ... first + STRETCH
        chars = np.zeros((back - 1 + STRETCH, len(words)), np.uint64)  # those between these places; 0 outside the word
        total[back - 1] = 1.0
        for first in range(0, int(sizes[0]), STRETCH):
            live = int(np.searchsorted(-sizes, -first, "left"))  # words that go on
            total, chars, scale = total[:, :live], chars[:, :live], scale[:live]
            for i in range(live):
                part = codes[i][first:first + STRETCH]
                chars[back - 1:back - 1 + len(part), i] = part + np.uint64(1)
                chars[back - 1 + len(part):, i] = 0
            ends, starts, owners, pieces = [], [], [], []
            h = np.zeros((len(chars) + 1, live), np.uint64)
            for length in range(1, back + 1):
                h = h[:-1] * HASH_STEP + chars[length - 1:]
                skipped = max(0, back - length)  # pieces that end before this stretch
                at = np.minimum(np.searchsorted(self.hashes, h[skipped:]), len(self.hashes) - 1)
                start, owner = np.nonzero(self.hashes[at] == h[skipped:])
                ends.append(start + skipped + length)
                starts.append(start + skipped)
                owners.append(owner)
                pieces.append(at[start, owner])
            ends, starts, owners, pieces = map(np.concatenate, (ends, starts, owners, pieces))
            by_end = np.argsort(ends, kind="stable")
            bounds = np.searchsorted(ends[by_end], np.arange(back, back + STRETCH + 1))
            for place in range(STRETCH):
                own = by_end[bounds[place]:bounds[place + 1]]
                total[back + place] = total[back + place - 1] * CHAR_CHANCE
                np.add.at(total[back + place], owners[own], total[starts[own], owners[own]] * self.chances[pieces[own]])
            done = np.flatnonzero(sizes[:live] <= first + STRETCH)
            out[order[done]] = np.log(total[sizes[done] - first + back - 1, done]) + scale[done]
            last = total[-1].copy()
            scale = scale + np.log(last)
            total[:back] = total[STRETCH:] / last
            chars[:back - 1] = chars[STRETCH:]
        return out

    def learn(self, words: list[str]) -> None:
        """Score new words and remember them."""
        marked = [START + w for w in words]
        short = np.fromiter((len(w) <= STRETCH for w in marked), bool, len(marked))
        found = np.empty((len(words), len(self.model.languages)))
        found[short] = self.all_cuts([w for w in marked if len(w) <= STRETCH])
        long = sorted(np.flatnonzero(~short).tolist(), key=lambda i: len(marked[i]))
        for i in range(0, len(long), LONG_WORDS):
            found[long[i:i + LONG_WORDS]] = self.all_cuts_of_long([marked[j] for j in long[i:i + LONG_WORDS]])
        n = len(self.places)
        while len(self.scores) < n + len(words):
            self.scores = np.concatenate((self.scores, np.empty_like(self.scores)))
        self.scores[n:n + len(words)] = found
        self.places.update(zip(words, range(n, n + len(words))))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Most probable language of each text and its posterior probability."""
        split = [LETTERS.findall((t or "").lower()) for t in texts]
        if not self.model.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        new = set().union(*split).difference(self.places)
        if len(self.places) + len(new) > CACHED_WORDS:
            self.clear()
            new = set().union(*split)
        new = sorted(new)
        for i in range(0, len(new), 20_000):
            self.learn(new[i:i + 20_000])
        names, scores = [], []
        for words in split:
            if not words:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
            logs = self.scores[places].sum(axis=0) + self.model.log_prior
            best = int(logs.argmax())
            names.append(self.model.languages[best])
            scores.append(float(1 / np.exp(logs - logs[best]).sum()))
        return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred`` and ``score``, from its whole text alone.

    ``score`` is the posterior probability of the predicted language.  Null
    texts and texts without a letter give ``und`` with score 0.  Of equally
    probable languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x vocabulary, however large the corpus is

    def make():
        scorer = LanguageScorer(shared.value)
        return lambda texts: (None, scorer.predict(texts))

    return map_texts(docs, keep, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], make, text_col)
