"""Packing tokenised documents into training sequences.

Documents are turned into token ids, and those longer than a sequence are cut.
Every sequence is a bin with three capacities: tokens, documents, and attention
cost (the sum of squared piece lengths).  Pieces go in from the longest to the
shortest, each to the open bin that it fits best under all three.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ludex.llm.texts import WordCache, map_texts

CACHED_WORDS = 600_000
WORDS_AT_ONCE = 500
PUNCTUATION = ".,;:!?#$%&*()[]{}\"/+=-_~"  # what may stand behind a word's letters and is encoded apart
KEPT_MARKS = 10_000
DOCS_PER_GROUP = 16_384


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each measure weighs in the choice of a bin."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class WordTokenizer:
    """Token ids of texts for a tokenizer that drops white space.

    Such a tokenizer treats the words between white space one by one, so each
    different word is encoded once and looked up afterwards.  New words are
    encoded in one go, with a special token between them that marks where
    each ends.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = WordCache(CACHED_WORDS)
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if not t.normalized]
        self.mark, self.mark_id = special[0] if special else (None, -1)
        if self.encode("a b") != self.encode("a") + self.encode("b"):
            raise ValueError(f"{path} keeps white space; words can't be encoded by themselves")
        # The same merges without the steps that change nothing in lower-case letters.
        spec = json.loads(self.tokenizer.to_str())
        steps = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        spec |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
        self.letters = Tokenizer.from_str(json.dumps(spec))
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that end a word
        self.ends[[i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t.endswith("</w>")]] = True
        probe = "the straße élan schön überall".split()
        self.lower_case = self.encode("ABC É") == self.encode("abc é") and self.ends.any() and all(
            id_bytes(self.encode(w + marks)) == self.encode_letters([w])[0] + id_bytes(self.encode(marks))
            for w in probe for marks in (PUNCTUATION, *PUNCTUATION))
        self.marks: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of lower-case letters."""
        ids = np.array(self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends, data = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode_any(self, words: list[str]) -> list[bytes]:
        """Ids of any words, with a special token between them."""
        if self.mark is None or any(self.mark in w for w in words):
            return [id_bytes(self.encode(w)) for w in words]
        ids = np.array(self.encode(self.mark.join(words)), "<u4")
        ends, data = [*(4 * np.flatnonzero(ids == self.mark_id)).tolist(), 4 * len(ids)], ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word; letters and the punctuation behind them are encoded apart."""
        if len(self.marks) > KEPT_MARKS:
            self.marks = {"": b""}
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start:start + WORDS_AT_ONCE]
            texts = [w.decode() for w in part]
            cores = [t.rstrip(PUNCTUATION) for t in texts] if self.lower_case else [""] * len(texts)
            plain = [c.isalpha() and (c.isascii() or is_normalized("NFC", c)) and c == c.lower() for c in cores]
            # The letters alone are often a word that was seen before.
            seen = [self.cache.recent.get(w[:len(w) - len(t) + len(c)]) if p and len(c) < len(t) else None for w, t, c, p in zip(part, texts, cores, plain)]
            new = [c for c, p, s in zip(cores, plain, seen) if p and s is None]
            letters = iter(self.encode_letters(new) if new else ())
            others = iter(self.encode_any([t for t, p in zip(texts, plain) if not p]) if not all(plain) else ())
            for text, core, p, ids in zip(texts, cores, plain, seen):
                if not p:
                    yield next(others)
                    continue
                tail = text[len(core):]
                if tail not in self.marks:
                    self.marks[tail] = id_bytes(self.encode(tail))
                yield (next(letters) if ids is None else ids) + self.marks[tail]

    def words(self, text: str | None) -> list[bytes]:
        """The words of a text, with A-Z in lower case where that changes no id."""
        raw = (text or "").encode()
        return (raw.lower() if self.lower_case and b"<|" not in raw else raw).split()

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.words(t) for t in texts]
        ids = self.cache.values_of(split, self.encode_words)
        return [b"".join(map(ids, words)) for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by the worker process between tasks."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0,
                 keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The ids of every text, then ``end_id``, cut into pieces of at most ``size`` ids.

    Gives, for each piece, the columns ``keep`` and ``piece`` (from 0),
    ``start`` (the text's ids before it), ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers.  A null text counts as empty and
    still has its end.
    """
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]
    end = np.array([end_id], "<u4").tobytes()

    def make():
        own = word_tokenizer(tokenizer)

        def compute(texts):
            rows = [(i, at // size // 4, at // 4, ids[at:at + 4 * size])
                    for i, ids in enumerate(x + end for x in own.encode_batch(texts)) for at in range(0, len(ids), 4 * size)]
            index, piece, start, ids = zip(*rows)
            return index, [piece, start, [len(x) // 4 for x in ids], ids]
        return compute

    return map_texts(docs, keep, fields, make, text_col)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "residual") -> np.ndarray:
    """Bin of each piece; ``lengths`` must fall and fit into a bin.

    Among the open bins with room in every measure, ``residual`` takes the one
    left with the smallest weighted norm of free shares, and ``dot`` the one
    whose free shares point most along the piece's demand.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    full = lengths >= capacity.tokens
    bins = np.empty(len(lengths), np.int64)
    bins[full] = np.arange(full.sum())
    free = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), np.int64)
    made, n = int(full.sum()), 0
    smallest = lengths.min(initial=capacity.tokens)
    for i in np.flatnonzero(~full).tolist():
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / limits
        room = free[:n] - need
        fits = np.flatnonzero((room[:, 0] > -1e-12) & (room[:, 1] > -1e-12) & (room[:, 2] > -1e-12))
        if len(fits):
            worth = (room[fits] ** 2) @ weights if rule == "residual" else -(free[fits] * need) @ weights
            at = fits[worth.argmin()]
        else:
            at, n = n, n + 1
            free[at], names[at], made = 1.0, made, made + 1
        free[at] -= need
        bins[i] = names[at]
        if free[at, 0] * capacity.tokens < smallest - 0.5:  # nothing fits any more
            n -= 1
            free[at], names[at] = free[n], names[n]
    return bins


def pack(pieces: DataFrame, groups: int, capacity: Capacity = Capacity(), rule: str = "residual",
         key: Sequence[str] = ("doc_id", "piece")) -> DataFrame:
    """Put pieces into sequences: adds ``sequence_id`` and the piece's ``offset`` there.

    Pieces are dealt out by hash to ``groups`` groups that are packed side by
    side; with thousands of pieces in a group the bins left open are few.
    Equal lengths are taken in the order of ``key``.  Columns of the table
    named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*key), F.lit(groups)).cast("int"))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *key], ascending=[False, *[True] * len(key)], kind="stable", ignore_index=True)
        bins = best_fit(rows["length"].to_numpy(np.int64), capacity, rule)
        rows["sequence_id"] = bins + (int(rows["packing_group"].iloc[0]) << 40)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[schema.names]

    return dealt.groupBy("packing_group").applyInPandas(place, schema)


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), rule: str = "residual") -> DataFrame:
    """Tokenise and pack whole documents: one row for each piece, without its ids.

    ``ids_crc32`` is the checksum of the piece's little-endian unsigned 32-bit
    ids.  Null and empty texts give a piece that holds only the end id.  A
    repeated document is packed as often as it occurs; its copies are numbered,
    so that they are dealt to all groups alike.
    """
    pieces = token_pieces(docs, tokenizer, capacity.tokens)
    groups = max(1, math.ceil(docs.count() / DOCS_PER_GROUP))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).withColumn("part", F.spark_partition_id())
    # Counting by input partition keeps a row that fills much of the table in many tasks.
    copies = slim.groupBy(*columns, "part").count().withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))).drop("count")
    return pack(copies, groups, capacity, rule, key=("doc_id", "piece", "ids_crc32", "part", "copy")).drop("part", "copy")
