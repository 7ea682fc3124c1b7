"""Byte-level BPE encoding by guessing tokens and checking the guess.

Merging a word pair by pair is exact but slow.  Most words come out the same
when the longest known token is taken again and again from the left.  Such a
guess is right exactly when no merge would cross any of its token boundaries,
and that can be checked for all adjacent pairs of many words at once.  Only
words with a bad pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ludex.llm.texts import WordCache, map_texts

# How the byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NEVER = int(np.iinfo(np.int64).max)
CACHED_WORDS = 600_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.special_pattern = (regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
                                if self.special else None)

        # Of each token: when it is merged, and from which two parts.
        self.formed = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []  # the token that each merge gives
        clear = True
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            x, y, whole = vocab[a], vocab[b], vocab[a + b]
            clear &= self.formed[whole] < 0 and self.formed[x] < rank and self.formed[y] < rank
            self.ranks[x, y] = rank
            self.made.append(whole)
            self.formed[whole], self.left[whole], self.right[whole] = rank, x, y
        pairs = np.array([x * size + y for x, y in self.ranks], np.int64)
        order = np.argsort(pairs)
        self.pair_keys = pairs[order]
        self.pair_ranks = np.array([*self.ranks.values()], np.int64)[order]

        self.single = {bytes([b]): vocab[c] for c, b in letters.items() if c in vocab}
        made = np.flatnonzero(self.formed >= 0)
        reachable = made[self.compatible(self.left[made], self.right[made], self.formed[made])] if clear else made[:0]
        # Tokens that merging really arrives at; without a clear merge order every word is merged.
        self.longest = self.single | {self.token_bytes[i]: int(i) for i in reachable}
        self.most = max(map(len, self.longest), default=1)
        self.guess_holds = clear
        self.cache = WordCache(CACHED_WORDS)

    def merge_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        key = x * len(self.token_bytes) + y
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)

    def compatible(self, x: np.ndarray, y: np.ndarray, joined: np.ndarray | None = None) -> np.ndarray:
        """Whether the boundary between neighbours ``x`` and ``y`` outlives all merging.

        Merging is played backwards: the part beside the boundary that was
        made last is taken apart, and a merge across the boundary spoils it if
        it comes before the merges that used up either part.  Of equal merges
        the left one comes first.  ``joined`` gives merges that end the life
        of both parts, to test how a token itself comes about.
        """
        good = np.ones(len(x), bool)
        if not len(self.pair_keys):
            return good
        live = np.arange(len(x))
        end_x = np.full(len(x), NEVER) if joined is None else joined.copy()
        end_y = np.full(len(x), NEVER) if joined is None else joined - 1
        x, y = x.copy(), y.copy()
        while len(live):
            rank = self.merge_rank(x, y)
            broken = (rank < end_x) & (rank <= end_y) & (rank < NEVER)
            good[live[broken]] = False
            fx, fy = self.formed[x], self.formed[y]
            go = ~broken & ((fx >= 0) | (fy >= 0))
            live, x, y, end_x, end_y, fx, fy = (v[go] for v in (live, x, y, end_x, end_y, fx, fy))
            undo_x = fx > fy
            end_x, end_y = np.where(undo_x, fx, end_x), np.where(undo_x, end_y, fy)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return good

    def guess(self, word: bytes) -> list[int]:
        """Take the longest known token from the left until the word is used up."""
        ids, at, n, longest = [], 0, len(word), self.longest
        while at < n:
            end = min(n, at + self.most)
            while (token := longest.get(word[at:end])) is None:
                end -= 1
            ids.append(token)
            at = end
        return ids

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: the earliest merge first, of equal ones the leftmost."""
        ids = [self.single[word[i:i + 1]] for i in range(len(word))]
        if len(ids) > 1000:
            return self.merged_long(ids)
        rank_of, made = self.ranks.get, self.made
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < NEVER:
            at = ranks.index(rank)
            ids[at:at + 2] = [made[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), NEVER)
        return ids

    def merged_long(self, ids: list[int]) -> list[int]:
        """As ``merged``, with a heap of merges and linked neighbours for long words."""
        import heapq

        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(self.ranks[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, x, y = heapq.heappop(heap)
            j = after[i]
            if ids[i] != x or j < 0 or ids[j] != y:
                continue
            ids[i], ids[j] = self.made[rank], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (p := (ids[a], ids[b])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[p], a, *p))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word: guesses, all pairs checked at once, failures merged."""
        raw, special = [w.encode() for w in words], self.special
        first = self.guess if self.guess_holds else self.merged
        guesses = [[special[w]] if w in special else first(r) for w, r in zip(words, raw)]
        if not self.guess_holds:
            return guesses
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((i for g in guesses for i in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(guesses)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        bad = inner[~self.compatible(flat[inner], flat[inner + 1])]
        for i in np.unique(owner[bad]).tolist():
            guesses[i] = self.merged(raw[i])
        return guesses

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(t or "") for t in texts]
        ids = self.cache.values_of(split, lambda new: (np.array(i, "<u4").tobytes() for i in self.encode_words(new)))
        return [b"".join(map(ids, words)) for words in split]

    def split(self, text: str) -> list[str]:
        """Words of a text; special tokens written out in it are words of their own."""
        if not self.special_pattern or not self.special_pattern.search(text):
            return WORDS.findall(text)
        words, at = [], 0
        for m in self.special_pattern.finditer(text):
            words += [*WORDS.findall(text[at:m.start()]), m[0]]
            at = m.end()
        return words + WORDS.findall(text[at:])

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of the ids; bytes that are not UTF-8 become U+FFFD."""
        raw = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        try:
            raw.decode()
        except UnicodeDecodeError:
            return raw.decode(errors="replace").encode()
        return raw


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a file, kept by the worker process between tasks."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """Token ids of every text: columns ``keep``, ``ids`` array, ``decoded`` text.

    ``vocabulary`` is the path of a byte-level BPE file that every executor
    can read.  A null text counts as empty and gives no ids.
    """
    fields = [T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("decoded", T.StringType())]

    def make():
        own = codec(vocabulary)

        def compute(texts):
            ids = own.encode_batch(texts)
            return None, [[np.frombuffer(i, "<u4").astype(np.int64) for i in ids], [own.decode(i).decode() for i in ids]]
        return compute

    return map_texts(docs, keep, fields, make, text_col)


def encoding_digests(docs: DataFrame, vocabulary: str, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, for every text.

    The digests prove an encoding and its round trip without storing either:
    ``ids_sha256`` is taken over little-endian unsigned 32-bit ids,
    ``decoded_sha256`` over the decoded UTF-8 text.  A null text counts as
    empty; repeated rows are encoded like any other.
    """
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]

    def make():
        own = codec(vocabulary)

        def compute(texts):
            ids = own.encode_batch(texts)
            return None, [[len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                          [hashlib.sha256(own.decode(i)).hexdigest() for i in ids]]
        return compute

    return map_texts(docs, keep, fields, make, text_col)
