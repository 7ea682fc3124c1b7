"""An interpolated modified Kneser-Ney n-gram model, counted and applied in Spark.

Training first counts words and writes them as sorted hash arrays with a number
for each word, small for frequent ones, so that n-grams compress well.  Then it counts the longest n-grams of the texts.
All shorter ones follow from those: their count is the number of different
words before them.  Each length is written as sorted arrays of n-gram hashes
with their figures.  Workers map all arrays into memory to score texts, so that
they hold only the pages they touch, however large the corpus is.

Every step reduces its rows to distinct words or n-grams before the shuffle,
and deals them out by hash.  A word that makes up a third of the corpus is one
entry for each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from zstandard import ZstdCompressor, ZstdDecompressor

from ludex.llm.storage import mapped_array, mapped_arrays, save_array, save_arrays, shared_folder
from ludex.llm.wordhash import BASE, mix, text_blocks, word_hashes

END = np.uint64(0xE5D0F7E87)  # stands for the end of a text among the word hashes
TEXTS_PER_WORD_FILE = 20_000
TOKENS_PER_FILE = 800_000
KEYS_PER_BUCKET = 32
TOKENS_AT_ONCE = 1_500_000
SCORED_AT_ONCE = 750_000
ADDED = 0.1  # added to each count of the unigram yardstick

# Columns that rise within each row of `row_schema`; only their steps are kept.
RISING = ("hash", "word_0")

# What is known of an n-gram: its count, the counts of all n-grams one word longer that
# begin with it, and how many of those were counted once, twice, and more often.
FIGURES = ("seen", "after", "once", "twice", "more")


@dataclass(frozen=True)
class NgramModel:
    """Where a trained model's arrays lie, and its few global figures."""

    folder: str
    order: int                        # words in the longest n-grams
    word_files: tuple[int, ...]       # words in each file, by hash range
    files: int                        # for the n-grams of each length
    tokens: int                       # training tokens, ends of texts included
    discounts: tuple[tuple[float, float, float], ...]  # by length, from 1
    any_word: tuple[int, ...]         # the figures of the n-gram without words

    @property
    def words(self) -> int:
        return sum(self.word_files)

    @property
    def start(self) -> int:
        return start_number(self.word_files)


def start_number(sizes: tuple[int, ...]) -> int:
    """The number that stands before the first word of a text; all words have smaller ones."""
    return max(sizes) * len(sizes)


def discounts(times: np.ndarray) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and 3 or more, from how often counts 1 to 4 occur."""
    n1, n2, n3, n4 = (float(x) for x in times)
    if not n1 or not n2 or not n3:
        return 0.5, 1.0, 1.5  # too few data to estimate them
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def discount_of(counts: np.ndarray, levels: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *levels])[np.minimum(counts, 3)]


def ngram_order(words: list[np.ndarray]) -> np.ndarray:
    """Places of n-grams in order, given word by word; words must not be negative.

    The leading bits of each n-gram fit into one number, which sorts much faster
    than several columns.  Only n-grams that share it are compared word by word.
    """
    lead, room = np.zeros(len(words[0]), np.uint64), 64
    for w in words:
        bits = int(w.max()).bit_length()
        taken = min(bits, room)
        lead = lead << np.uint64(taken) | w.view(np.uint64) >> np.uint64(bits - taken)
        room -= taken
        if taken < bits:
            break
    else:
        return np.argsort(lead)
    order = np.argsort(lead)
    same = np.diff(lead[order]) == 0
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    rows = order[tied]
    order[tied] = rows[np.lexsort([w[rows] for w in words[::-1]])]
    return order


def summed(words: list[np.ndarray], figures: np.ndarray, ordered: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct n-grams in order, given word by word, and the sum of the figures (rows) of each."""
    if not words:
        return words, figures.sum(axis=1, keepdims=True)
    if not len(words[0]):
        return words, figures
    if not ordered:
        order = ngram_order(words)
        words, figures = [w[order] for w in words], figures[:, order]
    new = np.zeros(len(words[0]), bool)
    new[0] = True
    for w in words:
        new[1:] |= w[1:] != w[:-1]
    first = np.flatnonzero(new)
    return [w[first] for w in words], np.add.reduceat(figures, first, axis=1)


def with_ends(words: np.ndarray, per_text: np.ndarray, end) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with ``end`` after each text, and each text's first place."""
    starts = np.concatenate(([0], np.cumsum(per_text + 1)))[:-1]
    tokens = np.full(len(words) + len(per_text), end, words.dtype)
    inside = np.ones(len(tokens), bool)
    inside[starts + per_text] = False
    tokens[inside] = words
    return tokens, starts


def token_blocks(batches, column: int):
    """Rows in blocks, with the tokens of their texts and each text's first place."""
    for rows, data, offsets in text_blocks(batches, column):
        yield rows, *with_ends(*word_hashes(data, offsets), END)


def row_schema(*columns: str) -> T.StructType:
    """Rows that hold many words or n-grams of one file, each column as compressed 64-bit integers."""
    return T.StructType([T.StructField("file", T.IntegerType()), *(T.StructField(c, T.BinaryType()) for c in columns)])


def compressed(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then all second bytes and so on, as high bytes are mostly alike."""
    return ZstdCompressor(level=1).compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T))


def restored(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]


def dealt_rows(files: np.ndarray, columns: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    """One row for each file number, holding its part of the columns."""
    order = np.argsort(files, kind="stable")
    files = files[order]
    ends = np.flatnonzero(np.concatenate((files[1:] != files[:-1], [True]))) + 1 if len(files) else files
    parts = [[compressed(np.diff(part.view(np.int64), prepend=0) if name in RISING else part) for part in np.split(c[order], ends[:-1])]
             if len(files) else [] for name, c in zip(schema.names[1:], columns)]
    return pa.RecordBatch.from_arrays([pa.array(files[ends - 1].astype(np.int32)), *(pa.array(p, pa.binary()) for p in parts)], schema=schema)


def arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields])


def values(table: pa.Table, name: str) -> np.ndarray:
    parts = (restored(data) for data in table.column(name).to_pylist() if data)
    return np.concatenate([np.empty(0, np.int64), *(np.cumsum(p) if name in RISING else p for p in parts)])


def gathered(words_of: Callable, deal: Callable, schema: T.StructType) -> Callable:
    """A task that counts the n-grams of its texts, a bounded number of tokens at a time."""
    out = arrow_schema(schema)

    def run(batches):
        held, counts = [], []

        def merge():
            words, (sums,) = summed([np.concatenate(w) for w in zip(*held)], np.concatenate(counts)[None])
            held[:], counts[:] = [words], [sums]
            return len(sums)

        def flush():
            (words,), (sums,) = held, counts
            held.clear(), counts.clear()
            return dealt_rows(deal(words), [*words, sums], out)

        for _, tokens, starts in token_blocks(batches, 0):
            held.append(words_of(tokens, starts))
            counts.append(np.ones(len(tokens), np.int64))
            # What repeats a lot is kept and merged with the next texts.
            if sum(map(len, counts)) >= TOKENS_AT_ONCE and merge() > TOKENS_AT_ONCE // 2:
                yield flush()
        if held:
            merge()
            yield flush()
    return run


def count_words(texts: DataFrame, folder: str, bits: int) -> dict[int, tuple[int, int]]:
    """Write the sorted word hashes; gives words and tokens by file number.

    The file number is the first ``bits`` bits of the hash.  Beside the hashes
    lie the words' ranks by count within the file, and the counts by rank.
    """
    schema = row_schema("hash", "seen")
    deal = lambda words: (words[0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(words[0]), np.int64)

    def write(table: pa.Table) -> pa.Table:
        file = table.column("file")[0].as_py()
        (words,), (counts,) = summed([values(table, "hash").view(np.uint64)], values(table, "seen")[None])
        save_array(folder, f"words-{file}", words)
        by_count = np.argsort(-counts, kind="stable")
        ranks = np.empty(len(words), np.min_scalar_type(len(words)))
        ranks[by_count] = np.arange(len(words))
        save_array(folder, f"word-ranks-{file}", ranks)
        save_array(folder, f"word-counts-{file}", counts[by_count].astype(np.min_scalar_type(counts.max(initial=0))))
        return pa.table({"file": pa.array([file], pa.int32()), "words": pa.array([len(words)], pa.int64()),
                         "tokens": pa.array([int(counts.sum())], pa.int64())})

    counted = (texts.mapInArrow(gathered(lambda tokens, starts: [tokens], deal, schema), schema)
               .groupBy("file").applyInArrow(write, "file int, words long, tokens long"))
    return {r.file: (r.words, r.tokens) for r in counted.collect()}  # one row for each file


def word_numbers(folder: str, sizes: tuple[int, ...], hashes: np.ndarray) -> np.ndarray:
    """Number of each word by its hash, or -1.  ``hashes`` must be sorted.

    The most frequent words of all files come first, then the second of each, and so on.
    """
    bits = len(sizes).bit_length() - 1
    numbers = np.full(len(hashes), -1, np.int64)
    bounds = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(len(sizes) + 1)) if bits else [0, len(hashes)]
    for file in np.flatnonzero(np.diff(bounds)).tolist():
        part = slice(bounds[file], bounds[file + 1])
        if sizes[file]:
            words = mapped_array(f"{folder}/words-{file}.npy")
            at = np.minimum(np.searchsorted(words, hashes[part]), len(words) - 1)
            ranks = mapped_array(f"{folder}/word-ranks-{file}.npy")[at].astype(np.int64)
            numbers[part] = np.where(words[at] == hashes[part], ranks * len(sizes) + file, -1)
    return numbers


def numbered(folder: str, sizes: tuple[int, ...], tokens: np.ndarray) -> np.ndarray:
    distinct, back = np.unique(tokens, return_inverse=True)
    return word_numbers(folder, sizes, distinct)[back]


def before_each(numbers: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """The token before each token; ``first`` at the start of a text."""
    before = np.concatenate(([first], numbers[:-1]))
    before[starts] = first
    return before


def ngrams(numbers: np.ndarray, starts: np.ndarray, first: int, order: int) -> list[np.ndarray]:
    """The n-gram that ends at each token, word by word; before a text stands ``first``, repeated."""
    words = [numbers]
    for _ in range(order - 1):
        words.insert(0, before_each(words[0], starts, first))
    return words


def ngram_keys(words: list[np.ndarray]) -> np.ndarray:
    keys = np.zeros(len(words[0]), np.uint64)
    for w in words:
        keys = mix(keys * np.uint64(BASE) + w.view(np.uint64) + np.uint64(1))
    return keys


def file_of(keys: np.ndarray, files: int) -> np.ndarray:
    """File of each n-gram hash; later files hold larger hashes."""
    return ((keys >> np.uint64(32)) * np.uint64(files) >> np.uint64(32)).astype(np.int64)


def deal_ngrams(words: list[np.ndarray], figures: np.ndarray, files: int) -> np.ndarray:
    return file_of(ngram_keys(words), files) if words else np.zeros(figures.shape[1], np.int64)


def bucket_of(keys: np.ndarray, files: int, buckets: int) -> np.ndarray:
    """Bucket of each n-gram hash within its file, for ``buckets`` a power of two."""
    place = (keys >> np.uint64(32)) * np.uint64(files) & np.uint64(0xFFFFFFFF)
    return (place * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def save_ngrams(folder: str, name: str, keys: np.ndarray, figures: np.ndarray, files: int) -> None:
    """Write n-gram hashes in order, and for each the number of its set of figures, as few sets are different.

    File and bucket stand for a hash's upper half, so only the lower half is
    written.  An unknown n-gram passes for a known one in 1 of 100 million cases at most.
    """
    buckets = 1 << (len(keys) // KEYS_PER_BUCKET).bit_length()
    bucket, keys = bucket_of(keys, files, buckets), keys.astype(np.uint32)
    order = np.argsort(bucket << 32 | keys)
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.uint32)
    factors = mix(np.arange(1, len(figures) + 1, dtype=np.uint64))
    _, at, kind = np.unique((figures.view(np.uint64) * factors[:, None]).sum(axis=0), return_index=True, return_inverse=True)
    save_arrays(folder, name, figures[:, at], keys[order], bounds, kind[order].astype(np.min_scalar_type(len(at))))


def count_ngrams(texts: DataFrame, folder: str, sizes: tuple[int, ...], files: int, order: int) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Write the n-grams of all lengths up to ``order`` with their figures.

    Returns, by length, how many n-grams were counted 1 to 4 times, and the
    figures of the n-gram without words.
    """
    first = start_number(sizes)

    def columns(length: int) -> list[str]:
        return [f"word_{i}" for i in range(length)]

    def shorten(length: int, schema: T.StructType) -> Callable:
        """Writes a file of n-grams and gives what they add to the figures of those one word shorter."""
        out = arrow_schema(schema)

        def write(table: pa.Table) -> pa.Table:
            file = table.column("file")[0].as_py()
            if file < 0:  # how often counts occur among longer n-grams
                times = values(table, "seen").reshape(-1, 4).sum(axis=0)
                return pa.Table.from_batches([note(file, times)])
            names = [n for n in FIGURES if n in table.column_names]
            words, figures = summed([values(table, c) for c in columns(length)], np.stack([values(table, n) for n in names]))
            save_ngrams(folder, f"{length}-{file}", ngram_keys(words), figures, files)
            real = figures[0] > 0  # others only stand before the first word of a text
            words, seen = [w[real] for w in words], figures[0, real]
            none, one = np.zeros_like(seen), np.ones_like(seen)
            begins = np.stack([none, seen, seen == 1, seen == 2, seen > 2])
            ends = np.stack([one, none, none, none, none])
            # Sent apart, as columns that are nearly constant take little room.
            parts = [summed(words[:-1], begins, ordered=True), summed(words[1:], ends)]
            times = np.bincount(np.minimum(seen, 5), minlength=6)[1:5]
            return pa.Table.from_batches([*(dealt_rows(deal_ngrams(w, f, files), [*w, *f], out) for w, f in parts), note(-length, times)])

        def note(file: int, times: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"file": file} | {n: compressed(times) if n == "seen" else b"" for n in out.names[1:]}], schema=out)

        return write

    schema = row_schema(*columns(order), "seen")
    rows = texts.mapInArrow(gathered(lambda tokens, starts: ngrams(numbered(folder, sizes, tokens), starts, first, order),
                                     lambda words: file_of(ngram_keys(words), files), schema), schema)
    for length in range(order, 0, -1):
        schema = row_schema(*columns(length - 1), *FIGURES)
        rows = rows.groupBy("file").applyInArrow(shorten(length, schema), schema)
    times, any_word = {n: np.zeros(4, np.int64) for n in range(1, order + 1)}, np.zeros(len(FIGURES), np.int64)
    for r in rows.collect():  # two short rows for each file of single words
        if r.file < 0:
            times[-r.file] += restored(r.seen)
        else:
            any_word += [restored(r[n])[0] for n in FIGURES]
    return times, any_word


def train_ngrams(docs: DataFrame, learn: Column | None = None, order: int = 3, text_col: str = "text") -> NgramModel:
    """Count a model of ``order`` words from the rows for which ``learn`` holds, or from all.

    Null texts count as empty: they hold only the end of a text.  Repeated rows
    count as often as they occur.  The model's arrays are written below the
    shared checkpoint folder.
    """
    folder = shared_folder(docs.sparkSession, "ngram-model")
    texts = (docs if learn is None else docs.where(learn)).select(F.col(text_col).cast("string").alias("text"))
    rows = texts.count()
    if not rows:
        return NgramModel(folder, order, (0,), 1, 0, (discounts(np.zeros(4)),) * order, (0,) * len(FIGURES))
    bits = max(0, rows // TEXTS_PER_WORD_FILE).bit_length()
    found = count_words(texts, folder, bits)
    sizes = tuple(found.get(i, (0, 0))[0] for i in range(1 << bits))
    tokens = sum(t for _, t in found.values())
    files = 1 + tokens // TOKENS_PER_FILE
    times, any_word = count_ngrams(texts, folder, sizes, files, order)
    return NgramModel(folder, order, sizes, files, tokens, tuple(discounts(times[n]) for n in range(1, order + 1)), tuple(any_word.tolist()))


def places(known: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First place from ``low`` where ``known`` is not below each wanted value, or ``high``; it must rise between them."""
    while (open_ := low < high).any():
        middle = (low + high) // 2
        below = known[np.minimum(middle, len(known) - 1)] < wanted
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def stored_figures(model: NgramModel, words: list[np.ndarray]) -> np.ndarray:
    """The figures (rows) of each n-gram; zeros for those that the training texts lack.

    The longest n-grams have only their count.
    """
    keys, back = np.unique(ngram_keys(words), return_inverse=True)
    bounds = np.searchsorted(file_of(keys, model.files), np.arange(model.files + 1))
    out = np.zeros((1 if len(words) == model.order else len(FIGURES), len(keys)), np.int64)
    for file in np.flatnonzero(np.diff(bounds)).tolist():
        part = slice(bounds[file], bounds[file + 1])
        try:
            sets, known, bounds_of, kinds = mapped_arrays(f"{model.folder}/{len(words)}-{file}.npy")
        except FileNotFoundError:  # no training n-gram has this file's hashes
            continue
        bucket, wanted = bucket_of(keys[part], model.files, len(bounds_of) - 1), keys[part].astype(np.uint32)
        end = bounds_of[bucket + 1].astype(np.int64)
        at = places(known, bounds_of[bucket].astype(np.int64), end, wanted)
        inside, at = at < end, np.minimum(at, len(known) - 1)
        out[:, part] = sets[:, kinds[at]] * (inside & (known[at] == wanted))
    return out[:, back]


def stored_counts(model: NgramModel, numbers: np.ndarray) -> np.ndarray:
    """Training count of each word number; 0 for -1."""
    out, files = np.zeros(len(numbers), np.int64), len(model.word_files)
    for file in range(files):
        own = (numbers >= 0) & (numbers % files == file)
        if own.any():
            out[own] = mapped_array(f"{model.folder}/word-counts-{file}.npy")[numbers[own] // files]
    return out


def token_scores(model: NgramModel, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training count, log10 unigram yardstick and log10 model probability of each token."""
    if not model.tokens:
        return np.zeros(len(tokens), np.int64), np.zeros(len(tokens)), np.zeros(len(tokens))
    numbers = numbered(model.folder, model.word_files, tokens)
    distinct, back = np.unique(numbers, return_inverse=True)
    count = stored_counts(model, distinct)[back]
    base = np.log10((count + ADDED) / (model.tokens + ADDED * (model.words + 1)))

    words = ngrams(numbers, starts, model.start, model.order)
    chance = np.full(len(tokens), 1 / (model.words + 1))
    before = np.repeat(np.array(model.any_word)[:, None], len(tokens), axis=1)  # figures of the words before each token
    for length, levels in enumerate(model.discounts, 1):
        figures = stored_figures(model, words[-length:])
        seen, after = figures[0], before[1]
        mixed = (seen - discount_of(seen, levels) + np.array(levels) @ before[2:] * chance) / np.maximum(after, 1)
        chance = np.where(after > 0, mixed, chance)
        if length == model.order:
            break
        before = np.concatenate((figures[:, :1], figures[:, :-1]), axis=1)
        before[:, starts] = stored_figures(model, [np.array([model.start])] * length)
    return count, base, np.log10(chance)


def larger_blocks(blocks):
    """Blocks of tokens joined, as each block looks into every file of the model, however few tokens it has."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block[1])
        if size >= SCORED_AT_ONCE:
            yield joined(held)
            held, size = [], 0
    if held:
        yield joined(held)


def joined(blocks: list) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    rows, tokens, starts = zip(*blocks)
    before = np.cumsum([0, *map(len, tokens)])
    return pa.Table.from_batches(rows), np.concatenate(tokens), np.concatenate([s + b for s, b in zip(starts, before)])


def score_texts(docs: DataFrame, model: NgramModel, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with its token counts and log10 probabilities.

    ``score`` is the log10 probability of the whole text under the model and
    ``base_score`` that under word frequencies alone; perplexity is
    ``10 ** (-score / n_tokens)``.  A null text is scored as an empty one.
    With no training text every score is 0.
    """
    new = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    keep = [c for c in keep if c not in new]
    source = docs.select(F.col(text_col).cast("string").alias("text"), *[docs[c].alias(f"k{i}") for i, c in enumerate(keep)])
    schema = T.StructType([docs.schema[c] for c in keep])
    for name, kind in new.items():
        schema = schema.add(name, kind)

    def run(batches):
        for rows, tokens, starts in larger_blocks(token_blocks(batches, 0)):
            count, base, chance = token_scores(model, tokens, starts)
            sums = [np.diff(np.append(starts, len(tokens))), np.add.reduceat((count > 0).astype(np.int64), starts),
                    np.full(len(starts), model.tokens), np.add.reduceat(base, starts), np.add.reduceat(chance, starts)]
            yield from pa.Table.from_arrays(rows.columns[1:] + [pa.array(s) for s in sums], schema.names).to_batches()

    return source.mapInArrow(run, schema)
