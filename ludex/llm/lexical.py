"""Exact ranked search of texts by the words they share with a set of questions.

Every word of the questions has a posting list: the documents that hold it.
Each list is clustered into blocks of similar documents, and a block keeps the
highest contribution of each word among its documents.  Added up over a
question's words, these maxima bound the score of every document in the block,
so a block is skipped only if none of its documents can be among the best.

Texts are read once, for the words that the questions use; what they count is
written to the shared checkpoint folder.  Tasks then index a part of the
documents each, carry the best scores on from part to part, and return only
what may be among a question's best.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ludex.llm.texts import map_texts
from ludex.session import job_dir

# Words are runs of letters and digits; every character outside ASCII counts as a letter.
BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
FOLD = bytes.maketrans(BETWEEN + bytes(range(65, 91)), b" " * len(BETWEEN) + bytes(range(97, 123)))
BYTES_AT_ONCE = 1 << 20

ITEMS_AT_ONCE = 4096
DOCS_PER_TASK = 1 << 16
# Documents and postings indexed at once.
PART_DOCS = 1 << 15
PART_POSTINGS = 1 << 19
# Documents for each cluster of a posting list, and dimensions in which they are compared.
BLOCK = 64
DIRECTIONS = 16
# Most blocks of a list, times the number of words.
CELLS = 1 << 22


def count_words(text: str | None) -> tuple[int, Counter]:
    """Number of words, and how often each occurs; A-Z count as a-z."""
    data = (text or "").encode().translate(FOLD)
    total, counts, at = 0, Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        total += len(words)
        counts.update(words)
        at = end
    return total, counts


def entries_of(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of ``rows``, row by row, and where each row begins among them."""
    sizes = starts[rows + 1] - starts[rows]
    edges = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts[rows] - edges, sizes), edges


class Index:
    """Clustered posting lists of some documents.

    ``starts`` tells where each document's entries begin in ``words`` and
    ``worth``: the numbers of its words and what each adds to a score.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, words: np.ndarray, worth: np.ndarray, vocabulary: int):
        self.ids, self.starts, self.words, self.worth = ids, starts, words, worth
        order = np.argsort(words, kind="stable")
        self.posted = np.repeat(np.arange(len(ids)), np.diff(starts))[order]
        self.lists = np.searchsorted(words[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, words, worth)
        axes = np.random.default_rng(11).standard_normal((vocabulary, DIRECTIONS), np.float32)
        placed = np.add.reduceat(axes[words] * worth[:, None].astype(np.float32), starts[:-1])
        self.placed = placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)
        self.wanted = np.zeros(vocabulary, bool)
        self.blocks: dict = {}

    def blocks_of(self, word: int):
        """A word's documents with their block, and each block's maxima: where they begin, words and worth."""
        if word not in self.blocks:
            docs, n = self.posted[self.lists[word]:self.lists[word + 1]], len(self.wanted)
            step = max(BLOCK, len(docs) * n // CELLS + 1)
            nearest = np.argmax(self.placed[docs] @ self.placed[docs[::step]].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, block = docs[order], np.unique(nearest[order], return_inverse=True)[1]
            entries, _ = entries_of(self.starts, docs)
            most = np.full((block[-1] + 1) * n, -1)
            np.maximum.at(most, np.repeat(block, self.starts[docs + 1] - self.starts[docs]) * n + self.words[entries], self.worth[entries])
            held = np.flatnonzero(most >= 0)
            edges = np.searchsorted(held, np.arange(block[-1] + 1) * n)
            self.blocks[word] = docs, block, edges, held % n, most[held]
        return self.blocks[word]

    def search(self, words: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of ``best`` (ids and scores) and this index for a question's words, rarest first."""
        words = words[self.lists[words + 1] > self.lists[words]]
        ids, scores = best
        least = scores[-1] if len(scores) == k else 1
        seen = np.zeros(len(self.ids), bool)
        self.wanted[words] = True
        # What documents without the words before can reach at most.
        rest = np.cumsum(self.highest[words][::-1])[::-1]
        for word, reach in zip(words.tolist(), rest.tolist()):
            if reach < least:
                break
            docs, block, edges, held, most = self.blocks_of(word)
            bounds = np.add.reduceat(np.where(self.wanted[held], most, 0), edges)
            docs = docs[(bounds[block] >= least) & ~seen[docs]]
            if len(docs):
                seen[docs] = True
                entries, first = entries_of(self.starts, docs)
                found = np.add.reduceat(np.where(self.wanted[self.words[entries]], self.worth[entries], 0), first)
                good = found >= least
                ids, scores = np.append(ids, self.ids[docs[good]]), np.append(scores, found[good])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                least = scores[-1] if len(scores) == k else 1
            # Its documents are scored or out of reach, so later bounds do without this word.
            self.wanted[word] = False
        self.wanted[words] = False
        return ids, scores


def counted_texts(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Each document's number of words, and the numbered words it holds with their counts."""
    def make():
        def compute(texts):
            sizes, words, times = [], [], []
            for text in texts:
                n, counts = count_words(text)
                held = counts.keys() & numbers.keys()
                sizes.append(n)
                words.append([numbers[w] for w in held])
                times.append([counts[w] for w in held])
            return None, [sizes, words, times]
        return compute

    whole = T.ArrayType(T.IntegerType())
    return map_texts(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), ["doc_id"],
                     [T.StructField("n_words", T.LongType()), T.StructField("words", whole), T.StructField("times", whole)], make)


def search_group(docs: DataFrame, items: list, id_type: T.DataType, k: int, id_col: str, text_col: str) -> DataFrame:
    """Candidates for the k best documents of each of ``items``, pairs of an id and its words."""
    spark = docs.sparkSession
    vocabulary = sorted({w for _, words in items for w in words})
    numbers = {w.encode(): i for i, w in enumerate(vocabulary)}
    path = job_dir(spark, "lexical")
    counted_texts(docs, numbers, id_col, text_col).write.parquet(path)
    counted = spark.read.parquet(path)
    n, total = counted.where("n_words > 0").agg(F.count("*"), F.sum("n_words")).first()
    # One row for each word of the questions.
    held_by = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held_by.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    asked = [np.array([numbers[w.encode()] for w in words], np.int64) for _, words in items]
    asked = [words[np.argsort(-weights[words], kind="stable")] for words in asked]
    item_ids = pa.array([i for i, _ in items], to_arrow_type(id_type))

    def index(parts: list[pa.RecordBatch]) -> Index:
        table = pa.Table.from_batches(parts).combine_chunks()
        sizes = table.column("n_words").to_numpy()
        words, times = (table.column(c).combine_chunks() for c in ("words", "times"))
        starts = np.concatenate(([0], np.cumsum(np.diff(words.offsets.to_numpy())))).astype(np.int64)
        words, times = words.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
        length = np.repeat(10 + 90 * sizes * n // total, np.diff(starts))
        worth = weights[words] * (1_000_000_000 * times // (1000 * times + 8 * length))
        return Index(table.column("doc_id").to_numpy(), starts, words, worth, len(vocabulary))

    def searched(part: Index, best: list) -> list:
        return [part.search(words, b, k) for words, b in zip(asked, best)]

    def run(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        held, rows, postings = [], 0, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                rows, postings = rows + batch.num_rows, postings + len(batch.column("words").flatten())
            if rows and (batch is None or rows >= PART_DOCS or postings >= PART_POSTINGS):
                best = searched(index(held), best)
                held, rows, postings = [], 0, 0
        of = np.repeat(np.arange(len(best)), np.array([len(ids) for ids, _ in best], np.int64))
        ids, scores = (np.concatenate([np.empty(0, np.int64), *column]) for column in ([b[i] for b in best] for i in (0, 1)))
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(of)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    tasks = max(spark.sparkContext.defaultParallelism, n // DOCS_PER_TASK)
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return counted.where("doc_id is not null and size(words) > 0").coalesce(tasks).mapInArrow(run, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The k best documents for the words of each item: item_id, rank, doc_id, score.

    A document scores for each word it shares with the item: by how rare the
    word is and, with saturation, how often it occurs for the document's length
    (BM25 in whole numbers).  Equal scores rank by smaller id, and only scores
    above 0 count.  Rows that share an item id are one question.  Null and
    empty texts match nothing.  Repeated documents are ranked each; those
    without an id count in the statistics only.
    """
    def make():
        return lambda texts: (None, [[[w.decode() for w in count_words(t)[1]] for t in texts]])

    words = map_texts(items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")), ["item_id"],
                      [T.StructField("words", T.ArrayType(T.StringType()))], make)
    words = words.groupBy("item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words"))
    # The driver and the tasks hold one group of items at a time.
    groups = math.ceil(items.count() / ITEMS_AT_ONCE) or 1
    found = reduce(DataFrame.unionByName, [
        search_group(docs, [tuple(r) for r in words.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()],
                     words.schema["item_id"].dataType, k, id_col, text_col) for group in range(groups)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


BEST_DOCUMENTS_SQL = r"""WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
whole AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS total FROM lengths),
times AS (SELECT doc_id, word, count(*) AS tf FROM words GROUP BY doc_id, word),
weights AS (SELECT word, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM times, whole GROUP BY word),
asked AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark),
scores AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total)))) AS BIGINT) AS score
  FROM asked JOIN times USING (word) JOIN weights USING (word) JOIN lengths USING (doc_id), whole GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
