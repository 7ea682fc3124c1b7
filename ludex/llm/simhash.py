"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A text's fingerprint has a bit set where most of its shingle hashes have it,
so that similar texts differ in few bits.  Fingerprints within the radius of
each other are found in BK-trees: every child hangs from its parent under
their Hamming distance, and a search follows only edges within the radius of
its own distance to the node.

One tree over all fingerprints would have to fit into a task.  Instead, the 64
bits are cut into blocks, and two fingerprints at most ``radius`` bits apart
agree on all but ``radius`` blocks.  Fingerprints that share a choice of blocks
form a shard with a tree of its own, so every close pair meets in some shard.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ludex.llm.texts import map_texts
from ludex.session import job_dir

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints in one tree before its shard is cut by further blocks.
TREE_SIZE = 4096
PAIRS_AT_ONCE = 1 << 22
ENTRIES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over runs of ``shingle`` words; A-Z count as a-z, and words end at ASCII white space.

    Repeated shingles count each time.  A text with fewer words is one
    shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = ends[min(shingle, len(words)) - 1:]
    ones, n = np.zeros(64, np.int64), len(last)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = slice(at, min(n, at + SHINGLES_AT_ONCE))
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), last[part].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """Columns ``keep`` and ``simhash``, the 64 fingerprint bits as a signed long."""
    def make():
        return lambda texts: (None, [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)])

    return map_texts(docs, keep, [T.StructField("simhash", T.LongType())], make, text_col)


def blocks_shared(bits: str, width: int, radius: int) -> list:
    """Keys of the block choices that two values at most ``radius`` bits apart can share.

    ``bits`` names a column whose low ``width`` bits count.  They are cut into
    ``radius + 2`` blocks, of which all but ``radius`` must agree; each key is
    a struct of the choice, the agreed bits and the rest, packed together.
    """
    cuts = [round(i * width / (radius + 2)) for i in range(radius + 3)]
    blocks = [(a, b - a) for a, b in zip(cuts, cuts[1:])]

    def packed(chosen):
        out, at = F.lit(0).cast("long"), 0
        for a, n in chosen:
            out = out.bitwiseOR(F.shiftleft(F.shiftrightunsigned(F.col(bits), a).bitwiseAND(F.lit((1 << n) - 1)), at))
            at += n
        return out, at

    keys = []
    for i, chosen in enumerate(combinations(blocks, len(blocks) - radius)):
        same, _ = packed(chosen)
        rest, left = packed([b for b in blocks if b not in chosen])
        keys.append((F.struct(F.lit(i).alias("choice"), same.alias("same"), rest.alias("rest")), left))
    return keys


def shards(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint with the keys of the shards it belongs to.

    Shards of one fingerprint are left out.  A shard too large for one tree is
    cut once more by blocks of its remaining bits; what is left then varies in
    so few bits that its size is bounded.
    """
    first = blocks_shared("simhash", 64, radius)
    keyed = prints.select("id", "simhash", F.explode(F.array(*[k for k, _ in first])).alias("k")).select(
        "id", "simhash", F.xxhash64("k.choice", "k.same").alias("shard"), F.col("k.rest").alias("rest"))
    sizes = keyed.groupBy("shard").count().where("count > 1")
    sized = keyed.join(sizes, "shard")
    small = sized.where(F.col("count") <= TREE_SIZE).select("id", "simhash", "shard")
    again = blocks_shared("rest", max(n for _, n in first), radius)
    large = sized.where(F.col("count") > TREE_SIZE).select("id", "simhash", "shard", F.explode(F.array(*[k for k, _ in again])).alias("k"))
    return small.unionByName(large.select("id", "simhash", F.xxhash64("shard", "k.choice", "k.same").alias("shard")))


def build_trees(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A BK-tree for each shard, all grown together level by level.

    ``shard`` must be sorted.  Returns the root of each entry's shard, and the
    edges as sorted keys ``parent * 65 + distance`` with their children.
    """
    n = len(prints)
    first = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1])))
    root = np.repeat(first, np.diff(np.append(first, n)))
    waiting = np.setdiff1d(np.arange(n), first, assume_unique=True)
    parent, edges, children = root[waiting], [], []
    while len(waiting):
        key = parent * 65 + np.bitwise_count(prints[waiting] ^ prints[parent])
        edge, at, back = np.unique(key, return_index=True, return_inverse=True)
        edges.append(edge)
        children.append(waiting[at])
        stay = np.ones(len(waiting), bool)
        stay[at] = False
        waiting, parent = waiting[stay], waiting[at][back][stay]
    edge, child = np.concatenate([np.empty(0, np.int64), *edges]), np.concatenate([np.empty(0, np.int64), *children])
    order = np.argsort(edge)
    return root, edge[order], child[order]


def near_pairs(prints: np.ndarray, shard: np.ndarray, radius: int):
    """Pairs of entries of one shard at most ``radius`` bits apart, in parts of bounded size."""
    root, edge, child = build_trees(prints, shard)
    sizes = np.bincount(root, minlength=len(prints))[root]
    part = np.cumsum(sizes) // PAIRS_AT_ONCE
    for queries in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(part)) + 1):
        node = root[queries]
        while len(queries):
            distance = np.bitwise_count(prints[queries] ^ prints[node]).astype(np.int64)
            hit = (distance <= radius) & (node < queries)
            yield queries[hit], node[hit]
            low = np.searchsorted(edge, node * 65 + np.maximum(distance - radius, 1))
            many = np.searchsorted(edge, node * 65 + np.minimum(distance + radius, 64), "right") - low
            at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            queries, node = np.repeat(queries, many), child[at]


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest entry of each group after joining the groups of ``a`` and ``b``."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def shard_stars(ids: np.ndarray, prints: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every linked entry and of the smallest entry of its group; ``shard`` must be sorted."""
    order = np.lexsort((prints, shard))
    ids, prints, shard = ids[order], prints[order], shard[order]
    labels = np.arange(len(prints))
    for a, b in near_pairs(prints.view(np.uint64), shard, radius):
        labels = joined_labels(labels, a, b)
    linked = labels != np.arange(len(prints))
    return ids[labels[linked]], ids[linked]


def tree_links(sharded: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join the ids of all fingerprints within the radius inside each shard.

    A shard's groups come as stars, so there are fewer links than fingerprints
    however dense the shard is.
    """
    def run(batches):
        held = [np.empty(0, np.int64)] * 3
        for batch in (*batches, None):
            if batch is not None:
                held = [np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns)]
                if len(held[2]) < ENTRIES_AT_ONCE:
                    continue
            done = len(held[2]) if batch is None else int(np.searchsorted(held[2], held[2][-1]))  # the last shard may go on
            a, b = shard_stars(*(column[:done] for column in held), radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            held = [column[done:] for column in held]

    return (sharded.repartition("shard").sortWithinPartitions("shard")
            .select("id", "simhash", "shard").mapInArrow(run, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked group: columns ``node`` and ``root``.

    Alternates between linking every larger neighbour to a node's smallest one
    and linking every smaller neighbour, until the groups are stars.  Each
    round is written to the shared checkpoint folder, so that lost executors
    cost at most one round.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")

    def kept(df: DataFrame, name) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = kept(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "start")
    state, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("low").alias("a")).where("a < b").distinct()
        turn += 1
        links = kept(small, turn)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id, ``simhash`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included.  Ids must be integers.  Equal fingerprints share
    one tree entry under their smallest id, so a group of copies costs no more
    than one text.  Texts without words (null ones too) have fingerprint 0 and
    are linked like any other.  Rows without an id link nothing; their
    ``component_id`` is that of their fingerprint, or null.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "simhash")
    with_fingerprints(docs, shingle, [id_col], text_col).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.where(F.col(id_col).isNotNull()).groupBy("simhash").agg(F.min(F.col(id_col).cast("long")).alias("id"))
    found = components(tree_links(shards(prints, radius), radius))
    rooted = prints.join(found, F.col("id") == F.col("node"), "left").select("simhash", F.coalesce("root", "id").alias("component_id"))
    return marked.join(rooted, "simhash", "left").select(id_col, "simhash", "component_id")
