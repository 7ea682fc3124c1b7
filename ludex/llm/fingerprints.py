"""Fingerprints of documents, and all that lie within a few bits of each other.

Every pair of neighbouring words votes on 64 bits by its hash, for a set bit or
against it, with a weight that grows with the logarithm of how often the pair
occurs.  Like texts get fingerprints that differ in few bits.

To find all fingerprints within a radius, the bits are cut into blocks.  Two
fingerprints within the radius agree on all but ``radius`` blocks, so there is
one table for each choice of blocks, in which fingerprints with the same bits in
the chosen blocks stand together and are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.llm.simhash import components, joined_labels
from ludex.llm.wordhash import BLOCK_BYTES, SPACE, mix, text_blocks, word_hashes
from ludex.session import job_dir

TERMS_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 22
# Fingerprints of small groups of one table that are compared at once.
TOGETHER = 256
ENTRIES_AT_ONCE = 1 << 17
# Fingerprints that are compared with each other before a table's group is cut by further blocks.
GROUP_SIZE = 4096


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes``, with a text of many megabytes cut between words to bound the memory."""
    found, at = [], 0
    while len(offsets) == 2 and len(data) - at > 2 * BLOCK_BYTES:
        gaps = np.flatnonzero(SPACE[data[at + BLOCK_BYTES:at + 2 * BLOCK_BYTES]])
        if not len(gaps):
            break
        end = at + BLOCK_BYTES + int(gaps[0])
        found.append(word_hashes(data[at:end], np.array([0, end - at]))[0])
        at = end
    hashes, counts = word_hashes(data[at:], np.maximum(offsets - at, 0))
    hashes = np.concatenate([*found, hashes])
    return hashes, counts if not found else np.array([len(hashes)])


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of every text; texts of one word count that word, those without words have fingerprint 0."""
    hashes, counts = hashed_words(data, offsets)
    last = np.cumsum(counts)[counts > 0] - 1
    pairs = mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)))
    single = last[counts[counts > 0] == 1]
    pairs[single] = hashes[single]
    kept = np.ones(len(hashes), bool)
    kept[np.setdiff1d(last, single)] = False
    text, pairs = np.repeat(np.arange(len(counts)), counts)[kept], pairs[kept]

    order = np.lexsort((pairs, text))
    text, pairs = text[order], pairs[order]
    first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1])))[:len(text)])
    # Doubles add up whole numbers exactly, in any order, so equal texts get equal fingerprints.
    weight = np.rint(64 * (1 + np.log(np.diff(np.append(first, len(text))))))
    text, pairs = text[first], pairs[first]
    votes = np.zeros((len(counts), 64))
    for at in range(0, len(pairs), TERMS_AT_ONCE):
        part = slice(at, at + TERMS_AT_ONCE)
        bits = np.unpackbits(pairs[part].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float) - 0.5
        edges = np.flatnonzero(np.diff(text[part], prepend=-1, append=-1)).tolist()
        for a, b in zip(edges, edges[1:]):
            votes[text[at + a]] += weight[at + a:at + b] @ bits[a:b]
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<u8")[:, 0]


def with_fingerprint(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """The table with the fingerprint of a text column as a signed long; null texts count as empty.

    A column that has the new one's name gives way to it.
    """
    docs = docs.drop(out_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(out_col, T.LongType())])
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for rows, data, offsets in text_blocks([batch], at):
                made = fingerprints(data, offsets).view(np.int64)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(made)], schema.names)

    return docs.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints: 1 for equal ones, about a half for unlike texts."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def choices(bits: Sequence[int], radius: int) -> list[int]:
    """Masks of the block choices on which two values within the radius can agree, ``bits`` being cut into ``2 * radius`` blocks."""
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(np.array(bits), max(2 * radius, 1))]
    return [sum(chosen) for chosen in combinations(blocks, len(blocks) - radius)]


def block_tables(radius: int) -> tuple[list[int], list[list[int]]]:
    """Masks of all tables, and for each the masks by which its large groups are cut further."""
    first = choices(range(64), radius)
    return first, [[mask | more for more in choices([b for b in range(64) if not mask >> b & 1], radius)] for mask in first]


def grouped(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for each group of a table where it may have neighbours.

    Columns ``id``, ``fingerprint``, ``n``, ``key`` and the group's ``table``
    and ``part`` (-1 where the group was not cut).  A group cut twice leaves so
    few bits free that its size has a bound.
    """
    first, second = block_tables(radius)
    longs = lambda masks: F.array(*[F.lit(signed(m)) for m in masks])
    bits = F.col("fingerprint")
    keyed = (prints.select("*", F.posexplode(longs(first)).alias("table", "mask"))
             .select("id", "fingerprint", "n", "table", F.xxhash64("table", bits.bitwiseAND(F.col("mask"))).alias("key")))
    sized = keyed.join(keyed.groupBy("key").count().where("count > 1"), "key")
    small = sized.where(F.col("count") <= GROUP_SIZE).withColumn("part", F.lit(-1)).drop("count")
    large = (sized.where(F.col("count") > GROUP_SIZE)
             .select("id", "fingerprint", "n", "table", F.posexplode(F.array(*[longs(m) for m in second])[F.col("table")]).alias("part", "mask"))
             .withColumn("key", F.xxhash64("table", "part", bits.bitwiseAND(F.col("mask")))).drop("mask"))
    return small.unionByName(large)


def neighbours(ids: np.ndarray, prints: np.ndarray, n: np.ndarray, table: int, part: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint of some groups of a table: the smallest id it is linked with here, and how many documents it meets.

    Pairs that an earlier table or part brings together are left to it, and
    those of different groups to another table, so that every pair counts once.
    """
    first, second = block_tables(radius)
    shared = np.uint64(first[table] if part < 0 else second[table][part])
    earlier = np.array([*first[:table], *(second[table][:part] if part > 0 else [])], np.uint64)
    order = np.argsort(ids, kind="stable")
    ids, prints, n = ids[order], prints[order], n[order]
    labels, met = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for at in range(0, len(ids), step):
        apart = prints[at:at + step, None] ^ prints
        a, b = np.nonzero(np.bitwise_count(apart) <= radius)
        a, b = (side[a + at != b] for side in (a, b))
        new = (apart[a, b] & shared) == 0
        for mask in earlier:
            new &= (apart[a, b] & mask) != 0
        a, b = a[new] + at, b[new]
        np.add.at(met, a, n[b])
        labels = joined_labels(labels, a, b)
    back = np.argsort(order)
    return ids[labels][back], met[back]


def pooled(edges: np.ndarray, table: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole groups of one table and part; groups lie between ``edges``."""
    start = 0
    for end in range(1, len(edges)):
        a, b = edges[start], edges[end]
        if end == len(edges) - 1 or edges[end + 1] - a > TOGETHER or table[a] != table[b] or part[a] != part[b]:
            yield a, b
            start = end


def near_fingerprints(docs: DataFrame, radius: int = 3, id_col: str = "doc_id", print_col: str = "fingerprint") -> DataFrame:
    """For each different fingerprint: ``class_id`` and ``links``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits.  ``class_id`` is the smallest id reachable over links, ``links`` the
    number of other documents linked directly.  Equal fingerprints share one
    table entry, so copies of a text cost no more than one.  Rows without an id
    are left out.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(id_col).isNotNull())
    prints = rows.groupBy(F.col(print_col).alias("fingerprint")).agg(F.min(F.col(id_col).cast("long")).alias("id"), F.count("*").alias("n"))
    folder = job_dir(spark, "fingerprints")
    prints.write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    def run(batches):
        held = None
        for batch in (*batches, None):
            if batch is not None:
                new = [c.to_numpy() for c in batch.columns]
                held = new if held is None else [np.concatenate(c) for c in zip(held, new)]
                if len(held[0]) < ENTRIES_AT_ONCE:
                    continue
            if held is None:
                return
            ids, bits, n, table, part, key = held
            edges = np.append(np.flatnonzero(np.concatenate(([True], np.diff(key) != 0))), len(key))
            done = edges[-1 if batch is None else -2]  # the last group may go on
            found = [neighbours(ids[a:b], bits[a:b].view(np.uint64), n[a:b], table[a], part[a], radius) for a, b in pooled(edges[edges <= done], table, part)]
            if done:
                low, met = (np.concatenate(c) for c in zip(*found))
                useful = (met > 0) | (low != ids[:done])
                yield pa.RecordBatch.from_arrays([pa.array(c[useful]) for c in (low, ids[:done], met)], ["a", "b", "met"])
            held = [c[done:] for c in held]

    near = (grouped(prints, radius).repartition("key").sortWithinPartitions("table", "part", "key")
            .select("id", "fingerprint", "n", "table", "part", "key").mapInArrow(run, "a long, b long, met long"))
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    found = components(near.select("a", "b"))
    return (prints.join(found, F.col("id") == F.col("node"), "left").join(near.groupBy(F.col("b").alias("id")).agg(F.sum("met").alias("met")), "id", "left")
            .select(F.col("fingerprint").alias(print_col), F.coalesce("root", "id").alias("class_id"),
                    (F.col("n") - 1 + F.coalesce("met", F.lit(0))).alias("links")))
