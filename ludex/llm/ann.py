"""Approximate nearest neighbours by balanced posting lists.

Vectors are clustered around centroids found on a bounded sample.  Each list
holds the vectors near one centroid; a vector near the boundary is put into all
lists whose centroids are about as close as the closest; a walk through a small
graph of centroids finds these.  A query is compared with all centroids, and
reads the lists whose distance is within a ratio of the best.  How wide that
ratio must be depends on the data and on the number of lists, so it is measured
in each run: some queries are answered exactly, and the ratio is set to what
finds their true neighbours.  Long lists are cut into blocks, so that a vector
with very many copies does not weigh on one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.vectors import asked_once, best_of, matrix, met_in_blocks, ranked, usable_vectors
from ludex.session import job_dir

SAMPLE = 16_384
VECTORS_PER_LIST = 1024
MOST_LISTS = 2048
VECTORS_AT_ONCE = 1024
BLOCK = 4096
CHECKED = 300  # queries that are answered exactly to set the ratio


@dataclass(frozen=True)
class Centroids:
    """Centroids with links to their neighbours, for vectors lifted to the norm ``radius``."""

    points: np.ndarray
    links: np.ndarray
    radius: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all of them the same norm.

        Among those, the largest inner product is the smallest distance.
        """
        rest = np.sqrt(np.maximum(self.radius ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack((vectors, rest)) / self.radius

    def asking(self, queries: np.ndarray) -> np.ndarray:
        """Queries as directions among the lifted vectors."""
        return np.column_stack((queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))))

    def all_by_distance(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All centroids for each query, closest first, and their squared distances."""
        asking = self.asking(queries)
        distance = np.maximum((asking ** 2).sum(axis=1)[:, None] + (self.points ** 2).sum(axis=1) - 2 * asking @ self.points.T, 0)
        order = np.argsort(distance, axis=1, kind="stable")
        return order, np.take_along_axis(distance, order, axis=1)

    def nearest(self, vectors: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Centroids met while walking the graph, closest first, and their squared distances.

        Each of the ``steps`` goes on from the closest centroid that was not
        visited yet.  Places beyond those met have infinite distance.
        """
        n, rows = len(self.points), np.arange(len(vectors))
        norms, own = (self.points ** 2).sum(axis=1), (vectors ** 2).sum(axis=1)
        distance = np.full((len(vectors), n), np.inf)
        waiting = np.full((len(vectors), n), np.inf)
        seeds = np.arange(0, n, max(1, n // 16))
        distance[:, seeds] = waiting[:, seeds] = np.maximum(own[:, None] + norms[seeds] - 2 * vectors @ self.points[seeds].T, 0)
        for _ in range(min(steps, n)):
            at = waiting.argmin(axis=1)
            near = self.links[at]
            new = np.maximum(own[:, None] + norms[near] - 2 * np.matmul(self.points[near], vectors[:, :, None])[:, :, 0], 0)
            fresh = np.isinf(distance[rows[:, None], near])
            waiting[rows[:, None], near] = np.where(fresh, new, waiting[rows[:, None], near])
            distance[rows[:, None], near] = new
            waiting[rows, at] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")
        return order, np.take_along_axis(distance, order, axis=1)


def find_centroids(sample: np.ndarray, lists: int, radius: float, rounds: int = 12) -> Centroids:
    """Cluster a sample into lists of similar size, and link each centroid to its closest ones.

    A cluster's distance is raised by its size in the last round, which moves
    vectors at its boundary to smaller clusters.
    """
    empty = Centroids(np.empty((0, 0)), np.empty((0, 0), np.int64), radius)
    points = np.unique(empty.lifted(sample), axis=0)
    lists = min(lists, len(points))
    rng = np.random.default_rng(1)
    centers, weight = points[rng.choice(len(points), lists, replace=False)], np.zeros(lists)
    for _ in range(rounds):
        distance = (centers ** 2).sum(axis=1) - 2 * points @ centers.T
        own = (distance + weight).argmin(axis=1)
        counts = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, points)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], points[rng.choice(len(points), lists)])
        weight = 0.1 * (counts * lists / len(points) - 1).clip(-1, 3)
    apart = (centers ** 2).sum(axis=1) - 2 * centers @ centers.T
    np.fill_diagonal(apart, np.inf)
    close = np.argsort(apart, axis=1)[:, :min(12, max(1, lists - 1))]
    far = rng.integers(0, lists, (lists, 4))  # links across the graph keep it in one piece
    return Centroids(centers, np.concatenate((close, far), axis=1), radius)


def within_ratio(order: np.ndarray, distance: np.ndarray, ratio: float, most: int | None = None,
                 sizes: np.ndarray | None = None, need: int = 0) -> list[np.ndarray]:
    """For each row, the lists at most ``ratio`` times as far as the closest.

    With ``sizes``, further lists follow until ``need`` vectors are reached.
    """
    keep = distance <= ratio ** 2 * np.maximum(distance[:, :1], 1e-12)
    if most:
        keep[:, most:] = False
    if sizes is not None:
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        keep |= before < need
    return [o[k] for o, k in zip(order, keep)]


@dataclass(frozen=True)
class Reader:
    """What it takes to choose the lists of a query: centroids, list sizes and a placed sample.

    The k-th best score among the sample's vectors in the chosen lists is a
    score that k results are sure to reach.  So no list has to return less.
    """

    centroids: Centroids
    sizes: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray
    placed: np.ndarray  # whether a sample vector (row) is in a list (column)

    def choose(self, ids: np.ndarray, queries: np.ndarray, ratio: float, k: int, need: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The lists to read for each query, and the least score worth returning."""
        near = self.centroids.all_by_distance(queries)
        lists, least = within_ratio(*near, ratio, None, self.sizes, need), np.full(len(ids), -np.inf)
        for i, (own, query, read) in enumerate(zip(ids, queries, lists)):
            scores = self.sample[self.placed[:, read].any(axis=1) & (self.sample_ids != own)] @ query
            if len(scores) >= k:
                least[i] = np.partition(scores, len(scores) - k)[len(scores) - k]
        return lists, least


def place(centroids: Centroids, vectors: np.ndarray, steps: int, ratio: float, most: int) -> list[np.ndarray]:
    """The lists that hold each vector."""
    return [own for start in range(0, len(vectors), VECTORS_AT_ONCE)
            for own in within_ratio(*centroids.nearest(centroids.lifted(vectors[start:start + VECTORS_AT_ONCE]), steps), ratio, most)]


def with_columns(rows: DataFrame, columns: str, work) -> DataFrame:
    """Adds the columns that ``work`` gives for arrays of ids and vectors."""
    names = ["id", "vector", *(c.split()[0] for c in columns.split(", "))]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(start, VECTORS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, *work(part.column(0).to_numpy(), matrix(part.column(1)))], names)

    return rows.select("id", "vector").mapInArrow(run, f"id long, vector array<double>, {columns}")


def list_column(lists: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tolist() for x in lists], pa.list_(pa.int32()))


def inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products summed component by component, so that equal vectors get equal scores."""
    total = np.zeros(len(vectors))
    for value, column in zip(query.tolist(), vectors.T):
        total += value * column
    return total


def search_block(query_ids, queries, ids, vectors, least, k: int):
    """The k best vectors of a block for each query that reach its ``least`` score; ``ids`` must rise."""
    out: tuple[list, list, list] = ([], [], [])
    for start in range(0, len(queries) if len(ids) else 0, VECTORS_AT_ONCE):
        rough = queries[start:start + VECTORS_AT_ONCE] @ vectors.T
        for own, query, wanted, scores in zip(query_ids[start:], queries[start:], least[start:], rough):
            scores[ids == own] = -np.inf
            margin = 1e-9 * (1 + np.abs(query).sum() * np.abs(vectors).max())
            if len(scores) > k:
                wanted = max(wanted, np.partition(scores, len(scores) - k)[len(scores) - k])
            places = np.flatnonzero((scores >= wanted - margin) & (scores > -np.inf))
            exact = inner_products(query, vectors[places])
            best = best_of(exact, k)
            for column, values in zip(out, (np.full(len(best), own), ids[places[best]], exact[best])):
                column.append(values)
    return [np.concatenate([np.empty(0, kind), *c]).astype(kind) for c, kind in zip(out, (np.int64, np.int64, np.float64))]


def needed_ratio(placed: DataFrame, reader: Broadcast, asked: pa.Table, k: int, recall: float) -> float:
    """The ratio at which the lists read hold the share ``recall`` of the true k best vectors.

    ``placed`` has all vectors with their ``lists``.  The queries ``asked`` are
    compared with every one of them.
    """
    ids, first = np.unique(asked.column("id").to_numpy(), return_index=True)
    queries, first = np.unique(matrix(asked.column("vector"))[first], axis=0, return_index=True)  # copies of a query tell nothing new
    ids = ids[first]
    if not len(ids):
        return 1.0
    _, least = reader.value.choose(ids, queries, np.inf, k, 0)
    order, distance = reader.value.centroids.all_by_distance(queries)
    ratios = np.empty_like(distance)
    np.put_along_axis(ratios, order, np.sqrt(distance / np.maximum(distance[:, :1], 1e-12)), axis=1)
    shared = placed.sparkSession.sparkContext.broadcast((ids, queries, least, ratios))  # CHECKED queries, about

    def compare(batches):
        ids, queries, least, ratios = shared.value
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            own, lists = batch.column(0).to_numpy()[order], batch.column(2).take(pa.array(order)).to_pylist()
            asking, found, scores = search_block(ids, queries, own, matrix(batch.column(1))[order], least, k)
            at, row = np.searchsorted(own, found), {q: i for i, q in enumerate(ids.tolist())}
            needed = [float(ratios[row[q], lists[i]].min()) for q, i in zip(asking.tolist(), at.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(asking), pa.array(found), pa.array(scores), pa.array(needed, pa.float64())],
                                             ["query_id", "vec_id", "score", "needed"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (placed.select("id", "vector", "lists").mapInArrow(compare, "query_id long, vec_id long, score double, needed double")
            .dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    needed = np.array([r.needed for r in true.select("needed").collect()])  # k for each query
    return float(np.quantile(needed, recall, method="higher")) * (1 + 1e-9) if len(needed) else 1.0


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, ratio: float = 1.08, copy_ratio: float = 1.02, most_copies: int = 3,
                    steps: int = 24, recall: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k vectors of largest inner product among the lists it reads: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``id``.  A vector is put into up
    to ``most_copies`` lists within ``copy_ratio`` of its closest centroid; a
    query reads the lists within ``ratio``, or within the wider one that finds the
    share ``recall`` of the true neighbours of a sample of queries, and more
    while these hold too few vectors; a list returns only what can be among the k best (see ``Reader``).  Rows with the query's own id are no candidates.  Equal scores
    rank by smaller id.  A query id that occurs on several rows is searched once
    (see ``asked_once``); repeated candidates are ranked each.  For vectors that take no part see ``usable_vectors``.
    """
    spark = table.sparkSession
    folder = job_dir(spark, "posting-lists")
    rows = usable_vectors(table, id_col, vector_col, zero=False)
    found = rows.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("norm"),
                     F.count_if(is_query).alias("queries")).first()
    share = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE // max(found.n, 1)
    sample = rows.where(share).limit(2 * SAMPLE).toArrow()  # bounded by SAMPLE
    lists = min(MOST_LISTS, max(1, found.n // VECTORS_PER_LIST))
    points = matrix(sample.column("vector"))
    if not len(points):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centroids = find_centroids(points, lists, float(found.norm) ** 0.5)

    shared = spark.sparkContext.broadcast(centroids)  # at most MOST_LISTS centroids
    with_columns(rows, "lists array<int>", lambda _, vectors: [list_column(place(shared.value, vectors, steps, copy_ratio, most_copies))]
                 ).write.parquet(f"{folder}/vectors")
    postings = spark.read.parquet(f"{folder}/vectors").select("id", "vector", F.explode("lists").alias("list"))
    sizes = np.zeros(len(centroids.points), np.int64)
    for r in postings.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[r.list] = r["count"]

    sample_ids, first = np.unique(sample.column("id").to_numpy(), return_index=True)  # a repeated row must count once
    points = points[first]
    placed = np.zeros((len(points), len(sizes)), bool)
    for row, own in zip(placed, place(centroids, points, steps, copy_ratio, most_copies)):
        row[own] = True
    reader = spark.sparkContext.broadcast(Reader(centroids, sizes, sample_ids, points, placed))  # bounded by SAMPLE

    checked = F.pmod(F.xxhash64(F.lit("checked"), "id"), F.lit(1_000_000)) < 1_000_000 * CHECKED // max(found.queries, 1)
    asked = rows.where(is_query).where(checked).limit(2 * CHECKED).toArrow()  # bounded by CHECKED
    ratio = max(ratio, needed_ratio(spark.read.parquet(f"{folder}/vectors"), reader, asked, k, recall))

    def choose(ids, queries):
        lists, least = reader.value.choose(ids, queries, ratio, k, most_copies * (k + 1))
        return [list_column(lists), pa.array(least)]

    with_columns(asked_once(rows, is_query), "lists array<int>, least double", choose).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries").select("id", "vector", "least", F.explode("lists").alias("list"))

    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cut = blocks(asked, "query_blocks").join(blocks(postings, "candidate_blocks"), "list")
    hits = met_in_blocks(asked, postings, cut, lambda *a: search_block(*a, k), "double")
    # A vector may be found in several lists; repeated rows lie in the same lists, so any one of these has them all.
    rows = hits.groupBy("query_id", "vec_id", "score", "list").count().groupBy("query_id", "vec_id", "score").agg(F.max("count").alias("n"))
    return ranked(rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))), k)
