"""Exact top-k search by reading sorted lists, without looking single rows up.

For each component of the vectors there is a list of all candidates in the
order of that component.  A query reads every list from its own best end.  What
it has read gives each candidate a lower and an upper bound: parts not read yet
are at most the list's next value and at least its last one.  Candidates whose
upper bound is below the k-th best lower bound drop out.  Reading stops when few
are left, and their final scores are resolved.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.vectors import asked_once, best_of, met_in_blocks, ranked, usable_vectors

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
QUERIES_AT_ONCE = 256
EXACT = 2.0 ** 53  # doubles hold all integers below
LONG = (-(1 << 63), (1 << 63) - 1)


def survivors(queries: np.ndarray, candidates: np.ndarray, k: int):
    """For each query, the candidates that its bounds cannot rule out: yields the query's place and theirs.

    All queries read to the same depth at a time, and the unread rest of the
    lists is halved from step to step.  Values must be integers whose products
    add up exactly in doubles.
    """
    n = len(candidates)
    rank = np.argsort(np.argsort(candidates, axis=0, kind="stable"), axis=0, kind="stable")
    lists = np.sort(candidates, axis=0)
    waiting, unread = np.arange(len(queries)), n
    while len(waiting):
        unread //= 2
        up, down = np.maximum(queries[waiting], 0).T, np.minimum(queries[waiting], 0).T
        # A positive weight reads a list from its top, a negative one from its bottom.
        top, bottom = rank >= unread, rank < n - unread
        most = np.where(top, candidates, lists[max(unread - 1, 0)]) @ up + np.where(bottom, candidates, lists[min(n - unread, n - 1)]) @ down
        least = np.where(top, candidates, lists[0]) @ up + np.where(bottom, candidates, lists[-1]) @ down
        kth = np.partition(least, n - k, axis=0)[n - k] if n > k else np.full(len(waiting), -np.inf)
        open_ = most >= kth
        done = (open_.sum(axis=0) <= 8 * k) | (unread == 0)
        for at in np.flatnonzero(done).tolist():
            yield waiting[at], np.flatnonzero(open_[:, at])
        waiting = waiting[~done]


def search_lists(query_ids, queries, ids, candidates, k: int):
    """The k best candidates of each query with their exact scores; ``ids`` must rise."""
    out: tuple[list, list, list] = ([], [], [])
    if not len(queries) or not len(candidates):
        return [np.empty(0, np.int64)] * 3
    most = np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries[start:start + QUERIES_AT_ONCE]
        # One more than k, as the query's own row may be among them.
        left = survivors(part, candidates, k + 1) if most < EXACT else ((i, np.arange(len(ids))) for i in range(len(part)))
        for i, places in left:
            own = query_ids[start + i]
            places = places[ids[places] != own]
            if most < EXACT:
                scores = (candidates[places] @ part[i]).astype(np.int64)
            else:  # too large for doubles: whole numbers of any size, held to the range of a long
                ints = [int(x) for x in part[i]]
                scores = np.array([min(max(sum(a * int(b) for a, b in zip(ints, candidates[p])), LONG[0]), LONG[1]) for p in places], np.int64)
            best = best_of(scores, k)
            for column, values in zip(out, (np.full(len(best), own), ids[places[best]], scores[best])):
                column.append(values)
    return [np.concatenate(c).astype(np.int64) for c in out]


def top_scores(table: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """Each query's k highest integer inner products: query_id, rank, vec_id, score.

    Components count as ``floor(scale * x)``.  ``is_query`` is a condition on
    the column ``id``.  Rows with the query's own id are no candidates.  Equal
    scores rank by smaller id, and a query with fewer than k candidates gets
    them all.  A query id that occurs on several rows is searched once (see
    ``asked_once``); repeated candidates are ranked each.  For vectors that take no part see ``usable_vectors``.
    """
    rows = usable_vectors(table, id_col, vector_col).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    sizes = table.sparkSession.createDataFrame(
        [(0, math.ceil(counts.queries / QUERIES_PER_BLOCK) or 1, math.ceil(counts.rows / CANDIDATES_PER_BLOCK) or 1)],
        "list int, query_blocks int, candidate_blocks int")
    rows = rows.withColumn("list", F.lit(0))
    found = met_in_blocks(asked_once(rows, is_query).withColumn("list", F.lit(0)), rows, sizes, lambda *a: search_lists(*a[:4], k), "long")
    return ranked(found, k)
