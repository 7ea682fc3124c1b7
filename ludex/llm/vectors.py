"""What the vector searches share: usable rows, blocks of rows, and merging of results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, zero: bool = True) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles) of the rows that can take part in a search.

    Left out are null vectors, those with null, NaN or infinite components,
    those of another length than most, and all-zero ones unless ``zero``.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("id is not null and size(vector) > 0").where(finite)
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def asked_once(rows: DataFrame, is_query) -> DataFrame:
    """The rows that are queries, each id once; of several vectors under one id the smallest is asked."""
    return rows.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = sum(map(len, chunks))
    flat = np.concatenate([np.empty(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in chunks)])
    return flat.reshape(rows, -1) if rows else np.empty((0, 0))


def met_in_blocks(queries: DataFrame, candidates: DataFrame, sizes: DataFrame, search, score: str) -> DataFrame:
    """Run ``search`` on every block of queries with every block of candidates of the same list.

    Returns query_id, vec_id, score (of the type named by ``score``) and the list.

    Both tables have ``list``, ``id`` and ``vector``; ``sizes`` gives, for each
    list, the ``query_blocks`` and ``candidate_blocks`` to cut it into.  So no
    list has to fit into one task, whatever its size; ``sizes`` itself is
    broadcast and must be small.  ``search`` also gets the
    queries' column ``least``, the lowest score they want (without it: any).
    """
    def dealt(table, own, other, is_query):
        return (table.join(F.broadcast(sizes), "list")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), (F.col(f"{other}s") - 1).cast("int"))))
                .select("list", "query_block", "candidate_block", F.lit(is_query).alias("is_query"), "id", "vector",
                        (F.col("least") if "least" in table.columns else F.lit(float("-inf"))).alias("least")))

    def run(group: pa.Table) -> pa.Table:
        asks = group.column("is_query").to_numpy().astype(bool)
        ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"))
        order = np.argsort(ids[~asks], kind="stable")
        least = group.column("least").to_numpy()[asks]
        found = search(ids[asks], vectors[asks], ids[~asks][order], vectors[~asks][order], least)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2], "list": np.full(len(found[0]), group.column("list")[0].as_py(), np.int32)})

    both = dealt(queries, "query_block", "candidate_block", True).unionByName(dealt(candidates, "candidate_block", "query_block", False))
    return both.groupBy("list", "query_block", "candidate_block").applyInArrow(run, f"query_id long, vec_id long, score {score}, list int")


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, the earlier of equal ones first."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        places = np.concatenate((above, level[:k - len(above)]))
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query over all blocks, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
