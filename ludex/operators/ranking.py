"""Ordering, ranking and top-k over grouped results.

Ties always break on the key, ascending in code-point order with NULL last,
so rankings are deterministic.  Top-k uses ``orderBy().limit(k)``, which
Spark plans as a bounded ``TakeOrderedAndProject`` (k rows per partition),
and per-measure top-k uses ``row_number() <= k``, which Spark plans with a
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.aggregate import group_sum, group_sum_measures


# Ranges of values between a number and its double, when all values are ranked; at most 33,000 in all.
RANGES_PER_DOUBLING = 16


def _order(measure: str, key: str, descending: bool = True):
    if descending:
        return [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]
    return [F.col(measure).asc_nulls_first(), F.col(key).desc_nulls_first()]


def sort_desc(df: DataFrame, measure: str, tie_break: str) -> DataFrame:
    """Largest measure first, missing measure last, ties by key ascending."""
    return df.orderBy(*_order(measure, tie_break))


def rank_all(grouped: DataFrame, key: str, measure: str) -> DataFrame:
    """Number every group 1, 2, ... by measure descending -> ``rank, key, measure``.

    The window is unpartitioned, so it is meant for aggregates whose row
    count is the number of distinct keys (platforms, genres, ratings).
    """
    w = Window.orderBy(*_order(measure, key))
    return grouped.select(F.row_number().over(w).cast("int").alias("rank"), key, measure)


def top_k(grouped: DataFrame, key: str, measure: str, k: int = 5) -> DataFrame:
    """The k largest groups, ranked -> ``rank, key, measure, *other columns`` (k rows at most)."""
    top = grouped.orderBy(*_order(measure, key)).limit(k)
    w = Window.orderBy(*_order(measure, key))
    rest = [c for c in grouped.columns if c not in (key, measure)]
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, measure, *rest)


def bottom_k(grouped: DataFrame, key: str, measure: str, k: int = 5) -> DataFrame:
    """The last k groups of the descending order, still ranked largest first."""
    tail = grouped.orderBy(*_order(measure, key, descending=False)).limit(k)
    w = Window.orderBy(*_order(measure, key))
    return tail.select(F.row_number().over(w).cast("int").alias("rank"), key, measure)


def top_groups(df: DataFrame, key: str, measure: str, k: int = 5, out: str = "total") -> DataFrame:
    """Top k groups by the exact sum of ``measure`` -> ``rank, key, total``."""
    return top_k(group_sum(df, key, measure, out), key, out, k)


def bottom_groups(df: DataFrame, key: str, measure: str, k: int = 5, out: str = "total") -> DataFrame:
    return bottom_k(group_sum(df, key, measure, out), key, out, k)


def bar_series(df: DataFrame, key: str, measure: str, out: str = "total") -> DataFrame:
    """Every group ranked by the exact sum of ``measure`` -> ``rank, key, total``."""
    return rank_all(group_sum(df, key, measure, out), key, out)


def top_groups_per_measure(df: DataFrame, key: str, measures: Sequence[str], k: int = 5) -> DataFrame:
    """Top k groups for each measure, each row carrying all measure sums.

    -> ``measure, rank, key, *measures``.  The group sums are computed once;
    the (measure, value) unpivot of that small aggregate is ranked per measure.
    """
    sums = group_sum_measures(df, key, measures)
    long = sums.select(key, *measures, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("__value")) for m in measures])))
    w = Window.partitionBy("measure").orderBy(F.col("__value").desc_nulls_last(), F.col(key).asc_nulls_last())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("measure", "rank", key, *measures)


def keep_top_groups(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Detail rows whose key is among ``top`` (a bounded top-k result), by broadcast semi-join.

    A NULL key in ``top`` keeps the NULL-key rows as well.
    """
    keys = top.select(F.col(key).alias("__key"))
    return df.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("__key")), "left_semi")


def first_n(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first n rows by a unique order column (bounded top-k)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def row_at(df: DataFrame, position: int, order: str) -> DataFrame:
    """The row at a zero-based position by a unique order column; empty past the end."""
    w = Window.orderBy(F.col(order).asc())
    return (df.orderBy(F.col(order).asc()).limit(position + 1)
            .withColumn("__pos", F.row_number().over(w) - 1)
            .where(F.col("__pos") == position).drop("__pos"))


def with_rank(df: DataFrame, measure: str) -> DataFrame:
    """Adds ``rank``: 1 plus the number of rows with a larger ``measure`` (never NULL); equal ones share it.

    Rows are counted per value, and values put in order within ranges that
    grow with their size.  A rank is the place in the range after all rows of
    larger ranges, so no task has to order all values.
    """
    size = F.floor(F.lit(RANGES_PER_DOUBLING) * F.log2(F.abs(F.col(measure).cast("double")) + 1))
    values = (df.groupBy(measure).agg(F.count("*").alias("__n"))
              .withColumn("__range", F.when(F.col(measure) < 0, -size).otherwise(size)))
    before = Window.unboundedPreceding, -1
    above = F.sum("__n").over(Window.orderBy(F.desc("__range")).rowsBetween(*before))  # one row for each range
    ranges = values.groupBy("__range").agg(F.sum("__n").alias("__n")).select("__range", F.coalesce(above, F.lit(0)).alias("__above"))
    larger = F.sum("__n").over(Window.partitionBy("__range").orderBy(F.desc(measure)).rowsBetween(*before))
    ranks = values.join(F.broadcast(ranges), "__range").select(measure, (F.col("__above") + F.coalesce(larger, F.lit(0)) + 1).alias("rank"))
    return df.join(ranks, measure)
