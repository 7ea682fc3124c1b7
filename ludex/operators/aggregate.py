"""Grouped totals, conditional aggregates, audits and pivots.

Each function is one ``agg`` (partial aggregation on the map side, a shuffle
of one row per group and partition) or no shuffle at all for global
aggregates.  Sales totals use ``exact_sum`` so results do not drift with
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.numbers import exact_avg, exact_sum


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """``inline`` argument turning one wide row into (name, value) rows."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs]))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of several columns with their counts -> ``column_name, value, n``.

    Values are rendered as text (Spark's shortest form, e.g. ``8.0``).  The
    unpivot happens before a partially aggregated group-by, so the shuffle
    carries at most one row per distinct value and partition.
    """
    pairs = [(c, F.col(c).cast("string")) for c in cols]
    long = df.select(_stack(pairs, "column_name", "value"))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def null_count_metrics(cols: Sequence[str], token_counts: dict[str, str] | None = None,
                       token_columns: Sequence[str] | None = None) -> list[Column]:
    """Aggregates of a missing-value audit, usable in ``agg`` or ``observe``.

    Placeholder tokens are counted only in ``token_columns`` (all columns
    when not given).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__m{i}"))
        if token_columns is None or c in token_columns:
            for j, tok in enumerate((token_counts or {}).values()):
                aggs.append(F.count_if(F.col(c) == F.lit(tok)).alias(f"__t{i}_{j}"))
    return aggs


def null_counts(df: DataFrame, cols: Sequence[str] | None = None,
                token_counts: dict[str, str] | None = None,
                token_columns: Sequence[str] | None = None) -> DataFrame:
    """Missing-value audit in one pass -> ``column_name, n_missing[, n_<token>], n_rows``.

    ``token_counts`` maps an output suffix to a placeholder value counted as
    well (for example ``{"tbd": "tbd"}`` adds ``n_tbd``), in ``token_columns``
    only when given; other columns report 0 for it.
    """
    cols = list(cols or df.columns)
    token_counts = token_counts or {}
    wide = df.agg(*null_count_metrics(cols, token_counts, token_columns))
    rows = []
    for i, c in enumerate(cols):
        fields = [F.lit(c).alias("column_name"), F.col(f"__m{i}").cast("bigint").alias("n_missing")]
        for j, name in enumerate(token_counts):
            counted = token_columns is None or c in token_columns
            value = F.col(f"__t{i}_{j}") if counted else F.lit(0)
            fields.append(value.cast("bigint").alias(f"n_{name}"))
        fields.append(F.col("__rows").cast("bigint").alias("n_rows"))
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def null_counts_from_metrics(spark, metrics: dict, cols: Sequence[str],
                             token_counts: dict[str, str] | None = None,
                             token_columns: Sequence[str] | None = None) -> DataFrame:
    """The audit table of ``null_counts`` from observed metric values (one row per column)."""
    token_counts = token_counts or {}
    schema = ["column_name string", "n_missing bigint", *[f"n_{n} bigint" for n in token_counts], "n_rows bigint"]
    rows = []
    for i, c in enumerate(cols):
        counted = token_columns is None or c in token_columns
        tokens = [metrics[f"__t{i}_{j}"] if counted else 0 for j in range(len(token_counts))]
        rows.append((c, metrics[f"__m{i}"], *tokens, metrics["__rows"]))
    return spark.createDataFrame(rows, ", ".join(schema))


def period_counts(df: DataFrame, col: str, periods: Sequence[tuple[int, int]], weight: str | None = None) -> DataFrame:
    """Rows in each inclusive range ``[lo, hi]`` in one pass -> ``lo, hi, n``.

    Ranges may overlap; a row on a shared endpoint counts in both.  With
    ``weight`` each row counts as that many rows (for pre-aggregated input).
    """
    c = F.col(col)
    if weight is None:
        counts = [F.count_if(c.between(lo, hi)) for lo, hi in periods]
    else:
        counts = [F.coalesce(F.sum(F.when(c.between(lo, hi), F.col(weight))), F.lit(0)) for lo, hi in periods]
    wide = df.agg(*[n.alias(f"__p{i}") for i, n in enumerate(counts)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(lo).cast("int").alias("lo"), F.lit(hi).cast("int").alias("hi"),
                 F.col(f"__p{i}").cast("bigint").alias("n"))
        for i, (lo, hi) in enumerate(periods)])))


def rollup_table(df: DataFrame, keys: Sequence[str], measures: Sequence[str], count: str = "n") -> DataFrame:
    """Pre-aggregate rows to one per key combination: row count and exact measure sums.

    Totals, rankings, cross-tabs and yearly series over any subset of
    ``keys`` can then be computed from this table instead of the rows, since
    exact sums of exact sums are exact.  Its size is bounded by the product
    of the keys' cardinalities, not by the row count.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(count),
                                 *[exact_sum(m).alias(m) for m in measures])


def group_sum(df: DataFrame, key: str | Sequence[str], measure: str, out: str = "total",
              drop_null_keys: bool = False) -> DataFrame:
    """Exact sum of a measure per group; a NULL key forms its own group unless dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    if drop_null_keys:
        df = df.dropna(subset=keys)
    return df.groupBy(*keys).agg(exact_sum(measure).alias(out))


def group_sum_measures(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Exact sums of several measures per group, NULLs skipped -> ``key, *measures``."""
    return df.groupBy(key).agg(*[exact_sum(m).alias(m) for m in measures])


def sum_where(df: DataFrame, measure: str, predicate: Column) -> DataFrame:
    """Count and exact sum of a measure over rows matching a predicate -> ``n, total``.

    ``total`` is NULL when nothing matches.
    """
    return df.where(predicate).agg(F.count("*").alias("n"), exact_sum(measure).alias("total"))


def mean_where(df: DataFrame, measure: str, predicate: Column) -> DataFrame:
    """Count and mean of a measure over rows matching a predicate -> ``n, mean``."""
    return df.where(predicate).agg(F.count("*").alias("n"), exact_avg(measure).alias("mean"))


def group_mean(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Row count and mean of a measure per group -> ``key, n, mean``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                               exact_avg(measure).alias("mean"))


def pivot_sum(df: DataFrame, row: str, col: str, measure: str, values: Sequence, fill=0.0) -> DataFrame:
    """Cross-tab of exact sums: one row per ``row`` value, one column per listed ``col`` value.

    The column values are given, so Spark does not run an extra job to
    discover them; values outside the list are left out.  Empty cells get
    ``fill`` (``None`` keeps them NULL).
    """
    names = [str(v) for v in values]
    cells = df.groupBy(row, col).agg(exact_sum(measure).alias("__cell"))
    wide = cells.groupBy(row).pivot(col, list(values)).agg(F.max("__cell"))
    wide = wide.select(row, *[F.col(f"`{n}`").alias(n) for n in names])
    if fill is not None:
        wide = wide.fillna(float(fill), subset=names)
    return wide


def period_totals(df: DataFrame, period: str, measure: str, lo: int, hi: int, out: str = "total") -> DataFrame:
    """Exact totals per period within ``[lo, hi]``; periods without rows have no row."""
    return df.where(F.col(period).between(lo, hi)).groupBy(period).agg(exact_sum(measure).alias(out))

