"""Statistics and the tables behind charts: correlations, mean comparisons,
box-plot figures, scatter points and stacked bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.numbers import exact_avg, exact_double, exact_plus, exact_sum


def corr_matrix(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pairwise-complete Pearson correlations in one pass -> ``col_a, col_b, n, r``.

    ``r`` is NULL when fewer than two complete rows exist or either column is
    constant over them (Spark's ``corr`` would divide by zero under ANSI).
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(y, x).alias(f"__n{i}"),
                 F.regr_sxy(y, x).alias(f"__sxy{i}"),
                 F.regr_sxx(y, x).alias(f"__sxx{i}"),
                 F.regr_syy(y, x).alias(f"__syy{i}"),
                 # Rounding leaves a constant column a tiny variance, so its range tells.
                 F.coalesce((F.max(F.when(y.isNotNull(), x)) > F.min(F.when(y.isNotNull(), x)))
                            & (F.max(F.when(x.isNotNull(), y)) > F.min(F.when(x.isNotNull(), y))), F.lit(False)).alias(f"__varies{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"__sxx{i}") * F.col(f"__syy{i}"))
        r = F.try_divide(F.col(f"__sxy{i}"), denom)
        r = F.when(F.col(f"__varies{i}") & (denom > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.coalesce(F.col(f"__n{i}"), F.lit(0)).cast("bigint").alias("n"), r.alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def compare_means(df: DataFrame, tests: Sequence[dict], measure: str, tol: float = 0.25) -> DataFrame:
    """Mean comparisons of cohort pairs, all from one aggregate.

    Each test is ``{"hypothesis", "column", "a", "b", "kind"}`` with kind
    ``equal`` (verdict ``|mean_a - mean_b| < tol``) or ``differ`` (``> tol``).
    -> ``hypothesis, group_a, group_b, n_a, n_b, mean_a, mean_b, abs_diff, verdict, margin``;
    an empty cohort gives a NULL mean and NULL verdict.
    """
    m = F.col(measure)
    aggs, cohorts = [], F.lit(False)
    for i, t in enumerate(tests):
        ca, cb = F.col(t["column"]) == F.lit(t["a"]), F.col(t["column"]) == F.lit(t["b"])
        cohorts = cohorts | ca | cb
        aggs += [F.count_if(ca).alias(f"__na{i}"), F.count_if(cb).alias(f"__nb{i}"),
                 exact_avg(F.when(ca, m)).alias(f"__ma{i}"), exact_avg(F.when(cb, m)).alias(f"__mb{i}")]
    wide = df.where(cohorts).agg(*aggs)
    rows = []
    for i, t in enumerate(tests):
        ma, mb = F.col(f"__ma{i}"), F.col(f"__mb{i}")
        diff = F.abs(exact_plus(ma, mb, -1))
        verdict = diff < F.lit(tol) if t["kind"] == "equal" else diff > F.lit(tol)
        margin = F.abs(exact_plus(diff, F.lit(tol), -1))
        rows.append(F.struct(
            F.lit(t["hypothesis"]).alias("hypothesis"), F.lit(t["a"]).alias("group_a"),
            F.lit(t["b"]).alias("group_b"),
            F.col(f"__na{i}").cast("bigint").alias("n_a"), F.col(f"__nb{i}").cast("bigint").alias("n_b"),
            ma.alias("mean_a"), mb.alias("mean_b"), diff.alias("abs_diff"),
            verdict.alias("verdict"), margin.alias("margin")))
    return wide.select(F.inline(F.array(*rows)))


def quartiles(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Exact interpolated quartiles per group -> ``key, n, q1, median, q3``.

    Spark's ``percentile`` keeps a value->count map per group and merges the
    partial maps, so memory follows the number of distinct values of a group,
    not its row count, and a hot group is pre-aggregated on every mapper.
    """
    q = F.percentile(F.col(measure), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.groupBy(key).agg(F.count(F.col(measure)).cast("bigint").alias("n"), q.alias("__q"))
            .select(key, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                    F.col("__q")[2].alias("q3")))


def approx_quartiles(df: DataFrame, key: str, measure: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error below n/accuracy) per group -> ``key, n, q1, median, q3``."""
    q = F.percentile_approx(F.col(measure), [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(key).agg(F.count(F.col(measure)).cast("bigint").alias("n"), q.alias("__q"))
            .select(key, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                    F.col("__q")[2].alias("q3")))


def _with_fences(df: DataFrame, key: str, measure: str, qs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    qs = quartiles(df, key, measure) if qs is None else qs
    iqr = F.col("q3") - F.col("q1")
    fences = qs.withColumns({"__lo": F.col("q1") - F.lit(1.5) * iqr, "__hi": F.col("q3") + F.lit(1.5) * iqr})
    return qs, fences


def _fence_of(fences: DataFrame, key: str) -> DataFrame:
    """The fences under a key name of their own; a NULL key is a group like any other."""
    return fences.select(F.col(key).alias("__key"), "__lo", "__hi")


def box_stats(df: DataFrame, key: str, measure: str, qs: DataFrame | None = None) -> DataFrame:
    """Box-plot figures per group.

    Whiskers reach the furthest values within 1.5 IQR of the box and never
    fall inside it; values beyond the whiskers are outliers.  Two passes:
    quartiles, then the fences (one row per group) joined back to the rows.  ``qs`` may give
    the quartiles (``key, n, q1, median, q3``) of the groups to report when
    they were computed already; rows of other groups are then ignored.
    -> ``key, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers``.
    """
    qs, fences = _with_fences(df, key, measure, qs)
    v = F.col(measure)
    joined = df.select(key, measure).join(_fence_of(fences, key), F.col(key).eqNullSafe(F.col("__key")))
    reach = joined.groupBy(key).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("__wlo"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("__whi"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).cast("bigint").alias("n_outliers"),
    )
    out = qs.join(reach.withColumnRenamed(key, "__key"), F.col(key).eqNullSafe(F.col("__key")), "left")
    return out.select(key, "n", "q1", "median", "q3",
                      F.least(F.col("q1"), F.col("__wlo")).alias("whisker_lo"),
                      F.greatest(F.col("q3"), F.col("__whi")).alias("whisker_hi"),
                      F.coalesce(F.col("n_outliers"), F.lit(0).cast("bigint")).alias("n_outliers"))


def box_outliers(df: DataFrame, key: str, measure: str, keep: Sequence[str],
                 qs: DataFrame | None = None) -> DataFrame:
    """The rows drawn as outliers in ``box_stats`` (beyond the 1.5 IQR fences)."""
    _, fences = _with_fences(df, key, measure, qs)
    v = F.col(measure)
    joined = df.join(_fence_of(fences, key), F.col(key).eqNullSafe(F.col("__key")))
    return joined.where((v < F.col("__lo")) | (v > F.col("__hi"))).select(*keep)


def scatter_series(df: DataFrame, id_col: str, series: Sequence[tuple[str, Column]], y: str) -> DataFrame:
    """Scatter points: one row per input row and series -> ``id, series, x, y``.

    x and y of a point always come from the same row.
    """
    return df.select(id_col, F.inline(F.array(*[
        F.struct(F.lit(name).alias("series"), x.cast("double").alias("x"),
                 F.col(y).cast("double").alias("y")) for name, x in series])))


def stacked_series(df: DataFrame, bar: str, segment: str, measure: str) -> DataFrame:
    """Stacked-bar data: per bar, segments in ascending order with running bounds.

    -> ``bar, segment, total, y0, y1`` with ``y0`` the sum of earlier segments.
    """
    sums = df.groupBy(F.col(bar).alias("bar"), F.col(segment).alias("segment")).agg(exact_sum(measure).alias("total"))
    before = Window.partitionBy("bar").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # What the decimal can't hold is added up beside it.
    exact, large = exact_double("total"), F.when(exact_double("total").isNull(), F.col("total"))
    y0 = F.coalesce(F.sum(exact).over(before).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(large).over(before), F.lit(0.0))
    return sums.withColumn("y0", y0).withColumn("y1", exact_plus("y0", "total"))
