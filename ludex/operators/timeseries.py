"""Yearly series: change from the previous year, drift forecast, trend labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.numbers import exact_avg, exact_plus, exact_sum
from ludex.operators.aggregate import period_totals
from ludex.operators.ranking import top_k


def period_delta(totals: DataFrame, period: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``delta`` = value minus the previous present period's value (NULL on the first).

    Missing periods are stepped over.  Without ``by`` the window is
    unpartitioned: use it on aggregated series (one row per period).
    """
    w = Window.partitionBy(*by).orderBy(period) if by else Window.orderBy(period)
    return totals.withColumn("delta", exact_plus(value, F.lag(value).over(w), -1))


def drift_forecast(df: DataFrame, period: str, measure: str, lo: int, hi: int,
                   fit_end: int | None = None) -> DataFrame:
    """Forecast for ``hi + 1``: the ``hi`` total plus the mean yearly change.

    Changes of periods ``lo+1 .. fit_end`` (default ``hi``) are averaged.
    -> ``period, last_total, mean_delta, forecast``; NULL parts give NULL.
    """
    fit_end = hi if fit_end is None else fit_end
    deltas = period_delta(period_totals(df, period, measure, lo, hi), period, "total")
    p = F.col(period)
    return deltas.agg(
        F.lit(hi + 1).cast("int").alias("period"),
        F.max(F.when(p == hi, F.col("total"))).alias("last_total"),
        exact_avg(F.when(p.between(lo + 1, fit_end), F.col("delta"))).alias("mean_delta"),
    ).withColumn("forecast", exact_plus("last_total", "mean_delta"))


def trend_label(df: DataFrame, key: str, period: str, measure: str, prev: int, curr: int,
                k: int = 5, three_state: bool = True) -> DataFrame:
    """Growth of ``curr`` over ``prev`` for the k groups with the largest all-time total.

    One pass: a group-by with three conditional sums, then a bounded top-k.
    Three-state labels are ``increasing``, ``decreasing`` (ties included) and
    ``no_sales`` (either year missing or zero); two-state counts a missing year
    as 0.  -> ``rank, key, total, prev_total, curr_total, trend``.
    """
    p = F.col(period)
    sums = df.groupBy(key).agg(
        exact_sum(measure).alias("total"),
        exact_sum(F.when(p == prev, F.col(measure))).alias("prev_total"),
        exact_sum(F.when(p == curr, F.col(measure))).alias("curr_total"),
    )
    top = top_k(sums, key, "total", k)
    a, b = F.col("prev_total"), F.col("curr_total")
    if three_state:
        trend = (F.when(a.isNull() | b.isNull() | (a == 0) | (b == 0), F.lit("no_sales"))
                 .when(b > a, F.lit("increasing")).otherwise(F.lit("decreasing")))
    else:
        top = top.withColumns({"prev_total": F.coalesce(a, F.lit(0.0)), "curr_total": F.coalesce(b, F.lit(0.0))})
        trend = F.when(F.col("curr_total") > F.col("prev_total"), F.lit("increasing")).otherwise(F.lit("decreasing"))
    return top.select("rank", key, "total", "prev_total", "curr_total", trend.alias("trend"))
