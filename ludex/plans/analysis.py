"""Exploration jobs over the clean sales table: selections, totals, rankings,
the platform-year cross-tab, the 2017 forecast, trends, statistics and the
tables behind the charts.

Each job derives the clean rows from ``game_rows`` (a narrow projection that
Catalyst prunes to the columns the job needs) and is one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.numbers import exact_sum
from ludex.operators import aggregate, filters, ranking, stats, timeseries
from ludex.operators.clean import CLEAN_COLUMNS, bucket_other
from ludex.plans import sqlparts as q
from ludex.plans.cleaning import clean_rows

REGIONS = ("na_sales", "eu_sales", "jp_sales")
TOP_K = 5
FORECAST_FROM, FORECAST_TO = 2010, 2016
TREND_PREV, TREND_CURR = 2015, 2016
# Years of the platform-year cross-tab: 0 (unknown) and 1980 to 2016.
PIVOT_YEARS = (0, *range(1980, 2017))
# Overlapping release periods; shared endpoints count in both ranges.
RELEASE_PERIODS = ((1980, 1990), (1990, 2000), (2000, 2010), (2010, 2020))
SCORE_TOLERANCE = 0.25
ALL_COLS = ", ".join(CLEAN_COLUMNS)

# ---------------------------------------------------------------- SQL building blocks

TOP_PLATFORMS_CTE = f"""platform_totals AS (
  SELECT platform, {q.exact_sum('sum_sales')} AS total FROM clean GROUP BY platform),
top_platforms AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, platform ASC NULLS LAST) AS INTEGER) AS rank,
         platform, total
  FROM platform_totals ORDER BY total DESC NULLS LAST, platform ASC NULLS LAST LIMIT {TOP_K})"""


def _ranked_sql(key: str, measure_expr: str, limit: int | None = None) -> str:
    lim = f" QUALIFY rank <= {limit}" if limit else ""
    return q.with_clean(f"""SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, {key} ASC NULLS LAST) AS INTEGER) AS rank,
       {key}, total
FROM (SELECT {key}, {q.exact_sum(measure_expr)} AS total FROM clean GROUP BY {key}){lim}""")


# ---------------------------------------------------------------- selections

def games_on_platform(spark: SparkSession, data_dir: str, platform: str = "PS2") -> DataFrame:
    """Clean rows of one platform (exact, case-sensitive match)."""
    return filters.filter_eq(clean_rows(spark, data_dir), "platform", platform)


GAMES_ON_PLATFORM_SQL = q.with_clean(f"SELECT {ALL_COLS} FROM clean WHERE platform = 'PS2'")


def games_in_year_range(spark: SparkSession, data_dir: str, lo: int = FORECAST_FROM, hi: int = FORECAST_TO) -> DataFrame:
    """Clean rows released within ``[lo, hi]``; the filled unknown year 0 falls outside."""
    return filters.filter_range(clean_rows(spark, data_dir), "year_of_release", lo, hi)


GAMES_IN_YEAR_RANGE_SQL = q.with_clean(f"SELECT {ALL_COLS} FROM clean WHERE year_of_release BETWEEN 2010 AND 2016")

PLATFORM_LIST = ("PS2", "X360", "PS3", "Wii", "DS")


def games_on_platforms(spark: SparkSession, data_dir: str, platforms=PLATFORM_LIST) -> DataFrame:
    """Clean rows whose platform is in a list (exact match)."""
    return filters.filter_in(clean_rows(spark, data_dir), "platform", platforms)


GAMES_ON_PLATFORMS_SQL = q.with_clean(
    f"SELECT {ALL_COLS} FROM clean WHERE platform IN ('PS2', 'X360', 'PS3', 'Wii', 'DS')")


def games_by_year_platform(spark: SparkSession, data_dir: str, year: int = 2016, platform: str = "PS4") -> DataFrame:
    """Clean rows matching a release year and a platform at once."""
    return filters.filter_all(clean_rows(spark, data_dir), {"year_of_release": year, "platform": platform})


GAMES_BY_YEAR_PLATFORM_SQL = q.with_clean(
    f"SELECT {ALL_COLS} FROM clean WHERE year_of_release = 2016 AND platform = 'PS4'")


def _top_platforms_of(cleaned: DataFrame) -> DataFrame:
    return ranking.top_groups(cleaned, "platform", "sum_sales", TOP_K)


def top_platform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows of the five best-selling platforms (broadcast semi-join with the top five)."""
    cleaned = clean_rows(spark, data_dir)
    return ranking.keep_top_groups(cleaned, _top_platforms_of(cleaned), "platform")


TOP_PLATFORM_ROWS_SQL = q.with_clean(
    f", {TOP_PLATFORMS_CTE}\nSELECT {ALL_COLS} FROM clean WHERE platform IN (SELECT platform FROM top_platforms)")


def bucket_other_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its platform, or ``Other`` outside the top five (NULL included)."""
    cleaned = clean_rows(spark, data_dir)
    top = _top_platforms_of(cleaned).select("platform")
    return bucket_other(cleaned, "platform", top, "platform_group").select("row_id", "platform_group", "sum_sales")


BUCKET_OTHER_PLATFORMS_SQL = q.with_clean(f""", {TOP_PLATFORMS_CTE}
SELECT row_id, CASE WHEN platform IN (SELECT platform FROM top_platforms WHERE platform IS NOT NULL)
                    THEN platform ELSE 'Other' END AS platform_group, sum_sales
FROM clean""")


# ---------------------------------------------------------------- counts and totals

def release_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases in each of four overlapping year ranges, from one aggregate."""
    return aggregate.period_counts(clean_rows(spark, data_dir), "year_of_release", RELEASE_PERIODS)


RELEASE_PERIOD_COUNTS_SQL = q.with_clean(" UNION ALL ".join(
    f"SELECT CAST({lo} AS INTEGER) AS lo, CAST({hi} AS INTEGER) AS hi, "
    f"CAST(count_if(year_of_release BETWEEN {lo} AND {hi}) AS BIGINT) AS n FROM clean"
    for lo, hi in RELEASE_PERIODS))


def sales_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total worldwide sales per platform (NULL platform is a group)."""
    return aggregate.group_sum(clean_rows(spark, data_dir), "platform", "sum_sales")


SALES_BY_PLATFORM_SQL = q.with_clean(f"SELECT platform, {q.exact_sum('sum_sales')} AS total FROM clean GROUP BY platform")


def sales_by_platform_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total worldwide sales per platform and release year, in long form."""
    return aggregate.group_sum(clean_rows(spark, data_dir), ["platform", "year_of_release"], "sum_sales")


SALES_BY_PLATFORM_YEAR_SQL = q.with_clean(
    f"SELECT platform, year_of_release, {q.exact_sum('sum_sales')} AS total FROM clean GROUP BY platform, year_of_release")


def regional_sales_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """North American, European and Japanese sales per platform, NULLs skipped."""
    return aggregate.group_sum_measures(clean_rows(spark, data_dir), "platform", REGIONS)


REGIONAL_SALES_BY_PLATFORM_SQL = q.with_clean(
    "SELECT platform, " + ", ".join(f"{q.exact_sum(m)} AS {m}" for m in REGIONS) + " FROM clean GROUP BY platform")


def regional_sales_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """North American, European and Japanese sales per genre, NULLs skipped."""
    return aggregate.group_sum_measures(clean_rows(spark, data_dir), "genre", REGIONS)


REGIONAL_SALES_BY_GENRE_SQL = q.with_clean(
    "SELECT genre, " + ", ".join(f"{q.exact_sum(m)} AS {m}" for m in REGIONS) + " FROM clean GROUP BY genre")


def platform_year_total(spark: SparkSession, data_dir: str, platform: str = "PS4", year: int = 2016) -> DataFrame:
    """Row count and worldwide sales of one platform in one year (total NULL when none)."""
    pred = (F.col("platform") == F.lit(platform)) & (F.col("year_of_release") == F.lit(year))
    return aggregate.sum_where(clean_rows(spark, data_dir), "sum_sales", pred)


PLATFORM_YEAR_TOTAL_SQL = q.with_clean(
    f"SELECT CAST(count(*) AS BIGINT) AS n, {q.exact_sum('sum_sales')} AS total FROM clean "
    "WHERE platform = 'PS4' AND year_of_release = 2016")


def mean_user_score_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean user score (filled zeros included) per platform."""
    return aggregate.group_mean(clean_rows(spark, data_dir), "platform", "user_score")


MEAN_USER_SCORE_BY_PLATFORM_SQL = q.with_clean(
    f"SELECT platform, CAST(count(*) AS BIGINT) AS n, {q.exact_avg('user_score')} AS mean FROM clean GROUP BY platform")


# ---------------------------------------------------------------- rankings

def platforms_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every platform ranked by worldwide sales."""
    return ranking.bar_series(clean_rows(spark, data_dir), "platform", "sum_sales")


PLATFORMS_BY_SALES_SQL = _ranked_sql("platform", "sum_sales")


def top_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five platforms with the highest all-time worldwide sales."""
    return _top_platforms_of(clean_rows(spark, data_dir))


TOP_PLATFORMS_SQL = _ranked_sql("platform", "sum_sales", TOP_K)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five genres with the highest worldwide sales."""
    return ranking.top_groups(clean_rows(spark, data_dir), "genre", "sum_sales", TOP_K)


TOP_GENRES_SQL = _ranked_sql("genre", "sum_sales", TOP_K)


def bottom_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five genres with the lowest worldwide sales, listed largest first."""
    return ranking.bottom_groups(clean_rows(spark, data_dir), "genre", "sum_sales", TOP_K)


BOTTOM_GENRES_SQL = q.with_clean(f"""SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, genre ASC NULLS LAST) AS INTEGER) AS rank,
       genre, total
FROM (SELECT genre, total FROM (SELECT genre, {q.exact_sum('sum_sales')} AS total FROM clean GROUP BY genre)
      ORDER BY total ASC NULLS FIRST, genre DESC NULLS FIRST LIMIT {TOP_K})""")


def genre_sales_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """All genres ranked by worldwide sales (the genre bar chart)."""
    return ranking.bar_series(clean_rows(spark, data_dir), "genre", "sum_sales")


GENRE_SALES_BARS_SQL = _ranked_sql("genre", "sum_sales")


def na_sales_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """All age ratings ranked by North American sales (the rating bar chart)."""
    return ranking.bar_series(clean_rows(spark, data_dir), "rating", "na_sales")


NA_SALES_BY_RATING_SQL = _ranked_sql("rating", "na_sales")


def _per_region_sql(key: str) -> str:
    sums = ", ".join(f"{q.exact_sum(m)} AS {m}" for m in REGIONS)
    longs = " UNION ALL ".join(f"SELECT '{m}' AS measure, {key}, na_sales, eu_sales, jp_sales, {m} AS v FROM s"
                               for m in REGIONS)
    return q.with_clean(f""", s AS (SELECT {key}, {sums} FROM clean GROUP BY {key}),
l AS ({longs})
SELECT measure, CAST(rk AS INTEGER) AS rank, {key}, na_sales, eu_sales, jp_sales
FROM (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY v DESC NULLS LAST, {key} ASC NULLS LAST) AS rk FROM l)
WHERE rk <= {TOP_K}""")


def top_platforms_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling platforms in each of NA, EU and JP, with all three totals."""
    return ranking.top_groups_per_measure(clean_rows(spark, data_dir), "platform", REGIONS, TOP_K)


TOP_PLATFORMS_PER_REGION_SQL = _per_region_sql("platform")


def top_genres_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling genres in each of NA, EU and JP, with all three totals."""
    return ranking.top_groups_per_measure(clean_rows(spark, data_dir), "genre", REGIONS, TOP_K)


TOP_GENRES_PER_REGION_SQL = _per_region_sql("genre")


# ---------------------------------------------------------------- cross-tab and series

def platform_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five platforms by release year (0 and 1980-2016), 0 for empty cells."""
    cleaned = clean_rows(spark, data_dir)
    rows = ranking.keep_top_groups(cleaned, _top_platforms_of(cleaned), "platform")
    return aggregate.pivot_sum(rows, "platform", "year_of_release", "sum_sales", PIVOT_YEARS, fill=0.0)


PLATFORM_YEAR_PIVOT_SQL = q.with_clean(f""", {TOP_PLATFORMS_CTE}
SELECT platform, """ + ", ".join(
    f"COALESCE({q.exact_sum(f'CASE WHEN year_of_release = {y} THEN sum_sales END')}, 0.0) AS \"{y}\""
    for y in PIVOT_YEARS) + """
FROM clean WHERE platform IN (SELECT platform FROM top_platforms) GROUP BY platform""")


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide sales per release year over 2010-2016 (absent years have no row)."""
    return aggregate.period_totals(clean_rows(spark, data_dir), "year_of_release", "sum_sales",
                                   FORECAST_FROM, FORECAST_TO)


YEARLY_SALES_SQL = q.with_clean(
    f"SELECT year_of_release, {q.exact_sum('sum_sales')} AS total FROM clean "
    f"WHERE year_of_release BETWEEN {FORECAST_FROM} AND {FORECAST_TO} GROUP BY year_of_release")


def yearly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of worldwide sales over 2010-2016; gaps are stepped over."""
    return timeseries.period_delta(yearly_sales(spark, data_dir), "year_of_release", "total")


YEARLY_SALES_CHANGE_SQL = q.with_clean(f""", y AS (
  SELECT year_of_release, {q.exact_sum('sum_sales')} AS total FROM clean
  WHERE year_of_release BETWEEN {FORECAST_FROM} AND {FORECAST_TO} GROUP BY year_of_release)
SELECT year_of_release, total,
       CAST(CAST(total AS DECIMAL(28,10)) - CAST(lag(total) OVER (ORDER BY year_of_release) AS DECIMAL(28,10)) AS DOUBLE) AS delta
FROM y""")


def _forecast_sql(fit_end: int) -> str:
    return q.with_clean(f""", y AS (
  SELECT year_of_release, {q.exact_sum('sum_sales')} AS total FROM clean
  WHERE year_of_release BETWEEN {FORECAST_FROM} AND {FORECAST_TO} GROUP BY year_of_release),
d AS (SELECT year_of_release, total,
        CAST(CAST(total AS DECIMAL(28,10)) - CAST(lag(total) OVER (ORDER BY year_of_release) AS DECIMAL(28,10)) AS DOUBLE) AS delta
      FROM y),
a AS (SELECT max(CASE WHEN year_of_release = {FORECAST_TO} THEN total END) AS last_total,
             {q.exact_avg(f'CASE WHEN year_of_release BETWEEN {FORECAST_FROM + 1} AND {fit_end} THEN delta END')} AS mean_delta
      FROM d)
SELECT CAST({FORECAST_TO + 1} AS INTEGER) AS period, last_total, mean_delta,
       CAST(CAST(last_total AS DECIMAL(28,10)) + CAST(mean_delta AS DECIMAL(28,10)) AS DOUBLE) AS forecast
FROM a""")


def forecast_2017(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 forecast: the 2016 total plus the mean yearly change of 2011-2016."""
    return timeseries.drift_forecast(clean_rows(spark, data_dir), "year_of_release", "sum_sales",
                                     FORECAST_FROM, FORECAST_TO)


FORECAST_2017_SQL = _forecast_sql(FORECAST_TO)


def forecast_2017_five_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 forecast averaging only the changes of 2011-2015."""
    return timeseries.drift_forecast(clean_rows(spark, data_dir), "year_of_release", "sum_sales",
                                     FORECAST_FROM, FORECAST_TO, fit_end=FORECAST_TO - 1)


FORECAST_2017_FIVE_CHANGES_SQL = _forecast_sql(FORECAST_TO - 1)


def top_platform_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did 2016 sales grow over 2015 for each all-time top-five platform (three labels)."""
    return timeseries.trend_label(clean_rows(spark, data_dir), "platform", "year_of_release", "sum_sales",
                                  TREND_PREV, TREND_CURR, TOP_K, three_state=True)


def top_platform_trends_two_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``top_platform_trends``, a year without sales counting as 0 and two labels."""
    return timeseries.trend_label(clean_rows(spark, data_dir), "platform", "year_of_release", "sum_sales",
                                  TREND_PREV, TREND_CURR, TOP_K, three_state=False)


def _trend_sql(three_state: bool) -> str:
    prev_e = q.exact_sum(f"CASE WHEN year_of_release = {TREND_PREV} THEN sum_sales END")
    curr_e = q.exact_sum(f"CASE WHEN year_of_release = {TREND_CURR} THEN sum_sales END")
    if three_state:
        sel = """prev_total, curr_total,
  CASE WHEN prev_total IS NULL OR curr_total IS NULL OR prev_total = 0 OR curr_total = 0 THEN 'no_sales'
       WHEN curr_total > prev_total THEN 'increasing' ELSE 'decreasing' END AS trend"""
    else:
        sel = """COALESCE(prev_total, 0.0) AS prev_total, COALESCE(curr_total, 0.0) AS curr_total,
  CASE WHEN COALESCE(curr_total, 0.0) > COALESCE(prev_total, 0.0) THEN 'increasing' ELSE 'decreasing' END AS trend"""
    return q.with_clean(f""", s AS (
  SELECT platform, {q.exact_sum('sum_sales')} AS total, {prev_e} AS prev_total, {curr_e} AS curr_total
  FROM clean GROUP BY platform),
t AS (SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, platform ASC NULLS LAST) AS INTEGER) AS rank, *
      FROM s QUALIFY rank <= {TOP_K})
SELECT rank, platform, total, {sel} FROM t""")


TOP_PLATFORM_TRENDS_SQL = _trend_sql(True)
TOP_PLATFORM_TRENDS_TWO_STATE_SQL = _trend_sql(False)


# ---------------------------------------------------------------- statistics

CORRELATED_PAIRS = (("user_score", "critic_score"), ("user_score", "sum_sales"), ("critic_score", "sum_sales"))


def score_sales_correlation(spark: SparkSession, data_dir: str, platform: str = "PS2") -> DataFrame:
    """Pearson correlations of user score, critic score and sales on one platform (filled scores)."""
    rows = clean_rows(spark, data_dir).where(F.col("platform") == platform)
    return stats.corr_matrix(rows, CORRELATED_PAIRS)


def score_sales_correlation_unfilled(spark: SparkSession, data_dir: str, platform: str = "PS2") -> DataFrame:
    """The same correlations with unknown scores left out instead of counted as zero."""
    rows = clean_rows(spark, data_dir, fill_scores=False).where(F.col("platform") == platform)
    return stats.corr_matrix(rows, CORRELATED_PAIRS)


def _corr_sql(fill_scores: bool) -> str:
    parts = []
    for a, b in CORRELATED_PAIRS:
        parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count({b}, {a}) AS BIGINT) AS n,
  CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r
FROM clean WHERE platform = 'PS2'""")
    return q.with_clean(" UNION ALL ".join(parts), fill_scores=fill_scores)


SCORE_SALES_CORRELATION_SQL = _corr_sql(True)
SCORE_SALES_CORRELATION_UNFILLED_SQL = _corr_sql(False)

# The two cohort comparisons of the hypothesis report.
HYPOTHESES = (
    {"hypothesis": "platforms_equal", "column": "platform", "a": "XOne", "b": "PC", "kind": "equal"},
    {"hypothesis": "genres_differ", "column": "genre", "a": "Action", "b": "Sports", "kind": "differ"},
)
MEAN_COLUMNS = ("group_a", "group_b", "mean_a", "mean_b", "abs_diff", "verdict", "margin")


def hypothesis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both mean user-score comparisons from one aggregate, one row each."""
    return stats.compare_means(clean_rows(spark, data_dir), HYPOTHESES, "user_score", SCORE_TOLERANCE)


def xone_pc_scores_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do XOne and PC titles have the same mean user score within 0.25 points."""
    return stats.compare_means(clean_rows(spark, data_dir), HYPOTHESES[:1], "user_score",
                               SCORE_TOLERANCE).select(*MEAN_COLUMNS)


def action_sports_scores_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do Action and Sports titles differ in mean user score by more than 0.25 points."""
    return stats.compare_means(clean_rows(spark, data_dir), HYPOTHESES[1:], "user_score",
                               SCORE_TOLERANCE).select(*MEAN_COLUMNS)


def _means_sql(t: dict, with_counts: bool) -> str:
    c, a, b = t["column"], t["a"], t["b"]
    ma = q.exact_avg(f"CASE WHEN {c} = '{a}' THEN user_score END")
    mb = q.exact_avg(f"CASE WHEN {c} = '{b}' THEN user_score END")
    op = "<" if t["kind"] == "equal" else ">"
    head = f"'{t['hypothesis']}' AS hypothesis, " if with_counts else ""
    counts = (f"CAST(count_if({c} = '{a}') AS BIGINT) AS n_a, CAST(count_if({c} = '{b}') AS BIGINT) AS n_b, "
              if with_counts else "")
    count_cols = "n_a, n_b, " if with_counts else ""
    return f"""SELECT {head}'{a}' AS group_a, '{b}' AS group_b, {count_cols}mean_a, mean_b, abs_diff,
  abs_diff {op} {SCORE_TOLERANCE} AS verdict, abs(abs_diff - {SCORE_TOLERANCE}) AS margin
FROM (SELECT *, abs(mean_a - mean_b) AS abs_diff FROM (SELECT {counts}{ma} AS mean_a, {mb} AS mean_b FROM clean))"""


XONE_PC_SCORES_EQUAL_SQL = q.with_clean(_means_sql(HYPOTHESES[0], False))
ACTION_SPORTS_SCORES_DIFFER_SQL = q.with_clean(_means_sql(HYPOTHESES[1], False))
HYPOTHESIS_REPORT_SQL = q.with_clean(" UNION ALL ".join(_means_sql(t, True) for t in HYPOTHESES))


def _top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_rows(spark, data_dir)
    return ranking.keep_top_groups(cleaned, _top_platforms_of(cleaned), "platform")


def _top_platform_quartiles(cleaned: DataFrame) -> DataFrame:
    """Quartiles of the five best-selling platforms from the same pass that ranks them.

    Every platform's total, count and exact-quartile state are aggregated in
    one pass (the state of a platform is a map of its distinct sales values),
    then the bounded top five are kept: one scan fewer than ranking first.
    """
    q = F.percentile(F.col("sum_sales"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    per = cleaned.groupBy("platform").agg(exact_sum("sum_sales").alias("total"),
                                          F.count(F.col("sum_sales")).cast("bigint").alias("n"), q.alias("__q"))
    top = ranking.top_k(per, "platform", "total", TOP_K)
    return top.select("platform", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                      F.col("__q")[2].alias("q3"))


def top_platform_sales_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of per-title worldwide sales for each top-five platform."""
    cleaned = clean_rows(spark, data_dir)
    return stats.box_stats(cleaned, "platform", "sum_sales", _top_platform_quartiles(cleaned))


def top_platform_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The titles drawn as outliers in the top-platform box plot."""
    cleaned = clean_rows(spark, data_dir)
    return stats.box_outliers(cleaned, "platform", "sum_sales", ["row_id", "platform", "sum_sales"],
                              _top_platform_quartiles(cleaned))


def top_platform_sales_box_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per top-five platform for data too large for exact ones."""
    return stats.approx_quartiles(_top_rows(spark, data_dir), "platform", "sum_sales")


_BOX_CTES = f""", {TOP_PLATFORMS_CTE},
rows AS (SELECT row_id, platform, sum_sales FROM clean WHERE platform IN (SELECT platform FROM top_platforms)),
qs AS (SELECT platform, CAST(count(sum_sales) AS BIGINT) AS n,
              quantile_cont(sum_sales, 0.25) AS q1, quantile_cont(sum_sales, 0.5) AS median,
              quantile_cont(sum_sales, 0.75) AS q3 FROM rows GROUP BY platform),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM qs)"""

TOP_PLATFORM_SALES_BOX_SQL = q.with_clean(_BOX_CTES + """
SELECT f.platform, n, q1, median, q3,
       least(q1, min(CASE WHEN r.sum_sales >= lo THEN r.sum_sales END)) AS whisker_lo,
       greatest(q3, max(CASE WHEN r.sum_sales <= hi THEN r.sum_sales END)) AS whisker_hi,
       CAST(count_if(r.sum_sales < lo OR r.sum_sales > hi) AS BIGINT) AS n_outliers
FROM f JOIN rows r ON r.platform = f.platform
GROUP BY f.platform, n, q1, median, q3""")

TOP_PLATFORM_OUTLIERS_SQL = q.with_clean(_BOX_CTES + """
SELECT r.row_id, r.platform, r.sum_sales FROM rows r JOIN f ON r.platform = f.platform
WHERE r.sum_sales < lo OR r.sum_sales > hi""")


def ps2_score_scatter(spark: SparkSession, data_dir: str, platform: str = "PS2") -> DataFrame:
    """PS2 scatter points: user score (times ten) and critic score, each against sales."""
    rows = clean_rows(spark, data_dir).where(F.col("platform") == platform)
    return stats.scatter_series(rows, "row_id", [("user", F.col("user_score") * F.lit(10.0)),
                                                 ("critic", F.col("critic_score"))], "sum_sales")


PS2_SCORE_SCATTER_SQL = q.with_clean("""SELECT row_id, 'user' AS series, user_score * 10 AS x, sum_sales AS y FROM clean WHERE platform = 'PS2'
UNION ALL SELECT row_id, 'critic', CAST(critic_score AS DOUBLE), sum_sales FROM clean WHERE platform = 'PS2'""")


def top_platform_year_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bars: one bar per top-five platform, one segment per release year, running bounds."""
    return stats.stacked_series(_top_rows(spark, data_dir), "platform", "year_of_release", "sum_sales")


TOP_PLATFORM_YEAR_STACK_SQL = q.with_clean(f""", {TOP_PLATFORMS_CTE},
s AS (SELECT platform, year_of_release, SUM(CAST(sum_sales AS DECIMAL(28,10))) AS t
      FROM clean WHERE platform IN (SELECT platform FROM top_platforms) GROUP BY platform, year_of_release)
SELECT platform AS bar, year_of_release AS segment, CAST(t AS DOUBLE) AS total,
       CAST(COALESCE(SUM(t) OVER (PARTITION BY platform ORDER BY year_of_release ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS y0,
       CAST(COALESCE(SUM(t) OVER (PARTITION BY platform ORDER BY year_of_release ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + t AS DOUBLE) AS y1
FROM s""")

