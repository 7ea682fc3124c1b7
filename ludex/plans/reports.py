"""The whole-analysis jobs: exploration, regional profile, hypotheses, and all three.

Each report cleans the export once, writes the clean table (which also cuts
the lineage), computes its sections from that one table and returns them as
one long table ``section, item, metric, value, text``: ``item`` names the
row of a section (a platform, a genre, a year range...), ``value`` holds
numbers and ``text`` labels such as a trend.  The named section tables are
also available as a dict for callers that want them wide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import aggregate, ranking, stats, timeseries
from ludex.plans.analysis import (CORRELATED_PAIRS, FORECAST_FROM, FORECAST_TO, HYPOTHESES, PIVOT_YEARS,
                                  REGIONS, RELEASE_PERIODS, SCORE_TOLERANCE, TOP_K, TREND_CURR, TREND_PREV)
from ludex.plans import sqlparts as q
from ludex.plans.cleaning import clean_rows, run_clean_job
from ludex.session import job_dir
from ludex.sources.tables import read_game_rows

LONG_SCHEMA = "section string, item string, metric string, value double, text string"


# Keys and measures of the pre-aggregated sales table the report sections share.
ROLLUP_KEYS = ("platform", "genre", "rating", "year_of_release")
ROLLUP_MEASURES = ("sum_sales", "na_sales", "eu_sales", "jp_sales")


def exploration_sections(clean: DataFrame, rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    """Release counts, top platforms, cross-tab, forecast, trends, distributions,
    correlations and genre rankings over one clean table.

    Sections made of totals read ``rollup`` (see ``aggregate.rollup_table``)
    when given; the box figures and correlations need the rows.
    """
    sums = rollup if rollup is not None else clean
    weight = "n" if rollup is not None else None
    top = ranking.top_groups(sums, "platform", "sum_sales", TOP_K)
    top_rows = ranking.keep_top_groups(clean, top, "platform")
    ps2 = clean.where(F.col("platform") == "PS2")
    return {
        "release_periods": aggregate.period_counts(sums, "year_of_release", RELEASE_PERIODS, weight),
        "top_platforms": top,
        "platform_year": aggregate.pivot_sum(ranking.keep_top_groups(sums, top, "platform"), "platform",
                                             "year_of_release", "sum_sales", PIVOT_YEARS),
        "forecast": timeseries.drift_forecast(sums, "year_of_release", "sum_sales", FORECAST_FROM, FORECAST_TO),
        "trends": timeseries.trend_label(sums, "platform", "year_of_release", "sum_sales",
                                         TREND_PREV, TREND_CURR, TOP_K),
        "sales_box": stats.box_stats(top_rows, "platform", "sum_sales"),
        "ps2_correlations": stats.corr_matrix(ps2, CORRELATED_PAIRS),
        "genres": ranking.bar_series(sums, "genre", "sum_sales"),
        "bottom_genres": ranking.bottom_groups(sums, "genre", "sum_sales", TOP_K),
    }


def regional_sections(clean: DataFrame, rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    """Top five platforms and genres per region, and all ratings by NA sales."""
    sums = rollup if rollup is not None else clean
    return {
        "platform": ranking.top_groups_per_measure(sums, "platform", REGIONS, TOP_K),
        "genre": ranking.top_groups_per_measure(sums, "genre", REGIONS, TOP_K),
        "rating": ranking.bar_series(sums, "rating", "na_sales"),
    }


def regional_table(sections: dict[str, DataFrame]) -> DataFrame:
    """The regional profile as ``section, measure, rank, key, na_sales, eu_sales, jp_sales``."""
    parts = [sections[s].select(F.lit(s).alias("section"), "measure", "rank", F.col(s).alias("key"), *REGIONS)
             for s in ("platform", "genre")]
    rating = sections["rating"].select(
        F.lit("rating").alias("section"), F.lit("na_sales").alias("measure"), "rank", F.col("rating").alias("key"),
        F.col("total").alias("na_sales"), F.lit(None).cast("double").alias("eu_sales"),
        F.lit(None).cast("double").alias("jp_sales"))
    return parts[0].unionByName(parts[1]).unionByName(rating)


def hypothesis_sections(clean: DataFrame, rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    return {"hypotheses": stats.compare_means(clean, HYPOTHESES, "user_score", SCORE_TOLERANCE)}


def _long(section: str, df: DataFrame, item_cols: list[str], text_cols: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot a section table to ``section, item, metric, value, text``."""
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in item_cols]) \
        if item_cols else F.lit("")
    metrics = [c for c in df.columns if c not in item_cols and c not in text_cols]
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("double").alias("value"),
                      F.lit(None).cast("string").alias("text")) for m in metrics]
    pairs += [F.struct(F.lit(t).alias("metric"), F.lit(None).cast("double").alias("value"),
                       F.col(t).cast("string").alias("text")) for t in text_cols]
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*pairs)))


ITEM_KEYS = {
    "release_periods": ["lo", "hi"], "top_platforms": ["platform"], "platform_year": ["platform"],
    "forecast": ["period"], "trends": ["platform"], "sales_box": ["platform"],
    "ps2_correlations": ["col_a", "col_b"], "genres": ["genre"], "bottom_genres": ["genre"],
    "platform": ["measure", "platform"], "genre": ["measure", "genre"], "rating": ["rating"],
    "hypotheses": ["hypothesis", "group_a", "group_b"],
}
TEXT_COLUMNS = {"trends": ("trend",), "hypotheses": ("verdict",)}


def to_long(sections: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in sections.items():
        part = _long(name, df, ITEM_KEYS[name], TEXT_COLUMNS.get(name, ()))
        out = part if out is None else out.unionByName(part)
    return out


def _run(spark: SparkSession, data_dir: str, job: str, builders, audit: bool = False) -> DataFrame:
    out = job_dir(spark, job)
    clean = run_clean_job(spark, read_game_rows(spark, data_dir), out, audit=audit).clean
    aggregate.rollup_table(clean, ROLLUP_KEYS, ROLLUP_MEASURES).write.parquet(f"{out}/rollup")
    rollup = spark.read.parquet(f"{out}/rollup")
    sections: dict[str, DataFrame] = {}
    for build in builders:
        sections.update(build(clean, rollup))
    to_long(sections).coalesce(1).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration in one long report table."""
    return _run(spark, data_dir, "exploratory_report", [exploration_sections])


def regional_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five platforms and genres per region plus NA sales by rating, one table.

    Computed from the pre-aggregated sales table, which is written in one pass
    over the export; the clean rows are not.
    """
    out = job_dir(spark, "regional_profile")
    clean = clean_rows(spark, data_dir)
    aggregate.rollup_table(clean, ("platform", "genre", "rating"), REGIONS).write.parquet(f"{out}/rollup")
    return regional_table(regional_sections(clean, spark.read.parquet(f"{out}/rollup")))


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean once (with the cleaning audits), then exploration, regional profile and
    hypothesis checks in one long report."""
    return _run(spark, data_dir, "full_analysis", [exploration_sections, regional_sections, hypothesis_sections],
                audit=True)


REGIONAL_PROFILE_SQL = q.with_clean(f""", ps AS (SELECT platform AS key, {', '.join(f"{q.exact_sum(m)} AS {m}" for m in REGIONS)} FROM clean GROUP BY platform),
gs AS (SELECT genre AS key, {', '.join(f"{q.exact_sum(m)} AS {m}" for m in REGIONS)} FROM clean GROUP BY genre),
l AS (""" + " UNION ALL ".join(
    f"SELECT '{sec}' AS section, '{m}' AS measure, key, na_sales, eu_sales, jp_sales, {m} AS v FROM {src}"
    for sec, src in (("platform", "ps"), ("genre", "gs")) for m in REGIONS) + f"""),
r AS (SELECT section, measure, CAST(row_number() OVER (PARTITION BY section, measure ORDER BY v DESC NULLS LAST, key ASC NULLS LAST) AS INTEGER) AS rank,
             key, na_sales, eu_sales, jp_sales FROM l)
SELECT * FROM r WHERE rank <= {TOP_K}
UNION ALL
SELECT 'rating', 'na_sales', CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, rating ASC NULLS LAST) AS INTEGER),
       rating, total, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM (SELECT rating, {q.exact_sum('na_sales')} AS total FROM clean GROUP BY rating)""")
