"""Jobs that look at games rather than lines: best sellers, platform life spans, forecasts, and what the collection lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.numbers import exact_sum, parse_double, row_sum
from ludex.operators.clean import SALES_COLUMNS
from ludex.operators.ranking import with_rank
from ludex.plans import cleaning
from ludex.plans import sqlparts as q
from ludex.plans.cleaning import SALES_RAW, clean_rows
from ludex.plans.collection import SCAN_COLLECTION_SQL, scan_collection
from ludex.sources.tables import read_game_rows

FORECAST_SPAN = 6  # years before the last one that a forecast looks back


def known_year():
    """The release year, or NULL where cleaning filled in 0."""
    return F.nullif(F.col("year_of_release"), F.lit(0))


def best_selling_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title ranked by worldwide sales over all its platforms, repeated export lines counted once.

    Titles are told apart regardless of case and outer spaces.  Equal totals
    share a rank; the top platform of equal ones is the first by name.
    """
    per_platform = (cleaning.dedupe_export(spark, data_dir).groupBy(F.lower(F.trim("name")).alias("title"), "platform")
                    .agg(exact_sum("sum_sales").alias("total"), F.min(known_year()).alias("first_year")))
    by_sales = F.struct(-F.col("total"), F.col("platform").isNull(), "platform")
    titles = per_platform.groupBy("title").agg(
        exact_sum("total").alias("total"), F.count("platform").alias("n_platforms"),
        F.min("first_year").alias("first_year"), F.min_by("platform", by_sales).alias("top_platform"))
    return with_rank(titles, "total").select("rank", "title", "total", "n_platforms", "first_year", "top_platform")


BEST_SELLING_TITLES_SQL = f"""WITH games AS ({cleaning.DEDUPE_EXPORT_SQL}),
p AS (SELECT lower(trim(name)) AS title, platform, SUM(CAST(sum_sales AS DECIMAL(28,10))) AS total,
             min(nullif(year_of_release, 0)) AS first_year FROM games GROUP BY ALL),
t AS (SELECT title, SUM(total) AS total, count(platform) AS n_platforms, min(first_year) AS first_year,
             first(platform ORDER BY total DESC, platform ASC NULLS LAST) AS top_platform FROM p GROUP BY title)
SELECT rank() OVER (ORDER BY total DESC) AS rank, title, CAST(total AS DOUBLE) AS total, n_platforms, first_year, top_platform FROM t"""


def platform_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last known release year of each platform, and in how many years it had releases."""
    return clean_rows(spark, data_dir).groupBy("platform").agg(
        F.min(known_year()).alias("first_year"), F.max(known_year()).alias("last_year"),
        F.countDistinct(known_year()).alias("active_years"))


PLATFORM_LIFETIME_SQL = q.with_clean("""SELECT platform, min(nullif(year_of_release, 0)) AS first_year,
  max(nullif(year_of_release, 0)) AS last_year, count(DISTINCT nullif(year_of_release, 0)) AS active_years
FROM clean GROUP BY platform""")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform's sales forecast for the year after every year it sold in, beside what it then sold.

    A forecast adds the mean change between the years with sales, over the last
    seven years, to the last total.  With one such year there is none.
    """
    totals = (clean_rows(spark, data_dir).where("year_of_release <> 0")
              .groupBy("platform", "year_of_release").agg(exact_sum("sum_sales").alias("last_total")))
    years = Window.partitionBy("platform").orderBy("year_of_release")
    span = years.rangeBetween(-FORECAST_SPAN, 0)
    changes = F.count("*").over(span) - 1
    year = F.col("year_of_release") + 1
    return totals.select(
        "platform", year.alias("year"), "last_total",
        F.when(changes > 0, F.col("last_total") + (F.col("last_total") - F.first("last_total").over(span)) / changes).alias("forecast"),
        F.when(F.lead("year_of_release").over(years) == year, F.lead("last_total").over(years)).alias("actual"))


FORECAST_BACKTEST_SQL = q.with_clean(f""", t AS (
  SELECT platform, year_of_release AS y, {q.exact_sum('sum_sales')} AS total FROM clean WHERE year_of_release <> 0 GROUP BY ALL),
c AS (SELECT *, total - lag(total) OVER (PARTITION BY platform ORDER BY y) AS change, lag(y) OVER (PARTITION BY platform ORDER BY y) AS before FROM t)
SELECT a.platform, CAST(a.y + 1 AS INTEGER) AS year, a.total AS last_total,
  a.total + (SELECT avg(b.change) FROM c b WHERE b.platform IS NOT DISTINCT FROM a.platform AND b.y <= a.y AND b.before >= a.y - {FORECAST_SPAN}) AS forecast,
  (SELECT n.total FROM t n WHERE n.platform IS NOT DISTINCT FROM a.platform AND n.y = a.y + 1) AS actual
FROM t a""")


def reconcile_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, documents and sales of every game in the export or the collection, and whether the two agree."""
    lines = read_game_rows(spark, data_dir).select(
        F.col("Name").alias("name"), F.col("Platform").alias("platform"),
        *[parse_double(raw).alias(c) for raw, c in zip(SALES_RAW, SALES_COLUMNS)], F.lit(True).alias("is_line"))
    docs = scan_collection(spark, data_dir).select("name", "platform", *SALES_COLUMNS, F.lit(False).alias("is_line"))
    sales = lines.unionByName(docs).select("name", "platform", "is_line", row_sum(list(SALES_COLUMNS)).alias("sales"))
    games = sales.groupBy("name", "platform").agg(
        F.count_if("is_line").alias("n_lines"), F.count_if(~F.col("is_line")).alias("n_docs"),
        exact_sum(F.when(F.col("is_line"), F.col("sales"))).alias("export_total"),
        exact_sum(F.when(~F.col("is_line"), F.col("sales"))).alias("collection_total"))
    return games.withColumn("status", F.expr("""CASE WHEN n_docs = 0 THEN 'export_only' WHEN n_lines = 0 THEN 'collection_only'
        WHEN n_lines = n_docs AND export_total = collection_total THEN 'same' ELSE 'differs' END"""))


_LINE_SALES = " + ".join(f"COALESCE({q.num_decimal(c)}, 0)" for c in SALES_RAW)
_DOC_SALES = " + ".join(f"COALESCE(CAST({c} AS DECIMAL(28,10)), 0)" for c in SALES_COLUMNS)
RECONCILE_COLLECTION_SQL = f"""WITH l AS (
  SELECT Name AS name, Platform AS platform, count(*) AS n, SUM({_LINE_SALES}) AS total FROM game_rows GROUP BY ALL),
d AS (SELECT name, platform, count(*) AS n, SUM({_DOC_SALES}) AS total FROM ({SCAN_COLLECTION_SQL}) GROUP BY ALL)
SELECT CASE WHEN l.n IS NULL THEN d.name ELSE l.name END AS name, CASE WHEN l.n IS NULL THEN d.platform ELSE l.platform END AS platform,
  COALESCE(l.n, 0) AS n_lines, COALESCE(d.n, 0) AS n_docs, CAST(l.total AS DOUBLE) AS export_total, CAST(d.total AS DOUBLE) AS collection_total,
  CASE WHEN d.n IS NULL THEN 'export_only' WHEN l.n IS NULL THEN 'collection_only'
       WHEN l.n = d.n AND l.total = d.total THEN 'same' ELSE 'differs' END AS status
FROM l FULL JOIN d ON l.name IS NOT DISTINCT FROM d.name AND l.platform IS NOT DISTINCT FROM d.platform"""
