"""Jobs that read, audit and clean the raw export (``game_rows``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludex.functions.numbers import is_plain_number, number_text, parse_double, parse_int_truncated, row_sum
from ludex.operators import aggregate, clean, filters
from ludex.plans import sqlparts as q
from ludex.session import job_dir
from ludex.sources.csv import read_export_csv
from ludex.sources.tables import EXPORT_COLUMNS, ROW_ID, read_game_rows, require_columns

RAW_COLUMNS = (ROW_ID, *EXPORT_COLUMNS)
SALES_RAW = ("NA_sales", "EU_sales", "JP_sales", "Other_sales")


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_game_rows(spark, data_dir)


def clean_rows(spark: SparkSession, data_dir: str, fill_scores: bool = True) -> DataFrame:
    """The clean sales table computed from the export (no table written)."""
    return clean.prepare_games(read_game_rows(spark, data_dir), fill_scores=fill_scores)


# ---------------------------------------------------------------- reading

def load_raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its eleven columns as text; blank values become NULL.

    Input whose header lacks any export column is rejected.
    """
    raw = read_game_rows(spark, data_dir)
    require_columns(raw, RAW_COLUMNS, "game_rows")
    return raw.select(ROW_ID, *[F.when(~F.col(c).rlike(r"^\s*$"), F.col(c)).alias(c) for c in EXPORT_COLUMNS])


LOAD_RAW_GAMES_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN regexp_matches({c}, '^\\s*$') THEN NULL ELSE {c} END AS {c}" for c in EXPORT_COLUMNS
) + " FROM game_rows"


def infer_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a typed reader would infer for each export column, in one pass.

    A column is INT when every non-NULL value is a plain whole number written
    without a fraction, DOUBLE when every one is a plain number, else STRING
    (also when all values are NULL).
    -> ``column_name, inferred_type, n_null, n_non_numeric``.
    """
    raw = read_game_rows(spark, data_dir)
    aggs = []
    for i, c in enumerate(EXPORT_COLUMNS):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"),
                 F.count_if(col.isNotNull() & ~is_plain_number(col)).alias(f"b{i}"),
                 F.count_if(number_text(col).contains(".")).alias(f"f{i}"),
                 F.count(col).alias(f"v{i}")]
    wide = raw.agg(*aggs)
    rows = []
    for i, c in enumerate(EXPORT_COLUMNS):
        kind = (F.when((F.col(f"v{i}") == 0) | (F.col(f"b{i}") > 0), F.lit("STRING"))
                .when(F.col(f"f{i}") > 0, F.lit("DOUBLE")).otherwise(F.lit("INT")))
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"),
                             F.col(f"n{i}").cast("bigint").alias("n_null"),
                             F.col(f"b{i}").cast("bigint").alias("n_non_numeric")))
    return wide.select(F.inline(F.array(*rows)))


INFER_RAW_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  CASE WHEN count({c}) = 0 OR count_if({c} IS NOT NULL AND {q.num_text(c)} IS NULL) > 0 THEN 'STRING'
       WHEN count_if(contains({q.num_text(c)}, '.')) > 0 THEN 'DOUBLE' ELSE 'INT' END AS inferred_type,
  CAST(count_if({c} IS NULL) AS BIGINT) AS n_null,
  CAST(count_if({c} IS NOT NULL AND {q.num_text(c)} IS NULL) AS BIGINT) AS n_non_numeric
FROM game_rows""" for c in EXPORT_COLUMNS)


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with every column name lower-cased; colliding names fail the job."""
    return clean.lowercase_columns(read_game_rows(spark, data_dir))


LOWERCASE_COLUMNS_SQL = ("SELECT row_id, " + ", ".join(f"{c} AS {c.lower()}" for c in EXPORT_COLUMNS)
                         + ", source_file, loaded_at FROM game_rows")


# ---------------------------------------------------------------- conversions

def tbd_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw user score with the exact placeholder ``tbd`` turned into NULL."""
    df = clean.replace_sentinel(read_game_rows(spark, data_dir), "User_Score", [clean.NOT_YET_SCORED], "user_score")
    return df.select(ROW_ID, "user_score")


TBD_TO_NULL_SQL = "SELECT row_id, CASE WHEN User_Score = 'tbd' THEN NULL ELSE User_Score END AS user_score FROM game_rows"


def coerce_int_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw year and critic score as truncated integers; non-numbers give NULL, no filling."""
    raw = read_game_rows(spark, data_dir)
    return raw.select(ROW_ID, parse_int_truncated("Year_of_Release").alias("year_of_release"),
                      parse_int_truncated("Critic_Score").alias("critic_score"))


COERCE_INT_COLUMNS_SQL = (f"SELECT row_id, {q.num_int('Year_of_Release')} AS year_of_release, "
                          f"{q.num_int('Critic_Score')} AS critic_score FROM game_rows")


def coerce_user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user score as a double; ``tbd``, other text and NULL give NULL."""
    raw = read_game_rows(spark, data_dir)
    return raw.select(ROW_ID, parse_double("User_Score").alias("user_score"))


COERCE_USER_SCORE_SQL = f"SELECT row_id, {q.num_double('User_Score')} AS user_score FROM game_rows"


def fill_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted year and scores with every missing value filled with zero."""
    raw = read_game_rows(spark, data_dir)
    df = raw.select(ROW_ID, F.col("Year_of_Release").alias("year_of_release"),
                    F.col("Critic_Score").alias("critic_score"), F.col("User_Score").alias("user_score"))
    df = clean.coerce_int(df, ["year_of_release", "critic_score"])
    df = clean.coerce_double(df, ["user_score"])
    df = clean.fill_numeric(df, ["year_of_release", "critic_score"], 0)
    return clean.fill_numeric(df, ["user_score"], 0.0)


FILL_MISSING_SCORES_SQL = (f"SELECT row_id, COALESCE({q.num_int('Year_of_Release')}, 0) AS year_of_release, "
                           f"COALESCE({q.num_int('Critic_Score')}, 0) AS critic_score, "
                           f"COALESCE({q.num_double('User_Score')}, 0.0) AS user_score FROM game_rows")


def fill_missing_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating with NULL labelled ``RP`` (rating pending)."""
    raw = read_game_rows(spark, data_dir).select(ROW_ID, F.col("Rating").alias("rating"))
    return clean.fill_category(raw, "rating", clean.RATING_PENDING)


FILL_MISSING_RATING_SQL = "SELECT row_id, COALESCE(Rating, 'RP') AS rating FROM game_rows"


def add_sum_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide sales per line: the exact sum of the four regional sales, missing parts as 0."""
    parsed = read_game_rows(spark, data_dir).select(ROW_ID, *[parse_double(c).alias(c) for c in SALES_RAW])
    return parsed.select(ROW_ID, row_sum(list(SALES_RAW), skip_nulls=True).alias("sum_sales"))


ADD_SUM_SALES_SQL = ("SELECT row_id, CAST(" + " + ".join(f"COALESCE({q.num_decimal(c)}, 0)" for c in SALES_RAW)
                     + " AS DOUBLE) AS sum_sales FROM game_rows")


def sum_sales_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide sales per line, NULL when any regional figure is missing or not a number."""
    parsed = read_game_rows(spark, data_dir).select(ROW_ID, *[parse_double(c).alias(c) for c in SALES_RAW])
    return parsed.select(ROW_ID, row_sum(list(SALES_RAW), skip_nulls=False).alias("sum_sales"))


SUM_SALES_STRICT_SQL = ("SELECT row_id, CAST(" + " + ".join(q.num_decimal(c) for c in SALES_RAW)
                        + " AS DOUBLE) AS sum_sales FROM game_rows")


def drop_missing_name_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines having both a title and a genre, columns unchanged."""
    raw = read_game_rows(spark, data_dir).select(*RAW_COLUMNS)
    return clean.drop_missing(raw, ["Name", "Genre"])


DROP_MISSING_NAME_GENRE_SQL = ("SELECT " + ", ".join(RAW_COLUMNS)
                               + " FROM game_rows WHERE Name IS NOT NULL AND Genre IS NOT NULL")


def games_missing_column(spark: SparkSession, data_dir: str, column: str = "Critic_Score") -> DataFrame:
    """Export lines where one raw column is NULL (placeholder text is not missing)."""
    return filters.filter_null(read_game_rows(spark, data_dir).select(*RAW_COLUMNS), column)


GAMES_MISSING_COLUMN_SQL = "SELECT " + ", ".join(RAW_COLUMNS) + " FROM game_rows WHERE Critic_Score IS NULL"


# ---------------------------------------------------------------- audits

def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and ``tbd`` placeholders per raw export column, before cleaning.

    -> ``column_name, n_missing, n_tbd, n_rows`` in one pass over the table.
    """
    raw = read_game_rows(spark, data_dir)
    return aggregate.null_counts(raw, EXPORT_COLUMNS, token_counts={"tbd": clean.NOT_YET_SCORED},
                                 token_columns=["User_Score"])


def _tbd_count_sql(c: str) -> str:
    return f"count_if({c} = 'tbd')" if c == "User_Score" else "0"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS n_missing, "
    f"CAST({_tbd_count_sql(c)} AS BIGINT) AS n_tbd, CAST(count(*) AS BIGINT) AS n_rows FROM game_rows"
    for c in EXPORT_COLUMNS)


def clean_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per clean column after cleaning, to prove the fills worked."""
    cleaned = clean_rows(spark, data_dir)
    return aggregate.null_counts(cleaned, clean.CLEAN_COLUMNS[1:]).select("column_name", "n_missing")


CLEAN_NULL_COUNTS_SQL = q.with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS n_missing FROM clean"
    for c in clean.CLEAN_COLUMNS[1:]))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct converted year and score values of the clean table with their counts."""
    return aggregate.distinct_values(clean_rows(spark, data_dir), list(clean.SCORE_COLUMNS))


DISTINCT_VALUES_SQL = q.with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM clean GROUP BY {c}" for c in clean.SCORE_COLUMNS))


def clean_games_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a cleaning run found and left, as one long table -> ``audit, column_name, value, n``.

    ``missing_before`` and ``tbd_before`` count raw values, ``missing_after``
    and ``distinct`` those of the clean table.
    """
    def column_rows(counts, audits):
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(a).alias("audit"), F.col("column_name"), F.lit(None).cast("string").alias("value"), F.col(n).alias("n"))
            for a, n in audits])))

    before = column_rows(null_counts(spark, data_dir), [("missing_before", "n_missing"), ("tbd_before", "n_tbd")])
    after = column_rows(clean_null_counts(spark, data_dir), [("missing_after", "n_missing")])
    distinct = distinct_values(spark, data_dir).select(F.lit("distinct").alias("audit"), "column_name", "value", "n")
    return before.where("audit <> 'tbd_before' OR column_name = 'User_Score'").unionByName(after).unionByName(distinct)


CLEAN_GAMES_AUDIT_SQL = f"""SELECT 'missing_before' AS audit, column_name, NULL AS value, n_missing AS n FROM ({NULL_COUNTS_SQL})
UNION ALL SELECT 'tbd_before', column_name, NULL, n_tbd FROM ({NULL_COUNTS_SQL}) WHERE column_name = 'User_Score'
UNION ALL SELECT 'missing_after', column_name, NULL, n_missing FROM ({CLEAN_NULL_COUNTS_SQL})
UNION ALL SELECT 'distinct', column_name, value, n FROM ({DISTINCT_VALUES_SQL})"""


# ---------------------------------------------------------------- the clean table

CLEAN_GAMES_SQL = q.clean_rows(fill_scores=True)
CLEAN_GAMES_UNFILLED_SQL = q.clean_rows(fill_scores=False)


@dataclass
class CleanJobResult:
    """Where a cleaning run left its tables, and the clean table read back."""
    path: str
    clean: DataFrame
    raw_missing: DataFrame | None
    clean_missing: DataFrame | None
    distinct: DataFrame | None


def run_clean_job(spark: SparkSession, raw: DataFrame, out_dir: str, audit: bool = True) -> CleanJobResult:
    """Clean the export and leave the clean table and its audits under ``out_dir``.

    Writes ``clean`` (the typed table), ``audit_raw_missing`` (missing and
    ``tbd`` counts per raw column), ``audit_clean_missing`` (missing counts
    after cleaning) and ``audit_distinct`` (distinct year and score values).
    Both missing-value audits are observed metrics of the one pass that
    writes the clean table; the distinct-value audit reads three columns of
    the written table.  With ``audit`` off only the clean table is written
    and the audit fields of the result are ``None``.
    """
    require_columns(raw, RAW_COLUMNS, "export")
    if not audit:
        clean.prepare_games(raw).write.mode("errorifexists").parquet(f"{out_dir}/clean")
        return CleanJobResult(path=f"{out_dir}/clean", clean=spark.read.parquet(f"{out_dir}/clean"),
                              raw_missing=None, clean_missing=None, distinct=None)
    tbd = {"tbd": clean.NOT_YET_SCORED}
    clean_cols = list(clean.CLEAN_COLUMNS[1:])
    seen_raw, seen_clean = Observation("raw_missing"), Observation("clean_missing")
    observed = raw.observe(seen_raw, *aggregate.null_count_metrics(EXPORT_COLUMNS, tbd, ["User_Score"]))
    cleaned_rows = clean.prepare_games(observed).observe(seen_clean, *aggregate.null_count_metrics(clean_cols))
    cleaned_rows.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    aggregate.null_counts_from_metrics(spark, seen_raw.get, EXPORT_COLUMNS, tbd, ["User_Score"]) \
        .coalesce(1).write.parquet(f"{out_dir}/audit_raw_missing")
    aggregate.null_counts_from_metrics(spark, seen_clean.get, clean_cols) \
        .coalesce(1).write.parquet(f"{out_dir}/audit_clean_missing")
    cleaned = spark.read.parquet(f"{out_dir}/clean")
    aggregate.distinct_values(cleaned, list(clean.SCORE_COLUMNS)).write.parquet(f"{out_dir}/audit_distinct")
    return CleanJobResult(
        path=f"{out_dir}/clean", clean=cleaned,
        raw_missing=spark.read.parquet(f"{out_dir}/audit_raw_missing"),
        clean_missing=spark.read.parquet(f"{out_dir}/audit_clean_missing"),
        distinct=spark.read.parquet(f"{out_dir}/audit_distinct"))


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table every analysis reads, written with its audits.

    Lines without a title or genre are dropped; year and scores are parsed
    and zero-filled, the rating defaults to ``RP`` and ``sum_sales`` is the
    exact sum of the regional sales.
    """
    result = run_clean_job(spark, read_game_rows(spark, data_dir), job_dir(spark, "clean_games"))
    return result.clean


def clean_export_files(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The clean sales table of a CSV export file or a folder of them, written to ``out_dir`` with its audits.

    Fails if a file lacks the export header.  ``row_id`` is new and unique over all files.
    """
    return run_clean_job(spark, read_export_csv(spark, csv_path), out_dir).clean


def dedupe_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean sales table with repeated export lines counted once, and ``n_lines``, how often each occurs."""
    return clean.prepare_games(clean.merge_repeated_lines(read_game_rows(spark, data_dir)), carried=["n_lines"])


DEDUPE_EXPORT_SQL = f"""WITH lines AS (SELECT min(row_id) AS row_id, {', '.join(EXPORT_COLUMNS)}, count(*) AS n_lines
FROM game_rows GROUP BY {', '.join(EXPORT_COLUMNS)})
{q.clean_rows(source='lines', carried=', n_lines')}"""


def clean_games_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with missing year and scores left NULL instead of zero."""
    return clean_rows(spark, data_dir, fill_scores=False)


def rescale_user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user score also on the critic's hundred-point scale (times ten)."""
    df = clean.rescale(clean_rows(spark, data_dir), "user_score", 10, "user_score_100")
    return df.select(ROW_ID, "user_score", "user_score_100")


RESCALE_USER_SCORE_SQL = q.with_clean("SELECT row_id, user_score, user_score * 10 AS user_score_100 FROM clean")


def score_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the two scores and worldwide sales of each clean row."""
    return clean.select_columns(clean_rows(spark, data_dir), [ROW_ID, "user_score", "critic_score", "sum_sales"])


SCORE_SALES_COLUMNS_SQL = q.with_clean("SELECT row_id, user_score, critic_score, sum_sales FROM clean")


# ---------------------------------------------------------------- validation

# Problems reported per export line, in report order:
# (problem, raw column, condition on that column, drops the line in cleaning)
def _line_problems():
    def num_bad(c):
        return F.col(c).isNotNull() & ~is_plain_number(c)
    probs = [
        ("missing_name", "Name", F.col("Name").isNull(), True),
        ("missing_genre", "Genre", F.col("Genre").isNull(), True),
        ("missing_year", "Year_of_Release", F.col("Year_of_Release").isNull(), False),
        ("bad_year", "Year_of_Release", num_bad("Year_of_Release"), False),
        ("tbd_user_score", "User_Score", F.col("User_Score") == F.lit(clean.NOT_YET_SCORED), False),
        ("bad_user_score", "User_Score", num_bad("User_Score") & (F.col("User_Score") != F.lit(clean.NOT_YET_SCORED)), False),
        ("bad_critic_score", "Critic_Score", num_bad("Critic_Score"), False),
    ]
    probs += [("bad_sales", c, num_bad(c), False) for c in SALES_RAW]
    probs.append(("missing_rating", "Rating", F.col("Rating").isNull(), False))
    return probs


def row_issues(raw: DataFrame) -> DataFrame:
    """One row per export line and problem found -> ``row_id, problem, column, value, dropped``.

    A narrow transformation: each line yields its problem rows in place.
    """
    cands = F.array(*[F.struct(F.coalesce(cond, F.lit(False)).alias("hit"), F.lit(p).alias("problem"),
                               F.lit(c).alias("column"), F.col(c).alias("value"), F.lit(d).alias("dropped"))
                      for p, c, cond, d in _line_problems()])
    hits = F.filter(cands, lambda x: x["hit"])
    return (raw.select(ROW_ID, F.inline(hits))
            .select(ROW_ID, "problem", "column", "value", "dropped"))


def raw_row_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of each export line, written to a quarantine table and read back."""
    out = job_dir(spark, "raw_row_issues")
    row_issues(read_game_rows(spark, data_dir)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _issue_sql(problem, column, cond, dropped):
    return (f"SELECT row_id, '{problem}' AS problem, '{column}' AS \"column\", {column} AS value, "
            f"{'TRUE' if dropped else 'FALSE'} AS dropped FROM game_rows WHERE {cond}")


def _bad(c):
    return f"({c} IS NOT NULL AND {q.num_text(c)} IS NULL)"


RAW_ROW_ISSUES_SQL = " UNION ALL ".join([
    _issue_sql("missing_name", "Name", "Name IS NULL", True),
    _issue_sql("missing_genre", "Genre", "Genre IS NULL", True),
    _issue_sql("missing_year", "Year_of_Release", "Year_of_Release IS NULL", False),
    _issue_sql("bad_year", "Year_of_Release", _bad("Year_of_Release"), False),
    _issue_sql("tbd_user_score", "User_Score", "User_Score = 'tbd'", False),
    _issue_sql("bad_user_score", "User_Score", f"{_bad('User_Score')} AND User_Score <> 'tbd'", False),
    _issue_sql("bad_critic_score", "Critic_Score", _bad("Critic_Score"), False),
    *[_issue_sql("bad_sales", c, _bad(c), False) for c in SALES_RAW],
    _issue_sql("missing_rating", "Rating", "Rating IS NULL", False),
])
