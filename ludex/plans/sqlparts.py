"""SQL fragments (DuckDB dialect) shared by the SQL statements of the jobs.

They restate the cleaning rules of ``ludex.operators.clean`` in SQL so each
job's SQL can be run on its own over the raw tables.
"""

from ludex.functions.numbers import PLAIN_NUMBER


def num_text(col: str) -> str:
    """Trimmed numeric text of a raw value, or NULL."""
    return f"NULLIF(regexp_extract({col}, '{PLAIN_NUMBER}', 1), '')"


def num_double(col: str) -> str:
    return f"TRY_CAST({num_text(col)} AS DOUBLE)"


def num_decimal(col: str) -> str:
    return f"TRY_CAST({num_text(col)} AS DECIMAL(28,10))"


def num_int(col: str) -> str:
    """Truncated integer part of a plain number, NULL otherwise or when out of range."""
    whole = f"regexp_extract({num_text(col)}, '^([+-]?[0-9]*)', 1)"
    return (f"CASE WHEN {num_text(col)} IS NULL THEN NULL "
            f"WHEN regexp_matches({whole}, '^[+-]?$') THEN 0 "
            f"ELSE TRY_CAST({whole} AS INTEGER) END")


def exact_sum(expr: str) -> str:
    """Exact decimal sum of a double expression, as double."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(28,10))) AS DOUBLE)"


def exact_avg(expr: str) -> str:
    return f"CAST(AVG(CAST({expr} AS DECIMAL(28,10))) AS DOUBLE)"


def clean_rows(fill_scores: bool = True, source: str = "game_rows", carried: str = "") -> str:
    """SELECT producing the clean sales table from the export lines in ``source``, with further columns ``carried``."""
    year, critic, user = num_int("Year_of_Release"), num_int("Critic_Score"), num_double("User_Score")
    if fill_scores:
        year, critic, user = f"COALESCE({year}, 0)", f"COALESCE({critic}, 0)", f"COALESCE({user}, 0.0)"
    total = " + ".join(f"COALESCE({num_decimal(c)}, 0)" for c in ("NA_sales", "EU_sales", "JP_sales", "Other_sales"))
    return f"""
SELECT row_id, Name AS name, Platform AS platform,
       CAST({year} AS INTEGER) AS year_of_release, Genre AS genre,
       {num_double('NA_sales')} AS na_sales, {num_double('EU_sales')} AS eu_sales,
       {num_double('JP_sales')} AS jp_sales, {num_double('Other_sales')} AS other_sales,
       CAST({critic} AS INTEGER) AS critic_score, CAST({user} AS DOUBLE) AS user_score,
       COALESCE(Rating, 'RP') AS rating,
       CAST({total} AS DOUBLE) AS sum_sales{carried}
FROM {source}
WHERE Name IS NOT NULL AND Genre IS NOT NULL"""


def with_clean(body: str, fill_scores: bool = True) -> str:
    """A statement over a CTE ``clean`` holding the clean sales table."""
    return f"WITH clean AS ({clean_rows(fill_scores)})\n{body}"

