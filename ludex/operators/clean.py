"""Cleaning the raw export into the typed sales table.

Every step is a narrow projection, so the whole cleaning runs inside one
whole-stage-codegen span per scan partition with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.numbers import parse_double, parse_int_truncated, row_sum
from ludex.sources.tables import EXPORT_COLUMNS, ROW_ID

SALES_COLUMNS = ("na_sales", "eu_sales", "jp_sales", "other_sales")
SCORE_COLUMNS = ("year_of_release", "critic_score", "user_score")
RATING_PENDING = "RP"
NOT_YET_SCORED = "tbd"
LINES_AT_ONCE = 500_000  # lines that one task merges before the shuffle

# Output columns of the clean sales table, in order.
CLEAN_COLUMNS = (
    "row_id", "name", "platform", "year_of_release", "genre",
    "na_sales", "eu_sales", "jp_sales", "other_sales",
    "critic_score", "user_score", "rating", "sum_sales",
)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, refusing names that would collide."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for orig, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {orig!r} both become {low!r}")
        seen[low] = orig
    return df.toDF(*lowered)


def replace_sentinel(df: DataFrame, col: str, tokens: Iterable[str], out: str | None = None) -> DataFrame:
    """Turn placeholder values (exact, case-sensitive) into NULL."""
    c = F.col(col)
    return df.withColumn(out or col, F.when(~c.isin(list(tokens)), c))


def coerce_int(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Text to INT, truncating fractions; non-numbers become NULL (or fail with ``strict``)."""
    return df.withColumns({c: _checked(c, parse_int_truncated(c), strict) for c in cols})


def coerce_double(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Text to DOUBLE; placeholders and bad text become NULL (or fail with ``strict``), never NaN."""
    return df.withColumns({c: _checked(c, parse_double(c), strict) for c in cols})


def _checked(col: str, parsed: Column, strict: bool) -> Column:
    if not strict:
        return parsed
    raw = F.col(col)
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a number in {col}: "), raw))).otherwise(parsed)


def fill_numeric(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replace NULL in numeric columns with a constant."""
    return df.fillna(value, subset=list(cols))


def fill_category(df: DataFrame, col: str, label: str) -> DataFrame:
    """Replace NULL in a text column with a label."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def row_total(df: DataFrame, cols: Sequence[str], out: str, skip_nulls: bool = True) -> DataFrame:
    """Add the exact sum of several numeric columns; see ``functions.row_sum``."""
    return df.withColumn(out, row_sum(list(cols), skip_nulls=skip_nulls))


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def rescale(df: DataFrame, col: str, factor: float, out: str) -> DataFrame:
    """Multiply a column by a constant (ten-point score to hundred-point scale)."""
    return df.withColumn(out, F.col(col) * F.lit(float(factor)))


def bucket_other(df: DataFrame, col: str, keep: DataFrame, out: str, other: str = "Other") -> DataFrame:
    """Relabel values not among ``keep`` (a small one-column DataFrame) as ``other``.

    ``keep`` is joined by broadcast, so it must be a bounded list such as a
    top-k result; NULL never matches and becomes ``other``.
    """
    kept = keep.select(F.col(keep.columns[0]).alias("__kept")).distinct()
    joined = df.join(F.broadcast(kept), F.col(col) == F.col("__kept"), "left")
    return joined.withColumn(out, F.when(F.col("__kept").isNotNull(), F.col(col)).otherwise(F.lit(other))).drop("__kept")


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of the listed columns is NULL (empty text is kept).

    Written as ``IS NOT NULL`` conjuncts rather than ``dropna`` so the
    predicate reaches the Parquet scan as pushed filters.
    """
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def in_small_parts(raw: DataFrame) -> DataFrame:
    """The lines dealt to tasks by ``row_id``, about ``LINES_AT_ONCE`` to each; few lines stay where they are.

    A piece of a Parquet file can hold many millions of lines.
    """
    parts = raw.count() // LINES_AT_ONCE + 1
    return raw.repartition(parts, ROW_ID) if parts > 1 else raw


def merge_repeated_lines(raw: DataFrame) -> DataFrame:
    """One row per different export line: its smallest ``row_id``, its columns and ``n_lines``, how often it occurs.

    Lines repeat each other when all export columns are equal as text, NULL
    counting as equal to NULL.  Repeats are merged before the shuffle, in parts
    that bound a task's memory.
    """
    return in_small_parts(raw.select(ROW_ID, *EXPORT_COLUMNS)).groupBy(*EXPORT_COLUMNS).agg(F.min(ROW_ID).alias(ROW_ID), F.count("*").alias("n_lines"))


def prepare_games(raw: DataFrame, fill_scores: bool = True,
                  required: Sequence[str] = ("name", "genre"),
                  skip_missing_sales: bool = True, carried: Sequence[str] = ()) -> DataFrame:
    """Raw export lines to the clean sales table (columns ``CLEAN_COLUMNS``, then the ``carried`` ones).

    * names are lower-cased; text values are kept as they are
    * lines missing any ``required`` column are dropped; repeats are kept
    * year and critic score become truncated INTs, user score a DOUBLE;
      with ``fill_scores`` a missing one becomes 0
    * a missing rating becomes ``RP``
    * sales become DOUBLE (NULL when missing) and ``sum_sales`` their exact
      sum, a missing part counting as 0 unless ``skip_missing_sales`` is off

    The same steps as the single operators above, composed into one filter
    and two projections so the plan is analysed once and runs in one
    whole-stage-codegen span.
    """
    raw_of = {c.lower(): c for c in EXPORT_COLUMNS}
    kept = raw.where(_all_present([raw_of[c] for c in required]))
    year, critic = parse_int_truncated(raw_of["year_of_release"]), parse_int_truncated(raw_of["critic_score"])
    user = parse_double(raw_of["user_score"])
    if fill_scores:
        year, critic, user = F.coalesce(year, F.lit(0)), F.coalesce(critic, F.lit(0)), F.coalesce(user, F.lit(0.0))
    typed = kept.select(
        F.col(ROW_ID), F.col(raw_of["name"]).alias("name"), F.col(raw_of["platform"]).alias("platform"),
        year.alias("year_of_release"), F.col(raw_of["genre"]).alias("genre"),
        *[parse_double(raw_of[c]).alias(c) for c in SALES_COLUMNS],
        critic.alias("critic_score"), user.alias("user_score"),
        F.coalesce(F.col(raw_of["rating"]), F.lit(RATING_PENDING)).alias("rating"), *carried)
    total = row_sum(list(SALES_COLUMNS), skip_nulls=skip_missing_sales).alias("sum_sales")
    return typed.select(*CLEAN_COLUMNS[:-1], total, *carried)


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
