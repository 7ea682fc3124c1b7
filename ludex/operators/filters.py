"""Row filters.  All are plain predicates, so Catalyst pushes them into the
Parquet scan when they reference stored columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_eq(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals a value (case-sensitive; NULL never matches)."""
    return df.where(F.col(col) == F.lit(value))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col <= hi``; either bound may be omitted."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose column is one of the listed values."""
    return df.where(F.col(col).isin(list(values)))


def filter_all(df: DataFrame, equals: Mapping[str, object]) -> DataFrame:
    """Rows matching several equalities at once."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where a column is missing (NULL, or NaN in floating columns)."""
    c = F.col(col)
    dtype = df.schema[col].dataType.simpleString()
    return df.where(c.isNull() | F.isnan(c)) if dtype in ("double", "float") else df.where(c.isNull())
