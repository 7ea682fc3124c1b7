"""Parsing raw text into numbers, and exact arithmetic on sales figures.

Export values arrive as text.  A value counts as a number only when, after
trimming blanks, it is a plain decimal such as ``6``, ``6.0``, ``0.41`` or
``-2.5``; anything else (``tbd``, ``N/A``, ``1,20``) is treated as missing
instead of failing the job, which ANSI casts would do.

Sales are summed as decimals and converted to double once at the end, so a
total does not depend on how rows were split across partitions.

Each function accepts a column name or a Column.  For names the expression
is written as one SQL expression string, which Spark parses in a single call;
building the same tree call by call from Python costs far more driver time
than the query itself on small inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number with optional sign, surrounded by optional blanks
# (the same rule as a regular expression, for SQL engines).
PLAIN_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# Decimal type used for exact sums: 18 integer and 10 fraction digits.
EXACT_DECIMAL = DecimalType(28, 10)
_DEC = "decimal(28,10)"
# Characters counted as blanks around a value (space, tab, newline, return,
# form feed, vertical tab), as a Spark SQL string literal.
_BLANKS_SQL = "' \\t\\n\\r\\f\\u000B'"


def _name(c: Column | str) -> str:
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError


def _expr(sql: str) -> Column:
    return F.expr(sql)


def _sql_or_col(c: Column | str) -> tuple[str | None, Column | None]:
    if isinstance(c, str):
        return _name(c), None
    return None, c


def _trimmed_sql(name: str) -> str:
    return f"btrim({name}, {_BLANKS_SQL})"


def _plain_sql(t: str) -> str:
    """Whether trimmed text ``t`` is a plain decimal: digits, at most one point and a
    leading sign.  Checked by deleting the digits and looking at what is left,
    which is much cheaper per value than a regular expression."""
    rest = f"translate({t}, '0123456789', '')"
    return (f"(length({t}) > length({rest}) AND ({rest} IN ('', '.') "
            f"OR ({rest} IN ('-', '-.') AND startswith({t}, '-')) "
            f"OR ({rest} IN ('+', '+.') AND startswith({t}, '+'))))")


def _number_text_sql(name: str) -> str:
    t = _trimmed_sql(name)
    return f"CASE WHEN {_plain_sql(t)} THEN {t} END"


def number_text(c: Column | str) -> Column:
    """The trimmed numeric text of a value, or NULL when it is not a plain number."""
    name, col = _sql_or_col(c)
    if name is not None:
        return _expr(_number_text_sql(name))
    return F.when(is_plain_number(col), F.btrim(col, F.lit(" \t\n\r\f\u000b")))


def is_plain_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number, false otherwise (NULL stays NULL)."""
    name, col = _sql_or_col(c)
    if name is not None:
        return _expr(_plain_sql(_trimmed_sql(name)))
    t = F.btrim(col, F.lit(" \t\n\r\f\u000b"))
    rest = F.translate(t, "0123456789", "")
    return (F.length(t) > F.length(rest)) & (
        rest.isin("", ".") | (rest.isin("-", "-.") & t.startswith("-")) | (rest.isin("+", "+.") & t.startswith("+")))


def parse_double(c: Column | str) -> Column:
    """Text to double (nearest double to the written decimal); non-numbers give NULL."""
    name, col = _sql_or_col(c)
    if name is not None:
        return _expr(f"try_cast({_number_text_sql(name)} AS double)")
    return number_text(col).try_cast("double")


def _int_sql(name: str) -> str:
    whole = f"substring_index({_number_text_sql(name)}, '.', 1)"
    return f"try_cast(CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS int)"


def parse_int_truncated(c: Column | str) -> Column:
    """Text to integer, truncating any fraction toward zero.

    Truncation is done on the digits, so ``2006.9999999999999999`` gives 2006
    rather than the 2007 a detour through double would give.  Values outside
    the INT range give NULL.
    """
    name, col = _sql_or_col(c)
    if name is not None:
        return _expr(_int_sql(name))
    whole = F.substring_index(number_text(col), ".", 1)
    return F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole).try_cast("int")


def exact_double(c: Column | str) -> Column:
    """A double value as an exact decimal (rounded to 10 fraction digits); NULL when it is too large for one."""
    name, col = _sql_or_col(c)
    if name is not None:
        return _expr(f"try_cast({name} AS {_DEC})")
    return col.try_cast(EXACT_DECIMAL)


def exact_plus(a: Column | str, b: Column | str, sign: int = 1) -> Column:
    """``a + sign * b`` of two doubles, exact in decimal where it can hold them."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.coalesce((exact_double(a) + sign * exact_double(b)).cast("double"), a + sign * b)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum of a double column computed in decimal, returned as double.

    The result is independent of partitioning and summation order.  Values that
    the decimal can't hold as they are (too large, or finer than its ten
    fraction digits) are added up as doubles beside it.
    """
    name, col = _sql_or_col(c)
    if name is not None:
        exact = f"CAST(sum(CASE WHEN {_fits_sql(name)} THEN try_cast({name} AS {_DEC}) END) AS double)"
        rest = f"sum(CASE WHEN NOT {_fits_sql(name)} THEN {name} END)"
        return _expr(f"CASE WHEN {rest} IS NULL THEN {exact} ELSE coalesce({exact}, 0D) + {rest} END")
    dec = col.try_cast(EXACT_DECIMAL)
    fits = dec.cast("double").eqNullSafe(col)
    exact, rest = F.sum(F.when(fits, dec)).cast("double"), F.sum(F.when(~fits, col))
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_avg(c: Column | str) -> Column:
    """Aggregate: mean of a double column from its ``exact_sum``; NULL without values."""
    return exact_sum(c) / F.nullif(F.count(c), F.lit(0))


def _fits_sql(name: str) -> str:
    """Whether the decimal holds a double as it is (also when it is NULL)."""
    return f"({name} <=> CAST(try_cast({name} AS {_DEC}) AS double))"


def row_sum(cols: list[Column | str], skip_nulls: bool = True) -> Column:
    """Sum of several double columns of one row, exact in decimal.

    With ``skip_nulls`` a missing part counts as 0 and the result is never
    NULL; otherwise any missing part makes the sum NULL.  Pass column names
    (not expressions) so each value is computed once.
    """
    names = [_name(c) for c in cols]
    if skip_nulls:
        exact = " + ".join(f"coalesce(try_cast({n} AS {_DEC}), 0)" for n in names)
        plain = " + ".join(f"coalesce({n}, 0D)" for n in names)
    else:
        exact = " + ".join(f"try_cast({n} AS {_DEC})" for n in names)
        plain = " + ".join(names)
    fits = " AND ".join(_fits_sql(n) for n in names)
    return _expr(f"CASE WHEN {fits} THEN CAST({exact} AS double) ELSE {plain} END")
