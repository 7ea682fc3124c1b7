"""Column expressions shared by the operators."""

from ludex.functions.numbers import (
    EXACT_DECIMAL,
    exact_double,
    exact_sum,
    exact_avg,
    is_plain_number,
    number_text,
    parse_double,
    parse_int_truncated,
    row_sum,
)

__all__ = [
    "EXACT_DECIMAL",
    "exact_double",
    "exact_sum",
    "exact_avg",
    "is_plain_number",
    "number_text",
    "parse_double",
    "parse_int_truncated",
    "row_sum",
]
