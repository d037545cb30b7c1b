"""Column expressions shared by the operators (all JVM-side built-ins)."""

from carelens.functions.text import (
    NULL_TOKENS,
    blank_to_null,
    is_blank,
    is_present,
    null_tokens_to_null,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int_truncated,
    trim_spaces,
)
from carelens.functions.money import MONEY, mean_half_away, round_half_away, to_double

__all__ = [
    "NULL_TOKENS",
    "MONEY",
    "blank_to_null",
    "is_blank",
    "is_present",
    "mean_half_away",
    "null_tokens_to_null",
    "parse_date",
    "parse_decimal",
    "parse_double",
    "parse_int_truncated",
    "round_half_away",
    "to_double",
    "trim_spaces",
]
