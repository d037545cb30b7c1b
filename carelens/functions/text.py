"""Parsing raw extract text: null tokens, blanks, money, dates and counts.

Raw extracts carry every value as text. These helpers turn that text into
typed values without ever raising under ANSI mode: unreadable input gives
NULL (``try_cast``, ``try_to_date``), never an exception or a silent 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that extract files use for "no value"; matched exactly, case included.
NULL_TOKENS = ("", " ", "NA", "NULL", "N/A", "NaN", "None", "null")

# Date layouts found in the extracts: day-month-year with an English month
# abbreviation in any letter case (05-Mar-2019), and ISO (2019-03-05).
DATE_FORMATS = ("dd-MMM-yyyy", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim leading and trailing space characters (tabs are kept)."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result as NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return blank_to_null(c).isNull()


def is_present(c: Column | str) -> Column:
    """True when the value is neither NULL nor empty after trimming spaces.

    Written with an explicit ``IS NOT NULL`` so the null check reaches the
    Parquet scan as a pushed filter.
    """
    c = _col(c)
    return c.isNotNull() & (trim_spaces(c) != F.lit(""))


def null_tokens_to_null(c: Column | str) -> Column:
    """NULL when the raw value is exactly one of :data:`NULL_TOKENS`.

    The tokens are looked up in an array. ``isin`` would generate code for
    each of them, and over all columns of an extract that makes a method too
    long for the JVM to compile, so that it interprets it for every line.
    """
    c = _col(c)
    return F.when(~F.array_contains(F.lit(list(NULL_TOKENS)), c), c)


def parse_decimal(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """Trimmed text read as a decimal number; NULL when unreadable."""
    return trim_spaces(c).try_cast(dtype)


def parse_double(c: Column | str) -> Column:
    """Trimmed text read as a double; NULL when unreadable."""
    return trim_spaces(c).try_cast("double")


def parse_int_truncated(c: Column | str) -> Column:
    """Trimmed text read as a number and truncated toward zero ('4.0' -> 4)."""
    return parse_double(c).try_cast("int")


def parse_date(c: Column | str) -> Column:
    """Date from ``dd-MMM-yyyy`` (any month case) or ``yyyy-MM-dd``.

    Each value is tried against both strict layouts; impossible dates
    (31-Feb-2019) and any other text give NULL.
    """
    t = trim_spaces(c)
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in DATE_FORMATS])
