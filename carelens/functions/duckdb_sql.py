"""The parsing rules of :mod:`carelens.functions.text`, written as DuckDB SQL.

Queries that have an exact SQL statement of their result keep that SQL
beside their code; these snippets let those statements parse raw text the
same way the DataFrame code does, so the two can be compared row for row.
"""

from __future__ import annotations


def blank(x: str) -> str:
    """Trimmed text with empty as NULL."""
    return f"nullif(trim({x}, ' '), '')"


def present(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}, ' ') <> '')"


def money(x: str) -> str:
    return f"TRY_CAST(trim({x}, ' ') AS DECIMAL(18,2))"


def double(x: str) -> str:
    return f"TRY_CAST(trim({x}, ' ') AS DOUBLE)"


def days(x: str) -> str:
    return f"TRY_CAST(trunc({double(x)}) AS INTEGER)"


def date(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d-%b-%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({t} AS DATE) END)"
    )


def null_token(x: str) -> str:
    return (f"(CASE WHEN {x} IN ('', ' ', 'NA', 'NULL', 'N/A', 'NaN', 'None', 'null') "
            f"THEN NULL ELSE {x} END)")


def round2(x: str) -> str:
    """A decimal rounded half away from zero to cents, as a double."""
    return f"CAST(round({x}, 2) AS DOUBLE)"


def mean2(total: str, n: str) -> str:
    """``total / n`` rounded half away from zero to cents, in integer cents."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN ({n}) > 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) + ({n})) // (2 * ({n}))) "
        f"AS DOUBLE) / 100.0 END)"
    )
