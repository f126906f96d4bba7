"""Text snippets for the check SQL kept beside each report.

The check SQL states a report's result in plain SQL (DuckDB dialect) so
that tests can compare the Spark plan with an independent engine.  DuckDB
divides decimals in floating point, so the snippets round in exact integers:
for integers a and b > 0, ``a / b`` rounded half away from zero is
``(2a + b) // (2b)`` when a >= 0.
"""

from __future__ import annotations


def round_ratio(num: str, den: str) -> str:
    """Integer nearest to num/den, halves away from zero; NULL when den is 0 or NULL."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
            f"WHEN {n} >= 0 THEN (2 * {n} + {d}) // (2 * {d}) "
            f"ELSE -((2 * (-{n}) + {d}) // (2 * {d})) END)")


def pct2(part: str, whole: str) -> str:
    """100 * part / whole rounded to 2 places, as a double."""
    return f"({round_ratio(f'10000 * CAST(({part}) AS HUGEINT)', whole)} / 100.0)"


def cents(money: str) -> str:
    return f"CAST(({money}) * 100 AS HUGEINT)"


def mean2(total: str, n: str) -> str:
    """Exact mean of a money sum, rounded to 2 places, as a double."""
    return f"({round_ratio(cents(total), n)} / 100.0)"


def month(date: str) -> str:
    return f"CAST(date_trunc('month', {date}) AS DATE)"
