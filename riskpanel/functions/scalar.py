"""Row-level SQL expressions that follow the library's null-handling conventions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literal_list(values: Iterable[object]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. Spark orders NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def probability_or_null(value: str) -> str:
    """Replace values outside [0, 1], including NaN, with null."""
    return f"IF({value} >= 0 AND {value} <= 1, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null when the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is zero."""
    return safe_divide(f"100D * ({part})", total)


def relative_change(value: str, base: str) -> str:
    """Return the relative change from ``base`` to ``value``."""
    return f"({safe_divide(value, base)} - 1)"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    terms = [flag(condition) for condition in conditions]
    # Sum pairwise to keep the expression tree shallow and fast to analyse.
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return terms[0]


def all_not_null(columns: Iterable[str]) -> str:
    """Return a predicate that is true when all of the columns are non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def case_when(rules: Mapping[object, str], otherwise: object = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in rules.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def zero_within_tolerance(value: str, tolerance: float) -> str:
    """Replace values within ``tolerance`` of zero with zero to suppress floating-point noise."""
    return f"IF(abs({value}) <= {literal(tolerance)}, 0D, {value})"
