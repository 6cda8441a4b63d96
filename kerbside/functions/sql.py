"""Helpers for SQL literals, aliased columns and conditional expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | date | datetime | None


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. A ``datetime`` becomes a ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case float():
            return f"{value}D"
    return str(value)


def literals(values: Iterable[Value]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def struct(fields: Iterable[str]) -> str:
    """Combine expressions into a struct, which compares field by field with nulls first."""
    return f"struct({', '.join(fields)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def case_when(conditions: Mapping[Value, str], otherwise: Value = None) -> str:
    """Build a ``CASE`` that returns the first label whose condition is true, else ``otherwise``."""
    branches = (
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {' '.join(branches)} ELSE {literal(otherwise)} END"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
