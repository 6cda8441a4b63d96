"""The data quality check model and factory functions for common checks.

A check is a pair of SQL aggregates, a violation count and a total count, so any number of checks
can share a single table scan.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, StrEnum, auto

from kerbside.functions.numbers import sum_where
from kerbside.functions.sql import Value, literals


class Policy(Enum):
    """The highest violation percentage that only warns, and whether failure blocks the next layer."""

    BLOCKING = (0.0, True)
    STRICT = (0.0, False)
    TOLERANT = (5.0, False)
    ADVISORY = (100.0, False)

    def __init__(self, threshold_pct: float, blocking: bool) -> None:
        self.threshold_pct = threshold_pct
        self.blocking = blocking


class Category(StrEnum):
    """The data quality dimension that a check covers."""

    COMPLETENESS = auto()
    UNIQUENESS = auto()
    VALIDITY = auto()
    CONSISTENCY = auto()
    BUSINESS = auto()
    AT_REST_INTEGRITY = auto()


BLOCKING, STRICT, TOLERANT, ADVISORY = Policy
COMPLETENESS, UNIQUENESS, VALIDITY, CONSISTENCY, BUSINESS, AT_REST_INTEGRITY = Category


@dataclass(frozen=True)
class Check:
    """A single data quality assertion about a table.

    Attributes:
        name: The expected condition, phrased positively; unique within its table.
        category: The data quality dimension.
        policy: The failure threshold and its effect on the quality gate.
        failed: SQL aggregate that counts violations.
        total: SQL aggregate that counts the items evaluated.
        scope: What ``total`` counts, for the rule catalogue.
        offence: The predicate that matches violating rows, for row-level checks only.
    """

    name: str
    category: Category
    policy: Policy
    failed: str
    total: str = "count(*)"
    scope: str = "table_rows"
    offence: str | None = None


def forbid(
    name: str, condition: str, category: Category, policy: Policy = TOLERANT
) -> Check:
    """Check that no row matches ``condition``. Rows where it evaluates to null pass."""
    return Check(name, category, policy, f"count_if({condition})", offence=condition)


def require(name: str, assertion: str, category: Category, policy: Policy) -> Check:
    """Check a table-level aggregate ``assertion``. A failure counts as one violation."""
    return Check(name, category, policy, f"IF({assertion}, 0, 1)", "1", "scalar")


def not_null(name: str, column: str, policy: Policy = TOLERANT) -> Check:
    """Check that ``column`` contains no nulls."""
    return forbid(name, f"{column} IS NULL", COMPLETENESS, policy)


def not_blank(column: str) -> Check:
    """Check that ``column`` is never null, empty or only spaces."""
    return forbid(
        f"{column}_not_blank",
        f"coalesce(trim({column}), '') = ''",
        COMPLETENESS,
        STRICT,
    )


def within(
    name: str,
    column: str,
    lower: float,
    upper: float | None = None,
    policy: Policy = TOLERANT,
) -> Check:
    """Check that non-null values are within the inclusive bounds."""
    upper_clause = "" if upper is None else f" OR {column} > {upper}"
    return forbid(name, f"{column} < {lower}{upper_clause}", VALIDITY, policy)


def one_of(
    name: str, column: str, allowed: Iterable[Value], policy: Policy = TOLERANT
) -> Check:
    """Check that non-null values are in ``allowed``."""
    return forbid(name, f"{column} NOT IN ({literals(allowed)})", VALIDITY, policy)


def unique(name: str, column: str) -> Check:
    """Check that non-null values are unique. Each extra occurrence is a blocking violation."""
    return Check(
        name, UNIQUENESS, BLOCKING, f"count({column}) - count(DISTINCT {column})"
    )


def includes(
    name: str, column: str, required_values: Iterable[int], policy: Policy
) -> Check:
    """Check that each required value appears in at least one row."""
    all_present = " AND ".join(
        f"bool_or({column} = {value})" for value in required_values
    )
    return require(name, all_present, BUSINESS, policy)


def revenue_preserved(expected_cents: str, actual_cents: str) -> Check:
    """Check that two layers' revenues match within one currency unit or 0.1%, whichever is larger."""
    expected, actual = (
        f"coalesce(sum({cents}), 0)" for cents in (expected_cents, actual_cents)
    )
    within_tolerance = (
        f"abs({actual} - {expected}) <= greatest(100, abs({expected}) / 1000)"
    )
    return require("revenue_preserved", within_tolerance, CONSISTENCY, BLOCKING)


NOT_EMPTY = require("table_not_empty", "count(*) > 0", COMPLETENESS, BLOCKING)


# The three checks below run on the output of ``operators.joins.count_key_references``.


def foreign_keys_exist(
    name: str, role: str, category: Category, policy: Policy
) -> Check:
    """Check that every foreign key exists in the lookup. Each missing key counts only once."""
    is_referenced = f"role = '{role}' AND uses > 0 AND key IS NOT NULL"
    failed_expr = f"count_if({is_referenced} AND NOT listed)"
    return Check(
        name,
        category,
        policy,
        failed_expr,
        f"count_if({is_referenced})",
        "distinct_ids",
    )


def no_orphan_rows(name: str, role: str, category: Category, policy: Policy) -> Check:
    """Check the same constraint as :func:`foreign_keys_exist`, but count the affected rows."""
    failed_expr = sum_where(
        "uses", f"role = '{role}' AND key IS NOT NULL AND NOT listed"
    )
    return Check(
        name, category, policy, failed_expr, sum_where("uses", f"role = '{role}'")
    )


def all_keys_referenced(
    name: str, role: str, category: Category, policy: Policy
) -> Check:
    """Check that every lookup key is referenced by at least one row."""
    in_lookup = f"role = '{role}' AND listed"
    failed_expr = f"count_if({in_lookup} AND uses = 0)"
    return Check(
        name, category, policy, failed_expr, f"count_if({in_lookup})", "distinct_ids"
    )
