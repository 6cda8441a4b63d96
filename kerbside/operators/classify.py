"""Row-level data quality rules that tag each row with issues and a status without dropping any."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from kerbside.functions.sql import any_of, case_when, literals

IS_VALID = "dq_status IN ('PASS', 'WARN')"
IS_QUARANTINED = "dq_status = 'FAIL'"
VIEW_NAME = case_when(
    {"valid": IS_VALID, "quarantined": IS_QUARANTINED}, "unclassified"
)
FAIL_REASONS = "filter(qc_error_descriptions, issue -> issue LIKE 'FAIL:%')"

_MAX_RULES = 63


@dataclass(frozen=True)
class RowRule:
    """A data quality rule that is violated when ``condition`` is true. Null is not a violation.

    ``FAIL`` excludes the row from the gold layer; ``WARN`` only flags it.
    """

    severity: Literal["FAIL", "WARN"]
    code: str
    condition: str

    @property
    def issue(self) -> str:
        """The entry that the rule adds to a row's issue list."""
        return f"{self.severity}:{self.code}"


def violates_any(rules: Sequence[RowRule], severity: str) -> str:
    """Build a SQL predicate that is true when any rule of the given severity is violated."""
    return any_of(rule.condition for rule in rules if rule.severity == severity)


def classify(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add ``qc_error_descriptions``, in rule order, and the highest severity as ``dq_status``.

    Both columns are derived from a bitmask with one bit per rule, which keeps them consistent
    and avoids building an issue list for clean rows.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"between 1 and {_MAX_RULES} rules can be applied at once")
    rules_by_bit = {1 << position: rule for position, rule in enumerate(rules)}
    violation_mask = " | ".join(
        f"IF({rule.condition}, {bit}L, 0L)" for bit, rule in rules_by_bit.items()
    )
    fail_mask = sum(
        bit for bit, rule in rules_by_bit.items() if rule.severity == "FAIL"
    )
    all_issues = f"array({literals(rule.issue for rule in rules)})"
    issues = f"filter({all_issues}, (issue, position) -> getbit(_found, position) = 1)"
    status = case_when(
        {"PASS": "_found = 0", "FAIL": f"_found & {fail_mask}L != 0"}, "WARN"
    )
    return df.selectExpr("*", f"{violation_mask} AS _found").selectExpr(
        "* EXCEPT (_found)",
        f"IF(_found = 0, array(), {issues}) AS qc_error_descriptions",
        f"{status} AS dq_status",
    )


def filter_valid(classified: DataFrame) -> DataFrame:
    """Return the rows that are valid for downstream layers."""
    return classified.filter(IS_VALID)


def filter_quarantined(classified: DataFrame) -> DataFrame:
    """Return the quarantined rows with their ``fail_reasons``."""
    return classified.filter(IS_QUARANTINED).selectExpr(
        "*", f"{FAIL_REASONS} AS fail_reasons"
    )


def filter_unclassified(classified: DataFrame) -> DataFrame:
    """Return rows with an unknown status. These only exist if a release mislabelled them."""
    return classified.filter(f"{VIEW_NAME} = 'unclassified'")
