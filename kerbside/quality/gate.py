"""The quality gate, which uses a run's check results to decide if the next layer can start."""

from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import DataFrame

from kerbside.errors import QualityGateError
from kerbside.functions.sql import case_when, literal, literals, to_aliased_columns
from kerbside.schemas import RUN_KEY

# This many failures indicate a systemic problem, even if none of the checks is blocking.
FAILURE_LIMIT = 5

_IS_FAILURE = "status = 'FAIL'"
_CONTINUE = "will continue"


class GateMode(StrEnum):
    """Whether a gate failure aborts the job or is only reported."""

    REPORT = auto()
    ENFORCE = auto()


def compute_verdicts(results_df: DataFrame) -> DataFrame:
    """Compute the gate verdict per run and layer. The results must include a ``blocking`` column."""
    is_blocking_failure = f"{_IS_FAILURE} AND blocking"
    return (
        results_df.groupBy(*RUN_KEY)
        .agg(
            *to_aliased_columns(
                blocking_failures=f"count_if({is_blocking_failure})",
                total_failures=f"count_if({_IS_FAILURE})",
                # At most one name per blocking rule and table.
                _names=f"sort_array(collect_list(check_name) FILTER (WHERE {is_blocking_failure}))",
            )
        )
        .select(
            *RUN_KEY,
            "blocking_failures",
            "total_failures",
            *to_aliased_columns(
                blocking_names="IF(blocking_failures = 0, 'none', array_join(_names, ', '))",
                verdict=case_when(
                    {
                        "will stop: blocking check failed": "blocking_failures > 0",
                        f"will stop: {FAILURE_LIMIT} or more failures": (
                            f"total_failures >= {FAILURE_LIMIT}"
                        ),
                    },
                    otherwise=_CONTINUE,
                ),
            ),
        )
    )


@dataclass(frozen=True)
class Decision:
    """The quality gate outcome for one run and layer."""

    run_id: str
    layer: str
    mode: GateMode
    causes: tuple[str, ...]

    @property
    def verdict(self) -> str:
        """``stop`` or ``continue``, regardless of the gate mode."""
        return "stop" if self.causes else "continue"

    def __str__(self) -> str:
        causes = "; ".join(self.causes)
        if self.mode == GateMode.ENFORCE:
            outcome = f"stopped ({causes})" if causes else "passed"
        else:
            outcome = "not enforced; it would " + (
                f"stop ({causes})" if causes else "continue"
            )
        return f"{self.layer} gate of run {self.run_id}: {outcome}"


def evaluate_gate(
    results_df: DataFrame,
    run_id: str,
    layer: str,
    mode: GateMode,
    limits: tuple[str, ...] = (),
) -> Decision:
    """Evaluate the gate for one run and layer. Raise ``QualityGateError`` if an enforced gate fails.

    ``results_df`` must include a ``blocking`` column. The checks named in ``limits`` fail the gate
    as soon as they reach their threshold. A run with no results also fails, because its data has
    not been validated.
    """
    run_df = results_df.filter(
        f"run_id = {literal(run_id)} AND layer = {literal(layer)}"
    )
    summary = compute_verdicts(run_df).first()
    causes = []
    if summary is None:
        causes.append("no results were recorded")
    elif summary.blocking_failures:
        causes.append(f"blocking checks failed: {summary.blocking_names}")
    elif summary.verdict != _CONTINUE:
        causes.append(
            f"{summary.total_failures} checks failed: {_format_check_names(run_df.filter(_IS_FAILURE))}"
        )
    if limits:
        breached_checks = _format_check_names(
            run_df.filter(
                f"check_name IN ({literals(limits)}) AND failed_rows > 0"
            ).filter("100 * failed_rows >= threshold_pct * total_rows")
        )
        if breached_checks:
            causes.append(f"limit reached: {breached_checks}")
    decision = Decision(run_id, layer, GateMode(mode), tuple(causes))
    if decision.mode == GateMode.ENFORCE and causes:
        raise QualityGateError(str(decision))
    return decision


def _format_check_names(run_df: DataFrame) -> str:
    names_expr = "array_join(sort_array(collect_set(check_name)), ', ')"
    return run_df.selectExpr(names_expr).first()[0]
