"""Compute check metrics and evaluate them against their thresholds."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame

from kerbside.functions.numbers import percent
from kerbside.functions.sql import case_when, literal, literals, to_aliased_columns
from kerbside.quality.checks import Check
from kerbside.settings import DEFAULTS, Settings

GRADE_COLUMNS = ("failed_rows", "total_rows", "failed_pct", "threshold_pct", "status")


class Tables:
    """Input tables for checks, each read once on first access via ``tables["name"]``."""

    def __init__(
        self, reader: Callable[[str], DataFrame], settings: Settings = DEFAULTS
    ) -> None:
        self.settings = settings
        self._read = reader
        self._frames: dict[str, DataFrame] = {}
        self._lock = Lock()

    @classmethod
    def of(
        cls, dataframes: Mapping[str, DataFrame], settings: Settings = DEFAULTS
    ) -> "Tables":
        """Create an instance from existing DataFrames, keyed by table name."""
        return cls(dataframes.__getitem__, settings)

    def __getitem__(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._frames:
                self._frames[name] = self._read(name)
            return self._frames[name]


@dataclass(frozen=True)
class CheckGroup:
    """Checks for one table that share a single aggregation over ``rows``."""

    table_name: str
    rows: Callable[[Tables], DataFrame]
    checks: tuple[Check, ...]


def compute_metrics(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all check counts in one aggregation and return one row per check and ``by`` group.

    ``df`` may be a streaming DataFrame.
    """
    counts_df = df.groupBy(*by).agg(
        *to_aliased_columns(
            failed_rows=f"CAST(array({', '.join(c.failed for c in checks)}) AS array<bigint>)",
            total_rows=f"CAST(array({', '.join(c.total for c in checks)}) AS array<bigint>)",
        )
    )
    metadata = {
        "check_category": (check.category for check in checks),
        "check_name": (check.name for check in checks),
        "threshold_pct": (check.policy.threshold_pct for check in checks),
    }
    return counts_df.selectExpr(
        *by, "total_rows", "posexplode(failed_rows) AS (position, failed_rows)"
    ).selectExpr(
        *by,
        *(
            f"array({literals(values)})[position] AS {name}"
            for name, values in metadata.items()
        ),
        "failed_rows",
        "total_rows[position] AS total_rows",
    )


def evaluate_metrics(metrics_df: DataFrame) -> DataFrame:
    """Add ``failed_pct`` and ``status``. Null counts and violations with a zero total both fail."""
    within_threshold = (
        "total_rows > 0 AND 100 * failed_rows <= threshold_pct * total_rows"
    )
    return metrics_df.select(
        "*",
        *to_aliased_columns(
            failed_pct=percent("failed_rows", "total_rows", digits=4),
            status=case_when(
                {"PASS": "failed_rows = 0", "WARN": within_threshold}, otherwise="FAIL"
            ),
        ),
    )


@dataclass(frozen=True)
class Suite:
    """The data quality checks for one layer.

    Attributes:
        layer: ``bronze``, ``silver`` or ``gold``.
        probes: The checks, grouped by the DataFrame that they aggregate.
        limits: Names of non-blocking checks that still fail the gate on reaching their threshold.
        empty_passes: Whether a check passes on empty input. If false, its violation count is set
            to null and it fails, so that an empty table is not reported as healthy.
    """

    layer: str
    probes: tuple[CheckGroup, ...]
    limits: tuple[str, ...] = ()
    empty_passes: bool = False

    def checks(self) -> Iterator[tuple[str, Check]]:
        """Iterate over all ``(table_name, check)`` pairs."""
        return (
            (group.table_name, check) for group in self.probes for check in group.checks
        )

    @property
    def blocking_names(self) -> list[str]:
        """The names of the checks whose failure blocks the next layer."""
        return sorted(
            {check.name for _, check in self.checks() if check.policy.blocking}
        )

    def only(self, **names_by_table: Sequence[str]) -> "Suite":
        """Return a suite with only the given checks per table. Unused inputs are never read."""
        requested = {
            (table, name) for table, names in names_by_table.items() for name in names
        }
        unknown = requested - {(table, check.name) for table, check in self.checks()}
        if unknown:
            raise KeyError(f"no such {self.layer} checks: {sorted(unknown)}")
        groups = []
        for group in self.probes:
            checks = tuple(
                c for c in group.checks if (group.table_name, c.name) in requested
            )
            if checks:
                groups.append(replace(group, checks=checks))
        return replace(self, probes=tuple(groups))

    def revised(self, transform: Callable[[Check], Check]) -> "Suite":
        """Return a copy with ``transform`` applied to every check, e.g. to change its policy."""
        groups = (
            replace(group, checks=tuple(map(transform, group.checks)))
            for group in self.probes
        )
        return replace(self, probes=tuple(groups))

    def run(self, tables: Tables) -> DataFrame:
        """Evaluate the suite and return one result row per check."""
        metrics_df = reduce(
            DataFrame.unionByName,
            (
                compute_metrics(group.rows(tables), group.checks).selectExpr(
                    f"{literal(group.table_name)} AS table_name", "*"
                )
                for group in self.probes
            ),
        )
        if not self.empty_passes:
            metrics_df = metrics_df.selectExpr(
                "* EXCEPT (failed_rows)",
                "IF(total_rows = 0 AND failed_rows = 0, NULL, failed_rows) AS failed_rows",
            )
        return evaluate_metrics(metrics_df).selectExpr(
            f"{literal(self.layer)} AS layer",
            "table_name",
            "check_category",
            "check_name",
            *GRADE_COLUMNS,
        )
