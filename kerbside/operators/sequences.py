"""Lag and streak operators for series too long to sort in one task.

A window partitioned by series sends a whole series to one task. These operators split each series
into periods, process them in parallel, and combine the results using one or two rows per period.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.functions.sql import to_aliased_columns, struct


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are partitioned and ordered into series.

    Attributes:
        key: Non-null columns that identify a series.
        order: Columns that define a total order within a series.
        period: Non-null expression that is non-decreasing in that order, such as the date.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    period: str

    def in_periods(self, df: DataFrame) -> DataFrame:
        """Add ``_period``, and a ``_hash`` that avoids most string comparisons when sorting."""
        return df.selectExpr(
            "*",
            f"{self.period} AS _period",
            f"xxhash64(_period, {', '.join(self.key)}) AS _hash",
        )

    @property
    def whole(self) -> str:
        """Window spec over the rows of one series."""
        return f"PARTITION BY {', '.join(self.key)} ORDER BY {', '.join(self.order)}"

    @property
    def within_period(self) -> str:
        """Window spec over the rows of one period."""
        partition_by = ", ".join(["_hash", "_period", *self.key])
        return f"PARTITION BY {partition_by} ORDER BY {', '.join(self.order)}"

    @property
    def across_periods(self) -> str:
        """Window spec over the period summaries of one series."""
        return f"PARTITION BY {', '.join(self.key)} ORDER BY _period"


def with_previous(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the prior row's ``columns``, null for a series' first row."""
    lag_expr = f"lag({struct(columns)})"
    lagged = series.in_periods(df).selectExpr(
        *df.columns,
        f"{lag_expr} OVER ({series.within_period}) AS _previous",
        f"lead(true) OVER ({series.within_period}) IS NULL AS _closes_period",
    )
    # A period's first row follows the prior period's last row, so only boundary rows are needed.
    first_rows = (
        lagged.filter("_previous IS NULL OR _closes_period")
        .selectExpr("*", f"{lag_expr} OVER ({series.whole}) AS previous")
        .filter("_previous IS NULL")
    )
    remaining_rows = lagged.filter("_previous IS NOT NULL").selectExpr(
        "*", "_previous AS previous"
    )
    return remaining_rows.union(first_rows).drop("_previous", "_closes_period")


def longest_streak(df: DataFrame, series: SeriesSpec, condition: str) -> DataFrame:
    """Compute ``longest_streak``, the most consecutive rows matching ``condition``, per series.

    Uses gaps and islands: rows with the same running count of non-matching rows form a streak.
    Only a period's first and last streaks can cross a period boundary.
    """
    key = series.key
    streaks = (
        series.in_periods(df.selectExpr("*", f"{condition} AS _hit"))
        .selectExpr(
            "*", f"count_if(_hit IS NOT TRUE) OVER ({series.within_period}) AS _breaks"
        )
        .groupBy(*key, "_hash", "_period", "_breaks")
        .agg(*to_aliased_columns(_length="count_if(_hit)"))
    )
    period_summaries = streaks.groupBy(*key, "_hash", "_period").agg(
        *to_aliased_columns(
            _longest="max(_length)",
            _opening="sum(IF(_breaks = 0, _length, 0))",
            _closing="max_by(IF(_breaks = 0, 0, _length), _breaks)",
            _own_breaks="max(_breaks)",
        )
    )
    boundary_streaks = period_summaries.selectExpr(
        "*", f"sum(_own_breaks) OVER ({series.across_periods}) AS _breaks"
    ).selectExpr(
        *key,
        "_longest",
        "stack(2, _breaks - _own_breaks, _opening, _breaks, _closing) AS (_streak, _length)",
    )
    return (
        boundary_streaks.groupBy(*key, "_streak")
        .agg(*to_aliased_columns(_longest="greatest(sum(_length), max(_longest))"))
        .groupBy(*key)
        .agg(*to_aliased_columns(longest_streak="max(_longest)"))
    )
