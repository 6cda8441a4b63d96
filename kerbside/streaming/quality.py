"""Streaming data quality checks and alerts that surface issues ahead of the batch checks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.sql import to_aliased_columns
from kerbside.layers.trips import HAS_BOTH_TIMES
from kerbside.quality import history
from kerbside.quality.checks import COMPLETENESS, STRICT, forbid
from kerbside.quality.suite import GRADE_COLUMNS, evaluate_metrics, compute_metrics
from kerbside.quality.suites import bronze_trips
from kerbside.schemas import CHECK_KEY, DQ_RESULTS, subset
from kerbside.session import materialize
from kerbside.sources.spec import TableSpec
from kerbside.sources.table import Table
from kerbside.sources.versions import MicroBatch
from kerbside.sources.warehouse import BY_FILE_MONTH, Warehouse
from kerbside.streaming.runner import start

FILE_CHECKS = (
    forbid("times_not_null", f"NOT ({HAS_BOTH_TIMES})", COMPLETENESS, STRICT),
    forbid(
        "zones_not_null",
        "pu_location_id IS NULL OR do_location_id IS NULL",
        COMPLETENESS,
        STRICT,
    ),
    bronze_trips.DISTANCE_NOT_NEGATIVE,
    bronze_trips.DROPOFF_AFTER_PICKUP,
    bronze_trips.FARE_IMPLIES_DISTANCE,
)

_FILE_GRADES = TableSpec(
    {"source_file": "string", **subset(DQ_RESULTS, "check_name", *GRADE_COLUMNS)},
    key=("source_file", "check_name"),
    partitioning=BY_FILE_MONTH,
)

_LAST_RESULT_SCHEMA = subset(DQ_RESULTS, *CHECK_KEY, "run_id", "run_ts", "failed_pct")
_OPEN_FAILURE_STREAKS = TableSpec(_LAST_RESULT_SCHEMA | {"status": "string"})
_OPEN_ALERTS = TableSpec(
    _LAST_RESULT_SCHEMA
    | {"consecutive_failures": "bigint", "failing_since": "timestamp_ntz"},
    CHECK_KEY,
)


def get_file_grades_table(warehouse: Warehouse) -> Table:
    """Return the table of ``FILE_CHECKS`` results per source file, for the rows received so far."""
    return warehouse.table("file_grades", _FILE_GRADES)


def grade_files(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges each micro-batch's check counts into the ``file_grades`` table.

    Results for source files absent from the batch are left unchanged.
    """
    metric_columns = (*_FILE_GRADES.key, "failed_rows", "total_rows", "threshold_pct")
    aggregations = to_aliased_columns(
        failed_rows="sum(failed_rows)",
        total_rows="sum(total_rows)",
        threshold_pct="min(threshold_pct)",
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        metrics_df = materialize(
            compute_metrics(batch_df, FILE_CHECKS, by=["source_file"]).select(
                *metric_columns
            )
        )

        def recompute_grades(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.select(*metric_columns).union(metrics_df)
            return evaluate_metrics(
                combined_df.groupBy(*_FILE_GRADES.key).agg(*aggregations)
            )

        get_file_grades_table(warehouse).revise(metrics_df, recompute_grades, batch)

    return start(bronze, warehouse, "file_quality", process_batch, interval)


def get_open_alerts_table(warehouse: Warehouse) -> Table:
    """Return the table of currently failing checks and how long each has been failing."""
    return warehouse.table("open_alerts", _OPEN_ALERTS)


def track_alerts(
    results_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the ``open_alerts`` table from check results.

    Results may arrive out of order and a late recovery can split a failure streak, so a counter
    is not enough. A state table keeps each check's results since its last recovery and drops
    older ones.
    """
    streaks_table = warehouse.table("open_check_tails", _OPEN_FAILURE_STREAKS)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        streaks_table.rewrite(
            lambda existing_df: history.get_current_streak_results(
                existing_df.union(batch_df)
            ),
            batch=batch,
        )
        get_open_alerts_table(warehouse).overwrite(
            history.get_open_alerts(streaks_table.read())
        )

    return start(
        results_df.select(*_OPEN_FAILURE_STREAKS.schema),
        warehouse,
        "check_alerts",
        process_batch,
        interval,
    )
