"""Run a layer's data quality checks, record the results and apply the quality gate."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row

from kerbside.functions.sql import literal, literals, to_aliased_columns, struct
from kerbside.plans.run import Run
from kerbside.quality import gate, history
from kerbside.quality.suite import GRADE_COLUMNS, CheckGroup, Suite, Tables
from kerbside.quality.suites import REFERENTIAL
from kerbside.schemas import DQ_RESULTS, RUN_KEY
from kerbside.session import run_concurrently
from kerbside.settings import DEFAULTS, Settings
from kerbside.sources.inline import create_inline_df
from kerbside.sources.inputs import Inputs
from kerbside.sources.warehouse import TABLES, Warehouse

logger = logging.getLogger(__name__)

# The sources in the input folder that already have a bronze schema.
_BRONZE_SOURCES = {
    "bronze_trips": "taxi_trips",
    "bronze_zones": "taxi_zones",
    "bronze_weather": "weather_hourly",
}


def get_warehouse_tables(
    warehouse: Warehouse,
    read_source: Callable[[str], DataFrame],
    settings: Settings = DEFAULTS,
) -> Tables:
    """Return the warehouse tables of all three layers, plus the landing data and code lists."""
    return Tables(
        lambda name: warehouse[name].read() if name in TABLES else read_source(name),
        settings,
    )


def build_referential_report(warehouse: Warehouse) -> DataFrame:
    """Validate every foreign key of the stored facts without loading data or recording results."""
    results_df = REFERENTIAL.run(Tables(lambda name: warehouse[name].read()))
    return results_df.select("check_name", *GRADE_COLUMNS)


def get_input_tables(
    inputs: Inputs, warehouse: Warehouse | None = None, settings: Settings = DEFAULTS
) -> Tables:
    """Return tables that read bronze from the input folder and later layers from ``warehouse``."""

    def read_table(name: str) -> DataFrame:
        name = _BRONZE_SOURCES.get(name, name)
        return warehouse[name].read() if name in TABLES else inputs.read(name)

    return Tables(read_table, settings)


def record_results(warehouse: Warehouse, results_df: DataFrame) -> None:
    """Write results to the history, replacing any earlier attempt for the same run and layer."""
    warehouse["dq_results"].replace_groups(results_df, struct(RUN_KEY))


def record_run_log(warehouse: Warehouse, flagged_df: DataFrame) -> None:
    """Upsert a log entry for each run. The results must include a ``blocking`` column."""
    warehouse["dq_run_log"].upsert(history.build_run_log(flagged_df))


def record_checks(
    warehouse: Warehouse, suite: Suite, tables: Tables, run: Run
) -> DataFrame:
    """Run a suite, record its results and log entry under the run ID, and return the results.

    Each check group is a separate job that returns one row per check. Submitting them concurrently
    parallelizes query planning and lets small jobs use cluster capacity left idle by large ones.
    """

    def run_group(group: CheckGroup) -> list[Row]:
        return replace(suite, probes=(group,)).run(tables).collect()

    group_results = run_concurrently(
        warehouse.spark, *(partial(run_group, group) for group in suite.probes)
    )
    result_rows = (
        (run.run_id, run.started_at, *row) for rows in group_results for row in rows
    )
    results_df = create_inline_df(warehouse.spark, result_rows, DQ_RESULTS)
    record_results(warehouse, results_df)
    record_run_log(warehouse, _with_blocking_flag(results_df, suite))
    return results_df


def apply_gate(results_df: DataFrame, suite: Suite, run: Run) -> gate.Decision:
    """Evaluate the run's recorded results. Raise ``QualityGateError`` if an enforced gate fails."""
    flagged_df = _with_blocking_flag(results_df, suite)
    decision = gate.evaluate_gate(
        flagged_df, run.run_id, suite.layer, run.gate_mode, suite.limits
    )
    logger.info("%s", decision)
    return decision


def check_layer(
    warehouse: Warehouse, suite: Suite, tables: Tables, run: Run
) -> DataFrame:
    """Run and record a suite, apply the gate, and return the results with a ``verdict`` column."""
    results_df = record_checks(warehouse, suite, tables, run)
    return results_df.select(
        "*",
        *to_aliased_columns(
            verdict=literal(apply_gate(results_df, suite, run).verdict)
        ),
    )


def _with_blocking_flag(results_df: DataFrame, suite: Suite) -> DataFrame:
    is_blocking = f"array_contains(array({literals(suite.blocking_names)}), check_name)"
    return results_df.select("*", *to_aliased_columns(blocking=is_blocking))
