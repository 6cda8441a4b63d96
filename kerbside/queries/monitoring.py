"""Queries for monitoring the data quality history and the rule catalogue."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.quality import record_results, record_run_log
from kerbside.quality import catalogue, gate, history
from kerbside.quality.suites import SUITES
from kerbside.sources.inputs import Inputs
from kerbside.sources.warehouse import Warehouse


def _read_flagged_results(spark: SparkSession, input_folder: str) -> DataFrame:
    inputs = Inputs(spark, input_folder)
    return history.with_blocking_flag(inputs.results, inputs.rules)


def dq_catalogue_rebuild(spark: SparkSession, input_folder: str) -> DataFrame:
    """Rebuild the catalogue and return each rule with its basis and an unusual-threshold flag."""
    table = Warehouse.scratch(spark)["dq_rules"]
    table.overwrite(Inputs(spark, input_folder).rules)
    return catalogue.annotate(table.read())


def dq_basis_shares(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count rules by basis: structural, tolerated, provisional or untagged."""
    return catalogue.basis_shares(Inputs(spark, input_folder).rules)


def dq_debatable_rules(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the rules with a provisional or unusual threshold, and the rationale for each."""
    return catalogue.debatable_rules(Inputs(spark, input_folder).rules)


def dq_results_record(spark: SparkSession, input_folder: str) -> DataFrame:
    """Record new results and return the stored history; a rerun replaces its previous rows."""
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse.scratch(spark)
    record_results(warehouse, inputs.results)
    record_results(warehouse, inputs.read("dq_new_results"))
    return warehouse["dq_results"].read()


def dq_run_log(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the audit log, one row per run and layer, and flag each layer's latest run."""
    warehouse = Warehouse.scratch(spark)
    record_run_log(warehouse, _read_flagged_results(spark, input_folder))
    return history.with_latest_flag(warehouse["dq_run_log"].read())


def dq_layer_overview(spark: SparkSession, input_folder: str) -> DataFrame:
    """Summarize the latest run of each layer."""
    inputs = Inputs(spark, input_folder)
    return history.build_layer_overview(inputs.results, inputs.rules)


def dq_gate_verdicts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the quality gate outcome and the failed blocking checks for each recorded run."""
    return gate.compute_verdicts(_read_flagged_results(spark, input_folder))


def dq_latest_status_matrix(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count checks by table and status in each layer's latest run."""
    return history.build_status_matrix(Inputs(spark, input_folder).results)


def dq_latest_findings(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the non-passing checks from the latest runs with explanations, most severe first."""
    inputs = Inputs(spark, input_folder)
    return history.get_latest_findings(inputs.results, inputs.rules)


def dq_check_trend(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each check's failure percentage over time and its change since the previous run."""
    return history.compute_failure_trend(Inputs(spark, input_folder).results)


def dq_changed_checks(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find changes in each check's status, failure count or threshold between runs."""
    return history.find_changed_results(Inputs(spark, input_folder).results)


def dq_rule_drift(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find undocumented checks, rules that did not run, and threshold mismatches."""
    inputs = Inputs(spark, input_folder)
    return history.detect_rule_drift(inputs.results, inputs.rules)


def dq_inert_blocking_names(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find blocking checks that the quality gate expects but are missing from at least one run."""
    inputs = Inputs(spark, input_folder)
    return history.find_missing_blocking_checks(inputs.results, inputs.rules)


def dq_most_failing_checks(spark: SparkSession, input_folder: str) -> DataFrame:
    """Rank checks by failure frequency and report each one's longest failure streak."""
    return history.rank_checks_by_failures(Inputs(spark, input_folder).results)


def approx_threshold_baselines(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate the typical and high failure rates of each provisional rule."""
    inputs = Inputs(spark, input_folder)
    return catalogue.threshold_baselines(inputs.results, inputs.rules)


def dq_builtin_catalogue(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the catalogue of built-in checks and verify the trip checks' actions."""
    table = Warehouse.scratch(spark)["dq_rules"]
    table.overwrite(catalogue.describe_suites(spark, SUITES.values()))
    return catalogue.verify_trip_actions(
        table.read(), Inputs(spark, input_folder).trips
    )
