"""Reports on the history of data quality check results."""

from pyspark.sql import DataFrame

from kerbside.functions.numbers import percent
from kerbside.functions.sql import case_when, to_aliased_columns
from kerbside.functions.times import day_of
from kerbside.operators.joins import join_on, lookup_join
from kerbside.operators.profile import with_global_rank
from kerbside.operators.sequences import SeriesSpec, longest_streak, with_previous
from kerbside.schemas import CHECK_KEY, RUN_KEY

# There are few checks but the run count keeps growing, so partition each check's history by day.
CHECK_HISTORY = SeriesSpec(
    CHECK_KEY, order=("run_ts", "run_id"), period=day_of("run_ts")
)

LAYER_ORDER = case_when({1: "layer = 'bronze'", 2: "layer = 'silver'"}, otherwise=3)


def get_blocking_checks(rules_df: DataFrame) -> DataFrame:
    """Return each layer's blocking check names. A name is blocking for every table in its layer."""
    return rules_df.filter("blocking").select("layer", "check_name").distinct()


def with_blocking_flag(results_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add a ``blocking`` column that is true if the check is blocking for its layer."""
    blocking_df = get_blocking_checks(rules_df).selectExpr("*", "true AS _listed")
    return join_on(results_df, blocking_df, ["layer", "check_name"], "left").selectExpr(
        "* EXCEPT (_listed)", "_listed IS NOT NULL AS blocking"
    )


def build_run_log(flagged_df: DataFrame) -> DataFrame:
    """Build one log entry per run and layer. Non-blocking failures only result in ``WARN``."""
    return flagged_df.groupBy(*RUN_KEY).agg(
        *to_aliased_columns(
            run_ts="max(run_ts)",
            tables_checked="count(DISTINCT table_name)",
            checks_run="count(*)",
            checks_passed="count_if(status = 'PASS')",
            checks_warned="count_if(status = 'WARN')",
            checks_failed="count_if(status = 'FAIL')",
            overall_status=case_when(
                {
                    "FAIL": "bool_or(blocking AND status = 'FAIL')",
                    "PASS": "bool_and(status = 'PASS')",
                },
                otherwise="WARN",
            ),
        )
    )


def _get_latest_run_timestamps(df: DataFrame) -> DataFrame:
    return df.groupBy("layer").agg(
        *to_aliased_columns(run_ts="max(run_ts)", _latest="true")
    )


def latest(df: DataFrame) -> DataFrame:
    """Filter results or log entries to each layer's latest run, including ties."""
    return lookup_join(
        df, _get_latest_run_timestamps(df), ["layer", "run_ts"], "left_semi"
    )


def with_latest_flag(df: DataFrame) -> DataFrame:
    """Add an ``is_latest`` column that is true for each layer's latest run, including ties."""
    return lookup_join(
        df, _get_latest_run_timestamps(df), ["layer", "run_ts"], "left"
    ).selectExpr("* EXCEPT (_latest)", "_latest IS NOT NULL AS is_latest")


def build_layer_overview(results_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each layer's latest run log entry, with ``layer_order`` from bronze to gold."""
    run_log_df = build_run_log(with_blocking_flag(latest(results_df), rules_df))
    return run_log_df.select("*", *to_aliased_columns(layer_order=LAYER_ORDER))


def build_status_matrix(results_df: DataFrame) -> DataFrame:
    """Count checks by table and status for each layer's latest run."""
    checks_per_table = "sum(checks) OVER (PARTITION BY layer, run_id, table_name)"
    return (
        latest(results_df)
        .groupBy("layer", "run_id", "table_name", "status", "run_ts")
        .agg(*to_aliased_columns(checks="count(*)"))
        .select(
            "*",
            *to_aliased_columns(
                pct=percent("checks", checks_per_table), layer_order=LAYER_ORDER
            ),
        )
    )


def get_latest_findings(results_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the latest runs' warnings and failures with rule metadata, ranked by severity."""
    metric_columns = (
        "failed_rows",
        "total_rows",
        "failed_pct",
        "threshold_pct",
        "status",
    )
    rule_columns = (
        "blocking",
        "denominator_scope",
        "silver_action",
        "rule_description",
    )
    urgency = case_when(
        {1: "status = 'FAIL' AND blocking", 2: "status = 'FAIL'"}, otherwise=3
    )
    severity = "elt(_urgency, 'BLOCKING FAIL', 'fail (recorded, not blocking)', status)"
    findings_df = (
        latest(results_df)
        .filter("status != 'PASS'")
        .join(rules_df.select(*CHECK_KEY, *rule_columns), list(CHECK_KEY), "left")
        .selectExpr(
            "run_id",
            *CHECK_KEY,
            *metric_columns,
            *rule_columns,
            f"{urgency} AS _urgency",
        )
        .select("*", *to_aliased_columns(severity=severity))
    )
    return with_global_rank(findings_df, ["_urgency"], ["failed_pct"], "priority").drop(
        "_urgency"
    )


def compute_failure_trend(results_df: DataFrame) -> DataFrame:
    """Compare each result's failure percentage with that of the check's previous run."""
    metrics_df = results_df.select(
        "run_id", *CHECK_KEY, "run_ts", "failed_pct", "status"
    )
    return with_previous(metrics_df, CHECK_HISTORY, ["failed_pct"]).selectExpr(
        *metrics_df.columns,
        "previous.failed_pct AS previous_pct",
        "round(failed_pct - previous.failed_pct, 4) AS pct_change",
    )


def find_changed_results(results_df: DataFrame) -> DataFrame:
    """Return results whose count, threshold or status changed since the check's previous run."""
    prev_aliases = {
        "failed_rows": "prev_failed_rows",
        "threshold_pct": "prev_threshold",
        "status": "prev_status",
    }
    metrics_df = results_df.select("run_id", *CHECK_KEY, "run_ts", *prev_aliases)
    return (
        with_previous(metrics_df, CHECK_HISTORY, list(prev_aliases))
        .filter(" OR ".join(f"{name} != previous.{name}" for name in prev_aliases))
        .selectExpr(
            *metrics_df.columns,
            *(f"previous.{name} AS {alias}" for name, alias in prev_aliases.items()),
        )
    )


def rank_checks_by_failures(results_df: DataFrame) -> DataFrame:
    """Aggregate each check's full history and rank checks by failure count within each layer."""
    totals_df = results_df.groupBy(*CHECK_KEY).agg(
        *to_aliased_columns(
            runs="count(*)",
            failures="count_if(status = 'FAIL')",
            warnings="count_if(status = 'WARN')",
            worst_pct="max(failed_pct)",
            last_failed_ts="max(run_ts) FILTER (WHERE status = 'FAIL')",
        )
    )
    streaks_df = longest_streak(results_df, CHECK_HISTORY, "status = 'FAIL'")
    return totals_df.join(streaks_df, list(CHECK_KEY)).select(
        "*",
        *to_aliased_columns(
            failure_rank="rank() OVER (PARTITION BY layer ORDER BY failures DESC)"
        ),
    )


def detect_rule_drift(results_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return mismatches between the checks in the latest runs and the rule catalogue."""
    executed_df = latest(results_df).select(
        *CHECK_KEY, *to_aliased_columns(threshold_in_run="threshold_pct", ran="true")
    )
    documented_df = rules_df.select(
        *CHECK_KEY,
        *to_aliased_columns(threshold_in_rules="threshold_pct", documented="true"),
    )
    drift = case_when(
        {
            "RAN BUT NOT DOCUMENTED": "documented IS NULL",
            "DOCUMENTED BUT DID NOT RUN": "ran IS NULL",
            "THRESHOLD MISMATCH": "threshold_in_run != threshold_in_rules",
        }
    )
    return (
        executed_df.distinct()
        .join(documented_df, list(CHECK_KEY), "full")
        .select(
            *CHECK_KEY,
            "threshold_in_run",
            "threshold_in_rules",
            *to_aliased_columns(drift=drift),
        )
        .filter("drift IS NOT NULL")
    )


def find_missing_blocking_checks(
    results_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return blocking checks missing from at least one run, which can let the gate pass silently."""
    # Collect only blocking check names per run, so the catalogue bounds the array size.
    runs_df = (
        with_blocking_flag(results_df, rules_df)
        .groupBy(*RUN_KEY)
        .agg(
            *to_aliased_columns(
                run_ts="max(run_ts)",
                produced="collect_set(IF(blocking, check_name, NULL))",
            )
        )
    )
    blocking_df = (
        get_blocking_checks(rules_df)
        .groupBy("layer")
        .agg(*to_aliased_columns(names="collect_list(check_name)"))
    )
    return (
        join_on(runs_df, blocking_df, ["layer"], "inner")
        .selectExpr("layer", "run_ts", "produced", "explode(names) AS check_name")
        .select(
            "*", *to_aliased_columns(missing="NOT array_contains(produced, check_name)")
        )
        .groupBy("layer", "check_name")
        .agg(
            *to_aliased_columns(
                runs="count(*)",
                runs_missing="count_if(missing)",
                last_produced_ts="max(run_ts) FILTER (WHERE NOT missing)",
                missing_in_latest="max(run_ts) FILTER (WHERE missing) = max(run_ts)",
            )
        )
        .filter("runs_missing > 0")
    )


def get_current_streak_results(results_df: DataFrame) -> DataFrame:
    """Return each check's latest non-failing result, if any, and all subsequent failures.

    Earlier results cannot affect the current failure streak, even with late-arriving data.
    """
    sort_key = "struct(run_ts, run_id)"
    last_recovery_df = (
        results_df.filter("status != 'FAIL'")
        .groupBy(*CHECK_KEY)
        .agg(*to_aliased_columns(_recovered=f"max({sort_key})"))
    )
    return (
        lookup_join(results_df, last_recovery_df, CHECK_KEY, "left")
        .filter(f"_recovered IS NULL OR {sort_key} >= _recovered")
        .drop("_recovered")
    )


def get_open_alerts(current_streak_df: DataFrame) -> DataFrame:
    """Return one row per currently failing check from :func:`get_current_streak_results` output."""
    return (
        current_streak_df.filter("status = 'FAIL'")
        .groupBy(*CHECK_KEY)
        .agg(
            *to_aliased_columns(
                _last="max(struct(run_ts, run_id, failed_pct))",
                consecutive_failures="count(*)",
                failing_since="min(run_ts)",
            )
        )
        .select(
            *CHECK_KEY,
            "_last.run_id",
            "_last.run_ts",
            "_last.failed_pct",
            "consecutive_failures",
            "failing_since",
        )
    )
