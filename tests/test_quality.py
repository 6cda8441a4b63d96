from collections import Counter
from dataclasses import replace

import pytest

from kerbside import schemas
from kerbside.errors import QualityGateError
from kerbside.plans import quality
from kerbside.plans.run import Run
from kerbside.quality import checks, gate
from kerbside.quality.gate import GateMode
from kerbside.quality.suite import CheckGroup, Suite, Tables, evaluate_metrics
from kerbside.quality.suites import BRONZE, SUITES
from tests.rows import parse_timestamp, bronze_trips, make_df, result, make_trip, values

pytestmark = pytest.mark.usefixtures("spark")

FARE_SUITE = Suite(
    "bronze",
    (
        CheckGroup(
            "rides",
            lambda tables: tables["rides"],
            (
                checks.NOT_EMPTY,
                checks.not_null("fare_given", "fare_amount", checks.BLOCKING),
                checks.within("fare_plausible", "fare_amount", 0, 100),
            ),
        ),
    ),
)


def make_ride_tables(*fares: float | None) -> Tables:
    return Tables.of(
        {"rides": bronze_trips(*(make_trip(fare_amount=fare) for fare in fares))}
    )


def decide(rows: list[dict], mode=GateMode.REPORT, limits=()) -> gate.Decision:
    results_df = make_df(schemas.DQ_RESULTS | {"blocking": "boolean"}, rows)
    return gate.evaluate_gate(results_df, "r", "bronze", mode, limits)


def test_each_table_has_expected_number_of_uniquely_named_checks():
    check_keys = [
        (table, check.name)
        for suite in SUITES.values()
        for table, check in suite.checks()
    ]

    assert len(set(check_keys)) == 217
    assert Counter(table for table, _ in check_keys) == {
        "taxi_trips": 65,
        "taxi_zones": 14,
        "weather_hourly": 36,
        "silver_trips": 30,
        "silver_zones": 14,
        "silver_weather": 25,
        "dim_date": 5,
        "dim_weather": 6,
        "dim_zone": 5,
        "fact_trips": 17,
    }


def test_unknown_check_name_raises():
    with pytest.raises(KeyError, match="table_not_emtpy"):
        BRONZE.only(taxi_trips=["table_not_emtpy"])


def test_status_uses_unrounded_failure_percentage():
    expected = {
        (0, 0, 0.0): "PASS",
        (1, 10**9, 0.0): "FAIL",
        (5, 100, 5.0): "WARN",
        (50_000_001, 10**9, 5.0): "FAIL",
        (1, 1, 100.0): "WARN",
        (3, 1, 100.0): "FAIL",
        (1, 0, 100.0): "FAIL",
        (None, 10, 100.0): "FAIL",
    }
    schema = schemas.subset(
        schemas.DQ_RESULTS, "failed_rows", "total_rows", "threshold_pct"
    )
    results_df = evaluate_metrics(
        make_df(schema, [dict(zip(schema, case, strict=True)) for case in expected])
    )

    assert {
        row[:3]: row[3] for row in values(results_df, *schema, "status")
    } == expected


def test_empty_table_fails_checks():
    columns = ("check_name", "failed_rows", "status")

    assert values(FARE_SUITE.run(make_ride_tables()), *columns) == [
        ("fare_given", None, "FAIL"),
        ("fare_plausible", None, "FAIL"),
        ("table_not_empty", 1, "FAIL"),
    ]
    lenient_results_df = replace(FARE_SUITE, empty_passes=True).run(make_ride_tables())
    assert values(lenient_results_df.filter("status != 'PASS'"), *columns) == [
        ("table_not_empty", 1, "FAIL")
    ]


def test_enforced_gate_records_results_before_raising_and_rerun_replaces_them(
    warehouse,
):
    run = Run("nightly", parse_timestamp("2026-05-31"), GateMode.ENFORCE)
    quality.check_layer(warehouse, FARE_SUITE, make_ride_tables(500.0), Run("earlier"))

    with pytest.raises(
        QualityGateError, match="bronze gate of run nightly: stopped.*fare_given"
    ):
        quality.check_layer(warehouse, FARE_SUITE, make_ride_tables(None, 5.0), run)
    run_log = warehouse["dq_run_log"]
    statuses = values(run_log.read(), "run_id", "overall_status")
    assert statuses == [("earlier", "WARN"), ("nightly", "FAIL")]

    reduced_suite = FARE_SUITE.only(rides=["fare_given"])
    next_month_rerun = replace(run, started_at=parse_timestamp("2026-06-01"))
    quality.check_layer(
        warehouse, reduced_suite, make_ride_tables(5.0), next_month_rerun
    )

    assert values(run_log.read(), "checks_run", "overall_status") == [
        (1, "PASS"),
        (3, "WARN"),
    ]
    assert values(warehouse["dq_results"].read(), "run_id") == ["earlier"] * 3 + [
        "nightly"
    ]


@pytest.mark.parametrize(
    ("status", "verdict"), [("PASS", "continue"), ("FAIL", "stop")]
)
def test_report_only_gate_never_reports_passed(status, verdict):
    decision = decide([result("r", "2026-03-01", status, blocking=True)])

    assert decision.verdict == verdict
    assert "not enforced" in str(decision) and "passed" not in str(decision)


def test_gate_stops_run_on_five_non_blocking_failures():
    failures = [
        result("r", "2026-03-01", "FAIL", name, blocking=False) for name in "abcde"
    ]

    assert "passed" in str(decide(failures[:4], GateMode.ENFORCE))
    with pytest.raises(QualityGateError, match="5 checks failed: a, b, c, d, e"):
        decide(failures, GateMode.ENFORCE)


def test_gate_stops_run_when_limit_threshold_is_reached():
    def evaluate_limit(failed_rows: int) -> gate.Decision:
        row = result("r", "2026-03-01", "WARN", "quarantine", failed_rows=failed_rows)
        return decide([row], limits=("quarantine",))

    assert evaluate_limit(4).causes == ()
    assert evaluate_limit(5).causes == ("limit reached: quarantine",)


def test_gate_stops_run_without_results():
    assert decide([result("another run", "2026-03-01", "PASS")]).verdict == "stop"
