"""Tests for the full quality report, including counts for checks not covered by smaller queries."""

import pytest

from kerbside.queries.runs import full_quality_report
from kerbside.sources.warehouse import TABLES, Warehouse
from tests.comparing import connect_duckdb

_TOTAL_CHARGES_SQL = """list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, cbd_congestion_fee, -total_amount
]::DECIMAL(18, 2)[])"""


def _build_unknown_label_predicate(column: str) -> str:
    return (
        f"{column} NOT IN (SELECT label FROM code_labels WHERE code_set = '{column}')"
    )


# Table name -> check name -> SQL predicate matching the rows that should fail the check.
VIOLATION_PREDICATES = {
    "silver_trips": {
        "ingestion_time_recorded": "ingestion_time IS NULL",
        "source_file_recorded": "source_file IS NULL",
        "rows_carrying_a_warning": "dq_status = 'WARN'",
        "charges_reconcile_by_vendor": f"vendor_id IN (1, 2) AND abs({_TOTAL_CHARGES_SQL}) > 0.01",
    },
    "silver_zones": {
        "borough_not_blank": "ifnull(borough, '') = ''",
        "zone_name_not_blank": "ifnull(zone_name, '') = ''",
        "borough_in_domain": _build_unknown_label_predicate("borough"),
        "service_zone_in_domain": _build_unknown_label_predicate("service_zone"),
        "location_id_in_range": "location_id NOT BETWEEN 1 AND 265",
    },
    "silver_weather": {
        "rain_not_negative": "rain < 0",
        "cloud_cover_0_to_100": "cloud_cover NOT BETWEEN 0 AND 100",
        "gusts_at_least_wind_speed": "wind_speed_10m > wind_gusts_10m",
        "source_file_month_is_real": "ifnull(source_file_month, '{') LIKE '%{%'",
    },
    "fact_trips": {
        "trips_carrying_silver_warnings": "len(qc_error_descriptions) > 0",
        "trips_without_weather": "weather_key IS NULL",
    },
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Warehouse:
    return Warehouse(spark, tmp_path_factory.mktemp("reported"))


@pytest.fixture(scope="module")
def report(spark, input_folder, stored) -> dict:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("kerbside.queries.runs.scratch_path", lambda _: stored.path)
        rows = full_quality_report(spark, input_folder).collect()
    return {(row.table_name, row.check_name): row for row in rows}


def test_every_check_is_reported_with_count_and_status(report):
    assert len(report) == 217
    assert all(
        row.failed_rows is not None and row.total_rows > 0 for row in report.values()
    )
    assert {row.status for row in report.values()} == {"PASS", "WARN", "FAIL"}


@pytest.mark.parametrize("table", VIOLATION_PREDICATES)
def test_failed_row_counts_match_warehouse_tables(report, stored, input_folder, table):
    connection = connect_duckdb(input_folder)
    connection.register("stored", stored[table].read().toArrow())

    for check, predicate in VIOLATION_PREDICATES[table].items():
        [(expected,)] = connection.sql(
            f"SELECT count(*) FROM stored WHERE {predicate}"
        ).fetchall()
        assert report[table, check].failed_rows == expected > 0, check


def test_dirty_data_does_not_violate_pipeline_invariants(report):
    invariant_patterns = (
        "_are_quarantined",
        "_rows_carry_",
        "rows_reconcile_",
        "_matches_",
        "key_unique",
    )

    violations = [
        (table, check)
        for (table, check), row in report.items()
        if table in TABLES
        and row.failed_rows
        and any(pattern in check for pattern in invariant_patterns)
    ]

    assert violations == []
