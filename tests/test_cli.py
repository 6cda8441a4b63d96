import pytest

from kerbside import cli
from kerbside.queries import sql
from kerbside.queries.index import all_queries
from kerbside.streaming.quality import get_open_alerts_table
from tests.rows import (
    write_source_file,
    make_landed_trip,
    make_response,
    result,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def kerbside(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_list_queries_prints_every_query_with_description(capsys):
    assert kerbside("list-queries") == 0

    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() >= set(sql.names())
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_result_is_saved_as_parquet(spark, input_folder, tmp_path):
    output_path = tmp_path / "profile"

    assert (
        kerbside(
            "query",
            "trip_column_profile",
            "--input",
            input_folder,
            "--save",
            output_path,
        )
        == 0
    )
    assert spark.read.parquet(str(output_path)).count() == 22


def test_rejected_load_reports_file_and_exits_with_code_1(warehouse, tmp_path, capsys):
    write_source_file(
        tmp_path, "trip_landing", [make_landed_trip("/in/bad", trip_type=1.5)]
    )
    command = ("load-trips", "--input", tmp_path, "--warehouse", warehouse.path)

    assert kerbside(*command, "--gate", "enforce") == 1
    assert "/in/bad" in capsys.readouterr().err
    assert kerbside(*command) == 0
    assert values(warehouse["bronze_trips"].read(), "trip_type") == [1]


def test_weather_extract_and_load_populate_bronze_tables(warehouse, tmp_path):
    write_source_file(
        tmp_path,
        "weather_responses",
        [make_response(1), make_response(2, latitude=9.0)],
    )
    warehouse_args = ("--warehouse", warehouse.path)
    csv_dir = tmp_path / "csv"

    assert (
        kerbside("extract-weather", csv_dir, "--input", tmp_path, *warehouse_args) == 0
    )
    assert (
        kerbside(
            "load-weather",
            "--files",
            csv_dir,
            "--station",
            "1.5",
            "-2.25",
            *warehouse_args
        )
        == 0
    )

    assert warehouse["bronze_grid_weather"].read().count() == 48
    assert warehouse["bronze_weather"].read().count() == 24


def test_recorded_failure_fails_quality_gate_and_opens_streaming_alert(
    warehouse, tmp_path, capsys
):
    failure = result("night", "2026-03-01", "FAIL")
    write_source_file(tmp_path, "dq_results", [failure])
    write_source_file(tmp_path, "dq_rules", [failure | {"blocking": True}])

    exit_code = kerbside(
        "decide", "bronze", "--input", tmp_path, "--run-id=night", "--gate=enforce"
    )
    assert exit_code == 1
    assert (
        "run night: stopped (blocking checks failed: has_rows)"
        in capsys.readouterr().err
    )

    assert (
        kerbside("stream", "alerts", "--input", tmp_path, "--warehouse", warehouse.path)
        == 0
    )
    assert values(get_open_alerts_table(warehouse).read(), "check_name") == ["has_rows"]
