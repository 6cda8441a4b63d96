import pytest

from kerbside.errors import ImmutableLandingError
from kerbside.plans.weather_extract import extract_months, read_extract
from kerbside.schemas import WEATHER_RESPONSES
from tests.rows import make_df, make_response, values


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "extract"


@pytest.fixture
def extract(warehouse, folder):
    return lambda *rows: extract_months(
        warehouse, make_df(WEATHER_RESPONSES, list(rows)), folder
    )


def test_rerun_keeps_unchanged_months_and_adds_new_ones(spark, folder, extract):
    extract(make_response(1))
    march_files = set(folder.glob("*/*.csv"))

    extract(make_response(7), make_response(8, "2026-04-01"))

    assert march_files < set(folder.glob("*/*.csv"))
    landed_df = (
        read_extract(spark, folder).select("month_text", "response_id").distinct()
    )
    assert values(landed_df, "*") == [("2026-03", 1), ("2026-04", 8)]


def test_rejects_overwrite_of_landed_month(folder, extract):
    extract(make_response(1))
    paths_before = set(folder.rglob("*"))

    with pytest.raises(ImmutableLandingError, match="2026-03"):
        extract(make_response(1, rain=[9.0] * 24), make_response(2, "2026-04-01"))

    assert set(folder.rglob("*")) == paths_before


def test_extract_is_empty_without_valid_responses(spark, folder, extract):
    extract(make_response(1, rain=None))
    assert read_extract(spark, folder).isEmpty()
