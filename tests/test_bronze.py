import os

import pyarrow.parquet as pq
import pytest

from kerbside import schemas
from kerbside.errors import SourceError
from kerbside.quality.gate import GateMode
from kerbside.sources.inputs import Inputs
from tests.rows import parse_timestamp, delivery, make_df, make_landed_trip, values

pytestmark = pytest.mark.usefixtures("spark")

HOUR = "2026-03-01T00:00:00Z"


def make_landing_df(*rows: dict):
    return make_df(schemas.TRIP_LANDING, list(rows))


def test_missing_source_or_column_raises_source_error(spark, tmp_path):
    pq.write_table(
        make_landing_df().drop("extra").toArrow(), tmp_path / "trip_landing.parquet"
    )

    with pytest.raises(SourceError, match="trip_landing lacks the columns extra"):
        Inputs(spark, tmp_path).verify("trip_landing")
    with pytest.raises(SourceError, match="weather_files is missing"):
        Inputs(spark, tmp_path).verify("weather_files")
