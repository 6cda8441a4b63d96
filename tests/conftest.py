import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from kerbside.session import local_session
from kerbside.sources.inputs import INPUT_SCHEMAS, Inputs
from kerbside.sources.warehouse import Warehouse
from tests import awkward

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            # Skip checksum files, which would double the number of small files the tests write.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            # Use neither UTC nor the city's time zone, to expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 1
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def input_folder(data_root, tmp_path_factory) -> str:
    """Write the smallest sample dataset plus the edge-case rows, and return the folder path."""
    folder = tmp_path_factory.mktemp("inputs")
    for source in INPUT_SCHEMAS:
        sample = pq.read_table(data_root / "sf0.001" / f"{source}.parquet")
        edge_cases = pa.Table.from_pylist(
            awkward.ROWS_BY_SOURCE.get(source, []), sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{source}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def inputs(spark, input_folder) -> Inputs:
    return Inputs(spark, input_folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with the default broadcast threshold, and with merges forced to shuffle."""
    if request.param == "shuffled":
        monkeypatch.setattr("kerbside.sources.table.MAX_BROADCAST_MATCHES", 0)
