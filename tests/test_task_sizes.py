"""Test that per-task data volume and memory stay bounded as tables grow."""

import pytest
from pyspark.sql import SparkSession

from kerbside.queries.index import all_queries
from kerbside.schemas import PICKUP
from kerbside.sources.inputs import Inputs
from tests.measuring import (
    generate_trips,
    measure_peak_task_memory,
    measure_max_task_shuffle_rows,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
AQE_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def one_core(spark) -> SparkSession:
    """Create a session that, without further tuning, would read a whole table in one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def test_large_source_is_split_across_multiple_tasks(one_core, tmp_path):
    df = one_core.range(0, 300_000, 1, 4).selectExpr(
        "sha2(string(id), 512) AS source_file"
    )
    df.write.parquet(f"{tmp_path}/taxi_trips.parquet", compression="none")

    assert Inputs(one_core, tmp_path).trips.rdd.getNumPartitions() == 4


def test_smaller_configured_split_size_is_preserved(one_core, input_folder):
    one_core.conf.set(MAX_PARTITION_BYTES_KEY, "1m")

    Inputs(one_core, input_folder)

    assert one_core.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"


@pytest.mark.parametrize(
    "name",
    [
        "bronze_trips_load",
        "trip_file_replace",
        "silver_status_shares",
        "borough_flow_matrix",
        "demand_by_hour_of_week",
        "learned_zone_segments",
    ],
)
def test_query_caps_input_split_size(one_core, input_folder, name):
    all_queries()[name](one_core, input_folder)

    assert one_core.conf.get(MAX_PARTITION_BYTES_KEY) == str(16 * 1024 * 1024)


@pytest.fixture
def miniature(spark) -> SparkSession:
    """Create a session with two shuffle partitions and a 64 KB partition size to simulate scale."""
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 2)
    session.conf.set(MAX_PARTITION_BYTES_KEY, "64k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return session


@pytest.fixture(scope="module")
def growing_folders(inputs, tmp_path_factory) -> list[str]:
    """Create two input folders, the second with four times as many trip files of the same size."""
    folders = {
        trip_count: tmp_path_factory.mktemp("growing")
        for trip_count in (10_000, 40_000)
    }
    for trip_count, folder in folders.items():
        writer = generate_trips(trip_count).write.option("maxRecordsPerFile", 5_000)
        writer.parquet(f"{folder}/taxi_trips.parquet")
        inputs.zones.write.parquet(f"{folder}/taxi_zones.parquet")
    return [str(folder) for folder in folders.values()]


@pytest.mark.parametrize(
    "setting", [SHUFFLE_PARTITIONS_KEY, AQE_INITIAL_PARTITIONS_KEY]
)
def test_shuffle_partitions_scale_with_input_and_never_decrease(
    miniature, growing_folders, setting
):
    miniature.conf.set(setting, 2)

    large_df, small_df = (
        Inputs(miniature, folder).trips for folder in reversed(growing_folders)
    )

    assert int(miniature.conf.get(setting)) == large_df.rdd.getNumPartitions()
    assert large_df.rdd.getNumPartitions() > small_df.rdd.getNumPartitions() > 2


@pytest.mark.parametrize(
    "name",
    [
        "silver_status_shares",
        "borough_flow_matrix",
        "demand_by_hour_of_week",
        "learned_zone_segments",
    ],
)
def test_shuffle_rows_per_task_stay_bounded_as_input_grows(
    miniature, growing_folders, name
):
    def measure_max_rows(folder: str) -> int:
        query = all_queries()[name]
        return measure_max_task_shuffle_rows(lambda: query(miniature, folder).collect())

    small_input_max, large_input_max = map(measure_max_rows, growing_folders)

    assert 0 < large_input_max < 1.5 * small_input_max


@pytest.fixture(scope="module")
def one_row_group(inputs, tmp_path_factory) -> str:
    """Create an input folder with all trips in one Parquet row group, forcing a single read task."""
    folder = tmp_path_factory.mktemp("undivided")
    generate_trips(400_000).coalesce(1).write.parquet(f"{folder}/taxi_trips.parquet")
    inputs.zones.write.parquet(f"{folder}/taxi_zones.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["borough_flow_matrix", "demand_by_hour_of_week"])
def test_trips_without_duplicates_are_not_sorted(one_core, one_row_group, name):
    sorted_df = Inputs(one_core, one_row_group).trips.sortWithinPartitions(PICKUP)
    sort_peak_memory = measure_peak_task_memory(
        sorted_df.write.format("noop").mode("overwrite").save
    )

    query_peak_memory = measure_peak_task_memory(
        lambda: all_queries()[name](one_core, one_row_group).collect()
    )

    assert 0 < query_peak_memory < 0.6 * sort_peak_memory


def test_task_memory_stays_bounded_as_row_group_grows(
    miniature, growing_folders, one_row_group
):
    miniature.conf.set(MAX_PARTITION_BYTES_KEY, "512k")

    def measure_peak_memory(folder: str) -> int:
        query = all_queries()["learned_zone_segments"]
        return measure_peak_task_memory(lambda: query(miniature, folder).collect())

    small_input_peak, large_input_peak = map(
        measure_peak_memory, (growing_folders[0], one_row_group)
    )

    assert 0 < large_input_peak < 1.2 * small_input_peak
