"""Write weather API responses to the landing zone as immutable monthly CSV files."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import ImmutableLandingError
from kerbside.operators.joins import count_rows_per_side
from kerbside.schemas import MEASURES, WEATHER_CSV, conform, to_ddl
from kerbside.sources import weather_responses
from kerbside.sources.folder import Folder
from kerbside.sources.inline import create_empty_df
from kerbside.sources.warehouse import Warehouse

# Maps typed hourly columns to their CSV names, where the names differ.
_CSV_COLUMN_MAPPING = {
    "date_text": "date",
    "month_text": "month",
    "response_id": "source_series",
}

_EXTRACT_SCHEMA = {
    "latitude": "double",
    "longitude": "double",
    "date_text": "string",
    "month_text": "string",
    **dict.fromkeys(MEASURES, "double"),
    "response_id": "bigint",
}

# source_series is lineage only: identical values from another response do not count as a change.
_CONTENT_COLUMNS = [name for name in WEATHER_CSV if name != "source_series"]

# Loaders read each file in full, so limit files to a few megabytes.
_MAX_LINES_PER_FILE = 50_000


def extract_months(
    warehouse: Warehouse, responses_df: DataFrame, csv_folder: str
) -> None:
    """Write the hourly rows of valid responses to ``csv_folder``, partitioned by month.

    Rejected responses are recorded with their reason. An existing partition with the same content
    is left unchanged. If its content differs, ``ImmutableLandingError`` is raised before any
    partition is published.
    """
    rejected_df = weather_responses.validate_responses(responses_df).filter(
        "verdict != 'ok'"
    )
    warehouse["rejected_weather_responses"].insert_new_keys(rejected_df)

    hourly_df = weather_responses.extract_hourly_rows(responses_df).withColumnsRenamed(
        _CSV_COLUMN_MAPPING
    )
    landing = Folder(warehouse.spark, csv_folder)
    with landing.staging() as staging_dir:
        (
            hourly_df.selectExpr(*WEATHER_CSV, "month AS extract_month")
            .write.partitionBy("extract_month")
            .options(header=True, maxRecordsPerFile=_MAX_LINES_PER_FILE)
            .csv(f"{landing.path}/{staging_dir}", mode="append")
        )
        staged_months = set(landing.names(staging_dir))
        landed_months = set(landing.names())
        _require_unchanged(landing, staging_dir, staged_months & landed_months)
        for month in sorted(staged_months - landed_months):
            landing.rename(f"{staging_dir}/{month}", month)


def read_extract(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Read the monthly CSV partitions as typed hourly rows."""
    landing = Folder(spark, csv_folder)
    reverse_mapping = {csv_name: name for name, csv_name in _CSV_COLUMN_MAPPING.items()}
    csv_df = _read_months(landing, landing.names())
    return conform(csv_df.withColumnsRenamed(reverse_mapping), _EXTRACT_SCHEMA)


def _require_unchanged(landing: Folder, staging_dir: str, months: set[str]) -> None:
    if not months:
        return
    counts_df = count_rows_per_side(
        _CONTENT_COLUMNS,
        staged=_read_months(landing, [f"{staging_dir}/{month}" for month in months]),
        landed=_read_months(landing, list(months)),
    )
    changed_months = (
        counts_df.filter("staged != landed").select("month").distinct().collect()
    )
    if changed_months:
        month_names = ", ".join(sorted(str(row.month) for row in changed_months))
        raise ImmutableLandingError(
            f"{landing.path} already holds other content for {month_names}"
        )


def _read_months(landing: Folder, subfolders: list[str]) -> DataFrame:
    if not subfolders:
        return create_empty_df(landing.spark, WEATHER_CSV)
    paths = [f"{landing.path}/{name}" for name in subfolders]
    return landing.spark.read.csv(
        paths, to_ddl(WEATHER_CSV), header=True, mode="FAILFAST"
    )
