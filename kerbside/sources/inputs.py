"""Readers for the input folder: one Parquet table per source, each with an explicit schema."""

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.errors import SourceError
from kerbside.session import scale_shuffle_partitions, configure_task_limits

INPUT_SCHEMAS: dict[str, schemas.Schema] = {
    "taxi_trips": schemas.BRONZE_TRIPS,
    "trip_landing": schemas.TRIP_LANDING,
    "archived_trips": schemas.ARCHIVED_TRIPS,
    "taxi_zones": schemas.BRONZE_ZONES,
    "code_labels": schemas.CODE_LABELS,
    "weather_hourly": schemas.BRONZE_WEATHER,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "weather_files": schemas.WEATHER_FILES,
    "dq_rules": schemas.DQ_RULES,
    "dq_results": schemas.DQ_RESULTS,
    "dq_new_results": schemas.DQ_RESULTS,
}


class Inputs:
    """Reader for the sources in ``folder``, each a file or folder named ``<source>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        configure_task_limits(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, source: str) -> DataFrame:
        """Read a source as a batch DataFrame."""
        return self.spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[source])).parquet(
            self._path(source)
        )

    def stream(self, source: str, max_bytes_per_batch: int = 64 * 1024**3) -> DataFrame:
        """Read a source as a file stream, processing any backlog in size-limited micro-batches."""
        return (
            self.spark.readStream.schema(schemas.to_ddl(INPUT_SCHEMAS[source])).option(
                "maxBytesPerTrigger", max_bytes_per_batch
            )
            # The braces make the path a glob, which can match either a single file or a folder.
            .parquet(f"{self.folder}/{{{source}.parquet}}")
        )

    def verify(self, *sources: str) -> None:
        """Raise ``SourceError`` if a source is missing or lacks a declared column.

        Reading with an explicit schema would silently fill a missing column with nulls.
        """
        for source in sources:
            try:
                actual_columns = self.spark.read.parquet(self._path(source)).columns
            except AnalysisException as error:
                raise SourceError(f"{source} is missing from {self.folder}") from error
            missing = INPUT_SCHEMAS[source].keys() - map(str.lower, actual_columns)
            if missing:
                raise SourceError(
                    f"{source} lacks the columns {', '.join(sorted(missing))}"
                )

    def _path(self, source: str) -> str:
        return f"{self.folder}/{source}.parquet"

    @cached_property
    def trips(self) -> DataFrame:
        """Previously ingested raw trips. First access scales shuffle partitions to their size."""
        trips_df = self.read("taxi_trips")
        scale_shuffle_partitions(trips_df)
        return trips_df

    @cached_property
    def landing(self) -> DataFrame:
        """Rows from the trip files in the landing folder."""
        return self.read("trip_landing")

    @cached_property
    def zones(self) -> DataFrame:
        """Raw rows of the zone lookup."""
        return self.read("taxi_zones")

    @cached_property
    def weather(self) -> DataFrame:
        """Hourly observations from the city's weather station, as unparsed strings."""
        return self.read("weather_hourly")

    @cached_property
    def labels(self) -> DataFrame:
        """The lookup table of labels, keyed by code set and code."""
        return self.read("code_labels")

    @cached_property
    def results(self) -> DataFrame:
        """Historical data quality check results."""
        return self.read("dq_results")

    @cached_property
    def rules(self) -> DataFrame:
        """Rule definitions for the data quality checks in ``results``."""
        return self.read("dq_rules")
