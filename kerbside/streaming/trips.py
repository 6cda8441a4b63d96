"""Streaming queries that load trips into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.sql import to_aliased_columns
from kerbside.functions.text import file_name
from kerbside.layers.trips import apply_repairs, to_bronze
from kerbside.operators.joins import join_on, lookup_join
from kerbside.plans import silver
from kerbside.plans.run import Run
from kerbside.schemas import TRIP, TRIP_SORT_KEY, subset
from kerbside.settings import DEFAULTS, Settings
from kerbside.sources.spec import TableSpec
from kerbside.sources.versions import MicroBatch
from kerbside.sources.warehouse import BY_PICKUP_DATE, Warehouse
from kerbside.streaming.runner import merge_increments, start

_SKIPPED_FILES = TableSpec({"source_file": "string"})
_STREAMED_FILES = TableSpec({"source_file": "string", "first_batch": "bigint"})
_TRIP_COPY_COUNTS = TableSpec(
    subset(TRIP, *TRIP_SORT_KEY) | {"copies": "bigint"}, TRIP_SORT_KEY, BY_PICKUP_DATE
)


def ingest_trip_files(
    landing_df: DataFrame,
    previously_loaded_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the landing stream to bronze, skipping files already loaded by another job.

    A file is skipped if it appears in ``previously_loaded_df`` or in bronze, unless this stream
    started ingesting it, since one file can span several micro-batches. The skip list is refreshed
    whenever another writer modifies bronze.
    """
    bronze = warehouse["bronze_trips"]
    skipped_files = warehouse.table("files_skipped_by_stream", _SKIPPED_FILES)
    streamed_files = warehouse.table("streamed_files", _STREAMED_FILES)
    last_written_version = None

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        nonlocal last_written_version
        if bronze.version().includes(batch):
            return
        started_files_df = streamed_files.read().filter(f"first_batch < {batch.number}")
        if bronze.version().number != last_written_version:
            loaded_df = previously_loaded_df.select("source_file").union(
                bronze.read().select("source_file")
            )
            file_names_df = loaded_df.distinct().select(
                *to_aliased_columns(source_file=file_name("source_file"))
            )
            skipped_files.overwrite(
                file_names_df.subtract(started_files_df.select("source_file"))
            )
        new_rows_df = lookup_join(
            batch_df, skipped_files.read(), ["source_file"], "left_anti"
        )
        files_df = started_files_df.union(
            new_rows_df.selectExpr("source_file", str(batch.number))
        )
        streamed_files.overwrite(
            files_df.groupBy("source_file").agg(
                *to_aliased_columns(first_batch="min(first_batch)")
            )
        )
        bronze.append(new_rows_df, batch)
        last_written_version = bronze.version().number

    return start(
        to_bronze(landing_df), warehouse, "bronze_trip_ingest", process_batch, interval
    )


def upsert_silver_trips(
    bronze: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert the bronze stream into silver, keeping the highest-ranked version of each trip.

    The batch jobs maintain the same table, so downstream fact tables and checks work unchanged.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        silver.upsert_trips(warehouse, batch_df, Run(settings=settings), batch)
        increments_df = apply_repairs(batch_df).selectExpr(
            *TRIP_SORT_KEY, "1L AS copies"
        )
        merge_increments(
            warehouse.table("trip_copies", _TRIP_COPY_COUNTS),
            increments_df,
            batch,
            copies="sum(copies)",
        )

    return start(bronze, warehouse, "silver_trip_upsert", process_batch, interval)


def read_streamed_trips(warehouse: Warehouse) -> DataFrame:
    """Return the silver trips processed by the stream, with occurrence counts in ``copies``."""
    copy_counts_df = warehouse.table("trip_copies", _TRIP_COPY_COUNTS).read()
    return join_on(
        warehouse["silver_trips"].read(), copy_counts_df, TRIP_SORT_KEY, "inner"
    )
