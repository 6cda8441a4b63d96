"""Load trips into the bronze, silver and fact tables one file month at a time."""

from pyspark.sql import DataFrame

from kerbside.functions.numbers import exact_sum_or_zero
from kerbside.functions.sql import to_aliased_columns
from kerbside.plans import bronze, gold, silver
from kerbside.plans.run import Run
from kerbside.sources.inline import create_inline_df
from kerbside.sources.warehouse import Warehouse

PROGRESS_SCHEMA = {
    "file_month": "string",
    "rows_loaded": "bigint",
    "silver_rows": "bigint",
    "new_keys": "bigint",
    "fact_rows": "bigint",
    "fact_revenue": "double",
}


def list_file_months(trips_df: DataFrame) -> list[str]:
    """Return the sorted distinct months in the source file names, with ``none`` for no month."""
    months_df = (
        trips_df.select("source_file")
        .distinct()
        .selectExpr(bronze.FILE_MONTH)
        .distinct()
    )
    return sorted(row[0] for row in months_df.collect())


def load_month(
    warehouse: Warehouse,
    month: str,
    trips_df: DataFrame,
    labels_df: DataFrame,
    run: Run,
    landing_df: DataFrame | None = None,
) -> None:
    """Load one file month of ``trips_df`` and ``landing_df`` into bronze, silver and the facts.

    Late-arriving trips are added to earlier pickup dates, and a correction rewrites the file that
    contained the trip. Facts are enriched from the stored weather dimension, including existing
    facts that have no weather yet.
    """
    bronze.adopt_trips(warehouse, trips_df, month)
    if landing_df is not None:
        bronze.load_trip_files(warehouse, landing_df, month)
    silver.catch_up_trips(warehouse, run)
    gold.catch_up_facts(warehouse, labels_df, run)


def load_all_months(
    warehouse: Warehouse, trips_df: DataFrame, labels_df: DataFrame, run: Run
) -> DataFrame:
    """Load every file month in order and return the load metrics after each month."""
    progress = []
    prev_count = warehouse["silver_trips"].read().count()
    for month in list_file_months(trips_df):
        load_month(warehouse, month, trips_df, labels_df, run)
        rows_loaded, silver_rows, fact_rows, fact_revenue = _compute_load_metrics(
            warehouse, month
        ).first()
        new_keys = silver_rows - prev_count
        prev_count = silver_rows
        progress.append(
            (month, rows_loaded, silver_rows, new_keys, fact_rows, fact_revenue)
        )
    return create_inline_df(warehouse.spark, progress, PROGRESS_SCHEMA)


def _compute_load_metrics(warehouse: Warehouse, month: str) -> DataFrame:
    """Return one row with the month's bronze count, total silver and fact counts, and revenue."""
    bronze_month_df = warehouse["bronze_trips"].read([month])
    return (
        bronze_month_df.selectExpr("'bronze' AS layer", "NULL AS amount")
        .union(warehouse["silver_trips"].read().selectExpr("'silver'", "NULL"))
        .union(warehouse["fact_trips"].read().selectExpr("'gold'", "total_amount"))
        .agg(
            *to_aliased_columns(
                rows_loaded="count_if(layer = 'bronze')",
                silver_rows="count_if(layer = 'silver')",
                fact_rows="count_if(layer = 'gold')",
                fact_revenue=exact_sum_or_zero("amount"),
            )
        )
    )
