"""Helpers for streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.sql import to_aliased_columns
from kerbside.sources.table import Table
from kerbside.sources.versions import MicroBatch
from kerbside.sources.warehouse import Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query resumes from its checkpoint in the warehouse. With a trigger ``interval`` such as
    ``"1 minute"`` it runs until stopped; otherwise it processes the available data and terminates.
    Spark replays the last batch after a failure, so ``process_batch`` must either be idempotent or
    pass the :class:`MicroBatch` to the tables it writes to.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.option(
            "checkpointLocation", f"{warehouse.path}/streams/{name}"
        )
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, MicroBatch(name, batch_id)
            )
        )
        .start()
    )


def merge_increments(
    table: Table, increments_df: DataFrame, batch: MicroBatch, **agg_exprs: str
) -> None:
    """Merge ``increments_df`` into ``table`` by key using ``agg_exprs``, exactly once per batch."""

    def add_increments(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(increments_df)
            .groupBy(*table.spec.key)
            .agg(*to_aliased_columns(**agg_exprs))
        )

    table.revise(increments_df, add_increments, batch)
