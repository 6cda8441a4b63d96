"""Helpers to generate synthetic trips in bulk and measure a Spark job's shuffle and memory usage."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from kerbside.schemas import BRONZE_TRIPS, DROPOFF, PICKUP, conform
from kerbside.session import scratch_path
from tests.rows import bronze_trips, make_trip


def generate_trips(count: int = 20_000) -> DataFrame:
    """Return distinct valid trips backed by Parquet, one every ten seconds starting on 2026-03-10."""
    spark = SparkSession.active()
    numeric_columns = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    column_exprs = {
        PICKUP: f"timestampadd(SECOND, id * 10, {PICKUP})",
        DROPOFF: f"timestampadd(SECOND, id * 10 + pmod(hash(id), 999), {DROPOFF})",
        **{
            name: f"(1 + pmod(hash(id, '{name}'), 5000)) / 100"
            for name in numeric_columns
        },
    }
    df = spark.range(0, count, 1, 2).crossJoin(
        broadcast(bronze_trips(make_trip("2026-03-10")))
    )
    df = df.withColumns(
        {name: expr(expression) for name, expression in column_exprs.items()}
    )
    path = scratch_path(spark)
    conform(df, BRONZE_TRIPS).write.parquet(path)
    return spark.read.parquet(path)


def measure_shuffle_bytes(job: Callable[[], object]) -> int:
    context = SparkSession.active().sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_single_shuffle_bytes(df: DataFrame) -> int:
    """Return the number of bytes written by one full shuffle of the DataFrame."""
    return measure_shuffle_bytes(
        df.repartition(4).write.format("noop").mode("overwrite").save
    )


def measure_max_task_shuffle_rows(job: Callable[[], object]) -> int:
    return max(
        task.shuffleReadMetrics().recordsRead() for task in _collect_task_metrics(job)
    )


def measure_peak_task_memory(job: Callable[[], object]) -> int:
    return max(task.peakExecutionMemory() for task in _collect_task_metrics(job))


def _collect_task_metrics(job: Callable[[], object]) -> list:
    context = SparkSession.active().sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    job_infos = (
        tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds()}
    return [
        tasks.apply(index).taskMetrics().get()
        for tasks in (
            context.statusStore().taskList(stage_id, 0, 10_000)
            for stage_id in stage_ids
        )
        for index in range(tasks.size())
    ]
