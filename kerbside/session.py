"""Spark session setup and tuning, and checkpointing of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import KerbsideError

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COMMON_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark delete its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has about 200 stages, whose generated classes overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# A trip takes 20 bytes in Parquet and over 200 in a sort, so Spark's default 128 MB split would
# expand to gigabytes per task. The file open cost is scaled down with the split size, so the same
# number of small files is packed into each task.
_SPLIT_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 512 * 1024,
}
_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_WRITERS = 8
_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_ADAPTIVE_SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def open_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with master and resources from ``spark-submit`` or ``options``."""
    options = {**_COMMON_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("kerbside").config(map=options).getOrCreate()


def local_session(cores: int, options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session sized for ``cores`` task threads."""
    local_options = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Listing local files on the driver is faster than launching a partition discovery job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    return open_session({**local_options, **(options or {})})


def configure_task_limits(spark: SparkSession) -> None:
    """Cap the input split size so per-task sorts and aggregations do not grow with the table.

    Also enables concurrent output writers, so a task that writes to only a few partitions skips
    the sort. DataFrames are planned lazily, so the settings stay on the session. Smaller split
    sizes are left unchanged.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for setting, max_bytes in _SPLIT_BYTES.items():
        if parse_bytes(spark.conf.get(setting)) > max_bytes:
            spark.conf.set(setting, max_bytes)
    if spark.conf.get(_OPEN_WRITERS_SETTING, None) is None:
        spark.conf.set(_OPEN_WRITERS_SETTING, _OPEN_WRITERS)


def scale_shuffle_partitions(source_df: DataFrame) -> None:
    """Raise the shuffle partition count to at least the number of file splits in ``source_df``.

    Adaptive query execution (AQE) coalesces small partitions but never splits those of a window or
    an aggregate, so with a fixed count each task's sort would grow with the table. As with
    :func:`configure_task_limits`, the setting stays on the session. A higher count is kept.
    """
    conf = source_df.sparkSession.conf
    num_splits = source_df.select().rdd.getNumPartitions()
    for setting in (_SHUFFLE_SETTING, _ADAPTIVE_SHUFFLE_SETTING):
        num_partitions = conf.get(setting)
        if num_partitions is not None and int(num_partitions) < num_splits:
            conf.set(setting, num_splits)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    return int(
        spark.conf.get(_ADAPTIVE_SHUFFLE_SETTING) or spark.conf.get(_SHUFFLE_SETTING)
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    On a cluster, set it with ``spark.checkpoint.dir``. Only a local session, whose executors
    share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise KerbsideError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/kerbside-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_derived(df: DataFrame) -> DataFrame:
    """:func:`materialize` a DataFrame with many columns derived from the same few inputs.

    Checkpointing infers all equality constraints for such columns. Their number doubles with each
    column, so this can take minutes. Wrapping them in a struct avoids the constraint propagation.
    """
    return materialize(df.selectExpr("struct(*) AS row")).select("row.*")


def materialize_uncoalesced(agg_df: DataFrame, key: str) -> DataFrame:
    """:func:`materialize` an aggregate grouped by ``key``, with one task per shuffle partition.

    AQE coalesces partitions by compressed size, but narrow rows take ten times that in a hash
    table. Repartitioning to match the aggregate's partitioning preserves it with no extra shuffle.
    """
    return materialize(
        agg_df.repartition(get_shuffle_partitions(agg_df.sparkSession), key)
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, wait for all, and raise the first error in task order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(task)) for task in tasks]
    return [future.result() for future in futures]
