"""Parquet tables with atomic commits.

Spark cannot overwrite a directory it is reading from, and a failed job leaves partial output
behind. Each write therefore puts plain Parquet files in a new directory, then commits a small
manifest that lists the active paths::

    fact_trips/data/write_id=3f9c.../pickup_date=2026-03-01/part-....parquet
    fact_trips/versions/0000000002.json

A path is a directory, or a single file if other files in its directory have been replaced. Files
are never deleted, so a DataFrame keeps reading the same snapshot. Each table supports only one
writer at a time.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import TableError
from kerbside.schemas import conform, to_ddl
from kerbside.sources.folder import Folder
from kerbside.sources.inline import create_empty_df
from kerbside.sources.spec import TableSpec
from kerbside.sources.versions import MicroBatch, TableVersion, VersionLog

# Partition values as strings, with ``None`` for the null partition. Passing ``None`` instead of a
# collection selects the whole table.
Partitions = Collection[str | None] | None

FILE_PATH_COLUMN = "_file"
SMALL_FILE_BYTES = 32 * 1024 * 1024
BATCHES_PER_COMPACTION = 8

# Unlike Snappy, zstd halves the size of the hexadecimal keys that make up most of a fact file.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetTable:
    """A versioned Parquet table at ``path`` that supports reads, appends and overwrites."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._data = Folder(spark, f"{path}/data")
        self._versions = VersionLog(Folder(spark, f"{path}/versions"))
        self._last_scan: tuple[list[str], DataFrame | None] = ([], None)

    def version(self) -> TableVersion:
        """Return the latest version, or raise ``TableError`` if its schema differs from the spec."""
        latest = self._versions.latest()
        if latest.number and latest.schema != self.spec.schema:
            raise TableError(f"{self.path} is stored as ({to_ddl(latest.schema)})")
        return latest

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return not self.version().paths

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read(get_partition_paths(self.version(), partitions))

    def superseded_paths(self) -> list[str]:
        """List inactive directories and files for a retention policy to clean up."""
        all_dirs = [
            directory
            for name in self._data.names()
            for directory in self._folders_in(name)
        ]
        inactive_paths = self._without(all_dirs, self.version().paths)
        return [f"{self._data.path}/{path}" for path in inactive_paths]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self.version(), written=[], replacing=[])

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows to the table."""
        self._store(self.version(), df, replacing=[], batch=batch)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        base = self.version()
        self._store(base, df, base.paths)

    def clear(self) -> None:
        """Truncate the table."""
        base = self.version()
        if base.paths:
            self._publish(base, written=[], replacing=base.paths)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Apply ``transform`` to the current snapshot and overwrite the table with the result."""
        base = self.version()
        self._store(base, transform(self._read(base.paths)), base.paths, batch)

    def compact(self) -> None:
        """Compact small files within each partition. Streaming writes do this every few batches."""
        base = self.version()
        small_files = self._files_of(
            self._with_files(base.paths, below_bytes=SMALL_FILE_BYTES)
        )
        file_counts = Counter(map(_parse_partition_value, small_files))
        files_to_compact = [
            file
            for file in small_files
            if file_counts[_parse_partition_value(file)] > 1
        ]
        if files_to_compact:
            self._store(
                base, self._read(files_to_compact).hint("rebalance"), files_to_compact
            )

    def _scan(self, paths: list[str]) -> DataFrame:
        """Scan ``paths``, reusing the last scan if they are unchanged to avoid listing files again."""
        last_paths, df = self._last_scan
        if paths != last_paths:
            schema = (
                self.spec.schema | self.spec.partition_schema | {"write_id": "string"}
            )
            reader = self.spark.read.schema(to_ddl(schema)).option(
                "basePath", self._data.path
            )
            df = reader.parquet(*(f"{self._data.path}/{path}" for path in paths))
            self._last_scan = (paths, df)
        return df

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.spec.schema)
        return self._scan(paths).selectExpr(*self.spec.schema)

    def _with_files(
        self, paths: list[str], below_bytes: int | None = None
    ) -> DataFrame:
        """Read ``paths`` and add each row's URI-encoded file path as ``FILE_PATH_COLUMN``."""
        if not paths:
            return create_empty_df(
                self.spark, self.spec.schema | {FILE_PATH_COLUMN: "string"}
            )
        df = self._scan(paths)
        if below_bytes:
            df = df.filter(f"_metadata.file_size < {below_bytes}")
        depth = 2 + len(self.spec.partition_schema)
        file_path_expr = (
            f"substring_index(_metadata.file_path, '/', -{depth}) AS {FILE_PATH_COLUMN}"
        )
        return df.selectExpr(*self.spec.schema, file_path_expr)

    def _files_of(self, df: DataFrame) -> list[str]:
        return sorted(
            unquote(file)
            for (file,) in df.select(FILE_PATH_COLUMN).distinct().collect()
        )

    def _store(
        self,
        base: TableVersion,
        df: DataFrame,
        replacing: Collection[str],
        batch: MicroBatch | None = None,
    ) -> None:
        if not base.includes(batch):
            written = self._write(self._arrange(conform(df, self.spec.schema)))
            self._publish(base, written, replacing, batch)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return self.spec.partitioning.arrange(df) if self.spec.partitioning else df

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write_id={uuid.uuid4().hex}"
        writer = df.write.options(**_COMPRESSION).partitionBy(
            *self.spec.partition_schema
        )
        writer.parquet(f"{self._data.path}/{write_dir}")
        return self._folders_in(write_dir)

    def _folders_in(self, write_dir: str) -> list[str]:
        if self.spec.partitioning is None:
            return [write_dir]
        return [f"{write_dir}/{name}" for name in self._data.names(write_dir)]

    def _without(self, paths: list[str], removed: Collection[str]) -> list[str]:
        """Exclude ``removed`` from ``paths``, expanding partially removed directories into files."""
        removed = set(removed)
        affected_dirs = {path.rpartition("/")[0] for path in removed}

        def expand_path(path: str) -> list[str]:
            return (
                [f"{path}/{name}" for name in self._data.names(path)]
                if path in affected_dirs
                else [path]
            )

        return [
            entry
            for path in paths
            for entry in expand_path(path)
            if entry not in removed
        ]

    def _publish(
        self,
        base: TableVersion,
        written: list[str],
        replacing: Collection[str],
        batch: MicroBatch | None = None,
        counts: dict[str, int] | None = None,
    ) -> None:
        self._versions.publish(
            TableVersion(
                number=base.number + 1,
                schema=self.spec.schema,
                paths=self._without(base.paths, replacing) + written,
                last_batches=base.last_batches
                | ({batch.stream: batch.number} if batch else {}),
                counts=counts or {},
            )
        )
        if batch and (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
            self.compact()


def _parse_partition_value(path: str) -> str | None:
    """Parse the value from ``write_id=.../column=value``. Return ``None`` if null or unpartitioned."""
    value = path.partition("/")[2].partition("/")[0].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def get_partition_paths(version: TableVersion, partitions: Partitions) -> list[str]:
    """Return the paths in ``version`` that belong to the given partitions."""
    if partitions is None:
        return version.paths
    partition_values = set(partitions)
    return [
        path
        for path in version.paths
        if _parse_partition_value(path) in partition_values
    ]
