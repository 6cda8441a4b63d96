"""Tables that support inserts, upserts and replacements by key, implemented with joins."""

from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from kerbside.functions.sql import to_aliased_columns
from kerbside.operators.joins import MAX_BROADCAST_BYTES, join_on, lookup_join
from kerbside.operators.merge import ACTION, CHANGES, preview_merge, count_unique, merge
from kerbside.operators.sieve import Sieve
from kerbside.schemas import conform
from kerbside.session import materialize, materialize_derived, run_concurrently
from kerbside.sources.parquet import (
    FILE_PATH_COLUMN,
    ParquetTable,
    Partitions,
    get_partition_paths,
)
from kerbside.sources.versions import MicroBatch, TableVersion

# A key with its audit columns takes less than 256 bytes in a broadcast hash table.
MAX_BROADCAST_MATCHES = MAX_BROADCAST_BYTES // 256

# Pre-filtering a partition pays off if one side of a merge has this many times the rows of the other.
_SIZE_RATIO_THRESHOLD = 4

MERGE_COUNTS = {
    **{change: f"count_if({ACTION} = '{change}')" for change in CHANGES},
    "copied": f"count_if({ACTION} IN ('unchanged', 'untouched'))",
}
_ZERO_MERGE_COUNTS = dict.fromkeys(MERGE_COUNTS, 0)


class Table(ParquetTable):
    """A table that supports idempotent writes by comparing incoming and existing rows.

    Merges into a partitioned table are copy-on-write: they write the changed rows and rewrite only
    the files containing their old versions. A no-op merge writes no data. Unpartitioned tables are
    assumed to be small and are rewritten in full.
    """

    def partitions_touched_by(self, df: DataFrame) -> dict[str | None, int] | None:
        """Count the rows of ``df`` per target partition.

        Return ``None`` (the whole table) without running a job if the table is unpartitioned or empty.
        """
        if self.spec.partitioning is None or self.is_empty():
            return None
        return count_rows_per_partition(df, self.spec.partitioning.expression)

    def partition_sizes(self, partitions: Partitions = None) -> dict[str | None, int]:
        """Return the row count of each non-empty partition."""
        paths = get_partition_paths(self.version(), partitions)
        return (
            count_rows_per_partition(self._scan(paths), self.spec.partitioning.column)
            if paths
            else {}
        )

    def overlap(self, keys_df: DataFrame) -> Sieve | None:
        """Build a pre-filter that passes every key present in both the table and ``keys_df``.

        The filter is built from the smaller side of each partition, such as late-arriving trips for
        an old date or the few trips already stored for a new one. Return ``None`` if there are too
        few rows to justify pre-filtering.
        """
        return self._overlap(keys_df, self.partitions_touched_by(keys_df))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return existing rows whose 64-bit key hash matches that of a row in ``keys_df``.

        Only the partitions for those keys are read.
        """
        if self.is_empty():
            return self.read()
        key_hash = self.spec.hash_of(self.spec.key)
        partition_expr = (
            self.spec.partitioning.expression if self.spec.partitioning else "NULL"
        )
        hashes_df = materialize(
            keys_df.select(
                *to_aliased_columns(_hash=key_hash, _partition=partition_expr)
            ).distinct()
        )
        partition_counts = count_rows_per_partition(hashes_df, "_partition")
        candidates_df = self.read(partition_counts)
        hash_count = sum(partition_counts.values())
        return filter_by_hashes(
            candidates_df, key_hash, hashes_df.select("_hash"), hash_count
        )

    def insert_new_keys(self, df: DataFrame, partitions: Partitions = None) -> None:
        """Insert rows whose key is not yet in ``partitions``. ``df`` must have one row per key."""
        base, key = self.version(), self.spec.key
        self._store(
            base, join_on(df, self.read(partitions).select(*key), key, "left_anti"), []
        )

    def insert_new_groups(
        self, df: DataFrame, group_expr: str, partitions: Partitions = None
    ) -> None:
        """Insert each group of rows, such as a source file, that is not yet in ``partitions``."""
        base = self.version()
        if get_partition_paths(base, partitions):
            df = filter_by_groups(df, self.read(partitions), group_expr, "left_anti")
        self._store(base, df, replacing=[])

    def replace_groups(self, df: DataFrame, group_expr: str) -> None:
        """Insert ``df``, replacing all existing rows in the same groups, such as source files or runs.

        Only files containing those groups are rewritten. If there are none, this is an append.
        """
        base, affected_files = self.version(), []
        if base.paths:
            target_df = self._with_files(base.paths)
            affected_files = self._files_of(
                filter_by_groups(target_df, df, group_expr, "left_semi")
            )
        if affected_files:
            retained_df = filter_by_groups(
                self._read(affected_files), df, group_expr, "left_anti"
            )
            df = retained_df.union(conform(df, self.spec.schema))
        self._store(base, df, affected_files)

    def upsert(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        audit_columns: Sequence[str] = (),
        delete: DataFrame | None = None,
        batch: MicroBatch | None = None,
        additions: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` using ``operators.merge`` semantics and remove the keys in ``delete``.

        ``delete`` must share no keys with ``df`` and must include the column that determines the
        partition. ``additions`` are inserted without matching, so their keys must occur nowhere else.
        """
        base = self.version()
        source_df = conform(df, self.spec.schema)
        if base.includes(batch):
            return
        insert_dfs = [] if additions is None else [conform(additions, self.spec.schema)]
        keys_df = (
            source_df
            if delete is None
            else delete.union(source_df.select(*delete.columns))
        )
        affected_partitions = self.partitions_touched_by(keys_df)
        target_paths = get_partition_paths(base, affected_partitions)
        if not target_paths:
            self._store_all_new(
                base, self._arrange(_union_all(source_df, *insert_dfs)), batch
            )
        elif self.spec.partitioning is None:
            merged_df = merge(
                self.read(),
                _union_all(source_df, *insert_dfs),
                self.spec.key,
                keep,
                audit_columns,
                delete,
            )
            self._store_whole(base, merged_df, batch)
        else:
            target_df = self._with_files(target_paths)
            if prefilter := self._overlap(keys_df, affected_partitions):
                insert_dfs.append(prefilter.rest(source_df))
                target_df = prefilter.keep(target_df)
                source_df = prefilter.keep(source_df)
            actions_df = preview_merge(
                target_df,
                source_df,
                self.spec.key,
                [*keep, FILE_PATH_COLUMN],
                audit_columns,
                delete,
            )
            unmatched_df = (
                self._arrange(_union_all(*insert_dfs)) if insert_dfs else None
            )
            self._store_changes(base, source_df, actions_df, keep, unmatched_df, batch)

    def revise(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
        additions: DataFrame | None = None,
    ) -> None:
        """Apply ``transform`` to the rows :meth:`matching` ``keys_df`` and upsert the result.

        ``transform`` must return one row per key.
        """
        if self.version().includes(batch):
            return
        updated_df = transform(self.matching(keys_df))
        if self.is_empty() and additions is None:
            self.append(updated_df, batch)
        else:
            self.upsert(
                materialize_derived(updated_df), batch=batch, additions=additions
            )

    def reload(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        *,
        delete_missing: bool,
        partitions: Partitions = None,
        within: Sieve | None = None,
        gathered: bool = False,
    ) -> None:
        """Upsert a full snapshot of the table or of the given ``partitions``.

        If ``within`` is given, the snapshot covers only keys that pass that filter. Set ``gathered``
        if the source table has the same partitioning, so new rows are written without a shuffle.
        """
        base = self.version()
        source_df = conform(df, self.spec.schema)
        prepare_for_write = self.spec.with_partition if gathered else self._arrange
        target_paths = get_partition_paths(base, partitions)
        if not target_paths:
            self._store_all_new(base, prepare_for_write(source_df))
            return
        target_df = self._with_files(target_paths)
        unmatched_df = None
        if within:
            target_df = within.keep(target_df)
        if prefilter := self.overlap(source_df):
            source_df, unmatched_df = prefilter.keep(source_df), prepare_for_write(
                prefilter.rest(source_df)
            )
        actions_df = preview_merge(
            target_df, source_df, self.spec.key, [*keep, FILE_PATH_COLUMN]
        )
        if delete_missing:
            actions_df = actions_df.replace("untouched", "deleted", [ACTION])
        self._store_changes(base, source_df, actions_df, keep, unmatched_df)

    def _overlap(
        self, keys_df: DataFrame, source_counts: dict[str | None, int] | None
    ) -> Sieve | None:
        if not source_counts:
            return None
        target_counts = self.partition_sizes(source_counts)
        if (
            sum(source_counts.values()) + sum(target_counts.values())
            <= MAX_BROADCAST_MATCHES
        ):
            return None
        small_in_source = [
            p
            for p, n in source_counts.items()
            if n * _SIZE_RATIO_THRESHOLD <= target_counts.get(p, 0)
        ]
        small_in_target = [
            p
            for p, n in source_counts.items()
            if target_counts.get(p, 0) * _SIZE_RATIO_THRESHOLD <= n
        ]
        balanced_partitions = source_counts.keys() - {
            *small_in_source,
            *small_in_target,
        }
        locator_columns = [
            name for name in self.spec.locator if name in keys_df.columns
        ]
        key_hash = self.spec.hash_of(locator_columns or self.spec.key)
        in_partitions = self.spec.partitioning.among
        smaller_sides = (
            keys_df.filter(in_partitions(small_in_source)),
            self.read(small_in_target),
        )
        hashes_df = _union_all(*(df.selectExpr(key_hash) for df in smaller_sides))
        return Sieve.of(hashes_df, key_hash, or_else=in_partitions(balanced_partitions))

    def _write_new(self, prepared_df: DataFrame) -> tuple[list[str], int]:
        """Write new rows and return their paths and count. Key uniqueness is checked after writing."""
        written = self._write(prepared_df)
        return written, (
            count_unique(self._read(written), self.spec.key) if written else 0
        )

    def _store_all_new(
        self,
        base: TableVersion,
        prepared_df: DataFrame,
        batch: MicroBatch | None = None,
    ) -> None:
        written, inserted_count = self._write_new(prepared_df)
        self._publish(
            base, written, [], batch, _ZERO_MERGE_COUNTS | {"inserted": inserted_count}
        )

    def _store_whole(
        self, base: TableVersion, merged_df: DataFrame, batch: MicroBatch | None
    ) -> None:
        # Collect metrics in the write stage, where Spark counts each task exactly once.
        observation = Observation()
        observed_df = merged_df.observe(
            observation, *to_aliased_columns(**MERGE_COUNTS)
        )
        written = self._write(observed_df.filter(f"{ACTION} != 'deleted'").drop(ACTION))
        self._publish(base, written, base.paths, batch, observation.get)

    def _store_changes(
        self,
        base: TableVersion,
        source_df: DataFrame,
        actions_df: DataFrame,
        keep: Sequence[str],
        unmatched_df: DataFrame | None,
        batch: MicroBatch | None = None,
    ) -> None:
        """Write inserts and updates, copy unchanged rows from the affected files, and commit."""
        key = self.spec.key
        key_hash = self.spec.hash_of(self.spec.key)
        changes_df = materialize(actions_df.filter(col(ACTION).isin(*CHANGES)))
        counts = dict(_ZERO_MERGE_COUNTS)
        affected_files = set()
        for action, file, row_count in (
            changes_df.groupBy(ACTION, FILE_PATH_COLUMN).count().collect()
        ):
            counts[action] += row_count
            if file:
                affected_files.add(unquote(file))

        def write_upserts() -> list[str]:
            if not (upsert_count := counts["inserted"] + counts["updated"]):
                return []
            upsert_keys_df = changes_df.filter(f"{ACTION} != 'deleted'").selectExpr(
                *key,
                f"IF({ACTION} = 'updated', struct({', '.join([ACTION, *keep])}), NULL) _old",
            )
            candidates_df = source_df
            if upsert_count > MAX_BROADCAST_MATCHES:
                candidates_df = Sieve.of_rows(upsert_keys_df, key_hash).keep(source_df)
            upserts_df = join_on(
                candidates_df,
                _apply_join_hint(upsert_keys_df, upsert_count),
                key,
                "inner",
            )
            preserved_columns = {
                name: expr(f"IF(_old IS NULL, {name}, _old.{name})") for name in keep
            }
            return self._write(
                self._arrange(upserts_df.withColumns(preserved_columns).drop("_old"))
            )

        def copy_unchanged_rows() -> list[str]:
            if not (outdated_count := counts["updated"] + counts["deleted"]):
                return []
            outdated_keys_df = changes_df.filter(f"{ACTION} != 'inserted'").select(*key)
            target_df = self._read(sorted(affected_files))
            counts["copied"] = target_df.count() - outdated_count
            if outdated_count <= MAX_BROADCAST_MATCHES:
                unchanged_df = join_on(
                    target_df,
                    _apply_join_hint(outdated_keys_df, outdated_count),
                    key,
                    "left_anti",
                )
                return self._write(self.spec.with_partition(unchanged_df))
            prefilter = Sieve.of_rows(outdated_keys_df, key_hash)
            flagged_keys_df = _apply_join_hint(
                outdated_keys_df.selectExpr("*", "true AS _outdated"), outdated_count
            )
            candidates_df = join_on(
                prefilter.keep(target_df), flagged_keys_df, key, "left"
            )
            false_positives_df = candidates_df.filter("_outdated IS NULL").drop(
                "_outdated"
            )
            non_candidates_df = self.spec.with_partition(prefilter.rest(target_df))
            return self._write(
                non_candidates_df.union(self._arrange(false_positives_df))
            )

        def write_unmatched() -> tuple[list[str], int]:
            return ([], 0) if unmatched_df is None else self._write_new(unmatched_df)

        upsert_paths, copied_paths, (unmatched_paths, unmatched_count) = (
            run_concurrently(
                self.spark, write_upserts, copy_unchanged_rows, write_unmatched
            )
        )
        counts["inserted"] += unmatched_count
        self._publish(
            base,
            upsert_paths + copied_paths + unmatched_paths,
            affected_files,
            batch,
            counts,
        )


def filter_by_groups(
    df: DataFrame, other_df: DataFrame, group_expr: str, how: str
) -> DataFrame:
    """Semi or anti join ``df`` against the distinct values of ``group_expr`` in ``other_df``."""
    aliased_expr = f"{group_expr} AS _group"
    groups_df = other_df.selectExpr(aliased_expr).distinct()
    return lookup_join(
        df.selectExpr("*", aliased_expr), groups_df, ["_group"], how
    ).drop("_group")


def filter_by_hashes(
    df: DataFrame, key_hash: str, hashes_df: DataFrame, hash_count: int
) -> DataFrame:
    """Keep rows whose ``key_hash`` is in ``hashes_df``, which has ``hash_count`` distinct hashes."""
    if hash_count > MAX_BROADCAST_MATCHES:
        df = Sieve.of(hashes_df, key_hash).keep(df)
    lookup_df = _apply_join_hint(hashes_df.toDF("_hash"), hash_count)
    return df.join(lookup_df, expr(f"{key_hash} = _hash")).drop("_hash")


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _apply_join_hint(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Hint a broadcast or sort-merge join based only on the number of keys."""
    return keys_df.hint("broadcast" if key_count <= MAX_BROADCAST_MATCHES else "merge")


def count_rows_per_partition(
    df: DataFrame, partition_expr: str
) -> dict[str | None, int]:
    """Count rows per partition. Partitions are dates or months, so the result is safe to collect."""
    counts_df = df.groupBy(*to_aliased_columns(value=partition_expr)).count()
    return dict(counts_df.selectExpr("CAST(value AS string)", "count").collect())
