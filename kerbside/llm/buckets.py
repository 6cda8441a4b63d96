"""Skew-tolerant search for matching pairs (edges) among rows in the same index bucket.

Rows have a 64-bit ``node``, the number of ``copies`` it represents, and numeric bucket columns.
An oversized bucket is split into blocks, and each pair of blocks forms an independent tile, so no
pair is missed and a task needs at most two blocks of a bucket at a time. Pairs are evaluated as
small matrices inside the task; non-matching pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import assign_group_ids, align_batches_to_groups
from kerbside.operators.joins import lookup_join

BLOCK_ROWS = 1_024

_COMPARISON_BATCH_ROWS = 128

# Takes left and right row indices and a mask of candidate pairs; returns the mask of matches.
PairPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
Edges = Iterable[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BucketIndex:
    """Index ``entries``, their ``bucket`` columns, and a factory for per-batch pair predicates.

    Two nodes may share several buckets; the predicate must match them in only one.
    """

    entries: DataFrame
    bucket: Sequence[str]
    test_for: Callable[[pa.RecordBatch], PairPredicate]
    part_rows: int = BLOCK_ROWS

    def pairs(self) -> DataFrame:
        """Return each edge once, with ``node`` less than ``other``."""
        return self._report(_build_edge_batches, "node bigint, other bigint")

    def forest(self) -> DataFrame:
        """Summarize the edges in at most one row per index entry, regardless of graph density.

        The edges from ``node`` to ``root`` have the same connected components as the full graph.
        Summing a node's ``links`` gives the total ``copies`` of its neighbours.
        """
        return self._report(
            _build_spanning_forest, "node bigint, root bigint, links bigint"
        )

    def _tiles(self) -> DataFrame:
        skewed_buckets_df = (
            self.entries.groupBy(*self.bucket)
            .agg(*to_aliased_columns(parts=f"ceil(count(*) / {self.part_rows})"))
            .filter("parts > 1")
        )
        return (
            lookup_join(self.entries, skewed_buckets_df, self.bucket, "left")
            .fillna({"parts": 1})
            .selectExpr(
                "*",
                "pmod(xxhash64(node), parts) AS part",
                "explode(sequence(0, parts - 1)) AS partner",
            )
            .selectExpr(
                *self.entries.columns,
                "least(part, partner) * parts + greatest(part, partner) AS tile",
                "CAST(sign(part - partner) AS tinyint) AS side",
            )
        )

    def _report(
        self,
        build_output: Callable[[pa.RecordBatch, Edges], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        tile_keys = [*self.bucket, "tile"]
        build_predicate = self.test_for

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_groups(batches, tile_keys):
                tile_ids = assign_group_ids(batch, tile_keys)
                candidates = batch.filter(np.bincount(tile_ids)[tile_ids] > 1)
                if candidates.num_rows:
                    yield from build_output(
                        candidates,
                        _find_edges(candidates, tile_keys, build_predicate(candidates)),
                    )

        sorted_df = (
            self._tiles()
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys, "side", "node")
        )
        return sorted_df.mapInArrow(process_tiles, schema)


def _find_edges(
    batch: pa.RecordBatch, tile_keys: Sequence[str], predicate: PairPredicate
) -> Edges:
    """Compare each row with the later rows of its tile, or the other side of a two-block tile."""
    tile_ids = assign_group_ids(batch, tile_keys)
    side_ids = assign_group_ids(batch, [*tile_keys, "side"])
    end = np.searchsorted(tile_ids, tile_ids, "right")
    start = np.where(
        batch["side"].to_numpy() == 0,
        np.arange(batch.num_rows) + 1,
        np.searchsorted(side_ids, side_ids, "right"),
    )
    probe_rows = np.flatnonzero(start < end)
    for offset in range(0, len(probe_rows), _COMPARISON_BATCH_ROWS):
        left = probe_rows[offset : offset + _COMPARISON_BATCH_ROWS]
        right = np.arange(start[left].min(), end[left].max())
        candidates = (right >= start[left, None]) & (right < end[left, None])
        left_matches, right_matches = np.nonzero(predicate(left, right, candidates))
        if len(left_matches):
            yield left[left_matches], right[right_matches]


def _build_edge_batches(
    batch: pa.RecordBatch, links: Edges
) -> Iterator[pa.RecordBatch]:
    nodes = batch["node"].to_numpy()
    for left, right in links:
        endpoints = np.sort([nodes[left], nodes[right]], axis=0)
        yield pa.record_batch({"node": endpoints[0], "other": endpoints[1]})


def _build_spanning_forest(
    batch: pa.RecordBatch, links: Edges
) -> Iterator[pa.RecordBatch]:
    nodes, row_to_node = np.unique(batch["node"].to_numpy(), return_inverse=True)
    copies = batch["copies"].to_numpy()
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for left, right in links:
        np.add.at(degrees, row_to_node[left], copies[right])
        np.add.at(degrees, row_to_node[right], copies[left])
        roots = _union_components(roots, row_to_node[left], row_to_node[right])
    forest = pa.record_batch({"node": nodes, "root": nodes[roots], "links": degrees})
    yield forest.filter(degrees > 0)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair's components, compressing paths so every node points to its lowest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
