"""Near-duplicate vector detection using a pivot-permutation index.

Each vector is represented by its nearest pivots, in order (Amato and Savino, "Approximate
Similarity Search in Metric Spaces using Inverted Files", 2008). It is added to one posting list per
pair of its top pivots. Keying on pairs makes the number of lists quadratic in the number of pivots,
which keeps them short on a large corpus. Vectors that share a posting list and enough pivots are
verified by exact cosine similarity, so there are no false positives, but a few pairs may be missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import enumerate_runs
from kerbside.llm.buckets import BLOCK_ROWS, BucketIndex, PairPredicate
from kerbside.llm.ordering import sample_by_hash
from kerbside.operators.components import connected_components
from kerbside.operators.joins import uniform_salted_join
from kerbside.session import materialize

_IS_VALID_VECTOR = """
    vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)"""
# A 128-bit hash of the label and vector, used to group exact duplicates.
_CONTENT_HASH = "struct(xxhash64(0, label, embedding) AS high, xxhash64(1, label, embedding) AS low)"

# Minimum pivot spacing, in multiples of the threshold angle. Closer pivots would split a cluster.
_PIVOT_SPACING = 3
_MATMUL_BATCH_ROWS = 256


@dataclass(frozen=True)
class PivotIndex:
    """Configuration of the pivot index.

    Pivots are drawn from a sample of ``4 * sqrt(n)`` distinct vectors, capped at ``max_pivots``.
    Each vector stores its ``described_by`` nearest pivots and is indexed under each pair of the top
    ``posted_under``. Candidate pairs are verified if they share at least ``min_shared`` pivots.
    """

    max_pivots: int = 16_384
    described_by: int = 12
    posted_under: int = 5
    min_shared: int = 4
    part_rows: int = BLOCK_ROWS


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.98, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Match (``vec_id``, ``embedding``, ``label``) rows with cosine similarity >= ``threshold``.

    Each row gets ``n_links`` (the number of other rows it matches directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). Only vectors
    with the same label and dimension are compared. A row matches nothing if its id, label or vector
    is null, or if the vector is empty, all zeros or contains a null or non-finite value. Repeated
    rows count as ordinary duplicates. Exact duplicates are indexed once and are always found.
    """
    hashed_df = vectors_df.selectExpr(
        "CAST(vec_id AS bigint)",
        "label",
        "embedding",
        f"IF({_IS_VALID_VECTOR}, {_CONTENT_HASH}, NULL) AS content",
    )
    valid_df = hashed_df.filter("content IS NOT NULL")
    distinct_df = materialize(
        valid_df.groupBy("content").agg(
            *to_aliased_columns(
                node="min(vec_id)",
                copies="count(*)",
                space="first(xxhash64(label, size(embedding)))",
                embedding="first(embedding)",
            )
        )
    )
    forest_df = materialize(
        _build_inverted_index(distinct_df.drop("content"), threshold, index).forest()
    )
    components_df = (
        distinct_df.join(
            forest_df.groupBy("node").agg(*to_aliased_columns(links="sum(links)")),
            "node",
            "left",
        )
        .join(connected_components(forest_df.select("node", "root")), "node", "left")
        .selectExpr(
            "content",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    return (
        uniform_salted_join(
            valid_df.select("vec_id", "content"), components_df, ["content"], "vec_id"
        )
        .drop("content")
        .union(hashed_df.filter("content IS NULL").selectExpr("vec_id", "0L", "vec_id"))
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _build_inverted_index(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> BucketIndex:
    pivots = _choose_pivots(distinct_df, threshold, index)
    with_pivots_df = materialize(
        _with_nearest_pivots(distinct_df, pivots, index.described_by)
    )
    pivot_pairs = ", ".join(
        f"struct(least(nearest[{a}], nearest[{b}]) AS pivot_a,"
        f" greatest(nearest[{a}], nearest[{b}]) AS pivot_b)"
        for a, b in combinations(range(index.posted_under), 2)
    )

    def build_predicate(batch: pa.RecordBatch) -> PairPredicate:
        vectors = _to_scaled_matrix(batch["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        nearest = batch["nearest"].flatten().to_numpy().reshape(batch.num_rows, -1)
        posting_pivots = nearest[:, : index.posted_under]
        pivots_up_to_b = np.where(
            posting_pivots <= batch["pivot_b"].to_numpy()[:, None], posting_pivots, -1
        )

        def match_pairs(
            left: np.ndarray, right: np.ndarray, candidates: np.ndarray
        ) -> np.ndarray:
            # To avoid duplicates, match a pair only in the list of its two lowest shared pivots.
            candidates &= (
                _count_shared_pivots(pivots_up_to_b[left], pivots_up_to_b[right]) == 2
            )
            candidates &= (
                _count_shared_pivots(nearest[left], nearest[right]) >= index.min_shared
            )
            has_candidate = candidates.any(axis=0)
            right = right[has_candidate]
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            candidates[:, has_candidate] &= cosines >= threshold
            return candidates

        return match_pairs

    entries_df = with_pivots_df.selectExpr("*", f"inline(array({pivot_pairs}))")
    return BucketIndex(
        entries_df, ["space", "pivot_a", "pivot_b"], build_predicate, index.part_rows
    )


def _choose_pivots(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Pick well-spaced unit vectors from a bounded sample, plus random ones to ensure enough."""
    sample_size = min(4 * math.isqrt(distinct_df.count()), index.max_pivots)
    sample = (
        sample_by_hash(distinct_df, "node", sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    unit_vectors = _l2_normalize(_to_scaled_matrix(sample))
    max_similarity = math.cos(min(_PIVOT_SPACING * math.acos(threshold), math.pi / 3))
    is_pivot = np.ones(len(unit_vectors), bool)
    for i, vector in enumerate(unit_vectors):
        if is_pivot[i]:
            is_pivot[i + 1 :] &= unit_vectors[i + 1 :] @ vector < max_similarity
    random_pivots = np.random.default_rng(0).normal(
        size=(index.described_by, unit_vectors.shape[1])
    )
    return np.vstack([unit_vectors[is_pivot], _l2_normalize(random_pivots)])


def _with_nearest_pivots(
    distinct_df: DataFrame, pivots: np.ndarray, k: int
) -> DataFrame:
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(pivots)

    def append_nearest_pivots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MATMUL_BATCH_ROWS):
                chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
                nearest = _find_nearest_pivots(
                    _l2_normalize(_to_scaled_matrix(chunk["embedding"])),
                    broadcast_pivots.value,
                    k,
                )
                yield chunk.append_column(
                    "nearest", pa.array(list(nearest), pa.list_(pa.int32()))
                )

    schema = distinct_df.selectExpr("*", "CAST(NULL AS array<int>) AS nearest").schema
    return distinct_df.mapInArrow(append_nearest_pivots, schema)


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    dim = min(vectors.shape[1], pivots.shape[1])
    distances = -(vectors[:, :dim] @ pivots[:, :dim].T)
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.take_along_axis(distances, nearest, axis=1).argsort(
        axis=1, kind="stable"
    )
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, ignoring -1 entries."""
    pivots, inverse = np.unique(np.vstack([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(left)), np.uint8)
    membership[inverse[: len(left)], np.arange(len(left))[:, None]] = left >= 0
    return membership[inverse[len(left) :]].sum(axis=1, dtype=np.uint8).T


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack vectors as zero-padded float64 rows, scaled exactly so squaring cannot overflow."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[enumerate_runs(lengths)] = embeddings.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
