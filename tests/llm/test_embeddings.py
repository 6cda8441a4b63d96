import numpy as np
import pytest

from kerbside.llm.embeddings import PivotIndex, find_near_duplicate_vectors
from tests.llm.samples import find_connected_components, collect_sorted_rows, table

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def compute_actual_and_expected(
    vectors: np.ndarray, labels: np.ndarray, index: PivotIndex
):
    """Return the operator's output rows and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(float)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True))
    return (
        collect_sorted_rows(
            find_near_duplicate_vectors(table(SCHEMA, rows), index=index)
        ),
        adjacency,
    )


@pytest.mark.parametrize("common_part", [0.0, 1.0], ids=["spread", "in a cone"])
def test_high_recall_and_no_false_positives_near_threshold(spark, common_part):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(1_000, 64)) + common_part)
    perturbed = originals + 0.2 * normalize_vectors(rng.normal(size=originals.shape))

    actual, adjacency = compute_actual_and_expected(
        np.vstack([originals, perturbed]), np.arange(2_000) % 2, PivotIndex()
    )

    n_links = np.array([row[1] for row in actual])
    assert 500 < adjacency.sum() < 1_950
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() >= 0.97 * adjacency.sum()


def test_large_cluster_is_connected_across_tiles(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(450, 32)))
    vectors[::3] = vectors[0] + 0.13 * normalize_vectors(rng.normal(size=(150, 32)))
    vectors[3:60:3] = vectors[0]

    actual, adjacency = compute_actual_and_expected(
        vectors, np.arange(450) % 7 // 6, PivotIndex(part_rows=16)
    )

    components = find_connected_components(range(450), lambda a, b: adjacency[a, b])
    assert actual == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in range(450)
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *((vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e37, 2e37], 0),
        (31, [1e37, 2e37], 0),
        (None, [1.0, 2.0], 0),
    ]

    assert collect_sorted_rows(find_near_duplicate_vectors(table(SCHEMA, rows))) == [
        *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 23)),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (None, 0, None, True),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(table(SCHEMA, [])).isEmpty()
