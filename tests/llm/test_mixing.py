import statistics
from collections import Counter
from dataclasses import replace

import pytest

from kerbside.llm import mixing, queries
from kerbside.llm.mixing import MixConfig
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, uses_python_udf, table

DOCS = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"
SMALL_RECIPE = MixConfig(block_words=16, shard_blocks=5)


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets by capping and redistributing the excess until convergence."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot"] * 12 + ["B", "a", "a", "é", None, None]
    rows = [
        (n, sources[n % len(sources)], generate_text(n, 1 + n % 23)) for n in range(360)
    ]
    return table(DOCS, [*rows, *rows[:3], (None, "a", "no id"), (400, "void", None)])


def test_source_mix_meets_capped_and_redistributed_targets(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sizes, source_by_doc_id = Counter(), {}
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").split())
        source_by_doc_id[row.doc_id] = row.source
    targets = compute_expected_targets(
        sizes, {"B": 5, "a": 2, "hot": 1, "void": 5, "é": 2, None: 1}
    )

    report_df = queries.source_mix(spark, str(tmp_path))

    assert not uses_python_udf(report_df)
    rows = report_df.collect()
    sampled_words = Counter()
    assert len(rows) == docs.count()
    for row in rows:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[source] += row.taken
    assert sampled_words["B"] == 3 * sizes["B"]
    assert sampled_words == pytest.approx(targets, abs=23 / 2)


def test_order_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_mixed_doc_ids(df, config=SMALL_RECIPE) -> list:
        mixed_df = mixing.mix_documents(df, queries.assign_cyclic_weights(df), config)
        assert mixed_df.columns == docs.columns
        return [row.doc_id for row in mixed_df.collect()]

    baseline = collect_mixed_doc_ids(docs)

    assert baseline == collect_mixed_doc_ids(docs.repartition(7))
    assert baseline != collect_mixed_doc_ids(docs, replace(SMALL_RECIPE, seed=1))
    assert baseline != sorted(baseline, key=lambda doc_id: doc_id or 0)


def test_split_quotas_assigns_each_block_once_with_hypergeometric_variance(spark):
    quotas = {"a": 12_000, "b": 7_000, None: 1_003}
    targets_df = table("source string, quota bigint", list(quotas.items()))

    allocations = mixing.split_quotas(
        targets_df, 20_003, MixConfig(shard_blocks=40)
    ).collect()

    blocks_per_shard = Counter()
    for row in allocations:
        blocks_per_shard[row.shard] += row.blocks
    assert blocks_per_shard == dict.fromkeys(range(500), 40) | {500: 3}
    for source, quota in quotas.items():
        source_allocations = [row for row in allocations if row.source == source]
        block_indices = [
            row.first_turn + i for row in source_allocations for i in range(row.blocks)
        ]
        assert sorted(block_indices) == list(range(quota))
    block_counts = [
        row.blocks for row in allocations if row.source == "a" and row.shard < 500
    ]
    assert statistics.variance(block_counts) == pytest.approx(40 * 0.6 * 0.4, rel=0.2)


def test_handles_edge_case_texts_and_excludes_unweighted_sources(spark):
    rows = [(n, "kept", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = table(
        DOCS, [*rows, (8, "zero", "a b"), (9, "null", "c"), (10, "unlisted", "d")]
    )
    weights_df = table(
        WEIGHTS, [("kept", 1.0), ("zero", 0.0), ("null", None), ("absent", 9.0)]
    )

    mixed_df = mixing.mix_documents(
        docs_df, weights_df, MixConfig(share=10, max_repeats=2)
    )

    assert Counter(row.doc_id for row in mixed_df.collect()) == dict.fromkeys(
        range(3, 8), 2
    )
    assert mixing.mix_documents(table(DOCS, []), weights_df).isEmpty()


def test_heavily_duplicated_rows_follow_planned_order(spark):
    duplicates = [(0, "a", "the same row")] * 90
    docs_df = table(
        DOCS, duplicates + [(n, "b", generate_text(n, 3)) for n in range(1, 30)]
    )
    weights_df = table(WEIGHTS, [("a", 1.0), ("b", 1.0)])

    mixed_df = mixing.mix_documents(docs_df, weights_df, SMALL_RECIPE)

    planned_df = mixing.plan_mix(docs_df, weights_df, SMALL_RECIPE).draws.orderBy(
        "shard", "position"
    )
    assert [row.doc_id for row in mixed_df.collect()] == [
        draw.row_key.rank for draw in planned_df.collect()
    ]
