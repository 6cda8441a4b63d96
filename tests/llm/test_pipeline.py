"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, collect_sorted_rows, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on rows and labels and returns each stage's output."""
    monkeypatch.setattr(
        corpus_pipeline, "scratch_path", lambda _: str(tmp_path / "stages")
    )

    def run_pipeline(rows: list[tuple], labels: list[tuple]) -> list:
        table(DOCUMENT_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
        table("doc_id bigint, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
        stage_paths = (
            tmp_path / "stages" / name for name, _ in corpus_pipeline.STAGES[:-1]
        )
        return [*(spark.read.parquet(str(path)) for path in stage_paths), packed_df]

    return run_pipeline


def test_each_stage_consumes_previous_stage_output(run_on, ids_of):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        10: generate_text(10, 200),
        11: generate_text(10, 200).upper(),
        12: f"{generate_text(12, 50)}. You stupid idiot.",
        13: "use password=0123456789abcdef here",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]

    *stage_dfs, packed_df = run_on(
        rows + rows[3:5], [(12, 1), (10, 0), (3, 0), (4, None)]
    )

    non_toxic_df, deduplicated_df, redacted_df, mixed_df = stage_dfs
    assert all(df.dtypes == table(DOCUMENT_SCHEMA, []).dtypes for df in stage_dfs)
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(non_toxic_df, "doc_id")
    } == texts.keys() - {12}
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        3,
        4,
        5,
        6,
        7,
        10,
        13,
        None,
    ]
    assert collect_sorted_rows(
        redacted_df.exceptAll(deduplicated_df), "text", "n_chars"
    ) == [("use [SECRET] here", 17)]
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        redacted_df.filter("text IS NOT NULL")
    )
    expected_token_count = sum(len(ids_of(row.text)) for row in mixed_df.collect())
    assert collect_sorted_rows(packed_df, "sum(n_tokens)") == [(expected_token_count,)]


def test_all_stages_handle_empty_corpus(run_on):
    assert all(df.isEmpty() for df in run_on([], []))
