import random

import duckdb
import pytest

from kerbside.llm import queries
from kerbside.llm.substrings import (
    SubstringDedupConfig,
    assign_subtrees,
    remove_duplicate_substrings,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def compute_expected_words(rows: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, word count, removed count, remaining words) per row by indexing all windows."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    results = []
    for doc_id, words in tokenized:
        removed_indices = {
            start + offset
            for start in range(len(words) - window + 1)
            if first_doc_by_window[tuple(words[start : start + window])] < doc_id
            for offset in range(window)
        }
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return sort_rows(results)


def collect_actual_words(
    rows: list[tuple], config: SubstringDedupConfig
) -> list[tuple]:
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in remove_duplicate_substrings(documents(rows), config).collect()
    )


def test_repeated_passages_match_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")

    expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(9, 4),
        SubstringDedupConfig(9, 4, 150),
        SubstringDedupConfig(9, 1, 1),
        SubstringDedupConfig(8, 8),
    ],
    ids=[
        "subtrees",
        "some prefixes too frequent",
        "all too frequent",
        "whole-window anchors",
    ],
)
def test_dedup_matches_brute_force_on_two_word_vocabulary(spark, search):
    rng = random.Random(6)
    rows = [
        (
            rng.randrange(-20, 40),
            " ".join(rng.choices(["a", "ab"], k=rng.randrange(70))),
        )
        for _ in range(80)
    ]

    assert collect_actual_words(rows, search) == compute_expected_words(
        rows, search.window
    )


@pytest.mark.parametrize("max_leaves", [20_000, 5])
def test_dedup_handles_edge_cases_and_frequent_passage(spark, max_leaves):
    passage = generate_text(0, 70).split()
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (6, EDGE_CASE_TEXTS[6]),
        *(
            (n, f"{generate_text(n, n)} {' '.join(passage)} {generate_text(-n, 9)}")
            for n in range(20, 32)
        ),
        (40, " ".join(passage[:49])),
        (41, "\n".join(passage[20:])),
        (42, " ".join(passage).upper()),
    ]

    assert collect_actual_words(
        rows, SubstringDedupConfig(max_leaves=max_leaves)
    ) == compute_expected_words(rows, 50)


def test_dedup_preserves_rows_columns_and_whitespace(spark):
    docs_df = documents(
        [(1, "b c d"), (2, " a\n\nb  c d\te\n"), (None, "b c d z"), (3, None)]
    )

    deduplicated_df = remove_duplicate_substrings(
        docs_df, SubstringDedupConfig(window=3)
    )

    assert deduplicated_df.columns == [
        *docs_df.columns,
        "n_words",
        "n_removed",
        "removed",
    ]
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed", "spans"
    ) == [
        (1, "b c d", [], "extra"),
        (2, " a\n\ne\n", [(1, 4)], "extra"),
        (3, None, [], "extra"),
        (None, "z", [(0, 3)], "extra"),
    ]
    assert remove_duplicate_substrings(documents([])).isEmpty()


def test_prefix_is_extended_only_while_subtree_exceeds_max_leaves(spark):
    paths = {
        1: [7, 1, 1],
        2: [7, 2, 2],
        3: [8, 3, 3],
        4: [8, 3, 4],
        5: [8, 5, 5],
        6: [8, 5, 6],
    }
    rows = [(anchor, 11 if anchor == 6 else 5, path) for anchor, path in paths.items()]
    anchors_df = table("anchor bigint, leaves bigint, path array<bigint>", rows)

    subtrees = dict(collect_sorted_rows(assign_subtrees(anchors_df, max_leaves=10)))

    assert subtrees[1] == subtrees[2] != subtrees[3] == subtrees[4] != subtrees[5]
    assert 6 not in subtrees
