import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import packing, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)


def build_validated_packs(histogram: dict[int, int], capacity: int) -> list[list[int]]:
    """Return the piece lengths in each pack, asserting that ranks and offsets are contiguous."""
    packs = defaultdict(list)
    placed_counts = Counter()
    for placement in packing.shortest_pack_first(histogram, capacity):
        assert placement.first_rank == placed_counts[placement.length]
        placed_counts[placement.length] += placement.count
        for i in range(placement.count):
            pack = packs[placement.first_sequence + i]
            assert sum(pack) == placement.offset
            pack.append(placement.length)
    return [packs[sequence_id] for sequence_id in range(len(packs))]


@settings(database=None, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_packs_all_lengths_within_capacity(histogram):
    packs = build_validated_packs(histogram, 24)

    assert Counter(length for pack in packs for length in pack) == histogram
    assert all(0 < sum(pack) <= 24 for pack in packs)


def test_fills_shortest_pack_first():
    assert build_validated_packs({7: 1, 6: 1, 3: 1, 1: 1}, 10) == [[7, 1], [6, 3]]


def test_plan_size_does_not_grow_with_histogram_counts():
    placements = list(packing.shortest_pack_first({1_500: 10**12, 100: 10**13}, 2_048))

    assert len(placements) < 30
    assert max(p.first_sequence + p.count for p in placements) == 1.25 * 10**12


def test_packs_entire_corpus_with_minimal_padding(spark, corpus, corpus_texts, ids_of):
    tokens_by_doc_id = {doc_id: ids_of(text) for doc_id, text in corpus_texts.items()}

    pieces = queries.packed_pieces(spark, corpus).collect()

    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_tokens = np.array(
            tokens_by_doc_id[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_offsets[piece.doc_id],
            zlib.crc32(piece_tokens),
        )
        assert piece.doc_tokens == len(tokens_by_doc_id[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc_id.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2_048 and sequence_lengths.total() > 0.99 * 2_048 * len(sequence_lengths)


def test_sequences_preserve_token_ids_of_edge_case_rows(vocabulary, ids_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "other"),
        *[(9, generate_text(9, 40))] * 5,
    ]

    sequences = packing.pack_sequences(
        documents(rows), vocabulary, capacity=64, pad_id=7
    ).collect()

    actual = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, vocabulary.id_type)
        *pieces, padding = np.split(ids, np.cumsum(row.lengths))
        assert padding.tolist() == [7] * (64 - row.n_tokens)
        actual.update(zip(row.doc_ids, row.starts, map(tuple, pieces), strict=True))
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_packing_is_independent_of_partitioning_and_handles_empty_input(vocabulary):
    docs_df = documents([(n, generate_text(n % 3 * n, 5)) for n in range(200)])

    plans = [
        packing.plan_packing(df, vocabulary, 50)
        for df in (docs_df, docs_df.repartition(5))
    ]

    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(plans[1])
    assert packing.pack_sequences(documents([]), vocabulary).isEmpty()
