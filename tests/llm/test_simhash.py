import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kerbside.llm import fingerprints, near_duplicates, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)


def compute_simhash(
    text: str | None, shingle_size: int, weight_fn=lambda count: count
) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + shingle_size] for i in range(len(words) - shingle_size + 1)
    ] or [words]
    counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42)
        for shingle in shingles
        if shingle
    )
    hashes = np.array([*counts], np.uint64)
    weights = np.array([*map(weight_fn, counts.values())])
    bits = (
        2 * weights[hashes >> bit & 1 == 1].sum() > weights.sum() for bit in range(64)
    )
    return sum(int(is_set) << bit for bit, is_set in enumerate(bits))


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def generate_clustered_fingerprints() -> list[int]:
    rng = random.Random(3)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    return [
        signed(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
        for centre in centres
        for _ in range(120)
    ]


@pytest.mark.parametrize("radius", range(5))
@pytest.mark.parametrize(
    "masks_for",
    [
        near_duplicates.covering_masks,
        lambda r: [t.mask for t in fingerprints.build_block_tables(r)],
    ],
    ids=["covering", "blocks"],
)
def test_fingerprints_within_radius_collide_under_at_least_one_mask(masks_for, radius):
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, bit_combinations), np.uint64)
    masks = np.array(masks_for(radius), np.uint64)

    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 27


def test_simhash_groups_match_brute_force(spark, corpus, corpus_texts):
    simhashes = {
        doc_id: compute_simhash(text, 4) for doc_id, text in corpus_texts.items()
    }
    components = find_connected_components(
        simhashes, lambda a, b: hamming_distance(simhashes[a], simhashes[b]) <= 4
    )

    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(simhashes)
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, corpus)) == expected


def test_clustering_with_skewed_buckets_matches_brute_force(spark):
    simhashes = dict(enumerate(generate_clustered_fingerprints()))
    components = find_connected_components(
        simhashes, lambda a, b: hamming_distance(simhashes[a], simhashes[b]) <= 4
    )

    members_df = table("member bigint, fingerprint bigint", list(simhashes.items()))
    clusters_df = near_duplicates.cluster_fingerprints(members_df, part_rows=8)

    assert collect_sorted_rows(clusters_df) == sorted(
        {(simhashes[doc_id], components[doc_id]) for doc_id in simhashes}
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (9, "two words"),
        (None, "ONE"),
        (None, "alone"),
    ]
    docs_df = documents(rows)

    groups_df = near_duplicates.find_near_duplicate_groups(docs_df)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)

    expected_group_ids = [0, 0, 0, 3, 4, 5, 6, 7, 3, 4, 3, None]
    assert collect_sorted_rows(groups_df) == sort_rows(
        (doc_id, signed(compute_simhash(text, 4)), group_id)
        for (doc_id, text), group_id in zip(rows, expected_group_ids, strict=True)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[i] for i in (0, 3, 4, 5, 6, 7, 11)
    ]


def test_drops_exact_duplicates_before_shuffle(spark, capsys):
    near_duplicates.drop_near_duplicates(documents([(1, "one")] * 9)).explain()

    plan = capsys.readouterr().out
    pre_shuffle_plan = plan.partition("partial_first")[2].partition("Scan")[0]
    assert pre_shuffle_plan and "Exchange" not in pre_shuffle_plan


def test_weighted_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "a b a b a b c", "a b a b a b c"]

    actual_df = documents(list(enumerate(texts))).select(
        "doc_id", fingerprints.term_fingerprint()
    )

    expected = (
        compute_simhash(text, 2, lambda n: round(256 * (1 + math.log(n))))
        for text in texts
    )
    assert collect_sorted_rows(actual_df) == list(enumerate(map(signed, expected)))


def test_similarity_decreases_as_more_words_are_replaced(spark):
    original = generate_text(1, 900).split()
    replacement = generate_text(2, 900).split()
    rows = [
        (n, " ".join(original), " ".join(replacement[:n] + original[n:]))
        for n in (0, 30, 300, 900)
    ]
    fingerprints_df = table("n int, text string, edited string", rows).select(
        "n",
        fingerprints.term_fingerprint().alias("own"),
        fingerprints.term_fingerprint("edited").alias("other"),
    )

    similarities = [
        value
        for _, value in collect_sorted_rows(
            fingerprints_df, "n", fingerprints.hamming_similarity("own", "other")
        )
    ]

    assert similarities == sorted(similarities, reverse=True)
    assert similarities[0] == 1 and similarities[-1] < 0.65


@pytest.mark.parametrize("part_rows", [8, 1024])
def test_block_tables_find_each_near_pair_once(spark, part_rows):
    simhashes = generate_clustered_fingerprints()
    fingerprints_df = table(
        "fingerprint bigint", [(None,), *zip(simhashes, strict=True)]
    )

    index = fingerprints.FingerprintIndex(fingerprints_df, part_rows=part_rows)

    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(simhashes)), 2)
    ]
    assert collect_sorted_rows(index.near_pairs()) == [
        pair for pair in pairs if pair[2] <= 3
    ]
    assert dict(collect_sorted_rows(index.neighbour_counts())) == {
        a: sum(hamming_distance(a, b) <= 3 for b in simhashes) - 1 for a in simhashes
    }


def test_empty_input_returns_empty_results(spark):
    assert near_duplicates.find_near_duplicate_groups(documents([])).isEmpty()
    assert near_duplicates.drop_near_duplicates(documents([])).isEmpty()
    fingerprints_df = documents([]).select(
        fingerprints.term_fingerprint().alias("fingerprint")
    )
    assert fingerprints.FingerprintIndex(fingerprints_df).neighbour_counts().isEmpty()
