"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): any two
fingerprints within the Hamming radius collide under at least one mask, so no pair is missed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import map_texts
from kerbside.llm.buckets import BLOCK_ROWS
from kerbside.llm.ordering import ROW_KEY, to_keyed_rows
from kerbside.llm.simhash import BITS, HashTable, build_hamming_index, compute_simhash
from kerbside.llm.words import Words
from kerbside.operators.components import connected_components
from kerbside.operators.joins import uniform_salted_join, with_group_totals
from kerbside.session import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4


def shingle_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: a bit is set if over half of the shingle hashes set it.

    ASCII letters are lowercased first. Null texts and texts without words hash to zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
        text_idx, _, hashes = Words([text.lower() for text in texts]).shingles(
            shingle_words
        )
        return compute_simhash(len(texts), text_idx, hashes)

    return map_texts(compute_fingerprints, "bigint")


def covering_masks(radius: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` masks such that any ``radius`` bits are all unset in one.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. The mask for a vector
    selects the bits whose vectors are not orthogonal to it, about half of them. ``radius`` vectors
    cannot span the space, so some vector is always orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(
            ((vectors[bit % len(vectors)] & vector).bit_count() & 1) << bit
            for bit in range(BITS)
        )
        for vector in vectors
    ]


def cluster_fingerprints(
    members: DataFrame, radius: int = MAX_HAMMING_DISTANCE, part_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster ``(member, fingerprint)`` rows and return each distinct fingerprint's ``leader``.

    The leader is the smallest member reachable in steps of at most ``radius`` bits. Fingerprints
    are deduplicated before indexing, so exact duplicates add no indexing cost.
    """
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            *to_aliased_columns(member="min(member)", copies="count(*)")
        )
    )
    tables = [
        HashTable(mask, f"fingerprint & {np.uint64(mask).view(np.int64)}L")
        for mask in covering_masks(radius)
    ]
    forest = build_hamming_index(
        distinct_fingerprints, tables, radius, part_rows
    ).forest()
    roots = connected_components(forest.select("node", "root")).toDF(
        "fingerprint", "root"
    )
    clustered = distinct_fingerprints.join(roots, "fingerprint", "left").selectExpr(
        "fingerprint", "member", "coalesce(root, fingerprint) AS root"
    )
    with_leaders = with_group_totals(
        clustered, ["root"], "fingerprint", leader="min(member)"
    )
    return with_leaders.select("fingerprint", "leader")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the connected component. Texts without words all share
    fingerprint zero. Rows with a null id are linked like any other, but a component made up only of
    such rows has a null ``component_id``.
    """
    members = _fingerprint_documents(docs, "doc_id", shingle_words)
    leaders = cluster_fingerprints(members, radius)
    return uniform_salted_join(members, leaders, ["fingerprint"], "member").selectExpr(
        "member AS doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, nulls last.

    Exact duplicate rows are dropped before the shuffle so that they cannot cause skew.
    """
    members = _fingerprint_documents(docs, ROW_KEY, shingle_words)
    leaders = (
        cluster_fingerprints(members, radius).selectExpr("leader AS row_key").distinct()
    )
    deduplicated = (
        to_keyed_rows(docs)
        .dropDuplicates(["row_key"])
        .join(leaders, "row_key", "left_semi")
    )
    return deduplicated.select("row.*")


def _fingerprint_documents(
    docs: DataFrame, member_expr: str, shingle_words: int
) -> DataFrame:
    fingerprinted = docs.select(expr(member_expr), shingle_fingerprint(shingle_words))
    return materialize(fingerprinted.toDF("member", "fingerprint"))
