"""Shared helpers for both SimHash operators: 64-bit fingerprints and a Hamming distance index."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.buckets import BucketIndex, PairPredicate

BITS = 64


class HashTable(NamedTuple):
    """An LSH table that buckets fingerprints by the bits selected by ``mask``.

    ``key`` is the SQL expression that extracts those bits from the ``fingerprint`` column.
    """

    mask: int
    key: str


def as_hex(fingerprint: str) -> str:
    """Return a SQL expression that formats a 64-bit fingerprint as 16 lowercase hex digits."""
    return f"lower(lpad(hex({fingerprint}), 16, '0'))"


def compute_simhash(
    n_texts: int,
    text_idx: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute one SimHash fingerprint per text. Each hash adds its weight at its set bits and
    subtracts it at the others. Bits with a positive sum are set in the fingerprint.

    Building a histogram of byte values first avoids expanding every hash into 64 elements.
    """
    signs = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
    bit_sums = [
        np.bincount(text_idx * 256 + byte, weights, n_texts * 256).reshape(n_texts, 256)
        @ signs
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def build_hamming_index(
    fingerprint_counts: DataFrame,
    tables: Sequence[HashTable],
    max_distance: int,
    rows_per_part: int,
) -> BucketIndex:
    """Index each distinct ``fingerprint`` and its ``copies`` count in every hash table.

    A pair within Hamming distance ``max_distance`` matches only in the first table it collides in.
    """
    masks = np.array([table.mask for table in tables], np.uint64)

    def make_predicate(batch: pa.RecordBatch) -> PairPredicate:
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        table_ids = batch["table"].to_numpy()

        def match_pairs(
            left: np.ndarray, right: np.ndarray, candidates: np.ndarray
        ) -> np.ndarray:
            differing_bits = fingerprints[left, None] ^ fingerprints[right]
            is_match = candidates & (np.bitwise_count(differing_bits) <= max_distance)
            pairs = np.nonzero(is_match)
            first_table = (differing_bits[pairs][:, None] & masks == 0).argmax(axis=1)
            is_match[pairs] = first_table == table_ids[left[pairs[0]]]
            return is_match

        return match_pairs

    key_exprs = ", ".join(table.key for table in tables)
    entries = fingerprint_counts.selectExpr(
        "fingerprint AS node",
        "copies",
        f"posexplode(array({key_exprs})) AS (`table`, key)",
    )
    return BucketIndex(entries, ["table", "key"], make_predicate, rows_per_part)
