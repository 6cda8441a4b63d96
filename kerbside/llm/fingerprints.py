"""Weighted SimHash document fingerprints, searched with permuted block tables.

The method is from Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import map_texts
from kerbside.llm.buckets import BLOCK_ROWS
from kerbside.llm.simhash import BITS, HashTable, build_hamming_index, compute_simhash
from kerbside.llm.words import Words
from kerbside.session import materialize

TERM_WORDS = 2
MAX_HAMMING_DISTANCE = 3
LEADING_BLOCKS = 3

# Weights are quantized to integers, so that their sums are exact in any order.
_WEIGHT_STEPS = 256


def term_fingerprint(text_col: str = "text", shingle_size: int = TERM_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text, or zero if it is null or has no words.

    Terms are shingles of ``shingle_size`` words, with ASCII letters lowercased. Each is weighted by
    ``1 + log(count)``, so that a repeated line cannot dominate the fingerprint. Weights do not
    depend on the corpus, so fingerprints from different runs are comparable.
    """

    def compute_fingerprints(texts: list[bytes]) -> np.ndarray:
        text_indices, _, hashes = Words([text.lower() for text in texts]).shingles(
            shingle_size
        )
        text_term_keys = hashes + text_indices.astype(np.uint64)
        _, first_indices, counts = np.unique(
            text_term_keys, return_index=True, return_counts=True
        )
        weights = np.rint(_WEIGHT_STEPS * (1 + np.log(counts)))
        return compute_simhash(
            len(texts), text_indices[first_indices], hashes[first_indices], weights
        )

    return map_texts(compute_fingerprints, "bigint", text_col)


def hamming_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of matching bits: 1 for equal texts, about 0.5 if unrelated."""
    return f"1 - bit_count({left} ^ {right}) / {BITS}"


def build_block_tables(
    radius: int, leading_blocks: int = LEADING_BLOCKS
) -> list[HashTable]:
    """Build one hash table keyed on each combination of ``leading_blocks`` bit blocks.

    Fingerprints are split into ``radius + leading_blocks`` blocks. A pair within the radius differs
    in at most ``radius`` blocks, so it shares a key in at least one table. More leading blocks mean
    more tables with longer keys, which suits a larger corpus.
    """
    num_blocks = radius + leading_blocks
    blocks = list(pairwise(BITS * i // num_blocks for i in range(num_blocks + 1)))
    tables = []
    for key_blocks in combinations(blocks, leading_blocks):
        mask, key = 0, "0L"
        for low, high in key_blocks:
            block_mask = (1 << (high - low)) - 1
            mask |= block_mask << low
            key = f"shiftleft({key}, {high - low}) | (shiftright(fingerprint, {low}) & {block_mask}L)"
        tables.append(HashTable(mask, key))
    return tables


class FingerprintIndex:
    """A Hamming distance index over the distinct non-null values of the ``fingerprint`` column."""

    def __init__(
        self,
        df: DataFrame,
        radius: int = MAX_HAMMING_DISTANCE,
        leading_blocks: int = LEADING_BLOCKS,
        part_rows: int = BLOCK_ROWS,
    ) -> None:
        non_null_df = df.filter("fingerprint IS NOT NULL")
        self._classes = materialize(
            non_null_df.groupBy("fingerprint").agg(
                *to_aliased_columns(copies="count(*)")
            )
        )
        tables = build_block_tables(radius, leading_blocks)
        self._index = build_hamming_index(self._classes, tables, radius, part_rows)

    def near_pairs(self) -> DataFrame:
        """Return each pair of distinct fingerprints within the radius once, with ``distance``."""
        return self._index.pairs().selectExpr(
            "node AS fingerprint", "other", "bit_count(node ^ other) AS distance"
        )

    def neighbour_counts(self) -> DataFrame:
        """Return each ``fingerprint`` with ``n_near``, the number of other rows within the radius
        of a row with that fingerprint, including exact duplicates."""
        duplicate_counts_df = self._classes.selectExpr(
            "fingerprint", "copies - 1 AS links"
        )
        return (
            duplicate_counts_df.union(self._index.forest().select("node", "links"))
            .groupBy("fingerprint")
            .agg(*to_aliased_columns(n_near="sum(links)"))
        )
