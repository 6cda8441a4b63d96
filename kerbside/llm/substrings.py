"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

Following Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011), a frequent prefix is extended until its suffixes fit in memory, and the subtree
of each prefix is built independently:

1. Count the anchored suffixes by prefix, dropping those whose anchor occurs in only one document.
2. Shuffle each remaining suffix, with its context words, to the subtree for its prefix. Deep nodes
   in the subtree are duplicate substrings. Suffixes are compared word by word.
3. If a prefix is still too frequent at the full anchor length (e.g. boilerplate), extend it to the
   whole window. Each of its subtrees is then a single node, identified by a 128-bit digest, so a
   plain aggregation is enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_128_digest

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import (
    enumerate_runs,
    iter_chunk_slices,
    split_text_batches,
    to_utf8,
    align_batches_to_groups,
)
from kerbside.llm.ordering import DOCUMENT_RANK
from kerbside.llm.suffix_trees import Leaves, find_leaves, find_duplicate_spans
from kerbside.llm.words import Words
from kerbside.operators.joins import SALT_BUCKETS, lookup_join, with_group_totals
from kerbside.session import materialize

_SALT = f"pmod(hash(rank), {SALT_BUCKETS})"
_MIN_SUBTREE_LEAVES = 256
_LEAF_SCHEMA = "subtree bigint, rank bigint, version bigint, start bigint, lead bigint, passage binary"
_WINDOW_SCHEMA = "rank bigint, version bigint, start bigint, node binary"
_SPAN_SCHEMA = "rank bigint, version bigint, start bigint, end bigint"
_REMOVAL_RESULT_TYPE = "struct<kept: binary, n_words: bigint, removed: array<struct<start: bigint, end: bigint>>>"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window`` is the minimum duplicate length in words. Other settings only affect performance.

    Longer anchors produce fewer chance matches but more anchors. A subtree has at most
    ``max_leaves`` leaves, each about 1.5 windows long.
    """

    window: int = 50
    max_anchor_words: int = 8
    max_leaves: int = 20_000

    @property
    def anchor_words(self) -> int:
        """Anchor length in words, capped at the window size."""
        return min(self.max_anchor_words, self.window)

    @property
    def prefix_words(self) -> list[int]:
        """Prefix lengths to try before the full anchor length, in powers of two."""
        return [1 << power for power in range((self.anchor_words - 1).bit_length())]


def remove_duplicate_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller id.

    Windows are matched against the original input. Duplicates within a document or between rows
    with the same id are kept. Null ids sort last. All rows and columns are returned, plus
    ``n_words`` (before removal), ``n_removed`` and ``removed``, the merged spans of removed words
    as ``start`` and ``end``. Whitespace between remaining words is preserved, and a null text
    stays null.
    """
    ranked_docs = docs.selectExpr(f"{DOCUMENT_RANK} AS rank", "struct(*) AS row")
    shared_anchors = materialize(_find_shared_anchors(ranked_docs, config))
    subtree_texts = _join_texts_to_anchors(
        ranked_docs, shared_anchors.where("subtree IS NOT NULL")
    )
    hot_anchor_texts = _join_texts_to_anchors(
        ranked_docs, shared_anchors.where("subtree IS NULL")
    )
    spans = (
        _find_duplicates_by_subtree(subtree_texts, config)
        .union(_find_duplicates_by_window(hot_anchor_texts, config))
        .groupBy("rank")
        .agg(
            *to_aliased_columns(
                spans="sort_array(collect_set(struct(start, end, version)))"
            )
        )
    )
    version_spans = F.expr("filter(spans, span -> span.version = version)")
    deduplicated = (
        ranked_docs.join(spans.hint("merge"), "rank", "left")
        .selectExpr("*", "xxhash64(row.text) AS version")
        .select(
            "row",
            _remove_spans(F.expr(to_utf8("row.text")), version_spans).alias("cut"),
        )
    )
    output_exprs = {
        "text": "coalesce(CAST(cut.kept AS string), row.text)",
        "n_words": "cut.n_words",
        "n_removed": "aggregate(cut.removed, 0L, (words, run) -> words + run.end - run.start)",
        "removed": "cut.removed",
    }
    row = col("row")
    for name, expr in output_exprs.items():
        row = row.withField(name, F.expr(expr))
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_shared_anchors(
    ranked_docs: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    """Return ``rank``, ``anchor`` and ``subtree`` for anchors that occur in multiple documents."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words(batch["text"].to_pylist())
            text_idx, starts, _, _ = find_leaves(
                words, config.window, config.anchor_words
            )
            anchor_hashes = words.hashes(starts, starts + config.anchor_words).view(
                np.int64
            )
            prefix_hashes = [
                words.hashes(starts, starts + n).astype(np.int32)
                for n in config.prefix_words
            ]
            yield pa.record_batch(
                [batch["rank"].take(text_idx), anchor_hashes, *prefix_hashes], columns
            )

    prefix_cols = [f"prefix_{length}" for length in config.prefix_words]
    columns = ["rank", "anchor", *prefix_cols]
    schema = ", ".join(
        f"{name} {'int' if name in prefix_cols else 'bigint'}" for name in columns
    )
    texts = ranked_docs.selectExpr("rank", f"{to_utf8('row.text')} AS text")
    suffixes = materialize(texts.mapInArrow(extract_anchors, schema))
    shared_anchors = materialize(
        suffixes.groupBy("anchor", *prefix_cols)
        .agg(
            *to_aliased_columns(
                leaves="count(*)",
                shared="min(rank) < max(rank)",
                salts=f"collect_set({_SALT})",
            )
        )
        .where("shared")
        .select(
            "anchor", "leaves", "salts", array(*prefix_cols, "anchor").alias("path")
        )
    )
    assignments = shared_anchors.join(
        assign_subtrees(shared_anchors, config.max_leaves), "anchor", "left"
    ).selectExpr("anchor", "subtree", "explode(salts) AS salt")
    salted_suffixes = suffixes.selectExpr("rank", "anchor", f"{_SALT} AS salt")
    return salted_suffixes.join(assignments, ["anchor", "salt"]).drop("salt")


def assign_subtrees(anchors: DataFrame, max_leaves: int) -> DataFrame:
    """Assign each ``anchor`` to the ``subtree`` of the shortest non-hot prefix in its ``path``.

    A prefix is hot if its ``leaves`` count exceeds ``max_leaves`` or half the average per task.
    Anchors whose prefixes are all hot are omitted.
    """
    n_partitions = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_leaves = anchors.selectExpr("coalesce(sum(leaves), 0)").first()[0]
    limit = min(
        max_leaves, max(total_leaves // (2 * n_partitions), _MIN_SUBTREE_LEAVES)
    )
    prefixes = anchors.selectExpr(
        "anchor", "leaves", "posexplode(path) AS (depth, prefix)"
    )
    hot_prefixes = (
        prefixes.groupBy("depth", "prefix")
        .agg(*to_aliased_columns(n="sum(leaves)"))
        .where(f"n > {limit}")
    )
    return (
        lookup_join(prefixes, hot_prefixes, ["depth", "prefix"], "left_anti")
        .groupBy("anchor")
        .agg(*to_aliased_columns(subtree="min_by(xxhash64(depth, prefix), depth)"))
    )


def _join_texts_to_anchors(ranked_docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the texts that contain any of the anchors, with their matching anchors in ``wanted``.

    ``version`` is a text hash that distinguishes different texts with the same id.
    """
    anchors_by_doc = anchors.groupBy("rank").agg(
        *to_aliased_columns(wanted="collect_set(struct(anchor, subtree))")
    )
    return ranked_docs.join(anchors_by_doc.hint("merge"), "rank").selectExpr(
        "rank",
        "xxhash64(row.text) AS version",
        f"{to_utf8('row.text')} AS text",
        "wanted",
    )


def _find_matching_leaves(
    batch: pa.RecordBatch, config: SubstringDedupConfig
) -> tuple[Words, Leaves, pa.Array]:
    """Return the batch's words, the leaves whose anchor is in ``wanted``, and their subtree ids."""
    words = Words(batch["text"].to_pylist())
    leaves = find_leaves(words, config.window, config.anchor_words)
    anchor_hashes = words.hashes(
        leaves.anchor, leaves.anchor + config.anchor_words
    ).view(np.int64)
    lookup = batch["wanted"].flatten().sort(by="anchor")
    lookup_keys = lookup.field("anchor").to_numpy()
    is_match = np.isin(anchor_hashes, lookup_keys)
    subtree_ids = lookup.field("subtree").take(
        np.searchsorted(lookup_keys, anchor_hashes[is_match])
    )
    return words, Leaves(*(column[is_match] for column in leaves)), subtree_ids


def _find_duplicates_by_subtree(
    texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    def extract_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, leaves, subtree_ids = _find_matching_leaves(batch, config)
            yield pa.record_batch(
                {
                    "subtree": subtree_ids,
                    "rank": batch["rank"].take(leaves.text),
                    "version": batch["version"].take(leaves.text),
                    "start": leaves.start - words.first[leaves.text],
                    "lead": leaves.anchor - leaves.start,
                    "passage": pa.array(
                        words.phrases(leaves.start, leaves.end), pa.binary()
                    ),
                }
            )

    def search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, ["subtree"]):
            leaves = batch.sort_by("rank")
            ranks, left_lengths, offsets = (
                leaves[name].to_numpy() for name in ("rank", "lead", "start")
            )
            passages = Words(leaves["passage"].to_pylist())
            starts, ends = find_duplicate_spans(
                passages, left_lengths, ranks, config.window
            )
            spans = [ranks, leaves["version"], offsets + starts, offsets + ends]
            yield pa.record_batch(spans, ["rank", "version", "start", "end"]).filter(
                ends > 0
            )

    leaves = texts.mapInArrow(extract_leaves, _LEAF_SCHEMA).repartition("subtree")
    return leaves.sortWithinPartitions("subtree").mapInArrow(
        search_subtrees, _SPAN_SCHEMA
    )


def _find_duplicates_by_window(
    texts: DataFrame, config: SubstringDedupConfig
) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words, leaves, _ = _find_matching_leaves(batch, config)
            leaf_idx, offsets = enumerate_runs(
                leaves.end - leaves.start - config.window + 1
            )
            text_idx = leaves.text[leaf_idx]
            starts = leaves.start[leaf_idx] + offsets
            windows = words.phrases(starts, starts + config.window)
            yield pa.record_batch(
                {
                    "rank": batch["rank"].take(text_idx),
                    "version": batch["version"].take(text_idx),
                    "start": starts - words.first[text_idx],
                    "node": pa.array(map(xxh3_128_digest, windows), pa.binary()),
                }
            )

    window_hashes = texts.mapInArrow(hash_windows, _WINDOW_SCHEMA)
    return (
        with_group_totals(window_hashes, ["node"], "rank", earliest="min(rank)")
        .where("rank > earliest")
        .selectExpr("rank", "version", "start", f"start + {config.window} AS end")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_REMOVAL_RESULT_TYPE))

    def remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            pa.array(
                map(
                    _remove_spans_from_text,
                    texts[chunk].to_pylist(),
                    spans[chunk].to_pylist(),
                ),
                arrow_type,
            )
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return arrow_udf(remove_spans_from_batch, _REMOVAL_RESULT_TYPE)(text, spans)


def _remove_spans_from_text(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes | None, int, list[tuple]]:
    """Merge the sorted word spans and remove them from ``text``.

    Return the remaining text (``None`` if unchanged), the original word count and the merged spans.
    """
    if not spans:
        return None, len(text.split()), []
    merged_spans: list[tuple[int, int]] = []
    for span in spans:
        if merged_spans and span["start"] <= merged_spans[-1][1]:
            merged_spans[-1] = (
                merged_spans[-1][0],
                max(merged_spans[-1][1], span["end"]),
            )
        else:
            merged_spans.append((span["start"], span["end"]))
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    bounds = [0, *word_starts[np.ravel(merged_spans)], len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return remaining, len(word_starts) - 1, merged_spans
