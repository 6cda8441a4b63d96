"""Pack documents into training sequences using shortest-pack-first histogram packing.

The method is from Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Only the histogram, one count per possible length, is processed on the driver. Each segment is then
assigned to a sequence by its rank among segments of the same length.
"""

import heapq
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import enumerate_runs, to_utf8
from kerbside.llm.ordering import with_exclusive_prefix_sum
from kerbside.llm.tokens import Vocabulary
from kerbside.session import materialize
from kerbside.sources.inline import create_inline_df

MAX_SEQUENCE_LENGTH = 2_048

_SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " ids_hash bigint, ids binary"
)
_SEGMENT_KEY = ["lot", "ids_crc32"]
_POSITIONS_PER_ROW = 4_096


class Placement(NamedTuple):
    """An assignment of ``count`` segments of one ``length``, starting at ``first_rank``, to the
    same ``offset`` in ``count`` consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign segment lengths, longest first, to the packs that are currently shortest.

    Packs with the same pattern of lengths share one heap entry with a count, so the work is bounded
    by the capacity regardless of the number of segments. When no pack has room, only as many are
    created as the current length can fill.
    """
    heap: list[tuple[int, int, int]] = []
    total_packs = 0
    for length, n_segments in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_segments:
            if heap and heap[0][0] + length <= capacity:
                offset, first_sequence, n_packs = heapq.heappop(heap)
            else:
                offset = 0
                first_sequence = total_packs
                n_packs = -((n_placed - n_segments) // (capacity // length))
                total_packs += n_packs
            count = min(n_packs, n_segments - n_placed)
            yield Placement(length, n_placed, count, first_sequence, offset)
            n_placed += count
            heapq.heappush(heap, (offset + length, first_sequence, count))
            if count < n_packs:
                heapq.heappush(heap, (offset, first_sequence + count, n_packs - count))


def plan_packing(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per segment with its assigned ``sequence_id`` and ``offset``.

    A document is encoded as its token ids plus the end id, so a null or empty text is one token.
    It is split only if it exceeds ``capacity``. Each segment has ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    Duplicate rows and rows with a null id are packed too. The plan does not depend on row order.
    """
    return _assign_segments_to_sequences(
        _split_into_segments(docs, vocabulary, capacity), capacity
    ).drop("lot")


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pad_id: int = 0,
) -> DataFrame:
    """Build the sequences planned by :func:`plan_packing`, one row per sequence.

    ``ids`` contains ``capacity`` ids of the vocabulary's ``id_type``: ``n_tokens`` tokens, padded
    with ``pad_id``. ``doc_ids``, ``starts`` and ``lengths`` describe the segments in order, for
    building an attention mask. Texts are encoded twice, which is cheaper than storing their ids.
    """
    segments = _split_into_segments(docs, vocabulary, capacity)
    segment_tokens = segments.select(*_SEGMENT_KEY, "ids").dropDuplicates(_SEGMENT_KEY)
    padding = np.array(pad_id, vocabulary.id_type).tobytes()
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more))"
    )
    return (
        _assign_segments_to_sequences(segments, capacity)
        .join(segment_tokens, _SEGMENT_KEY)
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            *to_aliased_columns(
                n_tokens="sum(length)",
                pieces="sort_array(collect_list(struct(offset, doc_id, start, length, ids)))",
            )
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            f"rpad({concatenated_ids}, {capacity * len(padding)}, X'{padding.hex()}') AS ids",
        )
    )


def _split_into_segments(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in vocabulary.encode_batches(batches):
            token_counts = np.array([len(ids) for ids in encoded])
            row_idx, segment_idx = enumerate_runs(-(-token_counts // capacity))
            starts = segment_idx * capacity
            segments = [
                encoded[i][start : start + capacity]
                for i, start in zip(row_idx, starts, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": starts,
                    "length": [len(segment) for segment in segments],
                    "ids_crc32": [
                        zlib.crc32(segment.astype("<u4")) for segment in segments
                    ],
                    "doc_tokens": token_counts[row_idx],
                    "ids_hash": [xxh64_intdigest(segment) >> 1 for segment in segments],
                    "ids": [segment.tobytes() for segment in segments],
                }
            )

    return (
        docs.selectExpr("CAST(doc_id AS bigint)", f"{to_utf8()} AS text")
        .mapInArrow(encode_and_split, _SEGMENT_SCHEMA)
        .selectExpr(
            "* EXCEPT (ids_hash)",
            "xxhash64(doc_id, start, doc_tokens, ids_hash) AS lot",
        )
    )


def _assign_segments_to_sequences(segments: DataFrame, capacity: int) -> DataFrame:
    segments = materialize(segments.drop("ids"))
    histogram = dict(segments.groupBy("length").count().collect())
    placements = create_inline_df(
        segments.sparkSession,
        shortest_pack_first(histogram, capacity),
        dict.fromkeys(Placement._fields, "bigint"),
    )
    # One placement can cover a third of all segments, so chunk and repartition it to avoid skew.
    slots = (
        placements.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_POSITIONS_PER_ROW})) AS skipped"
        )
        .repartition(segments.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*",
            f"explode(sequence(skipped, least(skipped + {_POSITIONS_PER_ROW}, count) - 1)) AS seat",
        )
        .selectExpr(
            "length",
            "first_rank + seat AS rank",
            "first_sequence + seat AS sequence_id",
            "offset",
        )
    )
    ranked = with_exclusive_prefix_sum(
        segments, "rank", "1", ["length"], [*_SEGMENT_KEY, "doc_id", "start"]
    )
    return ranked.join(slots.hint("merge"), ["length", "rank"]).select(
        *segments.columns, "sequence_id", "offset"
    )
