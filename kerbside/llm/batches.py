"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

# Per-row overhead on top of the text size. It also limits the rows in a chunk of empty texts.
_ROW_OVERHEAD_BYTES = 256


def to_utf8(text_col: str = "text") -> str:
    """Return SQL that casts a text column to UTF-8 bytes, treating null as empty."""
    return f"CAST(coalesce({text_col}, '') AS binary)"


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``chunk_bytes`` each. A single text is never split."""
    row_bytes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    chunk_ids = (np.cumsum(row_bytes) - row_bytes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying :func:`iter_chunk_slices` to their ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def map_texts(
    func: Callable[[list[bytes]], Sequence], result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF, producing one value per text.

    Nulls are replaced with empty bytes inside the UDF, so that Spark can chain it with another
    Arrow UDF in the same Python worker.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def per_text(strings: pa.Array) -> pa.Array:
        texts = strings.cast(pa.large_binary()).fill_null(b"")
        results = [func(texts[chunk].to_pylist()) for chunk in iter_chunk_slices(texts)]
        return pa.concat_arrays(
            [pa.array(values, arrow_type) for values in results or [[]]]
        )

    return arrow_udf(per_text, result_type)(col(text_col).cast("string"))


def assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based group id to each run of consecutive rows with equal numeric ``keys``."""
    key_changed = np.zeros(batch.num_rows, bool)
    for key in keys:
        values = batch[key].to_numpy()
        key_changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(key_changed)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans a batch boundary.

    Unlike ``applyInArrow``, this lets one call process thousands of small groups.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        group_ids = assign_group_ids(combined, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        carryover = [combined[last_group_start:]]
    yield from carryover


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run id and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]
