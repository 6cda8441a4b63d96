"""Write token ids to binary shards in training order, for sequential reads from any position.

Documents are concatenated into one token stream, which is split into fixed-length sequences. A
keyed permutation assigns each sequence a slot (its position in training order), and each range of
slots is stored in one file. Sequences have a fixed byte size, so a trainer can resume from a slot
number alone.

The output directory contains the ``shard-*.bin`` files, the Parquet tables ``documents`` (each
document's offset in the stream) and ``index`` (one row per sequence), and ``layout.json``, which
is written last and serves as the success marker.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import to_utf8
from kerbside.llm.feistel import permute
from kerbside.llm.ordering import with_exclusive_prefix_sum
from kerbside.llm.tokens import Vocabulary
from kerbside.session import materialize
from kerbside.sources.folder import Folder

_LAYOUT_FILE = "layout.json"
_SCAN_PARALLELISM_KEY = "spark.sql.leafNodeDefaultParallelism"
_FRAGMENT_SCHEMA = "sequence_id bigint, offset bigint, ids binary, slot bigint"
_INDEX_SCHEMA = (
    "slot bigint, sequence_id bigint, file string, byte_offset bigint, n_tokens bigint,"
    " bytes_crc32 bigint"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a sequence. ``id_type`` is a NumPy dtype such as ``<u2``."""

    tokens: int
    id_type: str
    sequence_length: int
    shard_sequences: int
    pad_id: int
    key: str

    @property
    def sequences(self) -> int:
        """Number of sequences, which is also the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """Number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset for a slot."""
        shard_id, index_in_shard = divmod(slot, self.shard_sequences)
        return f"shard-{shard_id:08d}.bin", index_in_shard * self.stride


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    key: str = "",
    sequence_length: int = 2_048,
    shard_sequences: int = 8_192,
    pad_id: int = 0,
) -> DataFrame:
    """Write the documents as token shards to a new directory ``path`` and return its ``index``.

    All rows are written, including duplicates and rows with a null id. A null or empty text yields
    only the end-of-document token. Only the last sequence in the stream is padded. The output
    depends only on the rows and ``key``, and task retries are idempotent.

    Token ids are shuffled only once, directly to their shard. This requires scanning ``docs``
    twice, once to count tokens and once to encode them. Both scans must produce the same
    partitions or the job fails. A stored table or a checkpoint guarantees this even if executors
    are added or removed between scans.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, path)
    texts = docs.selectExpr(
        "CAST(doc_id AS bigint)",
        "xxhash64(doc_id, text) AS lot",
        f"{to_utf8()} AS text",
    )
    id_type = vocabulary.id_type.str
    shard_cols = to_aliased_columns(shard=f"int(slot DIV {shard_sequences})")
    with _pin_scan_parallelism(spark):
        total_tokens = _write_document_offsets(texts, vocabulary, output_dir.path)
        layout = ShardLayout(
            total_tokens, id_type, sequence_length, shard_sequences, pad_id, key
        )
        sorted_fragments = (
            _fragments(texts, vocabulary, layout, output_dir.uri)
            .repartitionById(max(layout.shards, 1), *shard_cols)
            .sortWithinPartitions("slot", "offset")
        )
        _write_shard_files(sorted_fragments, layout, output_dir.uri).write.parquet(
            f"{output_dir.path}/index"
        )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir.path}/index")
    if index.selectExpr("coalesce(sum(n_tokens), 0)").first()[0] != total_tokens:
        raise RuntimeError("the documents changed while their shards were written")
    output_dir.publish_text(_LAYOUT_FILE, json.dumps(asdict(layout)))
    return index


def read_sequences(path: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from a completed directory in training order, starting at ``start_slot``."""
    fs, root = _resolve_filesystem(path)
    with fs.open_input_stream(f"{root}/{_LAYOUT_FILE}") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    slot = start_slot
    while slot < layout.sequences:
        file_name, byte_offset = layout.locate(slot)
        next_shard_start = (slot // layout.shard_sequences + 1) * layout.shard_sequences
        with fs.open_input_file(f"{root}/{file_name}") as shard_file:
            shard_file.seek(byte_offset)
            for _ in range(slot, min(next_shard_start, layout.sequences)):
                sequence_bytes = shard_file.read(layout.stride)
                yield np.frombuffer(
                    sequence_bytes, layout.id_type, layout.sequence_length
                )
        slot = next_shard_start


@contextmanager
def _pin_scan_parallelism(spark: SparkSession) -> Iterator[None]:
    """Keep input splits stable across scans. By default, Spark sizes them by current core count."""
    if spark.conf.get(_SCAN_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SCAN_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_SCAN_PARALLELISM_KEY)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(str(uri).replace("s3a://", "s3://", 1))


def _write_document_offsets(texts: DataFrame, vocabulary: Vocabulary, path: str) -> int:
    """Write document offsets, partitioned by input partition id, and return the total token count.

    Documents are ordered by their row hash (``lot``), so duplicate rows are adjacent.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in vocabulary.encode_batches(batches):
            yield batch.drop_columns("text").append_column(
                "tokens", pa.array(map(len, encoded))
            )

    token_counts = materialize(
        texts.mapInArrow(count_tokens, "doc_id bigint, lot bigint, tokens bigint")
        .selectExpr("*", "spark_partition_id() AS part")
        .groupBy("lot", "part")
        .agg(*to_aliased_columns(doc_id="min(doc_id)", tokens="sum(tokens)"))
    )
    doc_offsets = with_exclusive_prefix_sum(
        token_counts, "start", "tokens", [], ["lot", "part"]
    )
    doc_offsets.hint("rebalance", "part").write.partitionBy("part").parquet(
        f"{path}/documents"
    )
    return token_counts.selectExpr("coalesce(sum(tokens), 0)").first()[0]


def _fragments(
    texts: DataFrame, vocabulary: Vocabulary, layout: ShardLayout, uri: str
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and assign each fragment its slot."""
    seq_len = layout.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_offsets: dict[int, int] = {}
        for batch, encoded in vocabulary.encode_batches(batches):
            doc_offsets = doc_offsets or _read_document_offsets(
                uri, TaskContext.get().partitionId()
            )
            positions, fragments = [], []
            for row_hash, token_ids in zip(
                batch["lot"].to_pylist(), encoded, strict=True
            ):
                start = doc_offsets[row_hash]
                doc_offsets[row_hash] += len(token_ids)
                boundaries = range(seq_len - start % seq_len, len(token_ids), seq_len)
                positions += [start + boundary for boundary in (0, *boundaries)]
                fragments += [
                    fragment.tobytes() for fragment in np.split(token_ids, boundaries)
                ]
            sequence_ids, offsets = np.divmod(positions, seq_len)
            slots = permute(sequence_ids, layout.sequences, layout.key)
            yield pa.record_batch(
                {
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                    "ids": fragments,
                    "slot": slots,
                }
            )

    return texts.mapInArrow(split_documents, _FRAGMENT_SCHEMA)


def _read_document_offsets(uri: str, partition_id: int) -> dict[int, int]:
    fs, root = _resolve_filesystem(uri)
    table = pq.read_table(
        f"{root}/documents/part={partition_id}", filesystem=fs, use_threads=False
    )
    return dict(zip(table["lot"].to_pylist(), table["start"].to_pylist(), strict=True))


def _write_shard_files(
    fragments: DataFrame, layout: ShardLayout, uri: str
) -> DataFrame:
    """Stream each partition to a temporary file and rename it to its shard name once complete."""
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not layout.sequences:
            return
        fs, root = _resolve_filesystem(uri)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in batch.to_pylist())
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as shard_file:
            for (slot, sequence_id), group in groupby(
                rows, itemgetter("slot", "sequence_id")
            ):
                data = b"".join(fragment["ids"] for fragment in group)
                n_tokens = len(data) // padding.itemsize
                data += padding[n_tokens:].tobytes()
                shard_file.write(data)
                index_rows.append(
                    (
                        slot,
                        sequence_id,
                        *layout.locate(slot),
                        n_tokens,
                        zlib.crc32(data),
                    )
                )
        fs.move(temp_path, f"{root}/{layout.locate(index_rows[0][0])[0]}")
        column_names = [column.split()[0] for column in _INDEX_SCHEMA.split(",")]
        yield pa.record_batch(
            list(map(pa.array, zip(*index_rows, strict=True))), column_names
        )

    return fragments.mapInArrow(write_partition, _INDEX_SCHEMA)
