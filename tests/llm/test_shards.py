import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from kerbside.llm import shards
from kerbside.llm.feistel import permute
from kerbside.llm.shards import read_sequences, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

ROWS = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(9, generate_text(9, 40))] * 5]
SHARD_CONFIG = {"sequence_length": 96, "shard_sequences": 400, "pad_id": 7}


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_permute_is_bijective_for_any_size(size):
    assert np.array_equal(
        np.sort(permute(np.arange(size), size, "key")), np.arange(size)
    )


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        permute(indices, 10_000, "one"),
        permute(indices, 10_000, "two"),
    ]

    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05
    assert permute(np.array([10**15]), 10**15 + 1, "one") <= 10**15


@pytest.fixture(scope="module")
def written(vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("with a space") / "shards"
    index_df = write_shards(
        documents(ROWS), vocabulary, str(output_dir), **SHARD_CONFIG
    )
    return output_dir, sorted(index_df.collect())


def test_inverse_permutation_recovers_all_documents(spark, written, ids_of):
    output_dir, index = written

    sequences = np.array(list(read_sequences(output_dir)))

    sequence_ids = [row.sequence_id for row in index]
    assert (
        sequence_ids
        != sorted(sequence_ids)
        == [row.slot for row in index]
        == list(range(len(sequences)))
    )
    assert [row.bytes_crc32 for row in index] == list(map(zlib.crc32, sequences))
    doc_offsets = (
        spark.read.parquet(str(output_dir / "documents")).orderBy("start").collect()
    )
    expected_tokens = [
        token
        for doc_id in dict.fromkeys(row.doc_id for row in doc_offsets)
        for input_doc_id, text in ROWS
        if input_doc_id == doc_id
        for token in ids_of(text)
    ]
    assert sequences[np.argsort(sequence_ids)].ravel().tolist() == expected_tokens + [
        7
    ] * (-len(expected_tokens) % 96)


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(written):
    output_dir, index = written
    all_sequences = list(read_sequences(output_dir))

    *full_shard_sizes, last_shard_size = (
        path.stat().st_size for path in sorted(output_dir.glob("*.bin"))
    )

    assert (
        set(full_shard_sizes) == {400 * 96 * 2}
        and sum(full_shard_sizes) + last_shard_size == len(index) * 96 * 2
    )
    for slot in (1, 399, 400, len(index) - 1, len(index)):
        assert np.array_equal(
            list(read_sequences(output_dir, slot)), all_sequences[slot:]
        )


def test_shard_contents_are_independent_of_partitioning(vocabulary, written, tmp_path):
    write_shards(
        documents(ROWS[::-1]).repartition(5), vocabulary, str(tmp_path), **SHARD_CONFIG
    )

    assert np.array_equal(
        list(read_sequences(tmp_path)), list(read_sequences(written[0]))
    )


def test_output_is_unchanged_when_parallelism_drops_between_reads(
    spark, vocabulary, tmp_path, monkeypatch
):
    source_df = documents([(n, generate_text(n, 30)) for n in range(40)])
    source_df.repartition(4).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    write_shards(docs_df, vocabulary, str(tmp_path / "steady"), **SHARD_CONFIG)
    spark_conf = spark.sparkContext._jsc.sc().conf()
    original_fragments = shards._fragments

    def build_fragments_on_single_core(*args):
        spark_conf.set("spark.default.parallelism", "1")
        return original_fragments(*args)

    monkeypatch.setattr(shards, "_fragments", build_fragments_on_single_core)
    try:
        write_shards(docs_df, vocabulary, str(tmp_path / "shrunk"), **SHARD_CONFIG)
        assert docs_df.select("doc_id").rdd.getNumPartitions() == 1
    finally:
        spark_conf.remove("spark.default.parallelism")

    assert np.array_equal(
        *(list(read_sequences(tmp_path / run)) for run in ("steady", "shrunk"))
    )


def test_empty_input_writes_valid_output_that_cannot_be_overwritten(
    vocabulary, tmp_path
):
    assert write_shards(documents([]), vocabulary, str(tmp_path)).isEmpty()
    assert list(read_sequences(tmp_path)) == []

    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents([(1, "a")]), vocabulary, str(tmp_path))
