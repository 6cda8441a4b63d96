from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kerbside.errors import TableError
from kerbside.operators.merge import DUPLICATE_KEY_MESSAGE
from kerbside.sources.parquet import BATCHES_PER_COMPACTION
from kerbside.sources.spec import Partitioning, TableSpec
from kerbside.sources.table import Table
from kerbside.sources.versions import MicroBatch
from tests.rows import make_df, values

SCHEMA = {"id": "int", "note": "string"}
BY_TENS = Partitioning("tens", "string", "concat('t/=', id DIV 10)", gather=True)


def make_notes_df(*rows: tuple):
    return make_df(SCHEMA, [dict(zip(SCHEMA, row, strict=True)) for row in rows])


@pytest.fixture(params=[BY_TENS, None], ids=["partitioned", "plain"])
def table(request, warehouse) -> Table:
    return warehouse.table("notes", TableSpec(SCHEMA, ("id",), request.param))


@pytest.fixture
def partitioned(warehouse) -> Table:
    table = warehouse.table("notes", TableSpec(SCHEMA, ("id",), BY_TENS))
    table.append(make_notes_df((1, "a"), (2, "b"), (11, "c"), (None, "d")))
    return table


def test_upserts_record_counts_and_are_visible_to_other_readers(spark, table):
    table.create()
    counts = []
    for rows in (
        [],
        [(1, "a"), (2, "b"), (None, "c")],
        [(2, "B"), (3, "d"), (None, "c")],
    ):
        table.upsert(make_notes_df(*rows))
        reopened_table = Table(spark, table.path, table.spec)
        counts.append(
            [
                *map(
                    reopened_table.version().counts.get,
                    ("inserted", "updated", "copied"),
                )
            ]
        )

    assert values(reopened_table.read(), "*") == [
        (None, "c"),
        (1, "a"),
        (2, "B"),
        (3, "d"),
    ]
    assert counts == [[0, 0, 0], [3, 0, 0], [1, 1, 1 if table.spec.partitioning else 2]]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_notes_df((1, "a")))
    fail_on_last_row_expr = "IF(id = 39, raise_error('stop'), 'b') AS note"
    failing_df = spark.range(0, 40, 1, 4).selectExpr("id", fail_on_last_row_expr)

    with pytest.raises(PySparkException):
        table.overwrite(failing_df)

    assert values(Table(spark, table.path, table.spec).read(), "*") == [(1, "a")]


@pytest.mark.parametrize(
    "stored", [[], [(1, "a")], [(21, "a")]], ids=["empty", "known", "new"]
)
def test_upsert_rejects_duplicate_source_keys(table, stored):
    table.upsert(make_notes_df(*stored))

    with pytest.raises(PySparkException, match=DUPLICATE_KEY_MESSAGE + '{"id":1}'):
        table.upsert(make_notes_df((1, "b"), (1, "c"), (2, "d")))

    assert values(table.read(), "*") == stored


def test_overwrite_preserves_reader_snapshot_and_superseded_files(table):
    table.append(make_notes_df((1, "a")))
    snapshot_df = table.read()

    table.overwrite(make_notes_df((21, "b")))

    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([1], [21])
    assert [Path(path).is_dir() for path in table.superseded_paths()] == [True]


def test_micro_batch_append_is_idempotent(spark, table):
    table.append(make_notes_df((1, "a")), MicroBatch("feed", 0))
    table.append(make_notes_df((2, "b")), MicroBatch("other feed", 0))

    Table(spark, table.path, table.spec).append(
        make_notes_df((1, "a")), MicroBatch("feed", 0)
    )

    assert values(table.read(), "id") == [1, 2]


def test_groups_are_inserted_once_and_fully_replaced(table):
    table.insert_new_groups(
        make_notes_df((1, "x"), (11, "x"), (12, "y"), (21, None)), "note"
    )
    table.insert_new_groups(
        make_notes_df((2, "x"), (22, None), (3, "z"), (3, "z")), "note"
    )
    assert values(table.read(), "id") == [1, 3, 3, 11, 12, 21]

    table.replace_groups(make_notes_df((31, "x"), (32, None)), "note")
    assert values(table.read(), "id") == [3, 3, 12, 31, 32]


def test_compaction_preserves_rows_and_reduces_file_count(table):
    for i in range(3):
        table.insert_new_keys(make_notes_df((0, "first"), (i + 1, "later")))

    table.compact()

    assert values(table.read(), "id") == [0, 1, 2, 3]
    assert len(table.read().inputFiles()) == 1


def test_write_conflict_raises_and_preserves_concurrent_commit(spark, table):
    def transform_with_concurrent_commit(existing_df):
        Table(spark, table.path, table.spec).append(make_notes_df((1, "theirs")))
        return make_notes_df((2, "ours"))

    with pytest.raises(TableError, match="another job"):
        table.rewrite(transform_with_concurrent_commit)

    assert values(table.read(), "note") == ["theirs"]


@pytest.mark.usefixtures("either_join")
def test_upsert_rewrites_only_files_with_changed_rows(partitioned):
    affected_files = set(partitioned.read(["t/=0", None]).inputFiles())
    partitioned.append(make_notes_df((3, "another file of the same partition")))
    unaffected_files = set(partitioned.read().inputFiles()) - affected_files

    partitioned.upsert(
        make_notes_df((2, "B"), (11, "c"), (12, "new")),
        delete=make_notes_df((None, ""), (99, "never stored")).select("id"),
    )

    assert len(unaffected_files) == 2 and unaffected_files < set(
        partitioned.read().inputFiles()
    )
    actual_df = partitioned.read().filter("id IS DISTINCT FROM 3")
    assert values(actual_df, "*") == [(1, "a"), (2, "B"), (11, "c"), (12, "new")]
    assert partitioned.version().counts == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
        "copied": 1,
    }


def test_upsert_replaces_single_file_within_partition(spark, warehouse):
    table = warehouse.table(
        "notes", TableSpec(SCHEMA, ("id",), replace(BY_TENS, gather=False))
    )
    table.append(spark.range(0, 9, 1, 3).selectExpr("id", "'a' AS note"))

    table.upsert(make_notes_df((4, "b")))

    assert values(table.read(), "*") == [
        (id_, "b" if id_ == 4 else "a") for id_ in range(9)
    ]
    assert table.version().counts["copied"] == 2
    assert [Path(path).is_file() for path in table.superseded_paths()] == [True]


@pytest.mark.usefixtures("either_join")
def test_revise_transforms_only_rows_with_matching_keys(partitioned):
    def uppercase_and_add_note(matched_df):
        return matched_df.selectExpr("id", "upper(note) AS note").union(
            make_notes_df((3, "new"))
        )

    partitioned.revise(
        make_notes_df((2, ""), (None, ""), (3, "")), uppercase_and_add_note
    )

    assert values(partitioned.read(), "note") == ["B", "D", "a", "c", "new"]
    assert partitioned.version().counts == {
        "inserted": 1,
        "updated": 2,
        "deleted": 0,
        "copied": 1,
    }


def test_auto_compaction_bounds_file_count_across_micro_batches(partitioned):
    for batch_id in range(50):
        partitioned.append(
            make_notes_df((5, str(batch_id))), MicroBatch("feed", batch_id)
        )
        assert len(partitioned.version().paths) <= 3 + BATCHES_PER_COMPACTION

    assert partitioned.read().distinct().count() == partitioned.read().count() == 54


def test_reload_deletes_missing_keys_only_when_requested(partitioned):
    partitioned.reload(make_notes_df((2, "b")), delete_missing=False)
    assert values(partitioned.read(), "id") == [None, 1, 2, 11]

    partitioned.reload(make_notes_df((2, "b"), (12, "new")), delete_missing=True)

    assert values(partitioned.read(), "id") == [2, 12]
    assert partitioned.version().counts == {
        "inserted": 1,
        "updated": 0,
        "deleted": 3,
        "copied": 1,
    }


def test_read_rejects_mismatched_table_spec(spark, partitioned):
    with pytest.raises(TableError, match="is stored as"):
        Table(spark, partitioned.path, TableSpec({"id": "bigint"})).read()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table = Table(session, str(tmp_path), TableSpec(SCHEMA, partitioning=BY_TENS))
    df = session.range(0, 20_000, 1, 8)

    table.append(
        df.selectExpr("IF(id % 100 = 0, 11, 1) AS id", "md5(string(id)) AS note")
    )

    assert len(table.read(["t/=0"]).inputFiles()) > 1
    assert len(table.read(["t/=1"]).inputFiles()) == 1
