"""Test that merge and deduplication results do not depend on how many rows pass the prefilter."""

import pytest
from pyspark.errors import PySparkException

from kerbside.operators.dedupe import (
    keep_greatest,
    resolve_repeats,
    resolve_table_repeats,
)
from kerbside.operators.merge import DUPLICATE_KEY_MESSAGE
from kerbside.schemas import PICKUP
from kerbside.sources.spec import Partitioning, TableSpec
from tests.comparing import assert_same_rows
from tests.rows import values

NOTES_SPEC = TableSpec(
    {"id": "bigint", "note": "string"},
    ("id",),
    Partitioning("part", "bigint", "id DIV 1000"),
)


@pytest.fixture
def crowded(monkeypatch) -> None:
    monkeypatch.setattr("kerbside.operators.sieve.BUCKETS", 1)
    monkeypatch.setattr("kerbside.sources.table.MAX_BROADCAST_MATCHES", 0)


@pytest.mark.usefixtures("crowded")
def test_resolve_repeats_matches_keep_greatest(spark):
    df = spark.range(300).selectExpr(
        "nullif(id % 280, 0) AS k", "nullif(id % 3, 0) AS v"
    )
    assert_same_rows(resolve_repeats(df, ["k"], ["v"]), keep_greatest(df, ["k"], ["v"]))


@pytest.mark.parametrize("buckets", [1, 1_024])
@pytest.mark.parametrize("count", [0, 1, 300, 900])
def test_resolve_table_repeats_matches_keep_greatest(
    spark, monkeypatch, buckets, count
):
    monkeypatch.setattr("kerbside.operators.sieve.BUCKETS", buckets)
    key_expr = (
        "CASE id % 280 WHEN 0 THEN NULL WHEN 1 THEN double('NaN')"
        " WHEN 100 THEN 0D WHEN 101 THEN double('-0.0') ELSE id % 280 END"
    )
    df = spark.range(count).selectExpr(
        f"{key_expr} AS k", "nullif(id % 3, 0) AS v", "id"
    )

    deduped_df = resolve_table_repeats(df, ["k"], ["v", "id"])

    assert_same_rows(deduped_df, keep_greatest(df, ["k"], ["v", "id"]))


@pytest.mark.usefixtures("crowded")
def test_upsert_matches_keys_whether_source_or_target_partition_is_smaller(
    spark, warehouse
):
    def make_notes_df(ids: list, note: str):
        return spark.createDataFrame(
            [(id_, note) for id_ in ids], "id bigint, note string"
        )

    existing_ids = [*range(100), *range(1000, 1010), *range(2000, 2020), None]
    incoming_ids = [*range(95, 105), *range(1005, 1105), *range(2010, 2030), 3000, None]
    table = warehouse.table("notes", NOTES_SPEC)
    table.append(make_notes_df(existing_ids, "old"))

    with pytest.raises(PySparkException, match=DUPLICATE_KEY_MESSAGE):
        table.upsert(make_notes_df([1, 3000, 3000], "twice"))
    table.upsert(make_notes_df(incoming_ids, "new"))

    expected = dict.fromkeys(existing_ids, "old") | dict.fromkeys(incoming_ids, "new")
    rows = values(table.read(), "*")
    assert (len(rows), dict(rows)) == (len(expected), expected)
    assert [table.version().counts[action] for action in ("inserted", "updated")] == [
        111,
        21,
    ]
