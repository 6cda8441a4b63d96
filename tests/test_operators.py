import random
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from kerbside.operators import classify, dedupe, joins, profile, sequences
from kerbside.operators.components import connected_components
from kerbside.operators.merge import DUPLICATE_KEY_MESSAGE, preview_merge, merge
from tests.comparing import assert_same_rows
from tests.rows import make_df, values

pytestmark = pytest.mark.usefixtures("spark")


def table(columns: str, *rows: tuple):
    schema = dict.fromkeys(columns.split(), "int")
    return make_df(
        schema, [dict(zip(schema, row, strict=True)) for row in rows]
    ).repartition(3)


def test_keep_greatest_ranks_nulls_lowest_and_groups_null_keys():
    df = table(
        "k a b", (1, None, 9), (1, -5, None), (1, -5, 0), (None, 1, 1), (None, 2, None)
    )

    deduped_df = dedupe.keep_greatest(df, ["k"], ["a", "b"])

    assert values(deduped_df, "*") == [(None, 2, None), (1, -5, 0)]


def test_find_duplicate_candidates_keeps_all_rows_with_duplicate_keys():
    df = table("a b v", (1, None, 1), (1, None, 2), (None, 1, 3), (2, 2, 4))
    assert values(dedupe.find_duplicate_candidates(df, ["a", "b"]), "v") == [1, 2]


def test_merge_reports_each_action_and_keeps_insert_only_columns():
    target_df = table(
        "k v created", (1, 10, 0), (2, 20, 0), (None, 30, None), (5, None, 0)
    )
    source_df = table(
        "k v created", (2, None, 1), (None, 31, 1), (4, 40, 1), (5, None, 1)
    )

    assert values(merge(target_df, source_df, ["k"], keep=["created"]), "*") == [
        (None, 31, None, "updated"),
        (1, 10, 0, "untouched"),
        (2, None, 0, "updated"),
        (4, 40, 1, "inserted"),
        (5, None, 0, "unchanged"),
    ]


def test_preview_merge_matches_merge_actions():
    target_df = table(
        "k v w", (1, 1, None), (2, 2, 2), (None, 3, 3), (4, 4, 4), (5, 5, 5)
    )
    source_df = table("k v w", (1, None, 1), (None, 3, 3), (6, 6, 6))
    merge_kwargs = {"key": ["k"], "delete": table("k", (4,), (7,))}

    merged_df = merge(target_df, source_df, **merge_kwargs)

    assert_same_rows(
        preview_merge(target_df, source_df, **merge_kwargs),
        merged_df.select("k", "action"),
    )


def test_merge_is_idempotent():
    source_df = table("a b v", (None, 1, 1), (1, None, 2))
    merged_df = merge(
        table("a b v", (None, 1, 0), (1, 1, 0)), source_df, ["a", "b"]
    ).drop("action")

    remerged_df = merge(merged_df, source_df, ["a", "b"])

    assert_same_rows(remerged_df.drop("action"), merged_df)
    assert values(remerged_df, "action") == ["unchanged", "unchanged", "untouched"]


def test_merge_rejects_duplicate_source_keys():
    with pytest.raises(PySparkException, match=DUPLICATE_KEY_MESSAGE + '{"k":7}'):
        merge(table("k v"), table("k v", (7, 1), (7, 1)), ["k"]).select("k").collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_broadcast_join(spark, how):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN int(id) END AS k"
    df = spark.range(0, 300, 1, 40).selectExpr(skewed_key_expr, "id")
    lookup_df = table("k label", (1, 100), (4, 400), (None, 0), (999, 9))

    salted_df = joins.lookup_join(df, lookup_df, ["k"], how, max_broadcast_bytes=0)

    assert "_salt" in salted_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(salted_df, joins.lookup_join(df, lookup_df, ["k"], how))
    assert (
        salted_df.count()
        == {"inner": 202, "left": 300, "left_semi": 202, "left_anti": 98}[how]
    )


def test_salted_totals_and_joins_match_unsalted_results(spark):
    df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS k", "id"
    )
    expected_df = df.selectExpr("*", "sum(id) OVER (PARTITION BY k) AS total")
    totals_df = expected_df.drop("id").distinct()

    assert_same_rows(
        joins.with_group_totals(df, ["k"], "id", total="sum(id)"), expected_df
    )
    assert_same_rows(joins.uniform_salted_join(df, totals_df, ["k"], "id"), expected_df)


def test_count_key_references_reports_unused_and_orphan_keys_and_ignores_duplicate_members():
    df = table("a b", (1, 2), (1, None), (9, 2))
    counts_df = joins.count_key_references(
        df, {"from": "a", "to": "b"}, table("id", (1,), (1,), (2,), (None,))
    )

    assert values(counts_df, "*") == [
        ("from", 1, 2, True),
        ("from", 2, 0, True),
        ("from", 9, 1, False),
        ("to", None, 1, False),
        ("to", 1, 0, True),
        ("to", 2, 2, True),
    ]


def test_classified_rows_appear_in_exactly_one_view():
    rules = [
        classify.RowRule("WARN", "odd", "x % 2 = 1"),
        classify.RowRule("FAIL", "big", "x > 2"),
    ]
    classified_df = classify.classify(table("x", (None,), (1,), (2,), (3,)), rules)

    assert values(classified_df, "*") == [
        (None, [], "PASS"),
        (1, ["WARN:odd"], "WARN"),
        (2, [], "PASS"),
        (3, ["WARN:odd", "FAIL:big"], "FAIL"),
    ]
    assert values(classify.filter_valid(classified_df), "x") == [None, 1, 2]
    assert values(classify.filter_quarantined(classified_df), "fail_reasons") == [
        ["FAIL:big"]
    ]
    assert classify.filter_unclassified(classified_df).isEmpty()


@pytest.mark.parametrize("period_length", [1, 3, 10, 1000])
def test_series_results_are_independent_of_period_length(period_length):
    rng = random.Random(period_length)
    histories = {
        key: rng.choices([1, 0, None], [key * 4, 1, 1], k=60) for key in range(5)
    }
    histories[5] = [1] * 60
    df = table(
        "k t v",
        *((k, t, v) for k, history in histories.items() for t, v in enumerate(history)),
    )
    series_spec = sequences.SeriesSpec(("k",), ("t",), f"t DIV {period_length}")

    lagged_df = sequences.with_previous(df, series_spec, ["v"])
    streaks_df = sequences.longest_streak(df, series_spec, "v = 1")

    assert values(lagged_df, "k", "t", "previous IS NULL", "previous.v") == [
        (key, t, t == 0, value)
        for key, history in histories.items()
        for t, value in enumerate([None, *history[:-1]])
    ]
    assert dict(values(streaks_df, "*")) == {
        key: max(
            (len(list(run)) for value, run in groupby(history) if value == 1), default=0
        )
        for key, history in histories.items()
    }


def test_connected_components_handles_long_path_star_and_self_loop():
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(400, 450)),
        (9, 9),
    ]

    roots = dict(values(connected_components(table("a b", *edges)), "node", "root"))

    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(401, 450), 500], 400
    )


def test_global_rank_gives_ties_equal_rank_and_puts_nulls_last():
    df = table("grade score", (2, 9), (1, None), (1, 5), (1, 5), (1, 7))
    ranked_df = profile.with_global_rank(df, ["grade"], ["score"], "place")

    assert values(ranked_df, "place", "score") == [
        (1, 7),
        (2, 5),
        (2, 5),
        (4, None),
        (5, 9),
    ]


def test_profile_columns_handles_empty_table():
    assert values(
        profile.profile_columns(make_df({"n": "int", "s": "string"}, [])), "*"
    ) == [
        ("n", 0, 0, 0, None, None, 0, 0),
        ("s", 0, 0, 0, None, None, None, None),
    ]
