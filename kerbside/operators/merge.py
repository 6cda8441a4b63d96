"""``MERGE`` for plain DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbside.functions.keys import fingerprint
from kerbside.functions.sql import case_when, to_aliased_columns, struct
from kerbside.operators.dedupe import build_duplicate_filter

ACTION = "action"
CHANGES = ("inserted", "updated", "deleted")
DUPLICATE_KEY_MESSAGE = "cannot merge: the source has more than one row with the key "


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    keep: Sequence[str] = (),
    audit_cols: Sequence[str] = (),
    delete: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and record each row's outcome in ``action``.

    The action is ``inserted`` for source-only keys, ``untouched`` for target-only keys, and
    ``updated`` or ``unchanged`` for matched keys. Key matching is null-safe. A duplicate source key
    fails the job, because the result would be nondeterministic.

    Args:
        target: The existing rows.
        source: The incoming rows, with the same columns.
        key: The merge key columns.
        keep: Audit columns set on insert only and excluded from change detection.
        audit_cols: Audit columns set on insert and update and excluded from change detection.
        delete: Keys whose target rows are marked ``deleted``, for the caller to filter out.
    """
    value_cols = [name for name in target.columns if name not in key]
    # Struct comparison is null-safe, so the duplicate check and the join share one shuffle and
    # one sort. The leading hash provides a sort prefix that resolves nearly every comparison.
    join_keys = (f"xxhash64({', '.join(key)}) AS _hash", f"{struct(key)} AS _key")
    existing = target.selectExpr(
        *join_keys,
        "true AS _stored",
        *(f"{name} AS _stored_{name}" for name in value_cols),
    )
    incoming = source.selectExpr(*join_keys, "'upsert' AS _request", *value_cols)
    if delete is not None:
        deletions = delete.selectExpr(*join_keys, "'delete' AS _request")
        incoming = incoming.unionByName(deletions, allowMissingColumns=True)

    equality_checks = (
        f"{name} <=> _stored_{name}"
        for name in value_cols
        if name not in (*keep, *audit_cols)
    )
    action = case_when(
        {
            "inserted": "_stored IS NULL",
            "untouched": "_request IS NULL",
            "deleted": "_request = 'delete'",
            "unchanged": " AND ".join(equality_checks) or "true",
        },
        otherwise="updated",
    )
    use_source_when = {
        **dict.fromkeys(value_cols, "_request = 'upsert'"),
        **dict.fromkeys(audit_cols, f"{ACTION} IN ('inserted', 'updated')"),
        **dict.fromkeys(keep, "_stored IS NULL"),
    }
    output_exprs = (
        (
            f"_key.{name}"
            if name in key
            else f"IF({use_source_when[name]}, {name}, _stored_{name})"
        )
        for name in target.columns
    )
    return (
        existing.join(_fail_on_duplicates(incoming), ["_hash", "_key"], "full")
        .filter("_stored OR _request = 'upsert'")
        .selectExpr("*", f"{action} AS {ACTION}")
        .selectExpr(*output_exprs, ACTION)
        .toDF(*target.columns, ACTION)
    )


def preview_merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    keep: Sequence[str] = (),
    audit_cols: Sequence[str] = (),
    delete: DataFrame | None = None,
) -> DataFrame:
    """Return the ``action`` :func:`merge` would take per key, with the target's ``keep`` columns.

    Only keys and a fingerprint of the other columns are shuffled, after map-side aggregation, so
    even a heavily skewed duplicate source key fails the job without overloading a task.
    """
    row_hash = fingerprint(
        name for name in target.columns if name not in (*keep, *audit_cols)
    )
    combined = target.selectExpr(*key, *keep, f"{row_hash} AS _stored").unionByName(
        source.selectExpr(*key, f"{row_hash} AS _arriving", "1 AS _copies"),
        allowMissingColumns=True,
    )
    if delete is not None:
        combined = combined.unionByName(
            delete.selectExpr(*key, "1 AS _copies"), allowMissingColumns=True
        )
    action = case_when(
        {
            "inserted": "_stored IS NULL",
            "untouched": "_copies IS NULL",
            "deleted": "_arriving IS NULL",
            "unchanged": "_stored = _arriving",
        },
        otherwise="updated",
    )
    aggregates = {name: f"max({name})" for name in (*keep, "_stored", "_arriving")}
    return (
        combined.groupBy(*key)
        .agg(*to_aliased_columns(**aggregates, _copies="sum(_copies)"))
        .filter("coalesce(_stored, _arriving) IS NOT NULL")
        .selectExpr(
            *key, *keep, f"{_guard_unique_key(action, struct(key))} AS {ACTION}"
        )
    )


def count_unique(df: DataFrame, key: Sequence[str]) -> int:
    """Count rows using only the key columns, failing on duplicate keys as :func:`merge` does.

    Fingerprints are counted first, so only keys that share one need a full comparison.
    """
    hash_counts = df.groupBy(*to_aliased_columns(_hash=fingerprint(key))).agg(
        *to_aliased_columns(_copies="count(*)")
    )
    row_count, distinct_count = hash_counts.selectExpr(
        "coalesce(sum(_copies), 0)", "count(*)"
    ).first()
    if distinct_count < row_count:
        candidates = build_duplicate_filter(df, key).keep(df)
        key_counts = candidates.groupBy(*to_aliased_columns(_key=struct(key))).agg(
            *to_aliased_columns(_copies="count(*)")
        )
        key_counts.filter(_guard_unique_key("true")).count()
    return row_count


def _fail_on_duplicates(incoming: DataFrame) -> DataFrame:
    """Fail the job on a duplicate key. Spark shuffles at most two rows per key from each task."""
    row_number = (
        "row_number() OVER (PARTITION BY _hash, _key ORDER BY _request) AS _copies"
    )
    return incoming.selectExpr("*", row_number).filter(
        f"_copies <= 2 AND {_guard_unique_key('true')}"
    )


def _guard_unique_key(value: str, key: str = "_key") -> str:
    return f"IF(_copies > 1, raise_error('{DUPLICATE_KEY_MESSAGE}' || to_json({key})), {value})"
