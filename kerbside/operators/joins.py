"""Null-safe joins with data skew handling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbside.functions.keys import fingerprint
from kerbside.functions.sql import literal, literals, to_aliased_columns
from kerbside.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_SHARE = 0.001
SALT_BUCKETS = 1_024

_BYTES_PER_FIELD = 16


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on same-named columns."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large DataFrame to an aggregate with one row per key, such as a table's file names.

    Spark estimates an aggregate's size from its source table and would shuffle ``df`` on a key that
    may be heavily skewed. To avoid this, the lookup is materialized and measured. If it is small it
    is broadcast and ``df`` is not shuffled; otherwise the hot keys are salted.
    """
    return dimension_join(df, materialize(lookup), on, how, max_broadcast_bytes)


def dimension_join(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join like :func:`lookup_join`, without materializing a dimension that is cheap to rescan.

    Its measured size determines the join strategy, regardless of the auto-broadcast setting.
    """
    if _fits_size_limit(dimension, max_broadcast_bytes):
        return join_on(df, broadcast(dimension), on, how)
    return salted_join(df, dimension, on, how)


def prefilter(
    df: DataFrame, key_expr: str, keys_df: DataFrame, or_else: str = "false"
) -> DataFrame:
    """Return a superset of the rows where ``key_expr`` is in ``keys_df`` or ``or_else`` is true.

    ``keys_df`` must be distinct. This reduces the shuffle in a later exact step. If ``keys_df`` is
    too large to broadcast, filtering would need that same shuffle, so all rows are returned.
    """
    lookup = materialize(keys_df.toDF("_wanted"))
    if not _fits_size_limit(lookup, MAX_BROADCAST_BYTES):
        return df
    return (
        df.join(broadcast(lookup), expr(f"{key_expr} = _wanted"), "left")
        .filter(f"_wanted IS NOT NULL OR {or_else}")
        .drop("_wanted")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join like :func:`join_on`, salting each hot key of ``df`` across ``SALT_BUCKETS`` tasks.

    A single-pass frequent-items sketch finds every key with at least ``HOT_KEY_SHARE`` of the rows
    and returns at most ``1 / HOT_KEY_SHARE`` keys. Only their ``lookup`` rows are replicated.
    """
    key_hash = fingerprint(on)
    hot_keys = (
        df.select(*to_aliased_columns(key=key_hash))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_buckets = (
        f"IF({key_hash} IN ({literals(hot_keys or [None])}), {SALT_BUCKETS}, 1)"
    )
    # Salting by partition ID is deterministic across task retries and separates identical rows.
    salted = df.selectExpr("*", f"spark_partition_id() % {num_buckets} AS _salt")
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_buckets} - 1)) AS _salt"
    )
    return join_on(salted, replicated, [*on, "_salt"], how).drop("_salt")


def uniform_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that scales with it, salting every key by ``salt_by``.

    A lookup row is replicated only for the salts that occur with its key: once for a rare key and
    up to ``SALT_BUCKETS`` times for a hot key. ``df`` is scanned twice.
    """
    salted = _with_salt(df, salt_by)
    replicated = join_on(salted.select(*on, "_salt").distinct(), lookup, on, "inner")
    return join_on(salted, replicated, [*on, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    Uses map-side aggregation, then joins the results back as in :func:`uniform_salted_join`.
    """
    salted = _with_salt(df, salt_by)
    replicated = (
        salted.groupBy(*keys)
        .agg(*to_aliased_columns(**aggregates, _salts="collect_set(_salt)"))
        .selectExpr(*keys, *aggregates, "explode(_salts) AS _salt")
    )
    return join_on(salted, replicated, [*keys, "_salt"], "inner").drop("_salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.selectExpr("*", f"pmod(hash({salt_by}), {SALT_BUCKETS}) AS _salt")


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Check if ``df`` fits in ``max_bytes``, estimated as string length plus per-field overhead."""
    row_bytes = f"octet_length(CAST(struct(*) AS string)) + {_BYTES_PER_FIELD * len(df.columns)}"
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= max_bytes


def flag_members(
    df: DataFrame, key_expr: str, members: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether ``key_expr`` is in the single-column ``members``."""
    distinct_members = members.toDF("_member").distinct()
    return (
        df.join(distinct_members, expr(f"{key_expr} = _member"), "left")
        .selectExpr("*", f"_member IS NOT NULL AS {flag_col}")
        .drop("_member")
    )


def count_rows_per_side(key: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Return one row per key found on any side, with a row count column for each side.

    This replaces a null-safe full outer join with an aggregation, so duplicate keys are counted
    before the shuffle and cause no fan-out.
    """
    tagged = (
        df.selectExpr(*key, f"{side} AS _side")
        for side, df in enumerate(sides.values())
    )
    counts = {name: f"count_if(_side = {side})" for side, name in enumerate(sides)}
    return (
        reduce(DataFrame.union, tagged).groupBy(*key).agg(*to_aliased_columns(**counts))
    )


def count_key_references(
    df: DataFrame,
    foreign_keys: Mapping[str, str],
    dimension_keys: DataFrame,
    **aggregates: str,
) -> DataFrame:
    """Reconcile the foreign keys of ``df`` with the single-column ``dimension_keys``.

    ``foreign_keys`` maps roles to columns, e.g. ``{"pickup": "pu_location_id"}``. The result has
    one row per ``role`` and ``key`` found on either side: ``uses`` counts the referencing rows,
    ``listed`` flags keys present in the dimension, and ``aggregates`` are computed over the
    referencing rows. Rows are aggregated before the join, reducing each hot key to a single row.
    """
    stack_args = ", ".join(
        f"{literal(role)}, {key}" for role, key in foreign_keys.items()
    )
    reference_counts = (
        df.selectExpr("*", f"stack({len(foreign_keys)}, {stack_args}) AS (role, key)")
        .groupBy("role", "key")
        .agg(*to_aliased_columns(uses="count(*)", **aggregates))
    )
    known_keys = (
        dimension_keys.toDF("key")
        .filter("key IS NOT NULL")
        .selectExpr(f"explode(array({literals(foreign_keys)})) AS role", "key")
        .distinct()
        .selectExpr("*", "true AS listed")
    )
    return reference_counts.join(known_keys, ["role", "key"], "full").selectExpr(
        "role",
        "key",
        "coalesce(uses, 0) AS uses",
        "listed IS NOT NULL AS listed",
        *aggregates,
    )
