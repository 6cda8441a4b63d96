"""Deduplication by key and duplicate key detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from kerbside.functions.keys import fingerprint
from kerbside.functions.sql import to_aliased_columns
from kerbside.operators.joins import prefilter
from kerbside.operators.sieve import Sieve, might_contain
from kerbside.session import materialize_uncoalesced, get_shuffle_partitions

DedupeStrategy = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by the SQL sort expressions in ``order``. Keys are null-safe.

    Spark plans a rank limited to one as a partial top-1 on every input partition, so a hot key
    shuffles only one row per task. Put the most selective key column first: the sort compares a
    prefix of that column without reading the full rows.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _position")
        .filter("_position = 1")
        .drop("_position")
    )


def keep_greatest(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the top row per key, ordered by the ``precedence`` columns descending, nulls last."""
    return keep_first(
        df, key, [f"{name} DESC" for name in _get_tiebreak_columns(key, precedence)]
    )


def resolve_repeats(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`keep_greatest`, optimized for wide rows with few duplicate keys.

    For rows with a unique key, only the fingerprint is shuffled. That step runs eagerly, and
    ``df`` is scanned again for the result.
    """
    duplicate_filter = build_duplicate_filter(df, key)
    return keep_greatest(duplicate_filter.keep(df), key, precedence).union(
        duplicate_filter.rest(df)
    )


def resolve_table_repeats(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate a full table like :func:`resolve_repeats`, in small tasks for any file layout.

    A Parquet row group cannot be split across tasks, so the fingerprints are repartitioned before
    they are counted. Each input split sends its rows for a hot key to a different task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hashes = _hash_keys(df, key).repartition(
        num_partitions, "key_hash", spark_partition_id()
    )
    duplicate_hashes = materialize_uncoalesced(
        _filter_duplicate_hashes(key_hashes), "key_hash"
    )
    maybe_duplicate = might_contain(duplicate_hashes, fingerprint(key))
    return keep_greatest(df.filter(maybe_duplicate), key, precedence).union(
        df.filter(~maybe_duplicate)
    )


def _get_tiebreak_columns(key: Sequence[str], precedence: Sequence[str]) -> list[str]:
    return [name for name in dict.fromkeys(precedence) if name not in key]


def count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row count per key as ``copies``."""
    return df.groupBy(*key).agg(*to_aliased_columns(copies="count(*)"))


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefilter to rows that may have a duplicate key, so exact checks only run on those.

    Keys are counted by their eight-byte fingerprint. There are no false negatives, but hash
    collisions can cause false positives, and all rows are returned if too many keys are duplicated.
    """
    return prefilter(df, fingerprint(key), _find_duplicate_key_hashes(df, key))


def build_duplicate_filter(df: DataFrame, key: Sequence[str]) -> Sieve:
    """Build a Bloom filter that matches every row with a duplicate key."""
    return Sieve.of(_find_duplicate_key_hashes(df, key), fingerprint(key))


def _find_duplicate_key_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return _filter_duplicate_hashes(_hash_keys(df, key))


def _hash_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(*to_aliased_columns(key_hash=fingerprint(key)))


def _filter_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    return count_by_key(hashes, ["key_hash"]).filter("copies > 1").drop("copies")
