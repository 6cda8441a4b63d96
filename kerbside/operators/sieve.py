"""Bloom filters that prune non-matching rows before a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, expr, get

from kerbside.functions.keys import fingerprint
from kerbside.functions.sql import to_aliased_columns
from kerbside.operators.joins import count_rows_per_side, join_on
from kerbside.session import materialize

# A bucket takes about 64 bytes in a broadcast hash table.
BUCKETS = 1 << 20


def _bloom_mask(key_hash: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )


_BLOOM_MASK = _bloom_mask("_sieved")


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter on ``key_hash``. Rows that satisfy ``or_else`` always pass.

    Each inserted hash sets two bits in one of ``BUCKETS`` integers, so the broadcast size is
    bounded. More hashes only add false positives for the exact step that follows; there are no
    false negatives. Equal hashes give the same result in any table.
    """

    key_hash: str
    buckets: DataFrame
    or_else: str = "false"

    @classmethod
    def of(cls, hashes: DataFrame, key_hash: str, or_else: str = "false") -> "Sieve":
        """Build a filter from the single-column DataFrame ``hashes``."""
        return cls(key_hash, materialize(_build_bloom_buckets(hashes)), or_else)

    @classmethod
    def of_rows(cls, df: DataFrame, key_hash: str, or_else: str = "false") -> "Sieve":
        """Build a filter from the ``key_hash`` of each row in ``df``."""
        return cls.of(df.selectExpr(key_hash), key_hash, or_else)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return rows that pass. Avoid a semi or anti join after this: Spark would run it first."""
        return self._where(df, self._passes)

    def rest(self, df: DataFrame) -> DataFrame:
        """Return rows that :meth:`keep` excludes. Their hashes are definitely not in the filter."""
        return self._where(df, f"{self._passes} IS NOT TRUE")

    @property
    def _passes(self) -> str:
        return f"((~_bits & ({_BLOOM_MASK})) = 0 OR {self.or_else})"

    def _where(self, df: DataFrame, condition: str) -> DataFrame:
        return (
            df.selectExpr("*", f"{self.key_hash} AS _sieved")
            .join(
                broadcast(self.buckets),
                expr(f"pmod(_sieved, {BUCKETS}) = _bucket"),
                "left",
            )
            .filter(condition)
            .drop("_sieved", "_bucket", "_bits")
        )


def _build_bloom_buckets(hashes: DataFrame) -> DataFrame:
    by_bucket = hashes.toDF("_sieved").groupBy(
        *to_aliased_columns(_bucket=f"pmod(_sieved, {BUCKETS})")
    )
    return by_bucket.agg(*to_aliased_columns(_bits=f"bit_or({_BLOOM_MASK})"))


def might_contain(hashes: DataFrame, key_hash: str) -> Column:
    """Build a non-null Bloom filter predicate that works like :class:`Sieve` without a join.

    The buckets are sent to the tasks as a single 8 MB array, regardless of the number of hashes.
    """
    bucket_ids, bits = (
        column.to_numpy() for column in _build_bloom_buckets(hashes).toArrow()
    )
    buckets = np.zeros(BUCKETS, dtype=np.int64)
    buckets[bucket_ids] = bits
    buckets_subquery = hashes.sparkSession.createDataFrame(
        pa.table({"buckets": [buckets]})
    ).scalar()
    bucket_bits = get(buckets_subquery, expr(f"int(pmod({key_hash}, {BUCKETS}))"))
    return (
        bitwise_not(bucket_bits).bitwiseAND(expr(_bloom_mask(key_hash))).eqNullSafe(0)
    )


def build_unmatched_filter(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> Sieve:
    """Build a Bloom filter that only prunes rows whose fingerprint occurs exactly once per side."""
    row_hash = to_aliased_columns(_hash=fingerprint(columns))
    counts = count_rows_per_side(
        ["_hash"], _left=left.select(*row_hash), _right=right.select(*row_hash)
    )
    return Sieve.of(
        counts.filter("_left != 1 OR _right != 1").select("_hash"), fingerprint(columns)
    )


def sparse_left_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join like :func:`join_on`, optimized for a low match rate. Scans both sides twice."""
    dtypes = dict(left.dtypes)
    bloom_filter = Sieve.of_rows(
        right, fingerprint(f"try_cast({name} AS {dtypes[name]})" for name in on)
    )
    joined = join_on(bloom_filter.keep(left), right, on, "left")
    return joined.unionByName(bloom_filter.rest(left), allowMissingColumns=True)
