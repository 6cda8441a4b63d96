"""Deterministic row keys, samples and prefix sums that do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from kerbside.operators.joins import join_on

_MAX_DOC_ID = (1 << 63) - 1
_NULL_ID_HASH_BUCKETS = 1 << 52

# Ranks documents by id. Documents with a null id sort last, ordered by a hash of their text.
DOCUMENT_RANK = (
    f"coalesce(doc_id, {_MAX_DOC_ID} - pmod(xxhash64(text), {_NULL_ID_HASH_BUCKETS}))"
)

# Join key for attaching results back to input rows: never null, and equal only for duplicate rows.
ROW_KEY = f"named_struct('rank', {DOCUMENT_RANK}, 'digest', xxhash64(CAST(struct(*) AS string)))"


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row_key`` and a ``row`` struct, avoiding column name clashes."""
    return docs.selectExpr(f"{ROW_KEY} AS row_key", "struct(*) AS row")


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``key`` hashes, in hash order. Scans ``df`` twice.

    Prefilters to about twice ``limit`` rows, so the final sort does not grow with the task count.
    """
    key_hash = F.expr(f"pmod(xxhash64({key}, 'sample'), {_NULL_ID_HASH_BUCKETS})")
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * _NULL_ID_HASH_BUCKETS)
        .orderBy(key_hash, F.expr(key))
        .limit(limit)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_expr`` over the preceding rows in the same group.

    The first of ``order_cols`` must be a 64-bit hash. Its leading bits split each group into about
    as many range buckets as there are shuffle partitions. Buckets are summed separately, so even a
    very large group is spread across all tasks. Scans ``df`` twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn(
        "_stretch", shiftright(order_cols[0], 64 - n_partitions.bit_length())
    )
    bucket_keys = [*group_cols, "_stretch"]

    def sum_preceding(expr: str, partition_by: Sequence[str], order_by: Sequence[str]):
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(F.expr(expr)).over(window) - F.expr(expr)

    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(F.expr(value_expr)).alias("_total"))
        .select(
            *bucket_keys,
            sum_preceding("_total", group_cols, ["_stretch"]).alias("_base"),
        )
    )
    return (
        join_on(bucketed, bucket_offsets, bucket_keys, "inner")
        .withColumn(
            output_col,
            col("_base") + sum_preceding(value_expr, bucket_keys, order_cols),
        )
        .drop("_stretch", "_base")
    )
