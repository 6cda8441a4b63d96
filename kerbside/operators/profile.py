"""Column profiling, percent-of-total and ranking operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from kerbside.functions.numbers import percent, sum_where
from kerbside.functions.sql import literals, to_aliased_columns
from kerbside.operators.joins import join_on
from kerbside.session import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts for each column.

    Numeric columns also get min, max, and negative and zero counts. The data is unpivoted to
    (column, value) pairs in one scan per data type. Pairs are counted before the shuffle, and all
    statistics are derived from those counts.
    """
    dtypes = [field.dataType for field in df.schema.fields]
    # Seed a zero-count row per column so that an empty table still reports all its columns.
    frequencies = df.sparkSession.range(0, len(dtypes), 1, 1).selectExpr(
        "CAST(id AS int) AS position",
        "0L AS cells",
        "double(NULL) AS number",
        "true AS is_null",
    )
    for data_type in dict.fromkeys(dtypes):
        frequencies = frequencies.union(_value_frequencies(df, data_type))
    is_numeric = f"array({literals(isinstance(dtype, NumericType) for dtype in dtypes)})[position]"
    return (
        frequencies.groupBy("position")
        .agg(
            *to_aliased_columns(
                column_name=f"array({literals(df.columns)})[position]",
                total_rows="sum(cells)",
                null_rows=sum_where("cells", "is_null"),
                distinct_values="count_if(NOT is_null)",
                min_value="min(number)",
                max_value="max(number)",
                negative_rows=f"IF({is_numeric}, {sum_where('cells', 'number < 0')}, NULL)",
                zero_rows=f"IF({is_numeric}, {sum_where('cells', 'number = 0')}, NULL)",
            )
        )
        .drop("position")
    )


def _value_frequencies(df: DataFrame, data_type: DataType) -> DataFrame:
    """Count the occurrences of each value in every column of type ``data_type``."""
    stack_args = [
        f"{position}, `{field.name}`"
        for position, field in enumerate(df.schema.fields)
        if field.dataType == data_type
    ]
    numeric_value = "double(value)" if isinstance(data_type, NumericType) else "NULL"
    return (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, value)"
        )
        .groupBy("position", "value")
        .count()
        .selectExpr("position", "count", numeric_value, "value IS NULL")
    )


def with_percent_of_total(
    df: DataFrame, count_col: str, output_col: str, digits: int
) -> DataFrame:
    """Add ``output_col`` with each row's ``count_col`` as a percentage of the column total."""
    df = materialize(df)
    return (
        df.withColumn("_all", df.selectExpr(f"sum({count_col})").scalar())
        .selectExpr("*", f"{percent(count_col, '_all', digits)} AS {output_col}")
        .drop("_all")
    )


def with_global_rank(
    df: DataFrame, ascending: Sequence[str], descending: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's global rank as ``output_col``. Ties share a rank, as in SQL ``RANK()``.

    Only the distinct sort values pass through the unpartitioned window, so this scales to any
    number of rows if the sort columns have low cardinality, such as percentages.
    """
    sort_cols = [*ascending, *descending]
    order_by = ", ".join([*ascending, *(f"{column} DESC" for column in descending)])
    rank_expr = f"CAST(sum(_tied) OVER (ORDER BY {order_by}) - _tied + 1 AS int) AS {output_col}"
    ranks = (
        df.groupBy(*sort_cols)
        .agg(*to_aliased_columns(_tied="count(*)"))
        .selectExpr(*sort_cols, rank_expr)
    )
    return join_on(df, ranks, sort_cols, "inner")
