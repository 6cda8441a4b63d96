"""Helpers for creating DataFrames from in-memory data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.schemas import Schema, to_ddl


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def create_inline_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small single-partition DataFrame of known size that needs no Python workers."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
