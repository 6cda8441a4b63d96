"""Table specifications: schema, key and partitioning."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.functions.keys import fingerprint
from kerbside.functions.sql import literal
from kerbside.schemas import Schema


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme with one directory per value of ``expression``.

    The value must be determined by the table key. ``gather`` shuffles rows by the partition column
    before writing, which helps when every task would otherwise write small files to many partitions.
    """

    column: str
    sql_type: str
    expression: str
    gather: bool = False

    def add_column(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.column, expr(self.expression))

    def among(self, values: Collection[str | None]) -> str:
        """Build a SQL predicate that matches the partition ``values``, given as strings."""
        in_list = ", ".join(
            f"CAST({literal(v)} AS {self.sql_type})" for v in values or [None]
        )
        in_null_partition = f"{self.expression} IS NULL AND {None in values}"
        return f"coalesce({self.expression} IN ({in_list}), {in_null_partition})"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if ``gather`` is set, repartition for writing.

        Repartitioning splits any partition that is too large for one task.
        """
        df = self.add_column(df)
        if not self.gather:
            return df
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", self.column)
        return df.repartitionByRange(self.column, F.hash(*df.columns))


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and partitioning of a table.

    ``locator`` lists columns that are determined by the key, cheaper to hash and nearly unique
    together. They are only used to pre-filter rows; the full key decides whether rows match.
    """

    schema: Schema
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    locator: tuple[str, ...] = ()

    def hash_of(self, columns: Iterable[str]) -> str:
        """Build a SQL expression that casts ``columns`` to their declared types and hashes them."""
        return fingerprint(f"CAST({name} AS {self.schema[name]})" for name in columns)

    @property
    def partition_schema(self) -> Schema:
        """The schema of the partition column, empty if the table is unpartitioned."""
        return (
            {self.partitioning.column: self.partitioning.sql_type}
            if self.partitioning
            else {}
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column, if any, without a shuffle."""
        return self.partitioning.add_column(df) if self.partitioning else df
