"""Synthetic test documents and the edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that operators use internally and that may also appear in their input.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "rank",
    "start",
    "size",
    "shard",
    "spans",
    "version",
    "node",
    "_salt",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "É\u00a0no\u2003break 日本語 😀 \0 tail\n",
    "same " * 300,
    generate_text(-1, 60_000),
]


def table(schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions, adding ``CONFLICTING_COLUMN_NAMES``."""
    spark = SparkSession.active()
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, empty_table.schema), schema
    ).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs using :func:`table`."""
    return table("doc_id bigint, text string", rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {}
    for root in sorted(nodes):
        stack = [] if root in components else [root]
        components.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbours = [
                other
                for other in nodes
                if other not in components and has_edge(node, other)
            ]
            components |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return components


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))
