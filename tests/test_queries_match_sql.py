"""Test that each query with a SQL equivalent returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from kerbside.queries import sql
from kerbside.queries.index import all_queries
from tests.comparing import assert_same_rows, connect_duckdb

# Physical operators that compare every pair of rows or send rows to Python workers.
_FORBIDDEN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.fixture(scope="module")
def outcomes(request, spark, input_folder) -> Iterator[dict[str, Future]]:
    """Yield a (rows, plan) future per selected query. The queries are small, so they run concurrently."""

    def run_query(name: str) -> tuple[pa.Table, str]:
        df = all_queries()[name](spark, input_folder)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 2], "amount": [0.5, 0.0]},
        {"id": [1, 2], "amount": [0.500001, None]},
        {"id": [1, None], "amount": [0.5, None]},
        {"id": [1, 2, 2], "amount": [0.5, None, None]},
        {"id": ["1", "2"], "amount": [0.5, None]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"id": [2, 1], "amount": [None, 0.5]}), pa.table(other)
        )
