"""Compare each catalog query with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starplate import catalog, plain_sql

QUERIES = catalog.queries()
STEPS = catalog.queries("steps")
QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.names()]

# These queries return rows describing tables, rules or columns even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "refresh_chicago": 8,
    "refresh_dallas": 8,
    "refresh_chicago_by_header": 8,
    "refresh_dallas_by_header": 8,
    "refresh_by_header": 16,
    "table_properties": 1,
    "expectation_report": 12,
    "gold_key_audit": 12,
    "gold_foreign_key_audit": 10,
    "column_profile": 77,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def started(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected test cases in a thread pool, since a single small query leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(case: dict, data_dir: str):
        result_df = QUERIES[case["name"]](
            spark if case.get("broadcast", True) else no_broadcast_session, data_dir
        )
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = {
        item.name: item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    }
    pool = ThreadPoolExecutor(5)
    yield {
        test: pool.submit(run_query, case, request.getfixturevalue(case["data"]))
        for test, case in cases.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), [(name, "empty_data") for name in QUERIES])
def test_query_handles_empty_tables(request, started, name, data):
    result_table, _ = started[request.node.name].result()
    assert result_table.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
