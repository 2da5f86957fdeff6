"""Test each deterministic catalog query against its DuckDB reference SQL on the sample tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from affinery.queries.catalog import all_queries
from tests.support import before_storing, to_sorted_tuples, explain_plan, rows

# Physical operators that compare all pairs of rows or run Python code outside the JVM.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


def get_query_sql(query):
    module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(module, f"{query.__name__.upper()}_SQL", None)


def scalable(table):
    plan = explain_plan(table)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    return table


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Yield (columns, rows) futures for the selected queries, checking each materialized plan.

    On these tables a query mostly waits on small Spark jobs, so queries run concurrently.
    """

    def run_query(name):
        result = scalable(all_queries()[name](spark, data_dir))
        return result.columns, rows(result)

    selected_queries = [
        test.callspec.id
        for test in request.session.items
        if test.module is request.module and "outcomes" in test.fixturenames
    ]
    with before_storing(spark, scalable), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, q in all_queries().items() if get_query_sql(q)]
)
def test_query_matches_reference_sql(duck, outcomes, name):
    expected = duck.sql(get_query_sql(all_queries()[name]))
    columns, actual_rows = outcomes[name].result()
    assert columns == expected.columns
    assert actual_rows == to_sorted_tuples(expected.fetchall()) != []


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    entries = [
        f"| `{name}` | {q.__doc__.splitlines()[0]}" for name, q in all_queries().items()
    ]
    assert [entry for entry in entries if entry not in guide] == []
