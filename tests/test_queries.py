"""Test every query that has a SQL equivalent against its DuckDB reference statement."""

from __future__ import annotations

import importlib
import math

import pytest

from tests.compare import assert_same_table, run_sql, run_concurrently
from tests.odd_snapshot import write_edge_case_snapshot
from tickloom.queries import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# The edge-case series mix prices near 1 and 7e8, so a denormalised price is accurate only to one ULP of the mean.
TOLERANCES = {("odd_snapshot", "zscore_series"): {"abs_tol": math.ulp(7e8)}}


@pytest.fixture(scope="module")
def odd_snapshot(tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture(scope="module", params=["snapshot", "odd_snapshot"])
def comparisons(spark, request):
    """Compare each selected query with its SQL. Comparisons run concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        expected = run_sql(data_dir, SQL_STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same_table(
            QUERIES[name](spark, data_dir),
            expected,
            **TOLERANCES.get((request.param, name), {}),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    return run_concurrently(compare, dict.fromkeys(selected_names))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
