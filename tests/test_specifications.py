"""Tests that each query with a SQL specification returns the same rows as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from afterclinic.catalog import QUERIES
from afterclinic.specs import statements
from tests.compare import assert_same_rows, run_spec

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements()]
SESSION_FIXTURE_BY_DATASET = {
    "sample": "spark",
    "messy": "cluster_like",
    "empty": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FIXTURE_BY_DATASET)
def results(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Yield futures of (actual, expected) results for the selected queries, keyed by name.

    Query planning dominates the runtime on small inputs, so queries run concurrently.
    """
    session = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[request.param])
    source = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    query_names = [case["name"] for case in cases if case["results"] == request.param]

    def run_query_and_spec(name: str) -> tuple:
        return QUERIES[name](session, source).toArrow(), run_spec(source, name)

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query_and_spec, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_spec(results: dict[str, Future], name: str) -> None:
    assert_same_rows(*results[name].result())
