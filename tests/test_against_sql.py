"""Test each query against its reference SQL, where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from martworks.plans.index import all_queries
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(
    spark, request, medium_dir, awkward_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {"sample": medium_dir, "awkward": awkward_dir}

    def compare(dataset: str, query_name: str) -> None:
        query = QUERIES_WITH_SQL[query_name]
        data_dir = data_dirs[dataset]
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["tables"], params["name"]) for params in selected]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
