"""Parity tests: each query with a reference SQL implementation must return the same rows as that SQL.

Each query runs on a shared extract, then on a corrupted copy using a session that splits all sizeable groups.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartulary.plans import get_query_catalogue, sql
from tests.support import to_multiset, get_extract_dir, query_extract


@pytest.fixture(scope="module")
def comparisons(request, spark, splitting_spark, damaged_folder):
    """Yield futures for the selected comparisons, run concurrently because each is too small to saturate Spark."""
    inputs = {
        "shared": (spark, get_extract_dir("sf0.01")),
        "damaged": (splitting_spark, damaged_folder),
    }
    queries = get_query_catalogue()

    def run_comparison(name: str, extract: str):
        session, extract_dir = inputs[extract]
        return to_multiset(queries[name](session, extract_dir)), to_multiset(
            query_extract(extract_dir, sql.load_query_sql(name))
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["extract"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("extract", ["shared", "damaged"])
def test_query_matches_reference_sql(comparisons, name, extract):
    actual, expected = comparisons[name, extract].result()
    assert expected
    assert actual == expected
