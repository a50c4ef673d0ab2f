"""Test that each query matches its reference SQL definition.

Queries run on a sample release, and on edge-case rows with the shuffle plans used for large tables.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.definitions import SQL_DEFINITIONS
from tests.support.plans import get_executed_plan


def compare(query, spark, release):
    result_df = query(spark, release)
    assert_matches_sql(result_df, release, SQL_DEFINITIONS[query])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_executed_plan(result_df)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling_spark, sample_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    inputs = {"sample": (spark, sample_dir), "awkward": (shuffling_spark, awkward_dir)}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["rows"]): executor.submit(
            compare, case["query"], *inputs[case["rows"]]
        )
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("rows", ["sample", "awkward"])
@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(comparisons, query, rows):
    comparisons[query, rows].result()
