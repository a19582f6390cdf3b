"""Test catalog queries against hand-computed results. Each input includes a boundary value and a null."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.examples import archive, topic
from viewtally.plans.catalog import QUERIES

EXAMPLES = archive.EXAMPLES + topic.EXAMPLES


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Yield a future per selected example. Queries run concurrently because planning dominates their runtime."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(index: int) -> list[tuple]:
        query_name, tables, _ = EXAMPLES[index]
        return collect_sorted_rows(
            QUERIES[query_name](
                spark.newSession(), write_tables(base_dir / str(index), **tables)
            )
        )

    selected_indices = [
        item.callspec.params["number"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {index: pool.submit(run_example, index) for index in selected_indices}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[example.query for example in EXAMPLES]
)
def test_query_returns_expected_rows(results, number):
    assert_same_rows(results[number].result(), EXAMPLES[number].expected)
