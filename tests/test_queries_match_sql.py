"""Compare each catalog query with its reference SQL.

Query planning dominates runtime on small tables, so queries run concurrently, each in its own session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from viewtally.plans.catalog import QUERIES, get_query_sql

# Use a time zone with a half-hour offset and DST, and simulate a campaign table too large to broadcast.
ADVERSE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

CASES = [
    (tables, name)
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    for name in QUERIES
    if get_query_sql(name) or tables == "empty_dir"
]


def check(spark, tables: str, data_dir: str, name: str) -> None:
    session = spark.newSession()
    for key, value in ADVERSE_SPARK_CONF.items() if tables == "awkward_dir" else ():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    if get_query_sql(name):
        assert_matches_sql(
            result_df,
            get_query_sql(name),
            data_dir,
            min_rows=0 if tables == "empty_dir" else 1,
        )
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(spark, request):
    """Submit the selected cases to a thread pool and yield their futures, keyed by case."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (tables, name): pool.submit(
            check, spark, tables, request.getfixturevalue(tables), name
        )
        for tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(checks, case):
    checks[case].result()
