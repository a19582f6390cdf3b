"""Tests that approximate aggregates stay within their error bounds of the exact values."""

import math

import pytest
from pyspark.sql.functions import length

from tests.builders import make_df, view
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql
from viewtally.operators import sketches
from viewtally.plans import estimates
from viewtally.plans.shared_sql import ARCHIVE_CTE


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def pair_with_sql_rows(result_df, sql: str, data_dir: str):
    return zip(
        collect_sorted_rows(result_df),
        collect_sorted_rows(run_sql(f"WITH {ARCHIVE_CTE} {sql}", data_dir)),
        strict=True,
    )


def test_approx_distinct_views_within_tolerance(spark, data_dir):
    sql = "SELECT campaign_id, count(*), count(DISTINCT view_id) FROM archive WHERE view_id IS NOT NULL GROUP BY 1"
    for actual, exact in pair_with_sql_rows(
        estimates.approx_distinct_views(spark, data_dir), sql, data_dir
    ):
        assert actual[:2] == exact[:2] and is_close(actual[2], exact[2])


def test_empty_string_view_id_is_counted(spark):
    views = make_df(
        spark,
        "view_archive",
        [view(view_id=view_id) for view_id in ("", "", " ", None)],
    )
    assert collect_sorted_rows(sketches.estimate_distinct_views(views)) == [(1, 3, 2)]


def test_approx_rolling_banners_within_tolerance(spark, data_dir):
    sql = """
        SELECT view_date + later, network_id, count(*) FILTER (later = 0) AS views,
               count(DISTINCT banner_id) FILTER (later = 0), count(DISTINCT banner_id)
        FROM (SELECT *, unnest(range(7))::INT AS later FROM started WHERE banner_id IS NOT NULL)
        GROUP BY 1, 2 HAVING views > 0"""
    for actual, exact in pair_with_sql_rows(
        estimates.approx_rolling_banners(spark, data_dir), sql, data_dir
    ):
        assert (
            actual[:3] == exact[:3]
            and is_close(actual[3], exact[3])
            and is_close(actual[4], exact[4])
        )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    views = spark.range(1_000_000).selectExpr(
        "timestamp_seconds(0) start_timestamp", "id banner_id", "1 network_id"
    )
    sketch = sketches.build_daily_banner_sketches(views)
    assert sketch.select(length("banner_sketch")).first()[0] < 17_000
    assert is_close(
        sketches.estimate_rolling_banners(sketch).first().banners_7d, 1_000_000
    )


def test_approx_duration_quantiles_within_tolerance(spark, data_dir):
    sql = """
        SELECT view_date, network_id, count(*), list_sort(list(duration))
        FROM archive WHERE duration IS NOT NULL GROUP BY 1, 2"""
    for actual, (*group, durations) in pair_with_sql_rows(
        estimates.approx_duration_quantiles(spark, data_dir), sql, data_dir
    ):
        assert list(actual[:3]) == group and actual[3] <= actual[4] <= actual[5]
        for estimate, percentile in zip(actual[3:], (50, 90, 99), strict=True):
            low, high = (
                durations[
                    math.ceil((percentile + tolerance) * len(durations) / 100) - 1
                ]
                for tolerance in (-0.5, 0.5)
            )
            assert low <= estimate <= high


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_heavy_hitters_are_exact_within_sketch_capacity(spark, request, tables):
    sql = """
        SELECT banner_id, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS all_views
        FROM view_archive WHERE banner_id IS NOT NULL GROUP BY banner_id QUALIFY approx_count * 200 >= all_views"""
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        estimates.approx_heavy_banners(spark, data_dir), sql, data_dir, min_rows=1
    )


@pytest.mark.parametrize("tasks", [1, 50])
def test_uniform_and_clustered_heavy_hitters_are_found_in_long_tail(spark, tasks):
    banner_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id < 5100 THEN -2 WHEN id > 996000 THEN -3 ELSE id END"
    actual = collect_sorted_rows(
        sketches.find_frequent_banners(
            spark.range(0, 10**6, 1, tasks).selectExpr(f"{banner_expr} AS banner_id")
        )
    )
    assert [(banner_id, all_views) for banner_id, _, all_views in actual] == [
        (-2, 10**6),
        (-1, 10**6),
    ]
    assert all(
        exact <= estimate < exact + 500
        for (_, estimate, _), exact in zip(actual, (5074, 5000), strict=True)
    )
