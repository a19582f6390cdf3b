"""Tests that operators which partition or prune their input return complete results on skewed keys."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, timestamp_micros, unix_micros, xxhash64

from tests.comparison import collect_sorted_rows
from viewtally.operators import durations
from viewtally.operators.shared_banners import compute_campaign_overlaps
from viewtally.sources import tables
from viewtally.workspace import staged


def test_skewed_banner_yields_each_campaign_pair_once(spark):
    views = spark.range(2000).selectExpr(
        "int(id) AS campaign_id", "explode(array(-1, id div 2)) AS banner_id"
    )
    pair_counts = (
        compute_campaign_overlaps(views)
        .filter("campaign_a < campaign_b")
        .groupBy("shared_banners")
        .count()
    )
    assert collect_sorted_rows(pair_counts) == [(1, 2000 * 1999 // 2 - 1000), (2, 1000)]


def test_overlaps_are_independent_of_block_size(spark, sample_dir):
    views = tables.archive(spark, sample_dir)
    assert collect_sorted_rows(
        compute_campaign_overlaps(views, block_size=2)
    ) == collect_sorted_rows(compute_campaign_overlaps(views))


def test_peak_concurrency_is_exact_and_prunes_most_views_in_dense_uniform_traffic(
    spark, monkeypatch
):
    minutes, views_per_minute = 60, 1700
    start = pmod(xxhash64("id"), lit(minutes * 60_000_000))
    end = start + 1 + pmod(xxhash64("id", "id"), lit(60_000_000))
    intervals = spark.range(minutes * views_per_minute).select(
        start.alias("start"), end.alias("end")
    )
    timestamp_cols = [
        timestamp_micros(name).alias(f"{name}_timestamp") for name in intervals.columns
    ]
    views = intervals.select(lit(1).alias("campaign_id"), *timestamp_cols)
    staged_dfs = []
    monkeypatch.setattr(
        durations, "staged", lambda df: staged_dfs.append(staged(df)) or staged_dfs[-1]
    )

    actual_df = durations.peak_concurrency(views).select(
        "view_count", "peak_views", unix_micros("peak_at")
    )

    starts, ends = np.sort(np.array(collect_sorted_rows(intervals)), axis=0).T
    concurrency = np.searchsorted(starts, starts, side="right") - np.searchsorted(
        ends, starts, side="right"
    )
    assert collect_sorted_rows(actual_df) == [
        (len(starts), concurrency.max(), starts[concurrency.argmax()])
    ]
    assert staged_dfs[-1].agg(F.sum("starts")).first()[0] < 0.1 * len(starts)
