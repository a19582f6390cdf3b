"""Tests for the nowcast, using a worked example and a backtest on held-out messages."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import utc_datetime, record
from tests.comparison import assert_same_rows, collect_sorted_rows
from viewtally.functions.times import MINUTE, timestamp_literal, period_start
from viewtally.models.nowcast import nowcast
from viewtally.sources import tables
from viewtally.workspace import staged


def test_scales_window_count_by_historical_completeness_at_same_age(spark, topic):
    topic.send(record("00:00:00"), record("1970-01-01"), arrival="00:00:30")
    for arrival, count in [("00:01:20", 1), ("00:01:21", 2), ("00:41:00", 1)]:
        topic.send(*[record("00:01:00")] * count, arrival=arrival)
    topic.send(record("00:30:00"), arrival="00:30:10")
    topic.send(*[record("00:30:00")] * 2, arrival="00:30:50")
    topic.send(
        *[record("00:50:00")] * 2,
        record("00:50:00", network_id=34),
        record("00:51:00"),
        arrival="00:50:20",
    )
    assert_same_rows(
        collect_sorted_rows(nowcast(tables.topic_views(spark, topic.data_dir))),
        [
            (utc_datetime("1970-01-01"), 21, 1, 1.0, 1.0),
            (utc_datetime("00:00"), 21, 1, 1.0, 1.0),
            (utc_datetime("00:01"), 21, 4, 1.0, 4.0),
            (utc_datetime("00:30"), 21, 3, 0.75, 4.0),
            (utc_datetime("00:50"), 21, 2, 0.25, 8.0),
            (utc_datetime("00:50"), 34, 1, None, None),
            (utc_datetime("00:51"), 21, 1, None, None),
        ],
    )


def test_every_view_is_counted(spark, sample_dir):
    views_df = tables.topic_views(spark, sample_dir)
    assert nowcast(views_df).agg(F.sum("arrived_count")).first()[0] == views_df.count()


def test_nowcast_has_lower_error_than_arrived_count(spark, large_sample_dir):
    views_df = staged(tables.topic_views(spark, large_sample_dir))
    final_counts_df = views_df.groupBy(
        period_start("start_timestamp", MINUTE).alias("window_start"), "network_id"
    ).count()
    for cutoff in ("00:45:30", "01:10:30", "01:35:30"):
        estimates_df = nowcast(
            views_df.filter(
                col("msg_timestamp") < timestamp_literal(f"2024-04-01 {cutoff}")
            )
        )
        incomplete_df = estimates_df.filter(col("completeness") < 0.9).join(
            final_counts_df, ["window_start", "network_id"]
        )
        error_exprs = [
            F.sum(F.abs(col(name) - col("count")))
            for name in ("expected_count", "arrived_count")
        ]
        nowcast_error, baseline_error = incomplete_df.agg(*error_exprs).first()
        assert nowcast_error < 0.5 * baseline_error
