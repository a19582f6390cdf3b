"""Tests for the auxiliary streaming queries across multiple micro-batches and restarts."""

from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.sql.functions import input_file_name

from tests.builders import append_rows, utc_datetime, make_campaigns_df, record
from tests.comparison import collect_sorted_rows, run_sql
from tests.streams import await_termination, delete_last_commit, get_state_row_counts
from viewtally.plans.messages import VALID_VIEWS_SQL, processing_time_window
from viewtally.sources import tables
from viewtally.streaming import running, windows
from viewtally.streaming.alerts import SilenceMonitor, reject_rate_alerts
from viewtally.streaming.campaign_refresh import (
    VersionedCampaignList,
    RefreshingViewCounter,
)
from viewtally.streaming.delivery_match import (
    DeliveryMatchJob,
    find_skewed_keys,
    match_deliveries,
)
from viewtally.streaming.leaderboard import Leaderboard
from viewtally.streaming.upsert import ReportUpsertSink
from viewtally.workspace import staged


def test_upsert_merges_late_views_and_skips_replayed_batch(spark, topic, tmp_path):
    sink = ReportUpsertSink(
        spark, make_campaigns_df(spark, (None, 1)), str(tmp_path / "output")
    )
    topic.send(record("00:00:05", 10), record("05:00:00", 1))
    await_termination(sink.start(topic.views()))
    initial_files = set(sink.read().inputFiles())

    topic.send(record("00:00:06", 20), record("00:00:07", 60))
    await_termination(sink.start(topic.views()))
    delete_last_commit(tmp_path / "output" / "checkpoint")
    await_termination(sink.start(topic.views()))

    expected = [
        ("2024-04-01-00-00", None, 1, 30.0, 3, 2),
        ("2024-04-01-05-00", None, 1, 1.0, 1, 1),
    ]
    assert collect_sorted_rows(sink.read()) == expected
    assert len(initial_files & set(sink.read().inputFiles())) == 1


def test_running_stream_picks_up_campaign_list_updates(spark, topic, tmp_path):
    campaign_list = VersionedCampaignList(spark, tmp_path / "campaigns")
    campaign_list.replace(make_campaigns_df(spark, (21, 1), (21, 2)))
    counter = RefreshingViewCounter(campaign_list, str(tmp_path / "output"))
    query = counter.start(topic.views(), running.AS_MESSAGES_COME)
    with running.stopping(query):
        for _ in range(2):
            topic.send(record(), record(campaign_id=2))
            running.catch_up(query)
            campaign_list.replace(make_campaigns_df(spark, (34, 1)))
    assert collect_sorted_rows(counter.read().drop("batch_id")) == [
        (21, 1, 1),
        (21, 2, 1),
        (34, 1, 1),
    ]


def test_leaderboard_ranks_each_minute_once_using_all_its_batches(
    spark, topic, tmp_path
):
    leaderboard = Leaderboard(spark, str(tmp_path / "output"), places=2)
    topic.send(
        record(seconds=50),
        record(seconds=30, campaign_id=2),
        record(seconds=50, campaign_id=3),
    )
    await_termination(leaderboard.start(topic.views()))
    assert leaderboard.read().isEmpty()

    topic.send(record(seconds=30, campaign_id=2), record("00:01:10"))
    await_termination(leaderboard.start(topic.views()))
    delete_last_commit(tmp_path / "output" / "checkpoint")
    await_termination(leaderboard.start(topic.views()))
    topic.send(record(seconds=500, campaign_id=3))
    await_termination(leaderboard.start(topic.views()))
    assert collect_sorted_rows(leaderboard.read()) == [
        (utc_datetime("00:00"), 1, 2, 60, 2),
        (utc_datetime("00:00"), 2, 1, 50, 1),
    ]


def test_hourly_rollup_is_emitted_once_from_windows_closed_across_restarts(
    spark, topic, tmp_path
):
    hourly_df = windows.build_hourly_rollup(
        topic.views(), make_campaigns_df(spark, (21, 1))
    )
    topic.send(record("00:00:00", 10), record("00:00:01", 10), record("00:30:00", 40))
    assert running.drain(hourly_df, str(tmp_path / "output")).isEmpty()
    for start in ("01:00:10", "01:30:00"):
        topic.send(record(start))
        assert collect_sorted_rows(
            running.drain(hourly_df, str(tmp_path / "output"))
        ) == [(utc_datetime("00:00"), 21, 3, 20.0, 2)]


def test_session_spans_batches_with_gap_of_at_most_one_minute(topic, tmp_path):
    for starts in (["00:00:00"], ["00:01:00", "00:02:00.000001"], ["00:03:10.000999"]):
        topic.send(*map(record, starts))
        sessions = running.drain(
            windows.sessionize_banner_views(topic.views()), str(tmp_path / "output")
        )
    assert collect_sorted_rows(sessions) == [
        (1, 7, utc_datetime("00:00"), utc_datetime("00:01"), 2, 10.0)
    ]


def test_reject_rate_alert_is_written_once_and_only_above_20_percent(topic, tmp_path):
    topic.send("", *[record()] * 4, arrival="00:00:30")
    topic.send("{}", "{", *[record()] * 7, arrival="00:01:30")
    for arrival in ("00:02:10", "00:09:00"):
        topic.send(record(), arrival=arrival)
        alerts = running.drain(
            reject_rate_alerts(topic.messages()), str(tmp_path / "output")
        )
        assert collect_sorted_rows(alerts) == [
            (utc_datetime("00:01"), 9, 2, 2 / 9, "malformed")
        ]


def test_inactivity_start_and_end_are_each_logged_once(spark, topic, tmp_path):
    monitor = SilenceMonitor(spark, str(tmp_path / "output"))
    for arrival, campaign_id, expected in [
        ("00:00:00", 1, []),
        ("00:05:00", 2, []),
        ("00:05:00.000001", 2, [(1, utc_datetime("00:00"), None)]),
        ("00:07:00", 2, [(1, utc_datetime("00:00"), None)]),
        ("00:08:00", 1, [(1, utc_datetime("00:00"), utc_datetime("00:08"))]),
    ]:
        topic.send(record(campaign_id=campaign_id), arrival=arrival)
        await_termination(monitor.start(topic.views()))
        assert collect_sorted_rows(monitor.read()) == expected

    delete_last_commit(tmp_path / "output" / "checkpoint")
    await_termination(monitor.start(topic.views()))
    assert spark.read.parquet(str(tmp_path / "output" / "alerts")).count() == 2


def test_deliveries_match_across_batches_and_expired_state_is_evicted(
    spark, topic, tmp_path
):
    matches = match_deliveries(
        tables.logged_views(spark, topic.data_dir, streaming=True), topic.views()
    )
    table_path = str(tmp_path / "table")
    checkpoint_path = str(tmp_path / "checkpoint")

    append_rows(
        topic.data_dir,
        "view_lines",
        [("a.log", 1, record()), ("a.log", 2, record(view_id="lost"))],
    )
    await_termination(
        running.start(spark, running.parquet_sink(matches, table_path), checkpoint_path)
    )
    topic.send(record(), record(view_id="unlogged"), arrival="00:00:20")
    topic.send(record("05:00:00"), arrival="05:00:10")
    append_rows(topic.data_dir, "view_lines", [("b.log", 1, record("05:00:00"))])
    query = await_termination(
        running.start(spark, running.parquet_sink(matches, table_path), checkpoint_path)
    )

    assert collect_sorted_rows(spark.read.parquet(table_path)) == [
        ("a.log", 1, 0, 0, "v", 5),
        ("b.log", 1, 0, 2, "v", 0),
    ]
    assert get_state_row_counts(query) == [2]


def test_salted_join_spreads_skewed_key_across_tasks_and_matches_each_pair_once(
    spark, topic
):
    other_records = [record(view_id=f"other{i}") for i in range(60)]
    topic.send(*[record()] * 120, *other_records, arrival="00:00:20")
    lines = [
        ("a.log", line_number, text)
        for line_number, text in enumerate([record()] * 20 + other_records)
    ]
    append_rows(topic.data_dir, "view_lines", lines)
    backlog_dfs = tables.logged_views(spark, topic.data_dir), tables.topic_views(
        spark, topic.data_dir
    )
    skewed_keys = staged(find_skewed_keys(*backlog_dfs, tasks=8))
    assert collect_sorted_rows(
        skewed_keys.select("view_id", "line_lanes", "message_lanes")
    ) == [("v", 2, 6)]

    logged_views = tables.logged_views(spark, topic.data_dir, streaming=True)
    matches = running.drain(match_deliveries(logged_views, topic.views(), skewed_keys))
    assert matches.count() == matches.distinct().count() == 120 * 20 + 60
    assert (
        matches.filter("view_id = 'v'").select(input_file_name()).distinct().count()
        >= 4
    )


def run_matching_job(job: DeliveryMatchJob, topic):
    sources = [
        partial(reader, topic.spark, topic.data_dir)
        for reader in (tables.logged_views, tables.topic_views)
    ]
    return job.run(*sources)


@pytest.mark.parametrize(
    ("allowance", "pairs", "dropped"), [("30 minutes", 1, 1), ("1 hour", 2, 0)]
)
def test_file_beyond_allowed_lateness_is_counted_as_dropped(
    spark, topic, tmp_path, allowance, pairs, dropped
):
    job = DeliveryMatchJob(spark, str(tmp_path / "output"), allowance)
    topic.send(record("00:00:00"), arrival="00:00:10")
    topic.send(record("00:45:00"), arrival="00:45:10")
    for file_name, start in [("timely.log", "00:45:00"), ("late.log", "00:00:00")]:
        append_rows(topic.data_dir, "view_lines", [(file_name, 1, record(start))])
        matches = run_matching_job(job, topic)
    assert (
        matches.count(),
        [count for _, count in collect_sorted_rows(job.dropped())],
    ) == (pairs, [0, dropped])


def test_newly_skewed_key_is_salted_unless_already_in_join_state(
    spark, topic, tmp_path
):
    job = DeliveryMatchJob(spark, str(tmp_path / "output"))
    unskewed_records = [record(view_id=f"v{i}") for i in range(20)]
    topic.send(*unskewed_records, arrival="00:00:20")
    append_rows(
        topic.data_dir,
        "view_lines",
        [
            ("a.log", line_number, text)
            for line_number, text in enumerate(unskewed_records)
        ],
    )
    assert run_matching_job(job, topic).count() == 20

    topic.send(*[record(view_id="new"), record(view_id="v0")] * 40, arrival="00:00:30")
    append_rows(topic.data_dir, "view_lines", [("b.log", 1, record(view_id="new"))])
    assert run_matching_job(job, topic).count() == 100
    assert collect_sorted_rows(
        job.crowded.read().select("view_id", "message_lanes")
    ) == [("new", 4)]


def test_processing_time_uses_wall_clock(spark, awkward_dir):
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    timestamped_rows = collect_sorted_rows(processing_time_window(spark, awkward_dir))
    after = datetime.now(timezone.utc).replace(tzinfo=None)

    assert [row[:4] for row in timestamped_rows] == [
        row[:4] for row in collect_sorted_rows(run_sql(VALID_VIEWS_SQL, awkward_dir))
    ]
    for *_, processed_at, window_start, window_end in timestamped_rows:
        assert before <= processed_at <= after
        assert (
            window_start
            == processed_at.replace(second=0, microsecond=0)
            == window_end - timedelta(minutes=1)
        )
