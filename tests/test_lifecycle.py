"""Tests for the job lifecycle: cutover to streaming, data loss prevention, crash recovery, retention and final drain."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import utc_datetime, make_campaigns_df, make_df, record, view
from tests.comparison import read_plain_parquet_rows, collect_sorted_rows
from tests.crashes import crashing_at_rename
from tests.streams import await_termination, delete_last_commit
from viewtally.jobs import retention
from viewtally.jobs.final_drain import UnfinishedBatchError, drain_open_minutes
from viewtally.operators.report import minute_report
from viewtally.sources import tables
from viewtally.sources.replay import Replay
from viewtally.sources.topics import StoredTopic
from viewtally.streaming.capture import start_capture
from viewtally.streaming.handover import IncrementalReport
from viewtally.streaming.late_capture import late_table
from viewtally.streaming.offset_ledger import ExpiredOffsetsError, OffsetLedger
from viewtally.streaming.parking import ParkedViewStore
from viewtally.streaming.report_job import ReportJob

METRIC_COLUMNS = ("window_start", "avg_duration", "total_count")


@pytest.fixture
def job(campaign_csv, tmp_path):
    return ReportJob(campaign_csv, str(tmp_path / "output"))


def test_capture_writes_raw_messages_exactly_once_after_crash(spark, topic, tmp_path):
    captured_topic = StoredTopic(str(tmp_path / "copy"))
    # The invalid UTF-8 payload is synthetic test data.
    for payloads in ([None, b"", b"\xff\xfe"], [record(), record()]):
        topic.send(*payloads)
        await_termination(start_capture(topic.messages(), captured_topic))
    delete_last_commit(tmp_path / "copy.checkpoint")
    await_termination(start_capture(topic.messages(), captured_topic))
    assert collect_sorted_rows(captured_topic.read(spark)) == collect_sorted_rows(
        tables.messages(spark, topic.data_dir)
    )


def test_expired_offsets_block_restart_until_data_loss_is_allowed_and_recorded(
    spark, topic, job
):
    consumed = [record(seconds=10), "{"]
    expired = [record(seconds=99)] * 2
    retained = [record(seconds=30), record("00:05:00")]
    topic.send(*consumed, *expired, *retained)
    broker = Replay(tables.messages(spark, topic.data_dir), col("msg_offset") / 2)
    ledger = OffsetLedger(spark, job.output)
    broker.release(0)
    job.run_checked(broker.stream, broker.held())
    broker.expire(0)
    broker.release(2)

    with pytest.raises(ExpiredOffsetsError, match="offsets 2 to 3"):
        job.run_checked(broker.stream, broker.held())
    assert job.read_report(spark).isEmpty() and ledger.losses().isEmpty()

    for _ in range(2):
        job.run_checked(broker.stream, broker.held(), allow_loss=True)
    assert collect_sorted_rows(ledger.losses()) == [(0, 2, 3)]
    assert collect_sorted_rows(ledger.positions()) == [(1, 0, 0, 1, 2), (2, 0, 4, 5, 2)]
    assert collect_sorted_rows(job.read_report(spark).select(*METRIC_COLUMNS)) == [
        (utc_datetime("00:00"), 20.0, 2)
    ]
    assert spark.read.parquet(job.quarantine_path).count() == 1


def test_each_view_is_either_reported_or_captured_as_late_across_restarts(
    spark, topic, job
):
    job = replace(job, capture_late=True)
    topic.send(record("00:00:05", 10), record("00:01:10", 20), "{")
    job.run(topic.messages())
    topic.send(record("00:00:59.999999", campaign_id=404), record("00:00:01"))
    topic.send(record("00:01:00", 40), record("00:09:00"))
    job.run(topic.messages())
    delete_last_commit(job.report_checkpoint)
    job.run(topic.messages())

    late_df = (
        late_table(spark, job.output)
        .read()
        .select("msg_offset", "campaign_id", "closed_before")
    )
    assert collect_sorted_rows(late_df) == [
        (3, 404, utc_datetime("00:01")),
        (4, 1, utc_datetime("00:01")),
    ]
    assert read_plain_parquet_rows(spark, job.report_path, *METRIC_COLUMNS) == [
        (utc_datetime("00:00"), 10.0, 1),
        (utc_datetime("00:01"), 30.0, 2),
    ]
    assert spark.read.parquet(job.quarantine_path).count() == 1
    with pytest.raises(ValueError, match="capture_late=True"):
        replace(job, capture_late=False).run(topic.messages())


def test_parked_views_are_released_once_when_their_campaigns_are_added(
    spark, topic, tmp_path
):
    store = ParkedViewStore(spark, str(tmp_path / "output"))
    for campaign_ids in ([1, 2], [2, 3]):
        topic.send(*[record(campaign_id=campaign_id) for campaign_id in campaign_ids])
        await_termination(
            store.start(topic.views(), make_campaigns_df(spark, (None, 1)))
        )
    for _ in range(2):
        store.release(make_campaigns_df(spark, (None, 2)))
    assert collect_sorted_rows(store.waiting().select("msg_offset")) == [(3,)]

    store.release(make_campaigns_df(spark, (21, 2), (55, 3), (34, 3)))
    released_df = store.released.read().select("msg_offset", "network_id", "release")
    assert collect_sorted_rows(released_df) == [(1, None, 1), (2, None, 1), (3, 34, 3)]
    assert store.waiting().isEmpty()


def test_stream_extends_history_without_double_counting(spark, topic, tmp_path):
    report = IncrementalReport(
        make_campaigns_df(spark, (None, 1)), str(tmp_path / "output")
    )
    history = [
        view("2024-03-01"),
        view("00:00:05.2", 10),
        view(view_id=None),
        view("00:01:10"),
    ]
    report.load_history(make_df(spark, "view_archive", history))
    old_files = {
        file for file in report.table.read().inputFiles() if "2024-03-01" in file
    }

    # The last record duplicates a historical view but still closes the first minute window.
    topic.send(
        record("00:00:05.9", 99), *[record("00:00:06", 40)] * 2, record("00:01:10")
    )
    await_termination(report.start(topic.views()))
    topic.send(record("00:00:07", 99), record("00:02:00", 5), record("00:09:00"))
    await_termination(report.start(topic.views()))
    delete_last_commit(tmp_path / "output" / "checkpoint")
    report.load_history(make_df(spark, "view_archive", history))
    await_termination(report.start(topic.views()))

    assert read_plain_parquet_rows(
        spark, report.table.path, *METRIC_COLUMNS, "streamed_count"
    ) == [
        (utc_datetime("2024-03-01"), 10.0, 1, 0),
        (utc_datetime("00:00"), 30.0, 3, 2),
        (utc_datetime("00:01"), 10.0, 1, 0),
        (utc_datetime("00:02"), 5.0, 1, 1),
    ]
    assert old_files and old_files < set(report.table.read().inputFiles())


@pytest.mark.parametrize(
    ("drop_repeats", "last_minute"), [(False, (30.0, 3)), (True, (35.0, 2))]
)
def test_interrupted_drain_flushes_open_windows_exactly_once(
    spark, topic, job, monkeypatch, drop_repeats, last_minute
):
    job = replace(job, drop_repeats=drop_repeats)
    topic.send(
        record(),
        *[record("00:01:00", 20)] * 2,
        record("00:01:10", 50),
        record("00:01:11", campaign_id=404),
    )
    await_termination(job.start_report(topic.messages()))
    # Simulate an uncommitted duplicate file left by a failed task.
    (committed_file,) = Path(job.report_path).rglob("*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-uncommitted.parquet"))

    with crashing_at_rename(monkeypatch, 2):
        drain_open_minutes(spark, job)
    expected = [
        (utc_datetime("00:00"), 10.0, 1, False),
        (utc_datetime("00:01"), *last_minute, True),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                drain_open_minutes(spark, job).select(*METRIC_COLUMNS, "was_open")
            )
            == expected
        )
    assert read_plain_parquet_rows(spark, job.report_path, *METRIC_COLUMNS) == [
        row[:3] for row in expected
    ]
    with pytest.raises(ValueError, match="drained"):
        job.run(topic.messages())


def test_drain_rejects_stream_with_uncommitted_batch(spark, topic, job):
    topic.send(record())
    await_termination(job.start_report(topic.messages()))
    delete_last_commit(job.report_checkpoint)
    with pytest.raises(UnfinishedBatchError):
        drain_open_minutes(spark, job)


def test_rollup_weights_averages_by_view_count_and_rewrites_only_changed_days(
    spark, tmp_path, monkeypatch
):
    starts = ["03-01 05:00"] * 3 + [
        "03-01 23:59:59",
        "03-02 00:00",
        "03-02 00:59",
        "03-03 00:00",
        "03-03 00:01",
    ]
    views = [view(f"2024-{start}", 50 if "59" in start else 10) for start in starts]
    minute_df = minute_report(
        make_df(spark, "view_archive", views), make_campaigns_df(spark, (None, 1))
    )
    report = retention.write_tiered_report(minute_df, str(tmp_path / "report"))
    file_sets = [set(report.read().inputFiles())]
    retention_periods = (timedelta(days=1), timedelta(days=2))

    with crashing_at_rename(monkeypatch, 2):
        retention.roll_up_old_rows(report, "2024-03-03", *retention_periods)
    for _ in range(2):
        retention.roll_up_old_rows(report, "2024-03-04", *retention_periods)
        file_sets.append(set(report.read().inputFiles()))
    assert read_plain_parquet_rows(
        spark, report.path, "period_start", "grain", "avg_duration", "total_count"
    ) == [
        (utc_datetime("2024-03-01"), "day", 20.0, 4),
        (utc_datetime("2024-03-02"), "hour", 30.0, 2),
        (utc_datetime("2024-03-03 00:00"), "minute", 10.0, 1),
        (utc_datetime("2024-03-03 00:01"), "minute", 10.0, 1),
    ]
    assert file_sets[1] == file_sets[2] and [
        "2024-03-03" in file for file in file_sets[0] & file_sets[1]
    ] == [True]
