"""Tests for the streaming job's output, restart behaviour and failure handling."""

import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, raise_error

from tests.builders import ABSENT, utc_datetime, record
from tests.comparison import collect_sorted_rows
from tests.streams import (
    await_termination,
    delete_last_commit,
    get_state_row_counts,
    count_input_rows,
    read_operator_state,
)
from viewtally.jobs import stored_report
from viewtally.operators.records import FIVE_FIELD_RULES, ValidationRules
from viewtally.plans.messages import stream_quarantine, valid_views
from viewtally.plans.report_streams import stream_plausible_report
from viewtally.schemas import REPORT_COLUMNS
from viewtally.session import session_settings
from viewtally.sources import tables
from viewtally.sources.topics import JsonLinesFolder
from viewtally.streaming import running
from viewtally.streaming.progress import log_progress
from viewtally.streaming.report_job import ReportJob


@pytest.fixture
def job(campaign_csv, tmp_path):
    return ReportJob(campaign_csv, str(tmp_path / "output"))


def read_report_rows(job, spark):
    return collect_sorted_rows(job.read_report(spark).select(*REPORT_COLUMNS))


def read_quarantine_reasons(job, spark):
    return [
        reason
        for (reason,) in collect_sorted_rows(
            spark.read.parquet(job.quarantine_path).select("reason")
        )
    ]


def test_stream_and_batch_outputs_match(spark, topic, job, tmp_path):
    duplicate = record("12:01:00", 30, campaign_id=2)
    topic.send(
        record("12:00:00", 60),
        record("12:00:00", 40),
        duplicate,
        duplicate,
        "",
        record("12:02:10", campaign_id=404),
    )
    expected = [
        ("2024-04-01-12-00", 21, 1, 50.0, 2),
        ("2024-04-01-12-01", 34, 2, 30.0, 2),
    ]

    job.run(topic.messages())
    batch_report, _ = stored_report.rebuild(
        tables.messages(spark, topic.data_dir), job.campaign_csv, f"{tmp_path}/batch"
    )

    assert (
        read_report_rows(job, spark)
        == collect_sorted_rows(batch_report.read().select(*REPORT_COLUMNS))
        == expected
    )
    assert read_quarantine_reasons(job, spark) == ["empty"]
    stream_df, batch_df = (
        spark.read.parquet(path) for path in (job.report_path, batch_report.path)
    )
    assert stream_df.dtypes == batch_df.dtypes and collect_sorted_rows(
        stream_df
    ) == collect_sorted_rows(batch_df)
    assert collect_sorted_rows(stream_df.select("window_start")) == [
        (utc_datetime("12:00"),),
        (utc_datetime("12:01"),),
    ]
    files = Path(job.report_path).rglob("*.parquet")
    assert sorted(str(file.parent.relative_to(job.report_path)) for file in files) == [
        "network_id_part=21/minute_timestamp_part=2024-04-01-12-00",
        "network_id_part=34/minute_timestamp_part=2024-04-01-12-01",
    ]


def test_restart_restores_open_windows_and_drops_late_views(spark, topic, job):
    topic.send(record("00:00:05", 10), record("00:01:09.999999", 20))
    await_termination(job.start_report(topic.messages()))
    assert read_report_rows(job, spark) == []

    topic.send(record("00:00:01", 30), record("00:01:10", 40))
    await_termination(job.start_report(topic.messages()))
    assert read_report_rows(job, spark) == [("2024-04-01-00-00", 21, 1, 20.0, 2)]

    topic.send(record("00:00:59", 500), record("00:01:00", 60), record("00:05:00"))
    resumed_query = await_termination(job.start_report(topic.messages()))
    expected = [
        ("2024-04-01-00-00", 21, 1, 20.0, 2),
        ("2024-04-01-00-01", 21, 1, 40.0, 3),
    ]
    assert (
        count_input_rows(resumed_query),
        get_state_row_counts(resumed_query),
        read_report_rows(job, spark),
    ) == (3, [1], expected)

    idle_query = await_termination(job.start_report(topic.messages()))
    assert (count_input_rows(idle_query), read_report_rows(job, spark)) == (0, expected)


def test_recovers_from_crash_before_commit_without_duplicates(spark, topic, job):
    topic.send(record("00:00:05"), record("00:02:00"), "{")
    job.run(topic.messages())
    for stream in ("report", "quarantine"):
        delete_last_commit(f"{job.output}/checkpoints/{stream}")
    job.run(topic.messages())
    topic.send(record("00:09:00"), "")
    job.run(topic.messages())

    assert read_report_rows(job, spark) == [
        ("2024-04-01-00-00", 21, 1, 10.0, 1),
        ("2024-04-01-00-02", 21, 1, 10.0, 1),
    ]
    assert read_quarantine_reasons(job, spark) == ["empty", "malformed"]


def test_deduplicates_across_restarts_while_window_is_open(spark, topic, job):
    job = replace(job, drop_repeats=True)
    topic.send(record("00:00:01"), record("00:00:01"), record("00:00:55"))
    await_termination(job.start_report(topic.messages()))
    duplicate_in_other_timezone = record(
        "00:00:01", start_timestamp="2024-04-01 02:00:01+02:00"
    )
    topic.send(duplicate_in_other_timezone, record("00:00:01", 40), record("00:03:00"))
    await_termination(job.start_report(topic.messages()))

    assert read_report_rows(job, spark) == [("2024-04-01-00-00", 21, 1, 20.0, 3)]
    # Only the view in the open window stays in state; totals are computed only when a window closes.
    totals_state, dedup_state = (
        read_operator_state(spark, f"{job.output}/checkpoints/report", operator_id)
        for operator_id in (0, 1)
    )
    assert (
        totals_state.count(),
        collect_sorted_rows(dedup_state.select("start_timestamp")),
    ) == (0, [(utc_datetime("00:03"),)])


def test_rocksdb_state_can_be_snapshotted(spark, topic, job):
    # With changelog checkpointing off, each batch writes the snapshot that a long run would write in the background.
    topic.send(record("00:00:05"), record("00:02:00"))
    with session_settings(
        spark,
        {
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
        },
    ):
        await_termination(
            replace(job, drop_repeats=True).start_report(topic.messages())
        )
    assert (
        any(Path(job.output).rglob("*.zip")) and len(read_report_rows(job, spark)) == 1
    )


def test_keep_late_merges_late_views_and_cannot_be_disabled_on_restart(
    spark, topic, job
):
    keep_late_job = replace(job, keep_late=True)
    for payloads in (
        [record("00:00:05", 10), record("00:09:00")],
        [record("00:00:06", 30), "{"],
    ):
        topic.send(*payloads)
        keep_late_job.run(topic.messages())
    assert read_report_rows(keep_late_job, spark) == [
        ("2024-04-01-00-00", 21, 1, 20.0, 2),
        ("2024-04-01-00-09", 21, 1, 10.0, 1),
    ]
    assert read_quarantine_reasons(keep_late_job, spark) == ["malformed"]
    with pytest.raises(ValueError, match="keep_late=True"):
        job.run(topic.messages())


def test_deduplication_uses_partial_aggregation_and_rocksdb_state(topic, job):
    topic.send(*[record()] * 50)
    query = await_termination(
        replace(job, drop_repeats=True).start_report(topic.messages())
    )
    dedup_operator = query.recentProgress[0].stateOperators[-1]
    assert (
        dedup_operator.operatorName == "stateStoreSave"
        and "rocksdbPutCount" in dedup_operator.customMetrics
    )


@pytest.mark.parametrize(
    ("rules", "reported"),
    [(ValidationRules(), 1), (ValidationRules(max_clock_lead=30), 2)],
)
def test_future_timestamp_closes_windows_early_unless_rejected(
    spark, topic, job, rules, reported
):
    job = replace(job, rules=rules)
    topic.send(record("00:00:05"), record("00:30:00"), arrival="00:00:20")
    await_termination(job.start_report(topic.messages()))
    topic.send(record("00:00:30"), record("00:01:10"), arrival="00:01:20")
    await_termination(job.start_report(topic.messages()))
    assert read_report_rows(job, spark) == [("2024-04-01-00-00", 21, 1, 10.0, reported)]


def test_views_with_implausible_timestamps_are_quarantined(spark, topic, job):
    topic.send(record(seconds=-1), record("00:30:00"), record(), arrival="00:00:20")
    stream_plausible_report(spark, topic.data_dir, output=job.output)
    assert read_quarantine_reasons(job, spark) == ["future_start", "reversed_times"]


def test_logs_warning_when_batch_drops_late_views(topic, job, caplog):
    for start in ("00:05:00", "00:00:05"):
        topic.send(record(start))
        query = await_termination(job.start_report(topic.messages()))
    log_progress(query.lastProgress)
    (log_record,) = caplog.records
    assert log_record.levelname == "WARNING" and log_record.getMessage().endswith(
        "00:04:50.000Z state_rows=1 late_groups=1"
    )


def test_logs_each_batch_once_before_termination(topic, job, caplog):
    topic.send(record())
    with caplog.at_level("INFO", "viewtally"):
        await_termination(job.start_report(topic.messages()))
    assert re.findall(r"batch=(\d) messages=(\d)", caplog.text) == [
        ("0", "1"),
        ("1", "0"),
    ]


def test_file_source_reads_each_file_once(spark, job, tmp_path):
    job = replace(job, rules=FIVE_FIELD_RULES)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, start in (("first.log", "00:00:05"), ("second.log", "00:04:00")):
        (input_dir / name).write_text(
            f"{record(start, network_id=ABSENT)}\n{record(banner_id=None)}\n"
        )
        job.run(JsonLinesFolder(str(input_dir)).read(spark, streaming=True))

    assert read_report_rows(job, spark) == [("2024-04-01-00-00", 21, 1, 10.0, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(job.quarantine_path).select("file_name")
    ) == [("first.log",), ("second.log",)]


def test_handles_empty_campaign_list(spark, topic, job):
    Path(job.campaign_csv).write_text("network_id,campaign_id\n")
    topic.send(record("00:00:05"), record("00:02:00"))
    job.run(topic.messages())
    Path(job.campaign_csv).write_text("network_id,campaign_id\n5,1\n")
    topic.send(record("00:09:00"))
    job.run(topic.messages())
    assert read_report_rows(job, spark) == [("2024-04-01-00-02", 5, 1, 10.0, 1)]


def test_quarantine_failure_stops_live_job(spark, topic, job):
    topic.send("{")
    # Only the quarantine stores the key, so only that stream evaluates the failing expression.
    messages = topic.messages().withColumn(
        "msg_key", raise_error(lit("unreadable key")).cast("binary")
    )
    with pytest.raises(StreamingQueryException, match="unreadable key"):
        job.run(messages, live=True)
    assert spark.streams.active == []


def test_report_failure_stops_quarantine_stream(spark, topic, job):
    topic.send(record("00:00:05"), record("00:02:00"))
    Path(job.report_path).mkdir(parents=True)
    Path(job.report_path, "network_id_part=21").write_text(
        "a file in the place of a folder"
    )
    with pytest.raises(StreamingQueryException):
        running.supervise(*job.start(topic.messages(), running.AS_MESSAGES_COME))
    assert spark.streams.active == []


def test_live_report_uses_one_minute_trigger(topic, job, monkeypatch):
    mock_start = Mock()
    monkeypatch.setattr(running, "start", mock_start)
    monkeypatch.setattr(running, "supervise", lambda *queries: None)
    job.run(topic.messages(), live=True)
    triggers = {
        Path(checkpoint).name: trigger
        for (_, _, checkpoint, trigger), _ in mock_start.call_args_list
    }
    assert triggers == {
        "report": {"processingTime": "1 minute"},
        "quarantine": {"processingTime": "0 seconds"},
    }


@pytest.mark.parametrize(
    ("master", "cores", "chosen", "expected"),
    [
        ("local[4]", 4, None, 4),
        ("yarn", 2, None, 200),
        ("yarn", 4000, None, 4000),
        ("yarn", 4000, "16", 16),
    ],
)
def test_state_partition_count_is_not_undersized_during_cluster_startup(
    spark, master, cores, chosen, expected
):
    conf = spark.newSession().conf
    conf.unset("spark.sql.shuffle.partitions")
    if chosen:
        conf.set("spark.sql.shuffle.partitions", chosen)
    session = Mock(
        conf=conf, sparkContext=Mock(master=master, defaultParallelism=cores)
    )
    assert running.get_state_partition_count(session) == expected


@pytest.mark.parametrize("query", [valid_views, stream_quarantine])
def test_resumed_stream_writes_each_message_exactly_once(spark, topic, tmp_path, query):
    for expected in (["first"], ["first", "second"]):
        topic.send(
            record(view_id=expected[-1]), record(view_id=expected[-1], banner_id=None)
        )
        result_df = query(spark, topic.data_dir, str(tmp_path / "output"))
        assert [
            view_id for (view_id,) in collect_sorted_rows(result_df.select("view_id"))
        ] == expected
