"""Tests that job output is unaffected when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.builders import make_df, record, view
from tests.comparison import collect_sorted_rows
from viewtally.jobs import archive, stored_report
from viewtally.operators.records import accepted
from viewtally.sources import tables
from viewtally.streaming.report_job import ReportJob

NUM_VIEWS = 600


@pytest.fixture
def unreliable(topic, tmp_path):
    """Populate the topic and yield a transform that fails a task's first attempt on the last message."""
    payloads = [
        payload for i in range(NUM_VIEWS) for payload in (record(view_id=f"v{i}"), "{")
    ]
    topic.send(*payloads, record("00:05:00", campaign_id=404))
    last_offset = len(payloads)
    failure_marker = tmp_path / "a task failed"

    @udf("boolean")
    def fail_first_attempt(offset):
        if offset == last_offset and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("a failure that is made up for the test")
        return True

    yield lambda messages: messages.filter(fail_first_attempt("msg_offset"))
    assert failure_marker.exists()


def test_streaming_job_recovers_from_task_failure(
    spark, topic, unreliable, campaign_csv, tmp_path
):
    job = ReportJob(campaign_csv, str(tmp_path / "output"))
    job.run(unreliable(topic.messages()))
    assert collect_sorted_rows(job.read_report(spark).select("total_count")) == [
        (NUM_VIEWS,)
    ]
    assert spark.read.parquet(job.quarantine_path).count() == NUM_VIEWS


def test_batch_job_recovers_from_task_failure(
    spark, topic, unreliable, campaign_csv, tmp_path
):
    messages = unreliable(tables.messages(spark, topic.data_dir))
    report, quarantine = stored_report.rebuild(
        messages, campaign_csv, str(tmp_path / "output")
    )
    assert (
        collect_sorted_rows(report.read().select("total_count")),
        quarantine.read().count(),
    ) == ([(NUM_VIEWS,)], NUM_VIEWS)


def test_archive_upsert_recovers_from_task_failure(spark, topic, unreliable, tmp_path):
    table = archive.write_archive(
        make_df(spark, "view_archive", [view(view_id="v0")]), str(tmp_path / "archive")
    )
    archive.upsert(table, accepted(unreliable(tables.messages(spark, topic.data_dir))))
    assert collect_sorted_rows(table.read().groupBy("merge_action").count()) == [
        ("inserted", NUM_VIEWS),
        ("updated", 1),
    ]
