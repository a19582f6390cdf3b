import logging

import pytest

from tests.builders import (
    ABSENT,
    append_rows,
    utc_datetime,
    record,
    make_topic_rows,
    view,
    write_tables,
)
from tests.comparison import collect_sorted_rows
from viewtally.cli import main
from viewtally.plans.catalog import QUERIES
from viewtally.schemas import REPORT_COLUMNS, VIEW_FIELDS, VIEW_SCHEMA


def run(command: str) -> None:
    main(command.split())


@pytest.fixture(autouse=True)
def log_level_put_back():
    yield
    logging.getLogger("viewtally").setLevel(logging.NOTSET)


@pytest.fixture
def source(topic):
    return f"--stored-topic {topic.data_dir}/view_log.parquet"


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda subdir, *columns: collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{subdir}").select(*columns)
    )


@pytest.mark.parametrize(
    ("job", "topic", "minutes"),
    [
        ("stream", "--json-lines", 2),
        ("stream --hourly-folders", "--json-lines", 2),
        ("batch", "--message-folder", 3),
    ],
)
def test_publish_report_lookup_compact_and_rollup_end_to_end(
    spark, tmp_path, campaign_csv, job, topic, minutes
):
    data_dir = write_tables(
        tmp_path,
        view_archive=[view("00:00:00"), view("00:01:00", 30), view("00:09:00")],
    )
    topic = f"{topic} {tmp_path}/topic --five-fields"
    report_args = f"--report {tmp_path}/job/report"

    run(f"publish --views {data_dir}/view_archive.parquet {topic}")
    run(f"{job} {topic} --campaigns {campaign_csv} --output {tmp_path}/job")
    filter_args = (
        "--network 21 --from-minute 2024-04-01-00-01 --until-minute 2024-04-01-00-09"
    )
    run(f"lookup {report_args} {filter_args} --output {tmp_path}/found")
    run(f"compact {report_args} --output {tmp_path}/compacted")
    run(f"roll-up {report_args} --output {tmp_path}/hours")

    lookup_df = spark.read.parquet(f"{tmp_path}/found").select(*REPORT_COLUMNS)
    assert collect_sorted_rows(lookup_df) == [("2024-04-01-00-01", 21, 1, 30.0, 1)]
    assert spark.read.parquet(f"{tmp_path}/compacted").count() == minutes
    hourly_df = spark.read.parquet(f"{tmp_path}/hours").select(
        "hour_start", "active_minutes"
    )
    assert collect_sorted_rows(hourly_df) == [(utc_datetime("00:00"), minutes)]


@pytest.mark.parametrize("job", ["batch", "stream --keep-late"])
def test_restated_report_merges_late_files_idempotently(
    topic, source, tmp_path, campaign_csv, rows_in, job
):
    topic.send(record(seconds=10), record(campaign_id=2))
    edits_dir = write_tables(
        tmp_path / "journal",
        campaign_updates=[(1, utc_datetime("00:00"), 2, 55, "Moved", False)],
    )
    campaign_args = (
        f"--campaigns {campaign_csv} --edits {edits_dir}/campaign_updates.parquet"
    )
    (tmp_path / "late.log").write_text(record(seconds=30))

    run(f"{job} {source} --campaigns {campaign_csv} --output {tmp_path}/job")
    run(f"restate {source} {campaign_args} --report {tmp_path}/job/report")
    run(f"edit-campaigns {campaign_args} --output {tmp_path}/edited")
    for _ in range(2):
        late_args = f"--json-lines {tmp_path}/late.log --name monday"
        run(
            f"merge-late {late_args} --campaigns {tmp_path}/edited --report {tmp_path}/job/report"
        )

    expected = [
        ("2024-04-01-00-00", 21, 1, 20.0, 2),
        ("2024-04-01-00-00", 55, 2, 10.0, 1),
    ]
    assert rows_in("job/report", *REPORT_COLUMNS) == expected


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_batch_and_stream_jobs_support_deduplication(
    topic, source, tmp_path, campaign_csv, rows_in, job
):
    topic.send(
        record(),
        record(),
        record(view_id="other"),
        record(seconds=40),
        record("00:05:00", campaign_id=404),
    )
    run(
        f"{job} {source} --drop-repeats --campaigns {campaign_csv} --output {tmp_path}/job"
    )
    assert rows_in("job/report", "avg_duration", "total_count") == [(20.0, 3)]


@pytest.fixture
def move_and_add(tmp_path, campaign_csv):
    edits = [
        (1, utc_datetime("00:00"), 1, 55, "Moved", False),
        (2, utc_datetime("00:00"), 404, 56, "Added", False),
    ]
    edits_dir = write_tables(tmp_path / "journal", campaign_updates=edits)
    return f"--campaigns {campaign_csv} --edits {edits_dir}/campaign_updates.parquet --report {tmp_path}/job/report"


def test_restate_does_not_reintroduce_duplicates(
    topic, source, tmp_path, campaign_csv, rows_in, move_and_add
):
    topic.send(*[record(), record(campaign_id=404)] * 2)
    run(
        f"batch {source} --drop-repeats --campaigns {campaign_csv} --output {tmp_path}/job"
    )
    run(f"restate {source} {move_and_add}")
    assert rows_in("job/report", "network_id", "total_count") == [(55, 1), (56, 1)]


def test_restating_backfilled_report_requires_logs(
    topic, source, tmp_path, campaign_csv, rows_in, move_and_add
):
    topic.send(record())
    (tmp_path / "sender.log").write_text(
        f"{record(view_id='lost')}\n{record(view_id='unlisted', campaign_id=404)}"
    )
    run(
        f"backfill {source} --logs {tmp_path}/sender.log --campaigns {campaign_csv} --output {tmp_path}/job/report"
    )
    with pytest.raises(SystemExit):
        run(f"restate {source} {move_and_add}")
    run(f"restate {source} --logs {tmp_path}/sender.log {move_and_add}")
    assert rows_in("job/report", "network_id", "total_count", "backfilled_count") == [
        (55, 2, 1),
        (56, 1, 1),
    ]


def test_captured_topic_can_be_audited_for_offset_gaps(
    spark, topic, source, tmp_path, rows_in
):
    for offset in (3, 7):
        append_rows(
            topic.data_dir,
            "view_log",
            make_topic_rows(("00:00:00", record()), first_offset=offset),
        )
        run(f"capture {source} --data {tmp_path}/copy")
    run(f"query offset_gaps --data {tmp_path}/copy --output {tmp_path}/gaps")
    assert (
        rows_in("gaps", "*")
        == collect_sorted_rows(QUERIES["offset_gaps"](spark, topic.data_dir))
        != []
    )


def test_captured_late_views_are_merged_once(
    topic, source, tmp_path, campaign_csv, rows_in
):
    job_args = f"--campaigns {campaign_csv} --output {tmp_path}/job"
    for payloads in ([record(seconds=10), record("00:05:00")], [record(seconds=30)]):
        topic.send(*payloads)
        run(f"stream {source} --capture-late {job_args}")
    for _ in range(2):
        run(f"merge-captured {job_args}")
    assert rows_in("job/report", "avg_duration", "total_count", "late_count") == [
        (20.0, 2, 1)
    ]


def test_drained_report_merges_released_views_once_and_rolls_up(
    topic, source, tmp_path, campaign_csv, rows_in
):
    job_args = f"--campaigns {campaign_csv} --output {tmp_path}/job"
    report_args = f"--report {tmp_path}/job/report"
    topic.send(record(), record(campaign_id=404))
    (tmp_path / "longer.csv").write_text("campaign_id,network_id\n1,21\n404,56\n")
    for command in (f"stream {source}", f"park {source}", "drain"):
        run(f"{command} {job_args}")
    for _ in range(2):
        run(
            f"release --parked {tmp_path}/job --campaigns {tmp_path}/longer.csv {report_args}"
        )
    run(f"age {report_args} --table {tmp_path}/aged --as-of 2024-05-01")
    assert rows_in("aged", "grain", "network_id", "total_count") == [
        ("day", 21, 1),
        ("day", 56, 1),
    ]


def test_handover_is_idempotent(topic, source, tmp_path, campaign_csv, rows_in):
    archive_path = (
        f"{write_tables(tmp_path / 'past', view_archive=[view()])}/view_archive.parquet"
    )
    topic.send(record(), record(view_id="new"), record("00:05:00"))
    for _ in range(2):
        run(
            f"handover {source} --archive {archive_path} --campaigns {campaign_csv} --output {tmp_path}/job"
        )
    assert rows_in("job/report", "total_count", "streamed_count") == [(2, 1)]


def test_backfill_uses_first_log_line_per_missing_view(
    topic, source, tmp_path, campaign_csv, rows_in
):
    topic.send(record(seconds=10))
    lines = [
        record(seconds=99),
        record(seconds=50, view_id="lost"),
        record(seconds=20, view_id="lost"),
    ]
    (tmp_path / "sender.log").write_text("\n".join(lines))
    run(
        f"backfill {source} --logs {tmp_path}/sender.log --campaigns {campaign_csv} --output {tmp_path}/report"
    )
    assert rows_in("report", "avg_duration", "total_count", "backfilled_count") == [
        (30.0, 2, 1)
    ]


@pytest.mark.parametrize(("job", "left"), [("batch", 1), ("stream", 2)])
def test_quarantine_recovery_is_idempotent(
    topic, source, tmp_path, campaign_csv, rows_in, job, left
):
    topic.send(record(network_id=ABSENT), "{")
    run(f"{job} {source} --campaigns {campaign_csv} --output {tmp_path}/job")
    for _ in range(2):
        run(
            f"recover --quarantine {tmp_path}/job/quarantine --campaigns {campaign_csv} --output {tmp_path}/recovered"
        )
    assert rows_in("recovered", *VIEW_FIELDS) == [view()]
    assert len(rows_in("job/quarantine", "reason")) == left


def test_archive_upserts_views_and_lists_superseded_versions(
    spark, topic, source, tmp_path, rows_in, capsys
):
    for seconds, action in [(1, "inserted"), (2, "updated")]:
        topic.send(record(seconds=seconds))
        run(f"archive {source} --output {tmp_path}/archive")
        assert rows_in("archive", *VIEW_FIELDS, "merge_action") == [
            (*view(seconds=seconds), action)
        ]
    run(f"superseded --table {tmp_path}/archive")
    superseded_paths = capsys.readouterr().out.splitlines()
    reader = spark.read.schema(VIEW_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert [
        collect_sorted_rows(reader.parquet(path).dropna()) for path in superseded_paths
    ] == [[], [], [view(seconds=1)]]


def test_reject_rate_and_silence_alerts_respect_validation_flags(
    topic, source, tmp_path, rows_in
):
    topic.send(record(network_id=ABSENT), record(seconds=-5), arrival="00:00:30")
    topic.send(record(campaign_id=2), arrival="00:09:00")
    run(f"alerts {source} --five-fields --reject-reversed --output {tmp_path}/alerts")
    assert rows_in("alerts/reject_rates/table", "reject_count", "top_reason") == [
        (1, "reversed_times")
    ]
    assert rows_in("alerts/silences/alerts", "campaign_id", "silent_since") == [
        (1, utc_datetime("00:00:30"))
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("archive --json-lines inbox --output out", "arrival times"),
        (
            "stream --json-lines inbox --campaigns list.csv --output out --keep-late --drop-repeats",
            "minutes close",
        ),
        (
            "merge-late --json-lines inbox --campaigns list.csv --report nowhere --name monday",
            "can be corrected",
        ),
    ],
)
def test_incompatible_options_are_rejected(spark, capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err


def test_max_clock_lead_requires_source_with_arrival_times(capsys):
    with pytest.raises(SystemExit):
        run(
            "stream --json-lines inbox --campaigns campaigns.csv --output out --max-clock-lead 30"
        )
    assert "arrival times" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, capsys):
    run("list")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run(f"query duration_range_audit --data {awkward_dir}")
    assert "too_long_count" in capsys.readouterr().out
