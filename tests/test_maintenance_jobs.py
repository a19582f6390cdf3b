"""Tests that maintenance jobs rewrite only affected partitions, are idempotent and recover from crashes."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    ABSENT,
    utc_datetime,
    make_campaigns_df,
    make_df,
    record,
    view,
)
from tests.comparison import read_plain_parquet_rows, collect_sorted_rows
from tests.crashes import SimulatedCrash
from viewtally.jobs import archive, quarantine, stored_report
from viewtally.operators.records import rejected
from viewtally.operators.report import minute_report, window_totals
from viewtally.plans.stored_reports import outage_backfill_report
from viewtally.schemas import REPORT_COLUMNS, REPORT_PARTITIONS, VIEW_FIELDS
from viewtally.sources import tables
from viewtally.sources.folders import Folder
from viewtally.sources.stored_table import ChangeId, StoredTable


def crash(*_):
    raise SimulatedCrash


@pytest.fixture
def campaigns(spark):
    return make_campaigns_df(spark, (21, 1), (21, 2), (None, 3))


@pytest.fixture
def views(spark):
    view_specs = [
        ("00:00:00", 1),
        ("00:00:00", 2),
        ("00:01:00", 1),
        ("00:02:00", 2),
        ("00:00:00", 3),
        ("00:00:00", 4),
    ]
    return make_df(
        spark,
        "view_archive",
        [view(start, campaign_id=campaign_id) for start, campaign_id in view_specs],
    )


@pytest.fixture
def report(views, campaigns, tmp_path):
    return stored_report.overwrite_report(
        minute_report(views, campaigns), str(tmp_path / "report")
    )


def get_partition_values(files) -> list[tuple]:
    return sorted(
        tuple(segment.partition("=")[2][-5:] for segment in Path(file).parts[-3:-1])
        for file in files
    )


def test_rebuild_overwrites_report_and_rejects(spark, topic, campaign_csv, tmp_path):
    for sent_count in (1, 2):
        topic.send(record(), "{")
        report, rejects = stored_report.rebuild(
            tables.messages(spark, topic.data_dir), campaign_csv, str(tmp_path)
        )
        assert read_plain_parquet_rows(spark, report.path, "total_count") == [
            (sent_count,)
        ]
        assert (
            read_plain_parquet_rows(spark, rejects.path, "reason")
            == [("malformed",)] * sent_count
        )


def test_rebuild_deduplicates_views_but_not_rejects(
    spark, topic, campaign_csv, tmp_path
):
    topic.send(*[record(), "{"] * 2)
    payloads_df = tables.messages(spark, topic.data_dir).select("value")
    report, rejects = stored_report.rebuild(
        payloads_df, campaign_csv, str(tmp_path), drop_repeats=True
    )
    assert (
        collect_sorted_rows(report.read().select("total_count")),
        rejects.read().count(),
    ) == ([(1,)], 2)


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        outage_backfill_report(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(outage_backfill_report(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )


def test_read_minute_range_prunes_partitions(spark, report):
    result_df = stored_report.read_minute_range(
        spark, report.path, 21, "2024-04-01-00-01", "2024-04-01-00-02"
    )
    assert get_partition_values(result_df.inputFiles()) == [("21", "00-01")]
    assert collect_sorted_rows(
        stored_report.read_minute_range(
            spark, report.path, None, "2024", "2025"
        ).select("campaign_id")
    ) == [(3,)]
    assert stored_report.read_minute_range(
        spark, report.path, 99, "2024", "2025"
    ).isEmpty()


def test_late_views_are_merged_once_per_change_id(spark, report, campaigns):
    files_before = set(report.read().inputFiles())
    late_views_df = make_df(
        spark, "view_archive", [view("00:00:30", 40, campaign_id=3)] * 2
    )
    for change_id, expected in [
        ("monday", (30.0, 3, 2)),
        ("monday", (30.0, 3, 2)),
        ("tuesday", (34.0, 5, 4)),
    ]:
        stored_report.merge_late_views(
            report, window_totals(late_views_df), campaigns, ChangeId(change_id)
        )
        merged_df = (
            report.read()
            .filter("campaign_id = 3")
            .select("avg_duration", "total_count", "late_count")
        )
        assert collect_sorted_rows(merged_df) == [expected]
    assert read_plain_parquet_rows(spark, report.path, "late_count") == [(0,)] * 4 + [
        (4,)
    ]
    assert get_partition_values(files_before & set(report.read().inputFiles())) == [
        ("21", "00-00"),
        ("21", "00-01"),
        ("21", "00-02"),
    ]


def test_merge_preserves_stored_report_columns(spark, views, campaigns, tmp_path):
    report_df = minute_report(views, campaigns).selectExpr(
        "*", "total_count AS backfilled_count"
    )
    report = stored_report.overwrite_report(report_df, str(tmp_path / "report"))
    late_views_df = make_df(spark, "view_archive", [view("00:01:30"), view("00:07:00")])
    stored_report.merge_late_views(
        report, window_totals(late_views_df), campaigns, ChangeId("monday")
    )

    counts_df = (
        report.read().groupBy().sum("total_count", "backfilled_count", "late_count")
    )
    hourly_df = stored_report.roll_up(report.read(), str(tmp_path / "hours")).read()
    assert collect_sorted_rows(counts_df) == [(7, 5, 2)]
    assert collect_sorted_rows(hourly_df.groupBy("hour_start").sum("total_count")) == [
        (utc_datetime("00:00"), 7)
    ]


def test_hourly_partitioning_is_preserved_by_merge_and_supports_range_reads(
    spark, views, campaigns, tmp_path
):
    report = stored_report.overwrite_report(
        minute_report(views, campaigns), str(tmp_path), hourly_folders=True
    )
    late_views_df = make_df(spark, "view_archive", [view("00:01:30"), view("02:00:00")])
    stored_report.merge_late_views(
        report, window_totals(late_views_df), campaigns, ChangeId("monday")
    )
    partitions = set(collect_sorted_rows(report.read().select(*REPORT_PARTITIONS)))
    assert partitions == {
        (21, "2024-04-01-00"),
        (21, "2024-04-01-02"),
        (None, "2024-04-01-00"),
    }

    result_df = stored_report.read_minute_range(
        spark, report.path, 21, "2024-04-01-00-01", "2024-04-01-00-02"
    )
    assert collect_sorted_rows(result_df.select(*REPORT_COLUMNS)) == [
        ("2024-04-01-00-01", 21, 1, 10.0, 2)
    ]
    assert len(result_df.inputFiles()) == 1


def test_restatement_applies_campaign_changes_only_to_affected_partitions(
    spark, report, views, campaigns
):
    now = utc_datetime("00:00")
    updates = [
        (1, now, 2, 34, None, False),
        (2, now, 3, None, None, True),
        (3, now, 4, 34, None, False),
    ]
    files_before = set(report.read().inputFiles())
    for _ in range(2):
        stored_report.restate(
            report,
            window_totals(views),
            campaigns,
            make_df(spark, "campaign_updates", updates),
        )
        assert [
            (row[0][-2:], *row[1:3])
            for row in collect_sorted_rows(report.read().select(*REPORT_COLUMNS))
        ] == [
            ("00", 21, 1),
            ("00", 34, 2),
            ("00", 34, 4),
            ("01", 21, 1),
            ("02", 34, 2),
        ]
    assert get_partition_values(files_before & set(report.read().inputFiles())) == [
        ("21", "00-01")
    ]


@pytest.mark.parametrize("cause", ["late merge", "expired messages"])
def test_restatement_raises_without_writing_if_views_would_be_lost(
    spark, report, views, campaigns, cause
):
    if cause == "late merge":
        stored_report.merge_late_views(
            report, window_totals(views), campaigns, ChangeId("monday")
        )
    else:
        views = views.filter("minute(start_timestamp) > 0")
    files_before = report.read().inputFiles()
    updates_df = make_df(
        spark, "campaign_updates", [(1, utc_datetime("00:00"), 2, 34, "", False)]
    )
    with pytest.raises(stored_report.RestatementError):
        stored_report.restate(report, window_totals(views), campaigns, updates_df)
    assert report.read().inputFiles() == files_before


def test_compaction_writes_one_file_per_network_and_day_after_crash(
    report, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish_text", crash)
        stored_report.compact(report.read(), str(tmp_path / "compacted"))

    compacted_df = stored_report.compact(
        report.read(), str(tmp_path / "compacted")
    ).read()
    assert collect_sorted_rows(
        compacted_df.select(*REPORT_COLUMNS)
    ) == collect_sorted_rows(report.read().select(*REPORT_COLUMNS))
    assert len(compacted_df.inputFiles()) == 2


@pytest.mark.parametrize("job", [stored_report.compact, stored_report.roll_up])
def test_incremental_run_recomputes_only_recent_days(spark, campaigns, tmp_path, job):
    for start_dates, since, expected in [
        (["2024-03-30", "2024-03-31", "2024-04-01"], None, [(30, 1), (31, 1), (1, 1)]),
        (["2024-03-30", "2024-03-31"] * 2, date(2024, 3, 31), [(30, 1), (31, 2)]),
    ]:
        report_df = minute_report(
            make_df(spark, "view_archive", map(view, start_dates)), campaigns
        )
        derived_table = job(
            stored_report.overwrite_report(report_df, str(tmp_path / "report")).read(),
            str(tmp_path / "derived"),
            since,
        )
        counts = collect_sorted_rows(
            derived_table.read().select("report_date", "total_count")
        )
        assert [(report_date.day, count) for report_date, count in counts] == expected


def test_compaction_with_missing_partition_is_not_committed(
    spark, report, tmp_path, monkeypatch
):
    report_df = report.read()
    original_write = StoredTable._write_files
    with monkeypatch.context() as patch, pytest.raises(stored_report.CompactionError):
        patch.setattr(
            StoredTable,
            "_write_files",
            lambda table, df, folder: original_write(table, df.dropna(), folder),
        )
        stored_report.compact(report_df, str(tmp_path / "compacted"))
    assert not StoredTable(spark, tmp_path / "compacted").exists()


def test_archive_upsert_is_crash_safe_and_idempotent(
    spark, topic, tmp_path, monkeypatch
):
    unchanged_rows = [
        view("2024-03-01", view_id="untouched"),
        view("2024-03-02", view_id=None),
    ]
    stale_rows = [
        view("2024-03-02"),
        view("2024-03-03"),
        ("v", None, None, None, None, None),
    ]
    table = archive.write_archive(
        make_df(spark, "view_archive", unchanged_rows + stale_rows),
        str(tmp_path / "archive"),
    )
    untouched_files = {
        file for file in table.read().inputFiles() if "2024-03-01" in file
    }
    topic.send(record(seconds=1), record(seconds=2), record(view_id="new"))
    updates_df = tables.topic_views(spark, topic.data_dir)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish_text", crash)
        archive.upsert(table, updates_df)
    assert table.read().count() == 5

    inserted_row = (*view(view_id="new"), "inserted")
    updated_row = (*view(seconds=2), "updated")
    expected = [
        (*unchanged_rows[1], "kept"),
        inserted_row,
        (*unchanged_rows[0], "kept"),
        updated_row,
    ]
    files_per_run = []
    for _ in range(2):
        archive.upsert(table, updates_df)
        assert (
            collect_sorted_rows(table.read().select(*VIEW_FIELDS, "merge_action"))
            == expected
        )
        files_per_run.append(set(table.read().inputFiles()))
    assert untouched_files and untouched_files < files_per_run[0] == files_per_run[1]


def test_quarantine_replay_is_crash_safe_and_idempotent(
    spark, topic, campaigns, tmp_path, monkeypatch
):
    topic.send(record(campaign_id="02", network_id=ABSENT))
    topic.send(record(campaign_id=3, network_id=None), record(banner_id="-7"))
    rejects = StoredTable(spark, tmp_path / "rejects")
    recovered = StoredTable(spark, tmp_path / "recovered")
    rejects.replace(rejected(tables.messages(spark, topic.data_dir)))
    unrecoverable_rows = (
        rejects.read().filter("msg_offset > 0").orderBy("msg_offset").collect()
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(rejects, "replace", crash)
        quarantine.replay(rejects, recovered, campaigns)
    for _ in range(2):
        quarantine.replay(rejects, recovered, campaigns)
        assert collect_sorted_rows(recovered.read()) == [
            (0, 0, *view(campaign_id=2), True, True)
        ]
        assert rejects.read().orderBy("msg_offset").collect() == unrecoverable_rows
