"""Batch jobs that build the minute report and query, correct and compact the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, when

from viewtally.functions.times import MINUTE, period_index, utc_date
from viewtally.jobs import archive, stored_report
from viewtally.operators import report
from viewtally.operators.lateness import LATENESS_SECONDS
from viewtally.operators.records import decode_typed
from viewtally.plans.shared_sql import (
    ARCHIVE_CTE,
    EDITED_CAMPAIGNS_CTE,
    LINES_CTE,
    CAMPAIGNS_CTE,
    MESSAGES_CTE,
    attributed_views_sql,
    minute_report_sql,
)
from viewtally.schemas import (
    REPORT_COLUMNS,
    REPORT_PARTITIONS,
    REPORTED_FIELDS,
    VIEW_FIELDS,
)
from viewtally.sources import tables
from viewtally.sources.campaign_csv import export_campaign_csv
from viewtally.sources.stored_table import ChangeId, StoredTable
from viewtally.workspace import checkpoint_aggregate, make_unique_path

_CREDITED = attributed_views_sql("valid_messages")


def minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minute report for the entire stored topic without writing it."""
    return report.minute_report(
        tables.topic_views(spark, data_dir), tables.campaigns(spark, data_dir)
    )


MINUTE_REPORT_SQL = f"WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE} {minute_report_sql(_CREDITED, ', min(start_minute) AS window_start')}"


def corrected_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report with resent views deduplicated, including those with a corrected end timestamp."""
    return report.corrected_report(
        tables.topic_views(spark, data_dir), tables.campaigns(spark, data_dir)
    )


CORRECTED_MINUTE_REPORT_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE},
final_views AS (
    SELECT *, count(*) OVER same_view - 1 AS resends FROM valid_messages
    WINDOW same_view AS (PARTITION BY view_id, start_timestamp, banner_id, campaign_id, network_id)
    QUALIFY row_number() OVER (same_view ORDER BY end_timestamp DESC) = 1)
{minute_report_sql(attributed_views_sql("final_views"), ", sum(resends)::BIGINT AS resent_count")}"""


def batch_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the report and quarantine tables from the stored topic, including late views and open windows."""
    campaign_csv = export_campaign_csv(tables.campaign_cells(spark, data_dir))
    output = output or make_unique_path(spark, "batch-report")
    report_table, _ = stored_report.rebuild(
        tables.messages(spark, data_dir), campaign_csv, output
    )
    return report_table.read().select(*REPORT_COLUMNS, "window_start")


BATCH_REPORT_JOB_SQL = MINUTE_REPORT_SQL


def json_lines_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report from unvalidated producer logs, using each view's own ``network_id``."""
    return report.claimed_network_report(
        decode_typed(tables.log_lines(spark, data_dir)),
        tables.campaigns(spark, data_dir),
    )


JSON_LINES_BATCH_REPORT_SQL = f"""
WITH {LINES_CTE}, {CAMPAIGNS_CTE},
matched AS (SELECT lines.* FROM lines JOIN listed USING (campaign_id) WHERE start_timestamp IS NOT NULL)
{minute_report_sql("matched")}"""


def report_partition_lookup(
    spark: SparkSession,
    data_dir: str,
    network_id: int | None = 21,
    from_minute: str = "2024-04-01-00-30",
    until_minute: str = "2024-04-01-01-00",
) -> DataFrame:
    """Write the full report, then read only the partitions for one network and minute range."""
    table = _stored(minute_report(spark, data_dir))
    range_df = stored_report.read_minute_range(
        spark, table.path, network_id, from_minute, until_minute
    )
    return range_df.select(*REPORT_COLUMNS, *REPORT_PARTITIONS)


REPORT_PARTITION_LOOKUP_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT *, network_id AS network_id_part, minute_timestamp AS minute_timestamp_part FROM ({minute_report_sql(_CREDITED)})
WHERE network_id = 21 AND minute_timestamp >= '2024-04-01-00-30' AND minute_timestamp < '2024-04-01-01-00'"""


def report_late_merge(
    spark: SparkSession, data_dir: str, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Write the report for on-time views, then merge late-arriving views into it."""
    deadline = timestamp_seconds(
        (period_index("start_timestamp", MINUTE) + 1) * MINUTE + lateness_seconds
    )
    views_df = tables.topic_views(spark, data_dir).withColumn(
        "is_late", col("msg_timestamp") > deadline
    )
    totals_df = checkpoint_aggregate(
        report.window_totals(views_df, ("campaign_id", "is_late"))
    )
    campaigns_df = tables.campaigns(spark, data_dir)

    table = _stored(
        report.minute_report_from_totals(
            totals_df.filter(~col("is_late")), campaigns_df
        ),
        hourly_folders=True,
    )
    stored_report.merge_late_views(
        table, totals_df.filter("is_late"), campaigns_df, ChangeId("late views")
    )

    late_count = col("late_count")
    merge_action = (
        when(late_count == 0, "kept")
        .when(late_count == col("total_count"), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *REPORT_COLUMNS, late_count, merge_action.alias("merge_action")
    )


_LATE_COUNT = ", count(*) FILTER (msg_timestamp > start_minute + INTERVAL 70 SECOND) AS late_count"
REPORT_LATE_MERGE_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT *, CASE late_count WHEN 0 THEN 'kept' WHEN total_count THEN 'inserted' ELSE 'updated' END AS merge_action
FROM ({minute_report_sql(_CREDITED, _LATE_COUNT)})"""


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report with current campaigns, then restate it for the change log's moves, inserts and deletes."""
    totals_df = checkpoint_aggregate(
        report.window_totals(tables.topic_views(spark, data_dir))
    )
    campaigns_df = tables.campaigns(spark, data_dir)
    table = _stored(report.minute_report_from_totals(totals_df, campaigns_df))
    stored_report.restate(
        table, totals_df, campaigns_df, tables.campaign_edits(spark, data_dir)
    )
    return table.read().select(*REPORT_COLUMNS)


REPORT_RESTATEMENT_SQL = f"WITH {MESSAGES_CTE}, {EDITED_CAMPAIGNS_CTE} {minute_report_sql(attributed_views_sql('valid_messages', 'edited_list'))}"


def report_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report partitioned by minute, then compact it into a few files per network and day."""
    minute_table = _stored(minute_report(spark, data_dir))
    return stored_report.compact(
        minute_table.read(), output or make_unique_path(spark, "compacted-report")
    ).read()


REPORT_COMPACTION_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE} {minute_report_sql(_CREDITED, ", min(start_minute)::DATE AS report_date")}"""


def outage_backfill_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report backfilled from producer logs, without double-counting views present in both sources."""
    source_dfs = tables.topic_views(spark, data_dir), tables.logged_views(
        spark, data_dir
    )
    output = output or make_unique_path(spark, "report")
    backfilled_table = stored_report.backfill(
        *source_dfs, tables.campaigns(spark, data_dir), output, hourly_folders=True
    )
    return backfilled_table.read().select(*REPORT_COLUMNS, "backfilled_count")


OUTAGE_BACKFILL_REPORT_SQL = f"""
WITH {MESSAGES_CTE}, {LINES_CTE}, {CAMPAIGNS_CTE},
completed AS (
    FROM valid_messages
    UNION ALL BY NAME
    FROM valid_lines ANTI JOIN valid_messages USING (view_id)
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY file_name, line_no) = 1)
{minute_report_sql(attributed_views_sql("completed"), ", count(file_name) AS backfilled_count")}"""


def hourly_report_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive's minute report partitioned by day, then roll that table up into an hourly table."""
    output = output or make_unique_path(spark, "hourly-report")
    minute_table = StoredTable(spark, f"{output}/minutes", ["report_date"])
    views_df = tables.archive(spark, data_dir).dropna(subset=REPORTED_FIELDS)
    minute_report_df = report.minute_report(views_df, tables.campaigns(spark, data_dir))
    minute_table.replace(
        minute_report_df.withColumn("report_date", utc_date("window_start"))
    )
    return (
        stored_report.roll_up(minute_table.read(), f"{output}/hours")
        .read()
        .drop("report_date")
    )


HOURLY_REPORT_ROLLUP_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE},
minutes AS (
    SELECT date_trunc('minute', start_timestamp) AS start_minute, network_id, campaign_id,
           count(*) AS n, sum(duration) AS total
    FROM {attributed_views_sql("archive")} WHERE view_id IS NOT NULL AND duration IS NOT NULL GROUP BY ALL)
SELECT date_trunc('hour', start_minute) AS hour_start, network_id, campaign_id, sum(n)::BIGINT AS total_count,
       sum(total) / sum(n) AS avg_duration, count(*) AS active_minutes, max(n) AS peak_minute_count
FROM minutes GROUP BY ALL"""


def archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive, then upsert topic views on ``view_id`` so resent and corrected views replace old rows."""
    table = archive.write_archive(
        tables.archive(spark, data_dir), output or make_unique_path(spark, "archive")
    )
    archive.upsert(table, tables.topic_views(spark, data_dir))
    return table.read().select(*VIEW_FIELDS, "merge_action")


ARCHIVE_UPSERT_SQL = f"""
WITH {MESSAGES_CTE}, {ARCHIVE_CTE},
latest AS (
    FROM valid_messages
    QUALIFY row_number() OVER (
        PARTITION BY view_id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT {", ".join(VIEW_FIELDS)}, if(view_id IN (SELECT view_id FROM archive), 'updated', 'inserted') AS merge_action
FROM latest
UNION ALL
SELECT {", ".join(VIEW_FIELDS)}, 'kept' FROM archive ANTI JOIN latest USING (view_id)"""


def _stored(report_df: DataFrame, hourly_folders: bool = False) -> StoredTable:
    return stored_report.overwrite_report(
        report_df, make_unique_path(report_df.sparkSession, "report"), hourly_folders
    )
