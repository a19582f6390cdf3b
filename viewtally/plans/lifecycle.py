"""Report job lifecycle: cutover, capture of late and unmatched views, restart recovery, retention and final drain."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, zeroifnull

from viewtally.functions.times import timestamp_literal, period_index, period_start
from viewtally.jobs import retention
from viewtally.jobs.final_drain import drain_open_minutes
from viewtally.operators.campaign_edits import apply_edits
from viewtally.operators.maintenance import POSITION_COLUMNS
from viewtally.operators.report import minute_report
from viewtally.plans.report_streams import DELIVERY_SECONDS, HANDOVER
from viewtally.plans.shared_sql import (
    ARCHIVE_CTE,
    EDITED_CAMPAIGNS_CTE,
    CAMPAIGNS_CTE,
    MESSAGES_CTE,
    attributed_views_sql,
    is_closed_sql,
    minute_report_sql,
    epoch_seconds_sql,
)
from viewtally.schemas import FIVE_FIELDS, REPORT_COLUMNS, REPORTED_FIELDS, VIEW_FIELDS
from viewtally.sources import tables
from viewtally.sources.campaign_csv import export_campaign_csv
from viewtally.sources.replay import Replay
from viewtally.sources.topics import StoredTopic
from viewtally.streaming.capture import start_capture
from viewtally.streaming.handover import IncrementalReport
from viewtally.streaming.late_capture import late_table
from viewtally.streaming.offset_ledger import OffsetLedger
from viewtally.streaming.parking import ParkedViewStore
from viewtally.streaming.report_job import ReportJob
from viewtally.streaming.running import AS_MESSAGES_COME, replay_deliveries, supervise
from viewtally.workspace import make_unique_path, staged

RESTART = "2024-04-01 01:10:00"
RETENTION_SECONDS = 180

_IS_CLOSED = is_closed_sql("start_minute + INTERVAL 1 MINUTE")


def topic_capture_job(
    spark: SparkSession, data_dir: str, stop_at: str = HANDOVER
) -> DataFrame:
    """Stream every raw message into a stored topic, stopping at ``stop_at`` and resuming, and read that copy back."""
    replay = Replay(
        tables.messages(spark, data_dir),
        col("msg_timestamp") >= timestamp_literal(stop_at),
    )
    captured_topic = StoredTopic(
        f"{make_unique_path(spark, 'captured')}/view_log.parquet"
    )
    for run in (0, 1):
        replay.release(run)
        supervise(start_capture(replay.stream, captured_topic))
    hex_columns = F.hex("msg_key").alias("key_hex"), F.hex("value").alias("value_hex")
    return captured_topic.read(spark).select(
        *POSITION_COLUMNS, "msg_timestamp", *hex_columns
    )


TOPIC_CAPTURE_JOB_SQL = """
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM view_log"""


def expired_offset_recovery(
    spark: SparkSession,
    data_dir: str,
    stop_at: str = HANDOVER,
    restart_at: str = RESTART,
    retention_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Restart the job after an outage longer than the broker's retention, and report lost offsets per partition."""
    messages_df = tables.messages(spark, data_dir)
    offset = col("msg_offset")
    cutoffs = {
        "read_to": timestamp_literal(stop_at),
        "expired_to": timestamp_literal(restart_at)
        - timedelta(seconds=retention_seconds),
    }
    max_offset_columns = [
        F.max(when(col("msg_timestamp") < cutoff, offset)).alias(name)
        for name, cutoff in cutoffs.items()
    ]
    partition_offsets_df = staged(
        messages_df.groupBy("msg_partition").agg(*max_offset_columns)
    )
    is_read, is_expired = (
        coalesce(offset <= col(name), lit(False)) for name in cutoffs
    )
    replay = Replay(
        messages_df.join(partition_offsets_df, "msg_partition").filter(
            is_read | ~is_expired
        ),
        ~is_read,
    )

    job = _create_job(spark, data_dir, hourly_folders=True)
    for run in (0, 1):
        replay.release(run)
        job.run_checked(replay.stream.drop(*cutoffs), replay.held(), allow_loss=run > 0)
        replay.expire(run)

    ledger = OffsetLedger(spark, job.output)
    is_first_run = col("run") == 1
    is_second_run = col("run") == 2
    runs_by_partition = ledger.positions().groupBy("msg_partition")
    read_stats_df = runs_by_partition.agg(
        F.max(when(is_first_run, col("message_count"))).alias("read_before"),
        F.max(when(is_second_run, col("message_count"))).alias("read_after"),
        F.max(when(is_first_run, col("last_offset"))).alias("last_offset"),
        F.max(when(is_second_run, col("first_offset"))).alias("resume_offset"),
    )
    lost_offsets_df = (
        ledger.losses()
        .groupBy("msg_partition")
        .agg(expr("sum(last_offset - first_offset + 1)").alias("lost"))
    )
    in_both_runs = col("last_offset").isNotNull() & col("resume_offset").isNotNull()
    return (
        partition_offsets_df.join(read_stats_df, "msg_partition", "left")
        .join(lost_offsets_df, "msg_partition", "left")
        .fillna(0, ["read_before", "read_after"])
        .select(
            *read_stats_df.columns,
            when(in_both_runs, zeroifnull("lost")).alias("lost_offsets"),
        )
    )


EXPIRED_OFFSET_RECOVERY_SQL = f"""
WITH arrivals AS (SELECT *, make_timestamp(epoch_us(msg_timestamp)) AS arrival FROM view_log),
limits AS (
    SELECT *, max(msg_offset) FILTER (arrival < TIMESTAMP '{HANDOVER}') OVER own AS read_to,
           max(msg_offset) FILTER (arrival < TIMESTAMP '{RESTART}' - INTERVAL {RETENTION_SECONDS} SECOND) OVER own
               AS expired_to
    FROM arrivals WINDOW own AS (PARTITION BY msg_partition)),
runs AS (
    SELECT msg_partition, if(msg_offset <= read_to, msg_offset, NULL) AS one,
           if(msg_offset <= expired_to, NULL, msg_offset) AS two
    FROM limits)
SELECT msg_partition, count(one) AS read_before, count(two) AS read_after, max(one) AS last_offset,
       min(two) AS resume_offset, min(two) - max(one) - 1 AS lost_offsets
FROM runs GROUP BY msg_partition"""


def stream_late_view_capture(
    spark: SparkSession, data_dir: str, delivery_seconds: int = DELIVERY_SECONDS
) -> DataFrame:
    """Replay messages through the job in batches by arrival time, and return the late views it captured."""
    replay = Replay(
        tables.messages(spark, data_dir),
        period_index("msg_timestamp", delivery_seconds),
    )
    job = _create_job(spark, data_dir, hourly_folders=True, capture_late=True)
    replay_deliveries(replay, *job.start(replay.stream, AS_MESSAGES_COME))

    table = late_table(spark, job.output)
    empty_df = (
        tables.topic_views(spark, data_dir)
        .limit(0)
        .withColumn("closed_before", col("msg_timestamp"))
    )
    delivery_start = period_start("msg_timestamp", delivery_seconds).alias(
        "delivery_start"
    )
    late_df = table.read() if table.exists() else empty_df
    return late_df.select(
        *POSITION_COLUMNS, *VIEW_FIELDS, delivery_start, "closed_before"
    )


STREAM_LATE_VIEW_CAPTURE_SQL = f"""
WITH {MESSAGES_CTE},
delivered AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, msg_timestamp) AS delivery_start FROM valid_messages)
SELECT msg_partition, msg_offset, {", ".join(VIEW_FIELDS)}, delivery_start,
       date_trunc('minute', max(start_timestamp) OVER earlier - INTERVAL 10 SECOND) AS closed_before
FROM delivered WINDOW earlier AS (ORDER BY delivery_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY start_timestamp < closed_before"""


def parked_view_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Park streamed views with no matching campaign, then release those that match the updated campaign list."""
    parked_store = ParkedViewStore(spark, output or make_unique_path(spark, "parking"))
    campaigns_df = tables.campaigns(spark, data_dir)
    supervise(
        parked_store.start(
            tables.topic_views(spark, data_dir, streaming=True), campaigns_df
        )
    )
    parked_store.release(
        apply_edits(campaigns_df, tables.campaign_edits(spark, data_dir))
    )
    released_df = parked_store.released.read().withColumn("status", lit("released"))
    views_df = released_df.unionByName(
        parked_store.waiting().withColumn("status", lit("parked")),
        allowMissingColumns=True,
    )
    return views_df.select(
        *POSITION_COLUMNS, *FIVE_FIELDS, "status", "network_id", "campaign_name"
    )


PARKED_VIEW_RELEASE_SQL = f"""
WITH {MESSAGES_CTE}, {EDITED_CAMPAIGNS_CTE}
SELECT msg_partition, msg_offset, {", ".join(FIVE_FIELDS)},
       if(update_id IS NULL, 'parked', 'released') AS status, edited_list.network_id, campaign_name
FROM valid_messages ANTI JOIN listed USING (campaign_id) LEFT JOIN edited_list USING (campaign_id)"""


def report_history_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the report from the archive, then update it from the stream, deduplicating across the two sources."""
    report = IncrementalReport(
        tables.campaigns(spark, data_dir), output or make_unique_path(spark, "handover")
    )
    report.load_history(tables.archive(spark, data_dir))
    supervise(report.start(tables.topic_views(spark, data_dir, streaming=True)))
    return report.table.read().select("window_start", *REPORT_COLUMNS, "streamed_count")


_OF_BOTH_SOURCES = minute_report_sql(
    attributed_views_sql("both_sources"),
    ", date_trunc('minute', min(start_timestamp)) AS window_start, count(msg_offset) AS streamed_count",
)
REPORT_HISTORY_HANDOVER_SQL = f"""
WITH {MESSAGES_CTE}, {ARCHIVE_CTE}, {CAMPAIGNS_CTE},
history AS (FROM archive WHERE view_id IS NOT NULL AND duration IS NOT NULL),
both_sources AS (
    FROM history
    UNION ALL BY NAME
    FROM valid_messages m ANTI JOIN history h
      ON m.view_id = h.view_id AND {epoch_seconds_sql("m.start_timestamp")} = {epoch_seconds_sql("h.start_timestamp")}
    WHERE {_IS_CLOSED})
SELECT window_start, * EXCLUDE (window_start) FROM ({_OF_BOTH_SOURCES})"""


def report_final_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report stream, stop it permanently, and flush the open minute windows from its checkpoint."""
    job = _create_job(spark, data_dir)
    supervise(job.start_report(tables.messages(spark, data_dir, streaming=True)))
    return drain_open_minutes(spark, job).select(
        "window_start", *REPORT_COLUMNS, "was_open"
    )


REPORT_FINAL_DRAIN_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT start_minute AS window_start, * EXCLUDE (start_minute), NOT {_IS_CLOSED} AS was_open
FROM ({minute_report_sql(attributed_views_sql("valid_messages"), ", min(start_minute) AS start_minute")})"""


def report_retention_job(
    spark: SparkSession,
    data_dir: str,
    runs: tuple[str, ...] = ("2024-03-25", "2024-04-01"),
    hours_after: timedelta = retention.HOURLY_ROLLUP_AGE,
    days_after: timedelta = retention.DAILY_ROLLUP_AGE,
) -> DataFrame:
    """Store the archive's minute report, then roll up old rows to hourly and daily grain as of each date in ``runs``."""
    views_df = tables.archive(spark, data_dir).dropna(subset=REPORTED_FIELDS)
    report_table = retention.write_tiered_report(
        minute_report(views_df, tables.campaigns(spark, data_dir)),
        make_unique_path(spark, "aged-report"),
    )
    for as_of in runs:
        retention.roll_up_old_rows(report_table, as_of, hours_after, days_after)
    return report_table.read().drop("report_date")


REPORT_RETENTION_JOB_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE},
graded AS (
    SELECT *, CASE WHEN view_date < DATE '2024-03-18' THEN 'day'
                   WHEN view_date < DATE '2024-03-25' THEN 'hour' ELSE 'minute' END AS grain
    FROM {attributed_views_sql("archive")} WHERE view_id IS NOT NULL AND duration IS NOT NULL)
SELECT grain, date_trunc(grain, start_timestamp) AS period_start, network_id, campaign_id,
       avg(duration) AS avg_duration, count(*) AS total_count
FROM graded GROUP BY ALL"""


def _create_job(spark: SparkSession, data_dir: str, **options) -> ReportJob:
    campaign_csv = export_campaign_csv(tables.campaign_cells(spark, data_dir))
    return ReportJob(campaign_csv, make_unique_path(spark, "report-job"), **options)
