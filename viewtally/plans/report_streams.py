"""Streaming variants of the minute report job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from viewtally.functions.times import MINUTE, timestamp_literal, period_index
from viewtally.operators.audits import find_report_drift
from viewtally.operators.campaign_edits import apply_edits
from viewtally.operators.records import FIVE_FIELD_RULES, ValidationRules, accepted
from viewtally.operators.report import minute_report
from viewtally.plans import shared_sql
from viewtally.plans.shared_sql import (
    EDITED_CAMPAIGNS_CTE,
    LINES_CTE,
    CAMPAIGNS_CTE,
    MESSAGES_CTE,
    attributed_views_sql,
    is_closed_sql,
    minute_report_sql,
)
from viewtally.schemas import (
    FIVE_FIELDS,
    REPORT_COLUMNS,
    REPORT_PARTITIONS,
    VIEW_FIELDS,
)
from viewtally.sources import tables
from viewtally.sources.campaign_csv import export_campaign_csv
from viewtally.sources.replay import Replay
from viewtally.sources.topics import JsonLinesFolder, KafkaTopic
from viewtally.streaming.campaign_refresh import (
    VersionedCampaignList,
    RefreshingViewCounter,
)
from viewtally.streaming.report_job import ReportJob
from viewtally.streaming.running import (
    AS_MESSAGES_COME,
    catch_up,
    replay_deliveries,
    stopping,
    supervise,
)
from viewtally.streaming.upsert import ReportUpsertSink
from viewtally.workspace import make_unique_path

# Default arrival-time cutoff for splitting the stored topic into two replay batches.
HANDOVER = "2024-04-01 01:00:00"
DELIVERY_SECONDS = 30 * MINUTE

_MINUTE_END = "start_minute + INTERVAL 1 MINUTE"
_HALF_HOUR = "time_bucket(INTERVAL 30 MINUTE, msg_timestamp)"


def _closed_report_sql(views: str, extra: str = "") -> str:
    return minute_report_sql(
        f"{attributed_views_sql(views)} WHERE {is_closed_sql(_MINUTE_END, views)}",
        extra,
    )


def _replay_report_sql(batch_expr: str, predicate: str = "true") -> str:
    return f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE},
delivered AS (SELECT *, {batch_expr} AS delivery FROM valid_messages WHERE {predicate}),
latest AS (SELECT delivery, max(start_timestamp) AS latest_start FROM delivered GROUP BY delivery),
timely AS (
    SELECT * FROM delivered v
    WHERE NOT EXISTS (
        FROM latest l WHERE l.delivery < v.delivery AND start_minute + INTERVAL 70 SECOND <= latest_start))
{_closed_report_sql("timely")}"""


def view_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the report and quarantine streams on the stored topic and return the report with its partition columns."""
    job = _create_job(spark, data_dir, output)
    job.run(tables.messages(spark, data_dir, streaming=True))
    return job.read_report(spark).select(*REPORT_COLUMNS, *REPORT_PARTITIONS)


VIEW_REPORT_JOB_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT *, network_id AS network_id_part, minute_timestamp AS minute_timestamp_part
FROM ({_closed_report_sql("valid_messages")})"""


def five_field_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the job with the five-field schema so that records without ``network_id`` are not quarantined."""
    job = _create_job(spark, data_dir, output, rules=FIVE_FIELD_RULES)
    job.run(tables.messages(spark, data_dir, streaming=True))
    return job.read_report(spark).select(*REPORT_COLUMNS)


FIVE_FIELD_REPORT_JOB_SQL = f"""
WITH {shared_sql.build_message_ctes(FIVE_FIELDS)}, {CAMPAIGNS_CTE} {_closed_report_sql("valid_messages")}"""


def stream_json_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job without a broker, streaming producer logs from a directory of JSON Lines files."""
    file_source = JsonLinesFolder(make_unique_path(spark, "inbox"))
    file_source.publish(tables.log_lines(spark, data_dir))
    job = _create_job(spark, data_dir)
    job.run(file_source.read(spark, streaming=True))
    return job.read_report(spark).select(*REPORT_COLUMNS)


STREAM_JSON_FILES_REPORT_SQL = (
    f"WITH {LINES_CTE}, {CAMPAIGNS_CTE} {_closed_report_sql('valid_lines')}"
)


def live_broker_report(
    spark: SparkSession,
    data_dir: str,
    topic: KafkaTopic | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the report and quarantine streams on a Kafka ``topic`` until stopped, updating the report every minute.

    If no topic is given, do a dry run: the same queries read the stored topic with a
    one-second processing-time trigger and are stopped once all available data is processed.
    """
    job = _create_job(spark, data_dir, output)
    if topic:
        job.run(topic.read(spark, streaming=True), live=True)
    else:
        queries = job.start(
            tables.messages(spark, data_dir, streaming=True),
            {"processingTime": "1 second"},
        )
        with stopping(*queries):
            for query in queries:
                query.processAllAvailable()
    return job.read_report(spark).select(*REPORT_COLUMNS)


LIVE_BROKER_REPORT_SQL = (
    f"WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE} {_closed_report_sql('valid_messages')}"
)


def stream_dedup_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the streaming report on deduplicated views."""
    job = _create_job(spark, data_dir, output, drop_repeats=True, hourly_folders=True)
    supervise(job.start_report(tables.messages(spark, data_dir, streaming=True)))
    return job.read_report(spark).select(*REPORT_COLUMNS)


STREAM_DEDUP_REPORT_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE},
distinct_views AS (SELECT DISTINCT {", ".join(VIEW_FIELDS)}, duration, start_minute FROM valid_messages)
{_closed_report_sql("distinct_views")}"""


def view_report_restart(
    spark: SparkSession, data_dir: str, stop_at: str = HANDOVER
) -> DataFrame:
    """Stream the messages that arrived before ``stop_at``, then restart from the checkpoint to process the rest."""
    replay = Replay(
        _read_payloads(spark, data_dir),
        col("msg_timestamp") >= timestamp_literal(stop_at),
    )
    job = _create_job(spark, data_dir, hourly_folders=True)
    for batch_index in (0, 1):
        replay.release(batch_index)
        supervise(job.start_report(replay.stream))
    return job.read_report(spark).select(*REPORT_COLUMNS)


VIEW_REPORT_RESTART_SQL = _replay_report_sql(f"msg_timestamp >= TIMESTAMP '{HANDOVER}'")


def stream_late_drop_report(
    spark: SparkSession, data_dir: str, delivery_seconds: int = DELIVERY_SECONDS
) -> DataFrame:
    """Replay the topic in arrival-time batches, dropping views whose window the watermark has already closed."""
    replay = _create_replay(spark, data_dir, delivery_seconds)
    job = _create_job(spark, data_dir, hourly_folders=True)
    replay_deliveries(replay, job.start_report(replay.stream, AS_MESSAGES_COME))
    return job.read_report(spark).select(*REPORT_COLUMNS)


STREAM_LATE_DROP_REPORT_SQL = _replay_report_sql(_HALF_HOUR)


def stream_plausible_report(
    spark: SparkSession,
    data_dir: str,
    delivery_seconds: int = DELIVERY_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Replay the topic in batches, quarantining views with a negative duration or a future start time.

    Future timestamps caused by producer clock skew would advance the watermark and close windows early.
    """
    replay = _create_replay(spark, data_dir, delivery_seconds)
    job = _create_job(
        spark,
        data_dir,
        output,
        hourly_folders=True,
        rules=ValidationRules(reject_reversed=True, max_clock_lead=0),
    )
    replay_deliveries(replay, *job.start(replay.stream, AS_MESSAGES_COME))
    return job.read_report(spark).select(*REPORT_COLUMNS)


STREAM_PLAUSIBLE_REPORT_SQL = _replay_report_sql(
    _HALF_HOUR,
    "duration >= 0 AND date_trunc('second', start_timestamp) <= msg_timestamp",
)


def report_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where the streaming report, which omits late views and open windows, differs from batch."""
    batch_report_df = minute_report(
        tables.topic_views(spark, data_dir), tables.campaigns(spark, data_dir)
    )
    return find_report_drift(stream_late_drop_report(spark, data_dir), batch_report_df)


REPORT_DRIFT_AUDIT_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT t.minute_timestamp, t.network_id, t.campaign_id, coalesce(s.total_count, 0) AS stored_count,
       t.total_count AS true_count, s.avg_duration AS stored_avg_duration, t.avg_duration AS true_avg_duration
FROM ({minute_report_sql(attributed_views_sql("valid_messages"))}) t LEFT JOIN ({STREAM_LATE_DROP_REPORT_SQL}) s
  ON (t.minute_timestamp, t.campaign_id) = (s.minute_timestamp, s.campaign_id)
 AND t.network_id IS NOT DISTINCT FROM s.network_id
WHERE stored_count <> true_count"""


def stream_upsert_report(
    spark: SparkSession, data_dir: str, delivery_seconds: int = DELIVERY_SECONDS
) -> DataFrame:
    """Replay the topic in batches and upsert each into a report table, so late views are never dropped."""
    replay = _create_replay(spark, data_dir, delivery_seconds)
    sink = ReportUpsertSink(
        spark,
        tables.campaigns(spark, data_dir),
        make_unique_path(spark, "upserted-report"),
    )
    replay_deliveries(replay, sink.start(accepted(replay.stream), AS_MESSAGES_COME))
    return sink.read()


STREAM_UPSERT_REPORT_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
{minute_report_sql(attributed_views_sql("valid_messages"), f", count(DISTINCT {_HALF_HOUR}) AS delivery_count")}"""


def stream_campaign_refresh(
    spark: SparkSession, data_dir: str, edit_at: str = HANDOVER
) -> DataFrame:
    """Apply campaign edits while the stream is running and count attributed views before and after the refresh."""
    output = make_unique_path(spark, "campaign-refresh")
    campaign_list = VersionedCampaignList(spark, f"{output}/campaigns")
    campaign_list.replace(tables.campaigns(spark, data_dir))
    replay = Replay(
        _read_payloads(spark, data_dir),
        col("msg_timestamp") >= timestamp_literal(edit_at),
    )
    counter = RefreshingViewCounter(campaign_list, output)

    query = counter.start(accepted(replay.stream), AS_MESSAGES_COME)
    with stopping(query):
        replay.release(0)
        catch_up(query)
        batches_before_refresh = counter.batches_written()
        campaign_list.replace(
            apply_edits(campaign_list.read(), tables.campaign_edits(spark, data_dir))
        )
        replay.release(1)
        catch_up(query)

    views_before = F.sum(
        when(col("batch_id") < batches_before_refresh, col("view_count")).otherwise(0)
    )
    return (
        counter.read()
        .groupBy("network_id", "campaign_id")
        .agg(
            views_before.alias("views_before"),
            (F.sum("view_count") - views_before).alias("views_after"),
        )
    )


STREAM_CAMPAIGN_REFRESH_SQL = f"""
WITH {MESSAGES_CTE}, {EDITED_CAMPAIGNS_CTE},
split AS (SELECT *, msg_timestamp < TIMESTAMP '{HANDOVER}' AS is_before FROM valid_messages)
SELECT network_id, campaign_id,
       count(*) FILTER (is_before) AS views_before, count(*) FILTER (NOT is_before) AS views_after
FROM (FROM {attributed_views_sql("split")} WHERE is_before UNION ALL FROM {attributed_views_sql("split", "edited_list")} WHERE NOT is_before)
GROUP BY ALL"""


def _create_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> ReportJob:
    campaign_csv = export_campaign_csv(tables.campaign_cells(spark, data_dir))
    return ReportJob(
        campaign_csv, output or make_unique_path(spark, "report-job"), **options
    )


def _create_replay(spark: SparkSession, data_dir: str, seconds: int) -> Replay:
    return Replay(
        _read_payloads(spark, data_dir), period_index("msg_timestamp", seconds)
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.messages(spark, data_dir).select("msg_timestamp", "value")
