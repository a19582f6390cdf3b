"""Topic monitoring: data loss, partition load and late-arriving views."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import lateness, topic_health
from viewtally.plans.shared_sql import LINES_CTE, MESSAGES_CTE, epoch_seconds_sql
from viewtally.sources import tables

_OVERTAKEN = """
arrived AS (SELECT *, date_trunc('minute', msg_timestamp) AS arrival_minute FROM valid_messages),
overtaken AS (
    SELECT *, max(start_timestamp) OVER (
        ORDER BY arrival_minute RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS frontier
    FROM arrived)"""


def file_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile producer logs with the topic, counting views per campaign found in both sources or only one."""
    return topic_health.reconcile(
        tables.logged_views(spark, data_dir), tables.topic_views(spark, data_dir)
    )


FILE_TOPIC_RECONCILIATION_SQL = f"""
WITH {MESSAGES_CTE}, {LINES_CTE}
SELECT campaign_id, count(*) FILTER (logged AND delivered) AS in_both,
       count(*) FILTER (delivered IS NULL) AS only_in_files, count(*) FILTER (logged IS NULL) AS only_in_topic,
       in_both / nullif(in_both + only_in_files, 0) AS delivered_share
FROM (SELECT DISTINCT campaign_id, view_id, true AS logged FROM valid_lines)
FULL JOIN (SELECT DISTINCT campaign_id, view_id, true AS delivered FROM valid_messages) USING (campaign_id, view_id)
GROUP BY campaign_id"""


def sender_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each log file for invalid lines and views missing from the topic, to identify faulty producers."""
    return topic_health.audit_log_files(
        tables.log_lines(spark, data_dir), tables.topic_views(spark, data_dir)
    )


SENDER_FILE_AUDIT_SQL = f"""
WITH {MESSAGES_CTE}, {LINES_CTE}
SELECT file_name, count(*) AS line_count, count(reason) AS reject_count,
       count(DISTINCT view_id) FILTER (reason IS NULL) AS view_count,
       count(DISTINCT view_id) FILTER (reason IS NULL AND is_delivered) AS delivered_count,
       delivered_count / nullif(view_count, 0) AS delivered_share
FROM (SELECT *, view_id IN (SELECT view_id FROM valid_messages) AS is_delivered FROM lines) GROUP BY file_name"""


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and delay of resends and corrections per network, to evaluate deduplication."""
    return topic_health.summarise_resends(tables.topic_views(spark, data_dir))


RESEND_AUDIT_SQL = f"""
WITH {MESSAGES_CTE},
views AS (
    SELECT network_id, count(*) AS n, count(DISTINCT end_timestamp) AS ends,
           {epoch_seconds_sql("max(msg_timestamp)")} - {epoch_seconds_sql("min(msg_timestamp)")} AS gap
    FROM valid_messages GROUP BY view_id, start_timestamp, banner_id, campaign_id, network_id)
SELECT network_id, sum(n)::BIGINT AS message_count, count(*) AS view_count,
       count(*) FILTER (n > 1) AS resent_count, count(*) FILTER (ends > 1) AS corrected_count,
       avg(gap) FILTER (n > 1) AS avg_gap_seconds, max(gap) FILTER (n > 1) AS max_gap_seconds
FROM views GROUP BY network_id"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message count, bytes, offset range and keys not matching ``view_id``, per partition and minute."""
    return topic_health.compute_partition_load(tables.messages(spark, data_dir))


TOPIC_PARTITION_HEALTH_SQL = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, date_trunc('minute', msg_timestamp) AS arrival_minute, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_key IS NULL) AS null_key_count,
       count(*) FILTER (msg_key <> encode(view_id)) AS wrong_key_count
FROM messages GROUP BY ALL"""


def topic_retention_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's peak size for each candidate retention period, for broker capacity planning."""
    return topic_health.compute_retention_sizes(tables.messages(spark, data_dir))


TOPIC_RETENTION_SIZING_SQL = f"""
WITH minutes AS (
    SELECT msg_partition, floor(epoch_us(msg_timestamp) / 60e6)::BIGINT AS minute, count(*) AS n,
           sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)) AS size
    FROM view_log GROUP BY ALL),
held AS (
    SELECT now.msg_partition, retention_minutes, now.minute, sum(kept.n) AS n, sum(kept.size) AS size
    FROM (SELECT *, unnest({list(topic_health.CANDIDATE_RETENTIONS)}) AS retention_minutes FROM minutes) now
    JOIN minutes kept
      ON kept.msg_partition = now.msg_partition AND now.minute - kept.minute BETWEEN 0 AND retention_minutes - 1
    GROUP BY ALL)
SELECT msg_partition, retention_minutes, max(n)::BIGINT AS peak_messages, max(size)::BIGINT AS peak_bytes
FROM held GROUP BY ALL"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the stored topic, such as messages that expired during downtime."""
    return topic_health.find_offset_gaps(tables.messages(spark, data_dir))


OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER topic + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER topic - 1 AS missing_count,
       make_timestamp(epoch_us(lag(msg_timestamp) OVER topic)) AS before_timestamp,
       make_timestamp(epoch_us(msg_timestamp)) AS after_timestamp
FROM view_log WINDOW topic AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY missing_count > 0"""


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the lag from view end to broker arrival, per source network and 15-minute window."""
    return lateness.lag_percentiles(tables.topic_views(spark, data_dir))


ARRIVAL_LAG_PERCENTILES_SQL = f"""
WITH {MESSAGES_CTE},
groups AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, msg_timestamp) AS arrival_quarter, network_id, count(*) AS n,
           list_sort(list({epoch_seconds_sql("msg_timestamp")} - {epoch_seconds_sql("end_timestamp")})) AS lags
    FROM valid_messages GROUP BY ALL)
SELECT arrival_quarter, network_id, n AS view_count, lags[(50 * n + 99) // 100] AS p50_lag,
       lags[(95 * n + 99) // 100] AS p95_lag, lags[(99 * n + 99) // 100] AS p99_lag, lags[n] AS max_lag,
       len(list_filter(lags, lambda lag: lag < 0)) AS early_count
FROM groups"""


def late_loss_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late views the streaming report drops per campaign and show their effect on mean duration."""
    return lateness.late_drops_by_campaign(tables.topic_views(spark, data_dir))


LATE_LOSS_BY_CAMPAIGN_SQL = f"""
WITH {MESSAGES_CTE}, {_OVERTAKEN}
SELECT campaign_id, count(*) AS view_count, count(*) FILTER (is_late) AS late_count,
       avg(duration) AS avg_duration, avg(duration) FILTER (is_late IS NOT TRUE) AS avg_duration_kept
FROM (SELECT *, start_minute + INTERVAL 70 SECOND <= frontier AS is_late FROM overtaken) GROUP BY campaign_id"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of views the streaming report would drop for each candidate watermark delay."""
    return lateness.late_drops_by_delay(tables.topic_views(spark, data_dir))


WATERMARK_DELAY_SWEEP_SQL = f"WITH {MESSAGES_CTE}, {_OVERTAKEN}" + " UNION ALL ".join(
    f"""
SELECT {delay} AS delay_seconds, count(*) AS view_count,
       count(*) FILTER (start_minute + to_seconds(60 + {delay}) <= frontier) AS late_count,
       late_count / nullif(view_count, 0) AS late_share
FROM overtaken""" for delay in lateness.CANDIDATE_DELAYS
)


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure report freshness: each minute window's earliest close time and the views received by then."""
    return lateness.close_latency(tables.topic_views(spark, data_dir))


WINDOW_CLOSE_LATENCY_SQL = f"""
WITH {MESSAGES_CTE},
closings AS (
    SELECT start_minute,
           (SELECT min(msg_timestamp) FROM valid_messages v
            WHERE v.start_timestamp >= m.start_minute + INTERVAL 70 SECOND) AS closed_at
    FROM (SELECT DISTINCT start_minute FROM valid_messages) m)
SELECT start_minute AS window_start, count(*) AS view_count, closed_at,
       {epoch_seconds_sql("closed_at")} - {epoch_seconds_sql("start_minute")} - 60 AS wait_seconds,
       sum((msg_timestamp <= closed_at)::INT)::BIGINT AS arrived_count
FROM valid_messages JOIN closings USING (start_minute) GROUP BY start_minute, closed_at"""
