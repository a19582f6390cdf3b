"""Additional streaming queries on the topic: windowed aggregations, rankings, alerts and delivery confirmation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewtally.plans.shared_sql import (
    LINES_CTE,
    CAMPAIGNS_CTE,
    MESSAGES_CTE,
    attributed_views_sql,
    is_closed_sql,
    epoch_seconds_sql,
)
from viewtally.sources import tables
from viewtally.streaming import alerts, windows
from viewtally.streaming.delivery_match import LOG_ALLOWANCE, DeliveryMatchJob
from viewtally.streaming.leaderboard import Leaderboard
from viewtally.streaming.running import drain, supervise
from viewtally.workspace import make_unique_path


def stream_sliding_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute view count and mean duration per network over a five-minute window that slides every minute."""
    views_df = tables.topic_views(spark, data_dir, streaming=True)
    return drain(
        windows.build_sliding_report(views_df, tables.campaigns(spark, data_dir)),
        output,
    )


STREAM_SLIDING_REPORT_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE},
windows AS (SELECT *, start_minute - to_minutes(unnest(range(5))) AS window_start FROM {attributed_views_sql("valid_messages")})
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, network_id,
       count(*) AS total_count, avg(duration) AS avg_duration
FROM windows WHERE {is_closed_sql("window_start + INTERVAL 5 MINUTE")} GROUP BY ALL"""


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up closed minute windows into closed hourly windows per network, in a single streaming query."""
    views_df = tables.topic_views(spark, data_dir, streaming=True)
    return drain(
        windows.build_hourly_rollup(views_df, tables.campaigns(spark, data_dir)), output
    )


STREAM_HOURLY_ROLLUP_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT date_trunc('hour', start_timestamp) AS hour_start, network_id, count(*) AS total_count,
       avg(duration) AS avg_duration, count(DISTINCT (start_minute, campaign_id)) AS report_rows
FROM {attributed_views_sql("valid_messages")} WHERE {is_closed_sql("hour_start + INTERVAL 1 HOUR")} GROUP BY ALL"""


def stream_top_campaigns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three campaigns by total view duration in each closed minute window."""
    leaderboard = Leaderboard(spark, output or make_unique_path(spark, "leaderboard"))
    supervise(leaderboard.start(tables.topic_views(spark, data_dir, streaming=True)))
    return leaderboard.read()


STREAM_TOP_CAMPAIGNS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT start_minute AS window_start,
       row_number() OVER (PARTITION BY start_minute ORDER BY sum(duration) DESC, campaign_id)::INT AS campaign_rank,
       campaign_id, sum(duration)::BIGINT AS total_duration, count(*) AS view_count
FROM valid_messages WHERE {is_closed_sql("start_minute + INTERVAL 1 MINUTE")}
GROUP BY start_minute, campaign_id QUALIFY campaign_rank <= 3"""


def stream_banner_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each banner's views by start time with a one-minute maximum gap, and return the closed sessions."""
    return drain(
        windows.sessionize_banner_views(
            tables.topic_views(spark, data_dir, streaming=True)
        ),
        output,
        large_state=True,
    )


STREAM_BANNER_RUNS_SQL = f"""
WITH {MESSAGES_CTE},
marked AS (
    SELECT *, start_timestamp > lag(start_timestamp) OVER banner + INTERVAL 60 SECOND AS after_gap
    FROM valid_messages WINDOW banner AS (PARTITION BY campaign_id, banner_id ORDER BY start_timestamp)),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY campaign_id, banner_id ORDER BY start_timestamp) AS run
    FROM marked)
SELECT campaign_id, banner_id, min(start_timestamp) AS first_start, max(start_timestamp) AS last_start,
       count(*) AS view_count, avg(duration) AS avg_duration
FROM numbered GROUP BY campaign_id, banner_id, run
HAVING last_start + INTERVAL 70 SECOND <= (
    SELECT date_trunc('millisecond', max(start_timestamp)) FROM valid_messages)"""


def stream_reject_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each closed arrival minute with a reject rate above 20%."""
    return drain(
        alerts.reject_rate_alerts(tables.messages(spark, data_dir, streaming=True)),
        output,
    )


STREAM_REJECT_RATE_ALERTS_SQL = f"""
WITH {MESSAGES_CTE},
classes AS (
    SELECT date_trunc('minute', msg_timestamp) AS arrival_minute, reason IS NOT NULL AS is_reject,
           split_part(reason, ':', 1) AS fault, count(*) AS n
    FROM messages GROUP BY ALL)
SELECT arrival_minute, sum(n)::BIGINT AS message_count, (sum(n) FILTER (is_reject))::BIGINT AS reject_count,
       reject_count / message_count AS reject_share,
       first(fault ORDER BY n DESC, instr('empty malformed missing wrong_type bad_timestamp', fault))
           FILTER (is_reject) AS top_reason
FROM classes WHERE arrival_minute + INTERVAL 70 SECOND <= (SELECT max(msg_timestamp) FROM messages)
GROUP BY arrival_minute HAVING 5 * reject_count > message_count"""


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect gaps of more than five minutes in each campaign's views, and report when traffic resumed."""
    monitor = alerts.SilenceMonitor(
        spark, output or make_unique_path(spark, "silences")
    )
    supervise(monitor.start(tables.topic_views(spark, data_dir, streaming=True)))
    return monitor.read()


STREAM_SILENCE_ALERTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT campaign_id, msg_timestamp AS silent_since,
       lead(msg_timestamp) OVER (PARTITION BY campaign_id ORDER BY msg_timestamp) AS resumed_at
FROM valid_messages
QUALIFY coalesce(resumed_at, max(msg_timestamp) OVER ()) > silent_since + INTERVAL 300 SECOND"""


def stream_delivery_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    allowance: str = LOG_ALLOWANCE,
) -> DataFrame:
    """Join the producer log stream to the topic stream to confirm each delivery and measure its latency.

    After a restart, records that arrive more than ``allowance`` late can no longer be matched. They are
    counted in the ``dropped`` table under ``output``.
    """
    job = DeliveryMatchJob(
        spark, output or make_unique_path(spark, "delivery-match"), allowance
    )
    return job.run(
        partial(tables.logged_views, spark, data_dir),
        partial(tables.topic_views, spark, data_dir),
    )


STREAM_DELIVERY_MATCH_SQL = f"""
WITH {MESSAGES_CTE}, {LINES_CTE}
SELECT file_name, line_no, msg_partition, msg_offset, l.view_id,
       {epoch_seconds_sql("msg_timestamp")} - {epoch_seconds_sql("l.end_timestamp")} AS delay_seconds
FROM valid_lines l JOIN valid_messages m
  ON l.view_id = m.view_id AND {epoch_seconds_sql("l.start_timestamp")} = {epoch_seconds_sql("m.start_timestamp")}
WHERE delay_seconds BETWEEN -60 AND 600"""
