"""Message-level queries: decoding, splitting into valid views and rejects, enrichment and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtally.jobs import quarantine
from viewtally.operators import campaigns, records
from viewtally.operators.maintenance import POSITION_COLUMNS
from viewtally.plans.shared_sql import LINES_CTE, CAMPAIGNS_CTE, MESSAGES_CTE
from viewtally.schemas import FIVE_FIELDS, VIEW_FIELDS
from viewtally.sources import tables
from viewtally.sources.topics import FolderTopic
from viewtally.sources.stored_table import StoredTable
from viewtally.streaming.running import drain
from viewtally.streaming.windows import with_processing_time
from viewtally.workspace import make_unique_path

_FIELDS_AS_SENT = """
view_id, start_text AS start_timestamp, end_text AS end_timestamp, banner_id, campaign_id, network_id"""
_FIELDS = ", ".join(VIEW_FIELDS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into its payload shape and raw fields, for inspection by partition and offset."""
    return records.parse_raw_records(tables.messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "shape", "parsed_value.*"
    )


DECODE_MESSAGES_SQL = f"WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, shape, {_FIELDS_AS_SENT} FROM messages"


def decode_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every producer log line into typed fields, with a reject reason to identify invalid lines."""
    return records.classify(tables.log_lines(spark, data_dir)).select(
        "file_name", "line_no", *VIEW_FIELDS, "reason"
    )


DECODE_LOG_LINES_SQL = (
    f"WITH {LINES_CTE} SELECT file_name, line_no, {_FIELDS}, reason FROM lines"
)


def valid_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the valid messages into a typed table of views for downstream analysis."""
    views_df = tables.topic_views(spark, data_dir, streaming=True)
    return drain(
        views_df.select(*POSITION_COLUMNS, *VIEW_FIELDS, "view_duration"), output
    )


VALID_VIEWS_SQL = f"""
WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, {_FIELDS}, duration::DOUBLE AS view_duration FROM valid_messages"""


def stream_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream invalid messages into a quarantine table, and return their raw text, reject reason and decoded fields."""
    quarantined_df = drain(
        records.rejected(tables.messages(spark, data_dir, streaming=True)), output
    )
    return quarantined_df.select("value", "reason", "parsed_value.*")


STREAM_QUARANTINE_SQL = f"""
WITH {MESSAGES_CTE} SELECT text AS value, reason, {_FIELDS_AS_SENT} FROM messages WHERE reason IS NOT NULL"""


def processing_time_window(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the valid views, adding the processing time and its one-minute window to each."""
    views_df = tables.topic_views(spark, data_dir, streaming=True)
    return drain(
        with_processing_time(
            views_df.select(*POSITION_COLUMNS, "view_id", "start_timestamp")
        ),
        output,
    )


def enriched_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid view with its campaign's network and name, giving the rows that the report aggregates."""
    enriched_df = campaigns.enrich_views(
        tables.topic_views(spark, data_dir), tables.campaigns(spark, data_dir)
    )
    return enriched_df.select(
        *POSITION_COLUMNS,
        *VIEW_FIELDS,
        "view_network_id",
        "campaign_name",
        "view_duration",
    )


ENRICHED_VIEWS_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT msg_partition, msg_offset, view_id, start_timestamp, end_timestamp, banner_id, campaign_id, c.network_id,
       v.network_id AS view_network_id, campaign_name, duration::DOUBLE AS view_duration
FROM valid_messages v JOIN listed c USING (campaign_id)"""


def unmatched_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise valid views per unlisted campaign; these views are neither reported nor quarantined."""
    return campaigns.find_unlisted_campaigns(
        tables.topic_views(spark, data_dir), tables.campaigns(spark, data_dir)
    )


UNMATCHED_VIEWS_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE}
SELECT campaign_id, count(*) AS view_count, count(DISTINCT banner_id) AS banner_count,
       min(start_timestamp) AS first_start, max(start_timestamp) AS last_start, sum(duration)::BIGINT AS total_duration
FROM valid_messages ANTI JOIN listed USING (campaign_id) GROUP BY campaign_id"""


def quarantine_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rejected messages, then recover those whose only errors are quoted ids or a missing network id."""
    output = output or make_unique_path(spark, "quarantine-replay")
    quarantine_table = StoredTable(spark, f"{output}/quarantine")
    recovered_table = StoredTable(spark, f"{output}/recovered")
    quarantine_table.replace(records.rejected(tables.messages(spark, data_dir)))
    quarantine.replay(
        quarantine_table, recovered_table, tables.campaigns(spark, data_dir)
    )
    return recovered_table.read()


QUARANTINE_REPLAY_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE},
unquoted AS (
    SELECT *, (doc ->> '$.network_id') IS NULL AS network_filled,
           TRY_CAST(regexp_extract(doc -> '$.banner_id', '^"([0-9]+)"$', 1) AS BIGINT) AS quoted_banner,
           TRY_CAST(regexp_extract(doc -> '$.campaign_id', '^"([0-9]+)"$', 1) AS INTEGER) AS quoted_campaign,
           TRY_CAST(regexp_extract(doc -> '$.network_id', '^"([0-9]+)"$', 1) AS INTEGER) AS quoted_network
    FROM messages WHERE shape = 'object' AND reason IS NOT NULL),
sole AS (
    SELECT campaign_id AS listed_id, min(network_id) AS sole_network FROM listed
    GROUP BY campaign_id HAVING count(DISTINCT network_id) = 1),
repaired AS (
    SELECT msg_partition, msg_offset, view_id, start_timestamp, end_timestamp,
           coalesce(banner_id, quoted_banner) AS banner_id, coalesce(campaign_id, quoted_campaign) AS campaign_id,
           if(network_filled, sole_network, coalesce(network_id, quoted_network)) AS network_id,
           coalesce(quoted_banner, quoted_campaign, quoted_network) IS NOT NULL AS ids_unquoted, network_filled
    FROM unquoted LEFT JOIN sole ON listed_id = coalesce(campaign_id, quoted_campaign))
SELECT * FROM repaired WHERE COLUMNS(*) IS NOT NULL"""


def publish_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the archived views to a file-based topic in the producer format, then read back and decode them."""
    topic = FolderTopic(output or make_unique_path(spark, "topic"))
    topic.publish(records.encode(tables.archive(spark, data_dir)))
    return records.parse_raw_records(topic.read(spark)).select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        *[f"parsed_value.{name}" for name in FIVE_FIELDS],
    )
