"""Data quality checks on messages, archived views and the campaign list for issues that would distort the report."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import audits, message_quality, records
from viewtally.plans.shared_sql import ARCHIVE_CTE, CAMPAIGNS_CTE, MESSAGES_CTE
from viewtally.schemas import INTEGER_FIELDS, TIME_FIELDS, VIEW_FIELDS
from viewtally.sources import tables


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per arrival minute by outcome: quarantined (by error class), unmatched, or reported."""
    return message_quality.count_message_outcomes(
        tables.messages(spark, data_dir), tables.campaigns(spark, data_dir)
    )


MESSAGE_ACCOUNTING_SQL = f"""
WITH {MESSAGES_CTE}, {CAMPAIGNS_CTE},
counted AS (SELECT *, (SELECT count(*) FROM listed c WHERE c.campaign_id = m.campaign_id) AS matches FROM messages m)
SELECT date_trunc('minute', msg_timestamp) AS arrival_minute, count(*) AS message_count,
       count(*) FILTER (reason = 'empty') AS empty_count,
       count(*) FILTER (reason = 'malformed') AS malformed_count,
       count(*) FILTER (reason LIKE 'missing:%') AS missing_count,
       count(*) FILTER (reason LIKE 'wrong_type:%') AS wrong_type_count,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp_count,
       count(*) FILTER (reason IS NULL AND matches = 0) AS unmatched_count,
       count(*) FILTER (reason IS NULL AND matches > 0) AS matched_count,
       sum(if(reason IS NULL, matches, 0))::BIGINT AS report_count
FROM counted GROUP BY ALL"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejected messages by reason, with the count, time range, and an example partition and offset."""
    return message_quality.summarise_rejects(
        records.rejected(tables.messages(spark, data_dir))
    )


QUARANTINE_SUMMARY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT reason, count(*) AS reject_count, count(DISTINCT msg_partition) AS partition_count,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       first(msg_partition ORDER BY msg_timestamp, msg_partition, msg_offset) AS example_partition,
       first(msg_offset ORDER BY msg_timestamp, msg_partition, msg_offset) AS example_offset
FROM messages WHERE reason IS NOT NULL GROUP BY reason"""


def reject_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and size of each reject spike per error class, to correlate with producer releases."""
    return message_quality.detect_incidents(tables.messages(spark, data_dir))


REJECT_INCIDENTS_SQL = f"""
WITH {MESSAGES_CTE},
spoilt AS (
    SELECT split_part(reason, ':', 1) AS fault_class, date_trunc('minute', msg_timestamp) AS minute,
           count(reason) AS rejects, sum(count(*)) OVER (PARTITION BY minute) AS n
    FROM messages GROUP BY 1, 2 QUALIFY rejects * 10 > n),
marked AS (
    SELECT *, minute > lag(minute) OVER (PARTITION BY fault_class ORDER BY minute) + INTERVAL 1 MINUTE AS after_calm
    FROM spoilt),
numbered AS (SELECT *, count(*) FILTER (after_calm) OVER (PARTITION BY fault_class ORDER BY minute) AS run FROM marked)
SELECT fault_class, min(minute) AS began_at, max(minute) + INTERVAL 1 MINUTE AS ended_at,
       sum(n)::BIGINT AS message_count, sum(rejects)::BIGINT AS reject_count, max(rejects / n) AS peak_share
FROM numbered GROUP BY fault_class, run"""


def field_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, nulls, type errors and invalid timestamps per field, so producers know what to fix."""
    return message_quality.count_field_errors(tables.messages(spark, data_dir))


FIELD_FAULT_PROFILE_SQL = f"WITH {MESSAGES_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS field_name, count(*) FILTER (sent_type IS NULL) AS absent_count,
       count(*) FILTER (sent_type = 'NULL') AS null_count,
       count(*) FILTER ({name in INTEGER_FIELDS} AND sent_type <> 'NULL' AND {name} IS NULL) AS wrong_type_count,
       count(*) FILTER ({name in TIME_FIELDS} AND sent_type <> 'NULL' AND {name} IS NULL) AS bad_timestamp_count,
       count({name}) AS ok_count
FROM (SELECT *, json_type(doc, '$.{name}') AS sent_type FROM messages WHERE shape = 'object')"""
    for name in VIEW_FIELDS
)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in payloads, including fields outside the declared schema."""
    return message_quality.detect_schema_drift(tables.messages(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {MESSAGES_CTE},
members AS (
    SELECT msg_timestamp, unnest(json_keys(doc)) AS field_name, lower(unnest(json_type(doc, '$.*'))) AS kind
    FROM messages)
SELECT field_name,
       if(kind IN ('bigint', 'ubigint', 'double'), 'number', if(kind = 'varchar', 'string', kind)) AS json_type,
       field_name IN {VIEW_FIELDS} AS in_schema, count(*) AS message_count,
       min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM members GROUP BY ALL"""


def network_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived views whose network does not match their campaign's network in the campaign list."""
    return audits.find_network_mismatches(
        tables.archive(spark, data_dir), tables.campaigns(spark, data_dir)
    )


NETWORK_MISMATCH_AUDIT_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE},
taken AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS campaign_views
    FROM archive JOIN (SELECT campaign_id, min(network_id) AS lowest FROM listed GROUP BY ALL) USING (campaign_id)
    WHERE network_id IS NOT NULL)
SELECT campaign_id, network_id AS view_network_id, lowest AS listed_network_id, count(*) AS mismatch_count,
       count(*) / min(campaign_views) AS mismatch_share,
       min(start_timestamp) AS first_start, max(start_timestamp) AS last_start
FROM taken ANTI JOIN listed USING (campaign_id, network_id) GROUP BY 1, 2, 3"""


def duplicate_view_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate view ids in the archive and classify each as an exact repeat, an update or an id collision."""
    return audits.find_duplicate_ids(tables.archive(spark, data_dir))


DUPLICATE_VIEW_AUDIT_SQL = """
SELECT view_id, count(*) AS row_count,
       count(DISTINCT (start_timestamp, end_timestamp, banner_id, campaign_id, network_id)) AS version_count,
       CASE WHEN version_count = 1 THEN 'repeat'
            WHEN count(DISTINCT (start_timestamp, banner_id, campaign_id, network_id)) = 1 THEN 'update'
            ELSE 'clash' END AS kind
FROM view_archive WHERE view_id IS NOT NULL GROUP BY view_id HAVING count(*) > 1"""


def duration_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count durations outside 1 to 600 seconds per campaign and show their effect on the mean."""
    return audits.audit_duration_ranges(tables.archive(spark, data_dir))


DURATION_RANGE_AUDIT_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT campaign_id, count(*) AS view_count, count(*) FILTER (duration IS NULL) AS unknown_count,
       count(*) FILTER (duration < 0) AS negative_count, count(*) FILTER (duration = 0) AS zero_count,
       count(*) FILTER (duration BETWEEN 1 AND 600) AS in_range_count,
       count(*) FILTER (duration > 600) AS too_long_count,
       avg(duration) AS avg_duration, avg(duration) FILTER (duration BETWEEN 1 AND 600) AS avg_in_range
FROM archive GROUP BY campaign_id"""


def campaign_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the campaign list for campaigns without views, unparseable ids, and duplicate rows that inflate counts."""
    return audits.audit_campaign_list(
        tables.campaigns(spark, data_dir), tables.archive(spark, data_dir)
    )


CAMPAIGN_LIST_AUDIT_SQL = f"""
WITH {CAMPAIGNS_CTE},
audited AS (
    SELECT campaign_id, count(*) AS list_rows, count(DISTINCT network_id) AS network_count,
           count(*) - count(network_id) AS rows_without_network,
           (SELECT count(*) FROM view_archive v WHERE v.campaign_id = c.campaign_id) AS view_count
    FROM listed c GROUP BY campaign_id)
SELECT *, view_count * (list_rows - 1) AS surplus_count FROM audited"""


def campaign_list_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the most frequent network in a campaign's views when its mapping is missing, ambiguous or mismatched."""
    return audits.propose_campaign_fixes(
        tables.campaigns(spark, data_dir), tables.archive(spark, data_dir)
    )


CAMPAIGN_LIST_PROPOSALS_SQL = f"""
WITH {CAMPAIGNS_CTE},
leaders AS (
    SELECT campaign_id, network_id AS proposed_network_id, count(*) AS claim_count,
           count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS claim_share
    FROM view_archive WHERE campaign_id IS NOT NULL AND network_id IS NOT NULL GROUP BY campaign_id, network_id
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, network_id) = 1),
listings AS (SELECT campaign_id, list_distinct(list(network_id)) AS networks FROM listed GROUP BY campaign_id)
SELECT campaign_id,
       CASE WHEN networks IS NULL THEN 'unlisted' WHEN len(networks) = 0 THEN 'no_network'
            WHEN len(networks) > 1 THEN 'several_networks' ELSE 'contradicted' END AS problem,
       proposed_network_id, claim_count, claim_share
FROM leaders LEFT JOIN listings USING (campaign_id) WHERE networks IS DISTINCT FROM [proposed_network_id]"""


def view_id_form_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count view id formats per reported network; padded, upper-case, blank and all-zero ids break matching."""
    return audits.count_id_formats(tables.archive(spark, data_dir))


VIEW_ID_FORM_AUDIT_SQL = """
WITH forms AS (
    SELECT network_id, trim(view_id, chr(32) || chr(9) || chr(13) || chr(10)) AS trimmed,
           CASE WHEN view_id IS NULL THEN 'missing' WHEN trimmed = '' THEN 'blank'
                WHEN TRY_CAST(trimmed AS UUID)::VARCHAR IS DISTINCT FROM lower(trimmed) THEN 'other'
                WHEN trimmed <> view_id THEN 'padded' WHEN lower(view_id) <> view_id THEN 'upper_case'
                WHEN trim(view_id, '0-') = '' THEN 'zero' ELSE 'uuid' END AS id_form
    FROM view_archive)
SELECT network_id, id_form, count(*) AS view_count,
       count(*) / sum(count(*)) OVER (PARTITION BY network_id) AS view_share
FROM forms GROUP BY network_id, id_form"""
