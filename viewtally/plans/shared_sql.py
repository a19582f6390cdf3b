"""CTEs and SQL fragments shared across queries. All timestamps are timezone-naive UTC."""

from collections.abc import Sequence

from viewtally.schemas import INTEGER_FIELDS, VIEW_FIELDS

# Matches one hex-encoded UTF-8 character, falling back to the longest valid prefix and then to a single byte.
_UTF8_UNIT = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|.."
)
_MESSAGE_TEXTS = f"""
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp, msg_key, msg_value,
           coalesce(try(decode(msg_value)), array_to_string(list_transform(
               regexp_extract_all(hex(msg_value), '{_UTF8_UNIT}'),
               lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), '')) AS text
    FROM view_log"""
_LINE_TEXTS = "SELECT file_name, line_no, line_text AS text FROM view_lines"


def epoch_seconds_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to whole epoch seconds."""
    return f"epoch(date_trunc('second', {timestamp_expr}))::BIGINT"


def parse_id_sql(column: str) -> str:
    """Return SQL that parses a string column as an integer ID, or NULL if it is invalid."""
    return rf"TRY_CAST(regexp_extract({column}, '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1) AS INTEGER)"


def minute_report_sql(views: str, extra_columns: str = "") -> str:
    """Return the minute report query for a relation of views already attributed to a network."""
    return f"""
    SELECT strftime(start_timestamp, '%Y-%m-%d-%H-%M') AS minute_timestamp, network_id, campaign_id,
           avg(duration) AS avg_duration, count(view_id) AS total_count {extra_columns}
    FROM {views} GROUP BY 1, 2, 3"""


def attributed_views_sql(views: str, campaigns: str = "listed") -> str:
    """Return a subquery that joins each view to every matching campaign row and takes that row's ``network_id``."""
    return f"(SELECT v.* EXCLUDE (network_id), c.network_id FROM {views} v JOIN {campaigns} c USING (campaign_id))"


def is_closed_sql(window_end: str, views: str = "valid_messages") -> str:
    """Return a predicate for windows ending at or before the watermark (latest start time minus ten seconds)."""
    return f"{window_end} + INTERVAL 10 SECOND <= (SELECT max(start_timestamp) FROM {views})"


def _integer_field_sql(field: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> '$.{field}' AS {sql_type}) END AS {field}"""


def _parse_timestamp_sql(column: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
    offset_sql = f"""CASE WHEN {column}[-6] IN ('+', '-')
                      THEN ({column}[-6] || '1')::INT * ({column}[-5:-4]::INT * 60 + {column}[-2:]::INT) ELSE 0 END"""
    return rf"""CASE WHEN regexp_full_match({column}, '{datetime_pattern}(?:Z|[+-]\d\d:[0-5]\d)?')
                     THEN TRY_CAST(regexp_extract({column}, '{datetime_pattern}') AS TIMESTAMP) - to_minutes({offset_sql}) END"""


def _build_record_ctes(
    cte_name: str, source_sql: str, required_fields: Sequence[str] = VIEW_FIELDS
) -> str:
    null_checks = " ".join(
        f"WHEN (doc ->> '$.{field}') IS NULL THEN 'missing:{field}'"
        for field in required_fields
    )
    type_checks = " ".join(
        f"WHEN {f} IS NULL THEN 'wrong_type:{f}'"
        for f in required_fields
        if f in INTEGER_FIELDS
    )
    return rf"""
{cte_name}_as_sent AS (
    SELECT *,
           CASE WHEN doc IS NOT NULL THEN 'object'
                WHEN regexp_matches(text, '[^ \t\r\n]') THEN 'malformed' ELSE 'empty' END AS shape,
           doc ->> '$.view_id' AS view_id,
           doc ->> '$.start_timestamp' AS start_text,
           doc ->> '$.end_timestamp' AS end_text,
           {_integer_field_sql("banner_id", "BIGINT")},
           {_integer_field_sql("campaign_id", "INTEGER")},
           {_integer_field_sql("network_id", "INTEGER")}
    FROM (SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{{]') THEN text END AS doc
          FROM ({source_sql}))),
{cte_name} AS MATERIALIZED (
    SELECT *, {DURATION_SQL} AS duration, date_trunc('minute', start_timestamp) AS start_minute,
           CASE WHEN shape <> 'object' THEN shape {null_checks} {type_checks}
                WHEN start_timestamp IS NULL OR end_timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM (SELECT *, {_parse_timestamp_sql("start_text")} AS start_timestamp, {_parse_timestamp_sql("end_text")} AS end_timestamp
          FROM {cte_name}_as_sent)),
valid_{cte_name} AS (SELECT * FROM {cte_name} WHERE reason IS NULL)"""


def build_message_ctes(required_fields: Sequence[str]) -> str:
    """Build the ``messages`` (decoded topic) and ``valid_messages`` CTEs."""
    return _build_record_ctes("messages", _MESSAGE_TEXTS, required_fields)


DURATION_SQL = (
    f"{epoch_seconds_sql('end_timestamp')} - {epoch_seconds_sql('start_timestamp')}"
)

MESSAGES_CTE = build_message_ctes(VIEW_FIELDS)

# Defines the ``lines`` (decoded producer logs) and ``valid_lines`` CTEs.
LINES_CTE = _build_record_ctes("lines", _LINE_TEXTS)

ARCHIVE_CTE = f"""
archive AS (
    SELECT *, {DURATION_SQL} AS duration, start_timestamp::DATE AS view_date
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(start_timestamp)) AS start_timestamp,
                            make_timestamp(epoch_us(end_timestamp)) AS end_timestamp)
          FROM view_archive)),
started AS (SELECT * FROM archive WHERE start_timestamp IS NOT NULL)"""

CAMPAIGNS_CTE = f"""
listed AS (
    SELECT {parse_id_sql("network_id")} AS network_id, {parse_id_sql("campaign_id")} AS campaign_id, campaign_name
    FROM campaigns)"""

EDITS_CTE = """
edits AS (
    SELECT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM campaign_updates
    QUALIFY row_number() OVER (PARTITION BY campaign_id, changed_at ORDER BY update_id DESC) = 1)"""

EDITED_CAMPAIGNS_CTE = f"""{CAMPAIGNS_CTE},
edited_list AS (
    SELECT network_id, campaign_id, campaign_name, update_id FROM campaign_updates
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND NOT is_removed
    UNION ALL
    SELECT *, NULL FROM listed
    WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaign_updates))"""
