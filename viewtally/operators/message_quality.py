"""Data quality metrics for messages. Each function decodes the topic once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    from_json,
    greatest,
    inline,
    json_object_keys,
    left,
    lit,
    map_entries,
    regexp_replace,
    row_number,
    struct,
    timestamp_seconds,
    transform,
    when,
    zeroifnull,
)

from viewtally.functions.times import MINUTE, period_index, period_start
from viewtally.operators.campaigns import count_list_rows
from viewtally.operators.records import (
    PERMISSIVE_RULES,
    parse_raw_records,
    classify,
    error_class,
)
from viewtally.schemas import ERROR_CLASSES, INTEGER_FIELDS, VIEW_FIELDS

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Matches every JSON string, capturing keys in full but only the quotes of values.
_NAME_OR_QUOTES = rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")'
# Maps a JSON value's first character to its type, after string values are emptied. Anything else is a number.
_JSON_TYPES = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
    "n": "null",
}


def count_message_outcomes(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count messages per arrival minute by outcome: rejected (by error class), unmatched to a campaign, or reported."""
    error = col("fault")
    list_rows = col("list_rows")
    message_count = col("messages")

    def count_where(condition: Column, name: str) -> Column:
        return F.sum(when(condition, message_count).otherwise(0)).alias(f"{name}_count")

    return (
        classify(messages)
        .groupBy(
            period_start("msg_timestamp", MINUTE).alias("arrival_minute"),
            error_class().alias("fault"),
            "campaign_id",
        )
        .agg(count("*").alias("messages"))
        .join(count_list_rows(campaigns, "campaign_id"), "campaign_id", "left")
        .groupBy("arrival_minute")
        .agg(
            F.sum(message_count).alias("message_count"),
            *[count_where(error == name, name) for name in ERROR_CLASSES],
            count_where(error.isNull() & list_rows.isNull(), "unmatched"),
            count_where(error.isNull() & list_rows.isNotNull(), "matched"),
            zeroifnull(F.sum(when(error.isNull(), message_count * list_rows))).alias(
                "report_count"
            ),
        )
    )


def summarise_rejects(rejects: DataFrame) -> DataFrame:
    """Summarise quarantined records by reason: count, topic partition count, time range and earliest example."""
    first_reject = F.min(struct("msg_timestamp", "msg_partition", "msg_offset"))
    per_partition = rejects.groupBy("reason", "msg_partition").agg(
        count("*").alias("rejects"),
        first_reject.alias("first"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    return per_partition.groupBy("reason").agg(
        F.sum("rejects").alias("reject_count"),
        count("*").alias("partition_count"),
        F.min("first")["msg_timestamp"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first")["msg_partition"].alias("example_partition"),
        F.min("first")["msg_offset"].alias("example_offset"),
    )


def detect_incidents(messages: DataFrame, rate_denominator: int = 10) -> DataFrame:
    """Find runs of consecutive arrival minutes in which one error class's rate exceeds 1/``rate_denominator``."""
    minute = col("minute")
    reject_count = col("count")
    message_count = col("messages")
    # Gaps and islands: minute minus row number is constant within a run of consecutive minutes.
    incident_key = minute - row_number().over(
        Window.partitionBy("fault_class").orderBy(minute)
    )
    return (
        classify(messages)
        .groupBy(
            period_index("msg_timestamp", MINUTE).alias("minute"),
            error_class().alias("fault_class"),
        )
        .count()
        .withColumn("messages", F.sum("count").over(Window.partitionBy(minute)))
        .filter(
            col("fault_class").isNotNull()
            & (reject_count * rate_denominator > message_count)
        )
        .withColumn("calm_minutes", incident_key)
        .groupBy("fault_class", "calm_minutes")
        .agg(
            timestamp_seconds(F.min(minute) * MINUTE).alias("began_at"),
            timestamp_seconds((F.max(minute) + 1) * MINUTE).alias("ended_at"),
            F.sum(message_count).alias("message_count"),
            F.sum(reject_count).alias("reject_count"),
            F.max(reject_count / message_count).alias("peak_share"),
        )
        .drop("calm_minutes")
    )


def count_field_errors(messages: DataFrame) -> DataFrame:
    """Count, for each view field, the JSON objects in which it is absent, null, unparseable or valid."""
    # The object's keys are needed to distinguish absent fields from nulls, so extract them only for incomplete records.
    is_incomplete = greatest(*[col(name).isNull() for name in VIEW_FIELDS])
    json_keys = when(is_incomplete, json_object_keys(col("value").cast("string")))
    objects = (
        classify(messages, PERMISSIVE_RULES)
        .filter(col("shape") == "object")
        .withColumn("names", json_keys)
    )
    status_counts = objects.groupBy(
        *[_field_status(name).alias(name) for name in VIEW_FIELDS]
    ).count()

    def count_statuses(field: str) -> Column:
        counts = [
            zeroifnull(F.sum(when(col(field) == status, col("count")))).alias(
                f"{status}_count"
            )
            for status in ("absent", "null", "wrong_type", "bad_timestamp", "ok")
        ]
        return struct(lit(field).alias("field_name"), *counts)

    return status_counts.agg(
        array(*map(count_statuses, VIEW_FIELDS)).alias("tallies")
    ).select(inline("tallies"))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List every top-level key and JSON type that producers send, with its message count and first and last seen times.

    All messages that the decoder classifies as objects are included. A duplicate key counts once per distinct type.
    """
    objects = parse_raw_records(messages.select("msg_timestamp", "value")).filter(
        col("shape") == "object"
    )
    # Empty the string values first; parsed as text, the string "7" would be indistinguishable from the number 7.
    masked_json = regexp_replace(col("value").cast("string"), _NAME_OR_QUOTES, "$1$2$3")
    json_types = create_map(
        *[lit(item) for pair in _JSON_TYPES.items() for item in pair]
    )

    def infer_type(entry: Column) -> Column:
        json_type = json_types[left(coalesce(entry["value"], lit("null")), lit(1))]
        return struct(
            entry["key"].alias("field_name"),
            coalesce(json_type, lit("number")).alias("json_type"),
        )

    fields = array_distinct(
        transform(
            map_entries(from_json(masked_json, "map<string, string>")), infer_type
        )
    )
    return (
        objects.select("msg_timestamp", inline(fields))
        .groupBy("field_name", "json_type")
        .agg(
            col("field_name").isin(*VIEW_FIELDS).alias("in_schema"),
            count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def _field_status(field: str) -> Column:
    has_value = (
        col("parsed_value")[field].isNotNull() | col("field_text")[field].isNotNull()
    )
    return (
        when(col(field).isNotNull(), "ok")
        .when(has_value, "wrong_type" if field in INTEGER_FIELDS else "bad_timestamp")
        .when(array_contains("names", field), "null")
        .otherwise("absent")
    )
