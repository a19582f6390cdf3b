"""Schemas for view records and the related tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The view record emitted by producers. Validation errors are reported in this field order.
VIEW_SCHEMA = StructType(
    [
        StructField("view_id", StringType()),
        StructField("start_timestamp", TimestampType()),
        StructField("end_timestamp", TimestampType()),
        StructField("banner_id", LongType()),
        StructField("campaign_id", IntegerType()),
        StructField("network_id", IntegerType()),
    ]
)

VIEW_FIELDS = tuple(VIEW_SCHEMA.fieldNames())
FIVE_FIELDS = tuple(name for name in VIEW_FIELDS if name != "network_id")
TIME_FIELDS = ("start_timestamp", "end_timestamp")
INTEGER_FIELDS = ("banner_id", "campaign_id", "network_id")
REPORTED_FIELDS = ("view_id", *TIME_FIELDS, "campaign_id")
# A producer may resend a view with a later end_timestamp, so the deduplication key excludes that field.
VIEW_DEDUP_KEY = tuple(name for name in VIEW_FIELDS if name != "end_timestamp")

# In priority order: a record with multiple errors is assigned the first matching class.
ERROR_CLASSES = ("empty", "malformed", "missing", "wrong_type", "bad_timestamp")

CAMPAIGN_FIELDS = ("network_id", "campaign_id", "campaign_name")

REPORT_KEY = ("minute_timestamp", "network_id", "campaign_id")
REPORT_COLUMNS = (*REPORT_KEY, "avg_duration", "total_count")
REPORT_PARTITIONS = ("network_id_part", "minute_timestamp_part")

# Output schema shared by the streaming and batch jobs.
STORED_REPORT_SCHEMA = StructType(
    [
        StructField("minute_timestamp", StringType()),
        StructField("network_id", IntegerType()),
        StructField("campaign_id", IntegerType()),
        StructField("avg_duration", DoubleType()),
        StructField("total_count", LongType()),
        StructField("window_start", TimestampType()),
        StructField("late_count", LongType()),
        StructField("network_id_part", IntegerType()),
        StructField("minute_timestamp_part", StringType()),
    ]
)
MESSAGE_SCHEMA = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, msg_key binary, msg_value binary"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
RAW_CAMPAIGN_SCHEMA = "network_id string, campaign_id string, campaign_name string"
CAMPAIGN_FILE_SCHEMA = "file_name string, file_text string"
CAMPAIGN_EDIT_SCHEMA = "update_id bigint, changed_at timestamp, campaign_id int, network_id int, campaign_name string, is_removed boolean"
