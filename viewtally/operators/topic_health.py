"""Topic health checks: completeness, partition skew and message key correctness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewtally.functions.times import (
    MINUTE,
    period_index,
    period_start,
    seconds_between,
)
from viewtally.operators.records import classify, with_view_id
from viewtally.schemas import VIEW_DEDUP_KEY

CANDIDATE_RETENTIONS = (3, 15, 60, 360)


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute load, offset range and counts of keys not matching the view id, per topic partition and arrival minute."""
    return (
        with_view_id(messages)
        .groupBy(
            "msg_partition",
            period_start("msg_timestamp", MINUTE).alias("arrival_minute"),
        )
        .agg(
            count("*").alias("message_count"),
            zeroifnull(F.sum(octet_length("value"))).alias("value_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(col("msg_key").isNull()).alias("null_key_count"),
            count_if(col("msg_key") != col("view_id").cast("binary")).alias(
                "wrong_key_count"
            ),
        )
    )


def compute_retention_sizes(
    messages: DataFrame, retention_minutes: Sequence[int] = CANDIDATE_RETENTIONS
) -> DataFrame:
    """Compute the peak retained messages and bytes per topic partition and candidate retention period.

    This is the broker disk space needed to cover a job outage of that length, and the backlog
    on restart. Messages are pre-aggregated per arrival minute before sorting.
    """
    message_bytes = zeroifnull(octet_length("msg_key")) + zeroifnull(
        octet_length("value")
    )

    def sum_retained(minutes: int) -> Column:
        retention_window = (
            Window.partitionBy("msg_partition")
            .orderBy("minute")
            .rangeBetween(1 - minutes, 0)
        )
        totals = [
            F.sum(name).over(retention_window).alias(name)
            for name in ("messages", "bytes")
        ]
        return struct(lit(minutes).alias("retention_minutes"), *totals)

    return (
        messages.groupBy(
            "msg_partition", period_index("msg_timestamp", MINUTE).alias("minute")
        )
        .agg(count("*").alias("messages"), F.sum(message_bytes).alias("bytes"))
        .select(
            "msg_partition", array(*map(sum_retained, retention_minutes)).alias("held")
        )
        .select("msg_partition", inline("held"))
        .groupBy("msg_partition", "retention_minutes")
        .agg(
            F.max("messages").alias("peak_messages"), F.max("bytes").alias("peak_bytes")
        )
    )


def find_offset_gaps(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each topic partition.

    A topic partition is too large to sort in one task. Consecutive messages are compared within blocks of
    ``2 ** block_bits`` offsets, and then across block boundaries using one row per block.
    """
    blocks = messages.select(
        "msg_partition",
        shiftright("msg_offset", block_bits).alias("block"),
        "msg_offset",
        "msg_timestamp",
    )
    message = struct("msg_offset", "msg_timestamp")
    block_window = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    intra_block_pairs = blocks.select(
        "msg_partition",
        lag(message).over(block_window).alias("before"),
        message.alias("after"),
    )

    block_bounds = blocks.groupBy("msg_partition", "block").agg(
        struct(F.min("msg_offset"), min_by("msg_timestamp", "msg_offset")).alias(
            "first"
        ),
        struct(F.max("msg_offset"), max_by("msg_timestamp", "msg_offset")).alias(
            "last"
        ),
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("block")
    cross_block_pairs = block_bounds.select(
        "msg_partition", lag("last").over(partition_window), "first"
    )

    prev_offset = col("before.msg_offset")
    next_offset = col("after.msg_offset")
    return (
        intra_block_pairs.union(cross_block_pairs)
        .filter(next_offset - prev_offset > 1)
        .select(
            "msg_partition",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing_count"),
            col("before.msg_timestamp").alias("before_timestamp"),
            col("after.msg_timestamp").alias("after_timestamp"),
        )
    )


def reconcile(logged_views: DataFrame, topic_views: DataFrame) -> DataFrame:
    """Count the distinct view ids per campaign found only in the producer logs, only in the topic, or in both."""
    keys = ["campaign_id", "view_id"]
    logged = col("logged")
    delivered = col("delivered")
    in_both = col("in_both")
    return (
        logged_views.select(*keys, lit(True).alias("from_log"))
        .unionByName(topic_views.select(*keys, lit(False).alias("from_log")))
        .groupBy(*keys)
        .agg(
            bool_or("from_log").alias("logged"),
            bool_or(~col("from_log")).alias("delivered"),
        )
        .groupBy("campaign_id")
        .agg(
            count_if(logged & delivered).alias("in_both"),
            count_if(~delivered).alias("only_in_files"),
            count_if(~logged).alias("only_in_topic"),
        )
        .withColumn(
            "delivered_share", try_divide(in_both, in_both + col("only_in_files"))
        )
    )


def audit_log_files(log_lines: DataFrame, topic_views: DataFrame) -> DataFrame:
    """Count the lines, rejects, distinct view ids and ids delivered to the topic for each producer log file."""
    valid_id = when(col("reason").isNull(), col("view_id")).alias("view_id")
    line_counts = (
        classify(log_lines)
        .groupBy("file_name", valid_id)
        .agg(count("*").alias("lines"))
    )
    delivered_ids = topic_views.select(
        "view_id", lit(True).alias("delivered")
    ).distinct()
    return (
        line_counts.join(delivered_ids, "view_id", "left")
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(col("view_id").isNull(), col("lines")).otherwise(0)).alias(
                "reject_count"
            ),
            count("view_id").alias("view_count"),
            count("delivered").alias("delivered_count"),
        )
        .withColumn("delivered_share", try_divide("delivered_count", "view_count"))
    )


def summarise_resends(topic_views: DataFrame) -> DataFrame:
    """Summarise resent views, end time corrections and resend delays per claimed network.

    Messages belong to the same view if they match on every view field except ``end_timestamp``.
    """
    was_resent = col("messages") > 1
    resend_delay = when(was_resent, col("gap"))
    return (
        topic_views.groupBy(*VIEW_DEDUP_KEY)
        .agg(
            count("*").alias("messages"),
            (F.min("end_timestamp") != F.max("end_timestamp")).alias("corrected"),
            seconds_between(F.min("msg_timestamp"), F.max("msg_timestamp")).alias(
                "gap"
            ),
        )
        .groupBy("network_id")
        .agg(
            F.sum("messages").alias("message_count"),
            count("*").alias("view_count"),
            count_if(was_resent).alias("resent_count"),
            count_if("corrected").alias("corrected_count"),
            avg(resend_delay).alias("avg_gap_seconds"),
            F.max(resend_delay).alias("max_gap_seconds"),
        )
    )
