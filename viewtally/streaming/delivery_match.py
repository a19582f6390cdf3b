"""Delivery confirmation using a stream-stream join of sender logs and topic messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    now,
    pmod,
    sequence,
    unix_seconds,
    xxhash64,
)

from viewtally.functions.times import period_start, seconds_between
from viewtally.sources.folders import Folder, read_parquet
from viewtally.sources.stored_table import StoredTable
from viewtally.streaming import running
from viewtally.streaming.windows import with_event_time

# Default watermark delay: how long after a view ends its sender may deliver the log file.
LOG_ALLOWANCE = "30 minutes"

_JOIN_KEY = ["view_id", "start_second"]

# Returns a source's valid views: a streaming DataFrame when called with True, a batch DataFrame otherwise.
Source = Callable[[bool], DataFrame]


class DeliveryMatchJob:
    """Runs ``match_deliveries`` incrementally on all available data from both sources, writing under ``output``."""

    def __init__(self, spark: SparkSession, output: str, lateness: str = LOG_ALLOWANCE):
        self._spark = spark
        self._output = output
        self._allowance = lateness
        self.crowded = StoredTable(spark, f"{output}/crowded_views")
        self._dropped = StoredTable(spark, f"{output}/dropped")

    def run(self, log_source: Source, topic_source: Source) -> DataFrame:
        """Match new records and return all pairs matched so far."""
        self._renew_lanes(
            find_skewed_keys(
                log_source(False),
                topic_source(False),
                running.get_state_partition_count(self._spark),
            )
        )
        matches = match_deliveries(
            log_source(True),
            topic_source(True),
            self.crowded.read(),
            lateness=self._allowance,
        )
        query = running.start_parquet_sink(matches, self._output, large_state=True)
        running.supervise(query)
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        dropped_count = (
            lit(sum(op.numRowsDroppedByWatermark for op in state_operators))
            .cast("long")
            .alias("dropped_count")
        )
        self._dropped.append(
            self._spark.range(1, numPartitions=1).select(
                now().alias("run_at"), dropped_count
            )
        )
        return read_parquet(self._spark, f"{self._output}/table", matches.schema)

    def dropped(self) -> DataFrame:
        """Return the number of records dropped by the watermark per run. Salted records count once per replica."""
        return self._dropped.read()

    def _renew_lanes(self, skewed_keys: DataFrame) -> None:
        """Update the salt bucket counts, except for keys still in the join state, which would otherwise miss matches."""
        checkpoint = Folder(self._spark, f"{self._output}/checkpoint")
        last_started, last_committed = running.get_last_batch_ids(checkpoint)
        if last_started != last_committed:
            return
        if last_committed is not None:
            state_reader = self._spark.read.format("statestore")
            lines, messages = (
                state_reader.load(f"{self._output}/checkpoint", joinSide=side)
                for side in ("left", "right")
            )
            buffered_keys = (
                lines.select("value.*")
                .select(_JOIN_KEY)
                .union(messages.select("value.*").select(_JOIN_KEY))
                .distinct()
            )
            retained_keys = self.crowded.read().join(
                buffered_keys, _JOIN_KEY, "left_semi"
            )
            skewed_keys = skewed_keys.join(
                buffered_keys, _JOIN_KEY, "left_anti"
            ).unionByName(retained_keys)
        self.crowded.replace(skewed_keys)


def match_deliveries(
    logged_views: DataFrame,
    topic_views: DataFrame,
    skewed_keys: DataFrame | None = None,
    min_delay: int = -60,
    max_delay: int = 600,
    lateness: str = LOG_ALLOWANCE,
) -> DataFrame:
    """Join each logged view to messages with the same ID and start that arrived within the delay bounds of its end.

    Both streams are watermarked and the delay is bounded, so Spark evicts a record from state once it
    can no longer match. ``lateness`` must cover the time a sender takes to deliver a log file.
    ``skewed_keys``, from ``find_skewed_keys``, lists the keys to salt across several tasks;
    a key's salt bucket counts must not change while it has records in the join state.
    """
    lines = logged_views.select(
        "file_name",
        "line_no",
        *_join_key_columns(),
        period_start("end_timestamp", 1).alias("ended"),
    )
    messages = topic_views.select(
        "msg_partition",
        "msg_offset",
        *_join_key_columns(),
        period_start("msg_timestamp", 1).alias("arrived"),
    )
    join_keys = list(_JOIN_KEY)
    if skewed_keys is not None:
        lines = _salt_records(
            lines, skewed_keys, "line", "message", xxhash64("file_name", "line_no")
        )
        messages = _salt_records(
            messages,
            skewed_keys,
            "message",
            "line",
            xxhash64("msg_partition", "msg_offset"),
        )
        join_keys += ["line_lane", "message_lane"]

    lines = with_event_time(lines, "ended", lateness, "line_time").alias("line")
    messages = with_event_time(messages, "arrived", lateness, "message_time").alias(
        "message"
    )
    delay = seconds_between("ended", "arrived")
    # Repeat the delay bounds on the watermarked columns so that Spark can evict state.
    conditions = [
        *[col(f"line.{name}") == col(f"message.{name}") for name in join_keys],
        col("message_time")
        >= col("line_time") + expr(f"interval {min(min_delay, 0)} seconds"),
        col("message_time")
        <= col("line_time") + expr(f"interval {max(max_delay, 0)} seconds"),
        greatest(min_delay - delay, delay - max_delay) <= 0,
    ]
    return lines.join(messages, conditions).select(
        "file_name",
        "line_no",
        "msg_partition",
        "msg_offset",
        "line.view_id",
        delay.alias("delay_seconds"),
    )


def find_skewed_keys(
    logged_views: DataFrame, topic_views: DataFrame, tasks: int
) -> DataFrame:
    """Return the join keys whose row count exceeds one task's share of either source, with their salt bucket counts.

    There are fewer than ``2 * tasks`` such keys. Salting only affects which
    task joins two records, never whether they match.
    """

    def compute_bucket_counts(views: DataFrame, side: str) -> DataFrame:
        key_counts = views.groupBy(*_join_key_columns()).count()
        row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
        bucket_count = least(ceil(row_fraction * tasks), "count").alias(f"{side}_lanes")
        return key_counts.select(*_JOIN_KEY, bucket_count).filter(
            col(f"{side}_lanes") > 1
        )

    return compute_bucket_counts(logged_views, "line").join(
        compute_bucket_counts(topic_views, "message"), _JOIN_KEY, "full"
    )


def _join_key_columns() -> list[Column]:
    return [col("view_id"), unix_seconds("start_timestamp").alias("start_second")]


def _salt_records(
    records: DataFrame,
    skewed_keys: DataFrame,
    side: str,
    other_side: str,
    record_hash: Column,
) -> DataFrame:
    """Salt each record and replicate it across the other side's salt buckets, so each pair joins exactly once."""

    def get_bucket_count(join_side: str) -> Column:
        return coalesce(f"{join_side}_lanes", lit(1))

    return records.join(broadcast(skewed_keys), _JOIN_KEY, "left").select(
        *records.columns,
        pmod(record_hash, get_bucket_count(side)).alias(f"{side}_lane"),
        explode(sequence(lit(0), get_bucket_count(other_side) - 1)).alias(
            f"{other_side}_lane"
        ),
    )
