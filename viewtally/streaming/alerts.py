"""Streaming alerts for high reject rates and inactive campaigns."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.times import MINUTE, period_index, period_start
from viewtally.operators.records import (
    SIX_FIELD_RULES,
    ValidationRules,
    classify,
    error_class,
)
from viewtally.schemas import ERROR_CLASSES
from viewtally.sources.folders import BatchFolderSink
from viewtally.streaming import running
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger
from viewtally.streaming.windows import DEFAULT_WATERMARK_DELAY, with_minute_window
from viewtally.workspace import checkpoint_aggregate

_ALERT_SCHEMA = "campaign_id int, silent_since timestamp, resumed_at timestamp"
_STATUS_SCHEMA = "campaign_id int, last_seen timestamp, reported_silent_since timestamp"


def reject_rate_alerts(
    messages: DataFrame,
    threshold: Fraction = Fraction(1, 5),
    lateness: str = DEFAULT_WATERMARK_DELAY,
    rules: ValidationRules = SIX_FIELD_RULES,
) -> DataFrame:
    """Return one row per finalized one-minute arrival window whose reject rate exceeds ``threshold``."""
    classified_df = classify(messages, rules).select(
        "msg_timestamp", error_class().alias("fault")
    )
    error_classes = [*ERROR_CLASSES, *rules.implausible()]
    minute_counts_df = (
        with_minute_window(classified_df, "msg_timestamp", lateness)
        .groupBy(
            "window", period_start("msg_timestamp", MINUTE).alias("arrival_minute")
        )
        .agg(
            count("*").alias("message_count"),
            count("fault").alias("reject_count"),
            array(*[count_if(col("fault") == name) for name in error_classes]).alias(
                "by_class"
            ),
        )
    )
    top_class_index = array_position("by_class", array_max("by_class")).cast("int")
    return minute_counts_df.filter(
        col("reject_count") * threshold.denominator
        > col("message_count") * threshold.numerator
    ).select(
        "arrival_minute",
        "message_count",
        "reject_count",
        (col("reject_count") / col("message_count")).alias("reject_share"),
        element_at(lit(error_classes), top_class_index).alias("top_reason"),
    )


class SilenceMonitor:
    """Logs an alert when a campaign has had no views for more than ``timeout_seconds``, and again when it resumes.

    The current time is the latest arrival time across all campaigns, so inactivity is detected without
    waiting for the campaign's next view. The only state is one status row per campaign, carried between
    micro-batches. It is stored in a table because state store timeouts have only millisecond precision
    and would require all of a campaign's views in one task. An out-of-order view in a later batch does
    not retract an alert.
    """

    def __init__(
        self, spark: SparkSession, output: str, timeout_seconds: int = 5 * MINUTE
    ):
        self._spark = spark
        self._limit_seconds = timeout_seconds
        self._checkpoint = f"{output}/checkpoint"
        self._alerts = BatchFolderSink(spark, f"{output}/alerts", _ALERT_SCHEMA)
        self._status = BatchFolderSink(spark, f"{output}/status", _STATUS_SCHEMA)

    def start(
        self, views: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start monitoring a stream of valid views."""
        writer = views.select("campaign_id", "msg_timestamp").writeStream.foreachBatch(
            self.add_batch
        )
        return running.start(self._spark, writer, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return one row per inactivity gap; ``resumed_at`` is null while the gap is ongoing."""
        return (
            self._alerts.read()
            .groupBy("campaign_id", "silent_since")
            .agg(F.max("resumed_at").alias("resumed_at"))
        )

    def add_batch(self, views: DataFrame, batch_id: int) -> None:
        """Log the inactivity gaps closed or first detected in this micro-batch, and update campaign status."""
        # A gap longer than the timeout cannot fit in a timeout-sized bucket, so its first and last arrivals suffice.
        activity_df = views.groupBy(
            "campaign_id", period_index("msg_timestamp", self._limit_seconds)
        ).agg(
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
            lit(None).cast("timestamp").alias("reported_silent_since"),
        )
        if batch_id > 0:
            activity_df = activity_df.unionByName(
                self._status.read_batch(batch_id - 1), allowMissingColumns=True
            )
        activity_df = checkpoint_aggregate(activity_df)

        preceding_window = (
            Window.partitionBy("campaign_id")
            .orderBy("first_seen")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        closed_gaps_df = activity_df.select(
            "campaign_id",
            F.max("last_seen").over(preceding_window).alias("silent_since"),
            col("first_seen").alias("resumed_at"),
        ).filter(self._too_long("silent_since", "resumed_at"))

        latest_arrival = activity_df.agg(F.max("last_seen")).scalar()
        status_df = (
            activity_df.groupBy("campaign_id")
            .agg(
                F.max("last_seen").alias("last_seen"),
                F.max("reported_silent_since").alias("already_reported"),
            )
            .withColumn(
                "reported_silent_since",
                when(self._too_long("last_seen", latest_arrival), col("last_seen")),
            )
        )
        silent_since = col("reported_silent_since")
        new_gaps_df = status_df.filter(
            silent_since.isNotNull() & ~silent_since.eqNullSafe(col("already_reported"))
        )
        alerts_df = closed_gaps_df.unionByName(
            new_gaps_df.select("campaign_id", silent_since.alias("silent_since")), True
        )
        self._alerts.write(alerts_df, batch_id)
        self._status.write(status_df.drop("already_reported"), batch_id)

    def _too_long(self, start_col: str, end_col: Column | str) -> Column:
        return (
            unix_micros(end_col) - unix_micros(start_col)
            > self._limit_seconds * 1_000_000
        )
