"""Manual watermarking of minute windows in ``foreachBatch``, for jobs that must identify every late view.

Spark's built-in watermark drops late rows without exposing them. This module applies the same rule using a small
state table carried between micro-batches, which holds the totals and latest start time of each open window.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, unix_seconds, when

from viewtally.functions.means import TOTAL_COLUMNS, sum_totals
from viewtally.functions.times import MINUTE, period_start
from viewtally.operators.report import window_totals
from viewtally.sources.folders import BatchFolderSink
from viewtally.workspace import checkpoint_aggregate

_SCHEMA = (
    "window_start timestamp, campaign_id int, view_count bigint, timed_count bigint, total_duration double, "
    "latest_start timestamp"
)


class OpenWindowStore:
    """Stores the open minute windows under ``path`` after each micro-batch. Reprocessing a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, lateness: str):
        self._batches = BatchFolderSink(spark, path, _SCHEMA)
        self._lateness = lateness

    def closed_before(self, batch_id: int) -> Column:
        """Return the cutoff before which earlier batches have closed all windows, or null if they had no views."""
        return (
            self._limit(self._batches.read_batch(batch_id - 1))
            if batch_id
            else lit(None).cast("timestamp")
        )

    def add(self, views: DataFrame, should_count: Column, batch_id: int) -> DataFrame:
        """Merge a batch into the state and return the ``window_totals`` of the windows it closes.

        All views contribute to the watermark, but only those matching ``should_count`` are added to the totals.
        The condition must exclude views that start before ``closed_before``.
        """
        latest_start = F.max("start_timestamp").alias("latest_start")
        batch_totals = window_totals(
            views.withColumn("counts", should_count),
            ("campaign_id", "counts"),
            extra=[latest_start],
        )
        batch_totals = batch_totals.withColumns(
            {
                name: when(col("counts"), col(name)).otherwise(0)
                for name in TOTAL_COLUMNS
            }
        )
        combined = (
            batch_totals.drop("counts").unionByName(
                self._batches.read_batch(batch_id - 1)
            )
            if batch_id
            else batch_totals
        )
        latest_start = F.max("latest_start").alias("latest_start")
        totals = checkpoint_aggregate(
            combined.groupBy("window_start", "campaign_id").agg(
                *sum_totals(), latest_start
            )
        )
        is_closed = col("window_start") < self._limit(totals)
        self._batches.write(totals.filter(~is_closed), batch_id)
        return totals.filter(is_closed & (col("view_count") > 0)).drop("latest_start")

    def _limit(self, totals: DataFrame) -> Column:
        watermark = F.max("latest_start") - expr(f"interval {self._lateness}")
        (cutoff_seconds,) = totals.agg(
            unix_seconds(period_start(watermark, MINUTE))
        ).first()
        return timestamp_seconds(lit(cutoff_seconds).cast("long"))
