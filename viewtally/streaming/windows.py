"""Event-time aggregations of a stream of views, for append mode.

A window is emitted once, when the watermark (the latest start time minus ``lateness``) passes its end.
Its state is then evicted, and views that arrive for it later are dropped. Every aggregation pre-aggregates
rows before its shuffle, and the campaign list is joined to the totals, so a high-traffic campaign needs no
more state or shuffle than a low-traffic one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    session_window,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    window,
)

from viewtally.functions.means import avg_duration, sum_totals, aggregate_view_totals
from viewtally.functions.times import DAY, HOUR, period_start
from viewtally.operators.campaigns import attribute_to_networks
from viewtally.operators.report import minute_report_from_totals, window_totals
from viewtally.schemas import TIME_FIELDS, VIEW_FIELDS

DEFAULT_WATERMARK_DELAY = "10 seconds"

_TWO_MILLENNIA = 730_485 * DAY


def with_event_time(
    df: DataFrame, time_col: str, lateness: str, output_col: str = "event_time"
) -> DataFrame:
    """Add a watermarked copy of ``time_col``, clamped to at least one second after the Unix epoch.

    The watermark starts at the epoch, so Spark would drop earlier timestamps as late even in the
    first batch. A sender whose clock was reset produces such timestamps.
    """
    return df.withColumn(
        output_col, greatest(time_col, timestamp_seconds(lit(1)))
    ).withWatermark(output_col, lateness)


def with_minute_window(df: DataFrame, time_col: str, lateness: str) -> DataFrame:
    """Add ``window``, the one-minute tumbling window that determines when a row's state can be evicted."""
    watermarked = with_event_time(df, time_col, lateness)
    return watermarked.select(*df.columns, window("event_time", "1 minute"))


def aggregate_minute_totals(
    views: DataFrame, lateness: str = DEFAULT_WATERMARK_DELAY, deduplicate: bool = False
) -> DataFrame:
    """Aggregate views by start minute and campaign. With ``deduplicate``, views equal in all six fields count once."""
    windowed = with_minute_window(
        views.select(*VIEW_FIELDS), "start_timestamp", lateness
    )
    if deduplicate:
        # Including the window in the key keeps a view in state exactly as long as its window is open.
        # Unlike ``dropDuplicates``, counting combines duplicates before they are shuffled to one task.
        distinct_views = windowed.groupBy("window", *VIEW_FIELDS).count()
        windowed = distinct_views.select(*VIEW_FIELDS, window("window", "1 minute"))
    return window_totals(windowed, ("window", "campaign_id"))


def minute_report(
    views: DataFrame,
    campaigns: DataFrame,
    lateness: str = DEFAULT_WATERMARK_DELAY,
    deduplicate: bool = False,
) -> DataFrame:
    """Build the report rows for each minute window, emitted when the window closes."""
    return minute_report_from_totals(
        aggregate_minute_totals(views, lateness, deduplicate), campaigns
    )


def build_sliding_report(
    views: DataFrame,
    campaigns: DataFrame,
    minutes: int = 5,
    lateness: str = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Compute the count and mean duration per network over sliding windows of ``minutes`` with a one-minute slide.

    The minute totals, rather than individual views, are replicated into the overlapping windows.
    """
    shifted_views = views.withColumns(
        {name: _shift_timestamp(name, _TWO_MILLENNIA) for name in TIME_FIELDS}
    )
    sliding_totals = (
        attribute_to_networks(
            aggregate_minute_totals(shifted_views, lateness), campaigns
        )
        .groupBy(window("window", f"{minutes} minutes", "1 minute"), "network_id")
        .agg(*sum_totals())
    )
    bounds = [
        _shift_timestamp(f"window.{bound}", -_TWO_MILLENNIA).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return sliding_totals.select(
        *bounds, "network_id", col("view_count").alias("total_count"), avg_duration()
    )


def build_hourly_rollup(
    views: DataFrame, campaigns: DataFrame, lateness: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Roll up closed minute windows into closed hourly windows per network, within the same query."""
    return (
        attribute_to_networks(aggregate_minute_totals(views, lateness), campaigns)
        .groupBy(
            window("window", "1 hour"),
            period_start("window_start", HOUR).alias("hour_start"),
            "network_id",
        )
        .agg(*sum_totals(), count("*").alias("report_rows"))
        .select(
            "hour_start",
            "network_id",
            col("view_count").alias("total_count"),
            avg_duration(),
            "report_rows",
        )
    )


def sessionize_banner_views(
    views: DataFrame, gap: str = "60 seconds", lateness: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Return each banner's closed sessions, in which consecutive views start at most ``gap`` apart."""
    return (
        views.select(
            *VIEW_FIELDS,
            _shift_timestamp("start_timestamp", _TWO_MILLENNIA).alias("event_time"),
        )
        .withWatermark("event_time", lateness)
        .groupBy(session_window("event_time", gap), "campaign_id", "banner_id")
        .agg(
            F.min("start_timestamp").alias("first_start"),
            F.max("start_timestamp").alias("last_start"),
            *aggregate_view_totals(),
        )
        .select(
            "campaign_id",
            "banner_id",
            "first_start",
            "last_start",
            "view_count",
            avg_duration(),
        )
    )


def with_processing_time(df: DataFrame) -> DataFrame:
    """Add ``processed_at``, the wall-clock time of the row's batch, and the bounds of its one-minute window."""
    timestamped = df.withColumn("processed_at", current_timestamp())
    windowed = timestamped.select("*", window("processed_at", "1 minute"))
    bounds = [
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windowed.select(*timestamped.columns, *bounds)


def _shift_timestamp(time_col: str, seconds: int) -> Column:
    """Shift ``time_col`` by ``seconds``, for windows that may span the epoch and so cannot be clamped to it."""
    return timestamp_micros(unix_micros(time_col) + seconds * 1_000_000)
