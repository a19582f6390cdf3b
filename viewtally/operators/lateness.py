"""Broker arrival lag and the impact of late views on the streaming report.

These functions simulate the watermark over stored views in one batch, so a watermark delay can be
evaluated without running the stream. The input needs ``msg_timestamp`` in addition to the view fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from viewtally.functions.times import (
    MINUTE,
    duration,
    period_index,
    period_start,
    seconds_between,
)
from viewtally.operators.ordered import exact_percentiles, with_preceding_max
from viewtally.workspace import checkpoint_aggregate, staging

LATENESS_SECONDS = 10
CANDIDATE_DELAYS = (0, 10, 30, 60, 120, 300, 600, 1800, 3600)

_MINUTES_PER_DAY = 24 * 60


def lag_percentiles(views: DataFrame, period_seconds: int = 15 * MINUTE) -> DataFrame:
    """Compute exact percentiles of lag (seconds from view end to arrival) per arrival period and network."""
    return exact_percentiles(
        views.withColumn(
            "arrival_quarter", period_start("msg_timestamp", period_seconds)
        ),
        keys=["arrival_quarter", "network_id"],
        value=seconds_between("end_timestamp", "msg_timestamp"),
        percents={"p50_lag": 50, "p95_lag": 95, "p99_lag": 99, "max_lag": 100},
        extra=[_sum_if(col("value") < 0, "frequency").alias("early_count")],
    )


def late_drops_by_campaign(
    views: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Count each campaign's late views dropped under a one-minute trigger, with mean duration with and without them."""
    is_late = coalesce(col("overtaken_by") >= lateness_seconds, lit(False))
    on_time_avg_duration = try_divide(
        _sum_if(~is_late, "seconds"), _sum_if(~is_late, "views")
    )
    return (
        _count_by_lateness(views, "campaign_id")
        .groupBy("campaign_id")
        .agg(
            F.sum("views").alias("view_count"),
            _sum_if(is_late, "views").alias("late_count"),
            (F.sum("seconds") / F.sum("views")).alias("avg_duration"),
            on_time_avg_duration.alias("avg_duration_kept"),
        )
    )


def late_drops_by_delay(
    views: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the views that each candidate watermark delay (in seconds) would drop under a one-minute trigger."""
    delay_metrics = [
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("views")).alias("view_count"),
            _sum_if(col("overtaken_by") >= delay, "views").alias("late_count"),
        )
        for delay in delays
    ]
    return (
        _count_by_lateness(views)
        .agg(array(*delay_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("late_share", try_divide("late_count", "view_count"))
    )


def close_latency(
    views: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute when the watermark closed each start-minute window and how many of its views had arrived by then."""
    # A view advances the watermark, closing every window before its ``first_open_minute``.
    first_open_minute = floor(
        (unix_seconds("start_timestamp") - lateness_seconds) / MINUTE
    )
    arrivals = views.select(
        period_index("start_timestamp", MINUTE).alias("minute"),
        first_open_minute.alias("first_open_minute"),
        unix_micros("msg_timestamp").alias("arrival"),
    )
    with staging(views.sparkSession) as stage:
        arrivals = stage(arrivals)
        window_counts = checkpoint_aggregate(
            arrivals.join(stage(_window_close_times(arrivals)), "minute")
            .groupBy("minute", "closing")
            .agg(
                count("*").alias("view_count"),
                F.sum((col("arrival") <= col("closing")).cast("int")).alias(
                    "arrived_count"
                ),
            )
        )
    closed_at = timestamp_micros("closing")
    minute_start = col("minute") * MINUTE
    return window_counts.select(
        timestamp_seconds(minute_start).alias("window_start"),
        "view_count",
        closed_at.alias("closed_at"),
        (unix_seconds(closed_at) - minute_start - MINUTE).alias("wait_seconds"),
        "arrived_count",
    )


def _window_close_times(arrivals: DataFrame) -> DataFrame:
    """Return the earliest arrival time that closes each ``minute`` window, as ``closing``."""
    window_entry = struct("minute", lit(None).cast("long").alias("arrival"))
    watermark_entry = struct(col("first_open_minute").alias("minute"), "arrival")
    timeline = (
        arrivals.select(inline(array(window_entry, watermark_entry)))
        .groupBy("minute")
        .agg(F.min("arrival").alias("arrival"))
    )
    # Negate both order and value to compute the minimum arrival over later minutes as a preceding maximum.
    negated = with_preceding_max(
        timeline, "turned", -col("minute"), -col("arrival"), _MINUTES_PER_DAY
    )
    return negated.select("minute", (-col("turned")).alias("closing"))


def _count_by_lateness(views: DataFrame, *keys: str) -> DataFrame:
    """Count views by lateness (``overtaken_by``): the seconds from the end of their window to the maximum
    event time seen in earlier arrival minutes. Lateness is null for the first arrival minute.
    """
    totals = checkpoint_aggregate(
        views.groupBy(
            period_index("msg_timestamp", MINUTE).alias("arrival_minute"),
            ((period_index("start_timestamp", MINUTE) + 1) * MINUTE).alias(
                "minute_end"
            ),
            *keys,
        ).agg(
            count("*").alias("views"),
            F.sum(duration().cast("double")).alias("seconds"),
            F.max(unix_seconds("start_timestamp")).alias("latest_start"),
        )
    )
    batches = totals.groupBy("arrival_minute").agg(
        F.max("latest_start").alias("latest_start")
    )
    max_seen = with_preceding_max(
        batches,
        "frontier",
        col("arrival_minute"),
        col("latest_start"),
        _MINUTES_PER_DAY,
    )
    return totals.join(max_seen.drop("latest_start"), "arrival_minute").select(
        *keys,
        "views",
        "seconds",
        (col("frontier") - col("minute_end")).alias("overtaken_by"),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return zeroifnull(F.sum(when(condition, col(column))))
