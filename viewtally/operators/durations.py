"""View duration and concurrency metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    zeroifnull,
)

from viewtally.functions.times import MINUTE, duration, has_plausible_duration
from viewtally.operators.ordered import exact_percentiles
from viewtally.workspace import staged

RETENTION_THRESHOLDS = (1, 5, 10, 30, 60, 120, 300, 600)


def percentiles_by_campaign(
    views: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact duration percentiles, minimum and maximum per campaign."""
    percents_by_name = {
        "min_duration": 0,
        **{f"p{percent}": percent for percent in percents},
        "max_duration": 100,
    }
    return exact_percentiles(
        views.filter(duration().isNotNull()),
        ["campaign_id"],
        duration(),
        percents_by_name,
    )


def retention_curve(
    views: DataFrame, thresholds: Sequence[int] = RETENTION_THRESHOLDS
) -> DataFrame:
    """Count, per campaign, the views that reach each duration threshold and how many of them end before the next."""
    thresholds = sorted(thresholds)
    reached_counts = [count_if(col("seconds") >= threshold) for threshold in thresholds]
    points = [
        struct(
            lit(threshold).alias("threshold_seconds"),
            count.alias("reached_count"),
            (count / F.count("*")).alias("reached_share"),
            (count - next_count).alias("band_count"),
        )
        for threshold, count, next_count in zip(
            thresholds, reached_counts, [*reached_counts[1:], lit(0)], strict=True
        )
    ]
    return (
        views.select("campaign_id", duration().alias("seconds"))
        .filter(col("seconds").isNotNull())
        .groupBy("campaign_id")
        .agg(array(*points).alias("points"))
        .select("campaign_id", inline("points"))
    )


def peak_concurrency(views: DataFrame) -> DataFrame:
    """Find each campaign's peak number of concurrent views and when it was first reached.

    Start and end events are first aggregated per minute, giving the concurrency at minute boundaries. A minute is
    pruned if its upper bound (views already open plus its starts) is below the highest boundary concurrency. This
    prunes little in dense traffic, where the same pruning is then repeated per second on the remaining minutes. Only
    the final candidate buckets are sorted, each independently.
    """
    event_structs = [
        struct(
            unix_micros(time).alias("at"),
            unix_seconds(time).alias("second"),
            lit(delta).alias("change"),
        )
        for time, delta in [("start_timestamp", 1), ("end_timestamp", -1)]
    ]
    events = views.filter(
        col("campaign_id").isNotNull() & (col("end_timestamp") > col("start_timestamp"))
    )
    events = events.select("campaign_id", inline(array(*event_structs)))
    events = events.withColumn("minute", floor(col("second") / MINUTE))

    bucket_keys = ["campaign_id", "minute"]
    view_count = F.sum("starts").over(Window.partitionBy("campaign_id"))
    candidates = _filter_peak_candidates(
        _aggregate_concurrency_steps(
            events.withColumn("open", lit(0)), bucket_keys
        ).withColumn("view_count", view_count)
    )
    # Per-second pruning is only worthwhile when there are several starts per second.
    if (
        candidates.agg(F.sum(col("starts") ** 2) / F.sum("starts")).first()[0] or 0
    ) > 4 * MINUTE:
        candidate_events = events.join(candidates, bucket_keys)
        bucket_keys = [*bucket_keys, "second"]
        candidates = _filter_peak_candidates(
            _aggregate_concurrency_steps(candidate_events, bucket_keys, "view_count")
        )

    steps = _aggregate_concurrency_steps(
        events.join(candidates, bucket_keys), [*bucket_keys, "at"], "view_count"
    )
    peak = F.max(
        struct(
            (col("open") + col("net")).alias("open"), (-col("at")).alias("earliness")
        )
    )
    return steps.groupBy("campaign_id", "view_count").agg(
        peak["open"].alias("peak_views"),
        timestamp_micros(-peak["earliness"]).alias("peak_at"),
    )


def _aggregate_concurrency_steps(
    events: DataFrame, keys: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Aggregate events per time step (the last key) into ``starts``, ``net`` change and views already ``open``."""
    preceding_window = (
        Window.partitionBy(*keys[:-1])
        .orderBy(keys[-1])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(*keys, "open", *passthrough_columns)
        .agg(F.sum("change").alias("net"), count_if(col("change") > 0).alias("starts"))
        .withColumn(
            "open", col("open") + zeroifnull(F.sum("net").over(preceding_window))
        )
    )


def _filter_peak_candidates(steps: DataFrame) -> DataFrame:
    peak_lower_bound = F.max(greatest("open", col("open") + col("net"))).over(
        Window.partitionBy("campaign_id")
    )
    is_candidate = (col("starts") > 0) & (col("open") + col("starts") >= col("reached"))
    return staged(
        steps.withColumn("reached", peak_lower_bound)
        .filter(is_candidate)
        .drop("net", "reached")
    )


def compute_watch_time(views: DataFrame) -> DataFrame:
    """Sum watch time in seconds by minute and the view's own network, for views with a plausible duration.

    Views with the same first and last minute are pre-aggregated before being exploded into minutes.
    Each view contributes full minutes, less the seconds before its start and after its end.
    """
    first_second = unix_seconds("start_timestamp")
    last_second = unix_seconds("end_timestamp") - 1
    span_totals = (
        views.filter(has_plausible_duration())
        .groupBy(
            "network_id",
            floor(first_second / MINUTE).alias("first_minute"),
            floor(last_second / MINUTE).alias("last_minute"),
        )
        .agg(
            F.count("*").alias("views"),
            F.sum(pmod(first_second, lit(MINUTE))).alias("unused_before"),
            F.sum(MINUTE - 1 - pmod(last_second, lit(MINUTE))).alias("unused_after"),
        )
    )
    is_first = (col("minute") == col("first_minute")).cast("int")
    is_last = (col("minute") == col("last_minute")).cast("int")
    watch_seconds = (
        col("views") * MINUTE
        - is_first * col("unused_before")
        - is_last * col("unused_after")
    )
    return (
        span_totals.withColumn(
            "minute", explode(sequence("first_minute", "last_minute"))
        )
        .groupBy(
            timestamp_seconds(col("minute") * MINUTE).alias("window_start"),
            "network_id",
        )
        .agg(
            F.sum(watch_seconds).alias("watch_seconds"),
            F.sum("views").alias("open_views"),
            F.sum(is_first * col("views")).alias("started_views"),
        )
    )
