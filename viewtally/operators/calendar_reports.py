"""Reports by day and by hour of the week.

Each report first aggregates the views to one row per campaign and period. Subsequent joins and
window functions run on those aggregates, so their cost scales with the date range, not the traffic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    lag,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from viewtally.functions.means import avg_duration, sum_totals, aggregate_view_totals
from viewtally.functions.times import (
    HOUR,
    timestamp_literal,
    local_date,
    period_index,
    utc_date,
    utc_hour_of_day,
)
from viewtally.operators.campaigns import attribute_to_networks
from viewtally.workspace import checkpoint_aggregate

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def compute_daily_subtotals(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Roll up view count and mean duration by day, network and campaign; ``row_level`` labels the rollup level."""
    row_level = (
        when(grouping("view_date") == 1, "total")
        .when(grouping("network_id") == 1, "day")
        .when(grouping("campaign_id") == 1, "network")
        .otherwise("campaign")
    )
    keys = ["view_date", "network_id", "campaign_id"]
    return (
        attribute_to_networks(_daily_campaign_totals(views), campaigns)
        .rollup(*keys)
        .agg(row_level.alias("row_level"), *sum_totals())
        .select("row_level", *keys, "view_count", avg_duration())
    )


def aggregate_by_local_day(views: DataFrame, time_zone: str) -> DataFrame:
    """Compute view count and mean duration per campaign and calendar day in the given time zone."""
    daily_totals = _campaign_totals(
        views, local_date("start_timestamp", time_zone).alias("local_date")
    )
    return daily_totals.select(
        "local_date", "campaign_id", "view_count", avg_duration()
    )


def top_campaigns(views: DataFrame, campaigns: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most viewed campaigns per network and day, with their share of the network's daily views."""
    network_day_window = Window.partitionBy("view_date", "network_id")
    return (
        attribute_to_networks(_daily_campaign_totals(views), campaigns)
        .select(
            "view_date",
            "network_id",
            row_number()
            .over(network_day_window.orderBy(desc("view_count"), "campaign_id"))
            .alias("campaign_rank"),
            "campaign_id",
            "view_count",
            (col("view_count") / F.sum("view_count").over(network_day_window)).alias(
                "view_share"
            ),
        )
        .filter(col("campaign_rank") <= top_n)
    )


def compute_daily_trend(views: DataFrame) -> DataFrame:
    """Compute daily views per campaign, with a running total, trailing 7-day total and week-over-week comparison."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("day")

    def sum_views_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("view_count").over(
            campaign_window.rangeBetween(start_offset, end_offset)
        )

    return (
        _daily_campaign_totals(views)
        .withColumn("day", unix_date("view_date"))
        .select(
            "campaign_id",
            "view_date",
            "view_count",
            sum_views_between(Window.unboundedPreceding, 0).alias("running_count"),
            sum_views_between(-6, 0).alias("trailing_7d_count"),
            zeroifnull(sum_views_between(-7, -7)).alias("week_before_count"),
        )
        .withColumn("week_ratio", try_divide("view_count", "week_before_count"))
    )


def find_campaign_flights(views: DataFrame) -> DataFrame:
    """Find each campaign's flights (runs of consecutive days with views) and the gap before each."""
    campaign_window = Window.partitionBy("campaign_id")
    # Gaps and islands: date minus row number is constant within a flight and grows by the length of each gap.
    idle_days = unix_date("view_date") - row_number().over(
        campaign_window.orderBy("view_date")
    )
    return (
        _daily_campaign_totals(views)
        .withColumn("idle_days", idle_days)
        .groupBy("campaign_id", "idle_days")
        .agg(
            F.min("view_date").alias("first_date"),
            F.max("view_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("view_count").alias("view_count"),
        )
        .withColumn(
            "pause_days",
            col("idle_days")
            - lag("idle_days").over(campaign_window.orderBy("idle_days")),
        )
        .drop("idle_days")
    )


def hour_of_week_grid(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Pivot view counts into 24 rows (one per UTC hour) and one column per weekday for each network with views."""
    hourly_totals = _campaign_totals(
        views,
        weekday(utc_date("start_timestamp")).alias("weekday"),
        utc_hour_of_day("start_timestamp").alias("hour_of_day"),
    )
    weekday_sums = [
        F.sum(when(col("weekday") == index, col("view_count"))).alias(day)
        for index, day in enumerate(WEEKDAYS)
    ]
    network_totals = (
        attribute_to_networks(hourly_totals, campaigns)
        .groupBy("network_id", "hour_of_day")
        .agg(struct(*weekday_sums).alias("week"))
        .groupBy("network_id")
        .agg(
            map_from_entries(collect_list(struct("hour_of_day", "week"))).alias(
                "week_at_hour"
            )
        )
    )
    grid = network_totals.withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
    counts_at_hour = try_element_at("week_at_hour", "hour_of_day")
    count_columns = [
        zeroifnull(counts_at_hour[day]).alias(f"{day}_count") for day in WEEKDAYS
    ]
    return grid.select("network_id", "hour_of_day", *count_columns)


def detect_traffic_spikes(
    views: DataFrame, min_views: int = 5, factor: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Find hours in which a campaign's views exceed ``factor`` times its mean for that hour on the preceding days.

    A day is evaluated only if the data covers all of its baseline days.
    """
    hourly = checkpoint_aggregate(
        _campaign_totals(views, period_index("start_timestamp", HOUR).alias("hour"))
        .filter(col("campaign_id").isNotNull())
        .withColumn("day", floor(col("hour") / 24))
    )
    eligible_days = (
        hourly.select("day")
        .distinct()
        .select(
            explode(sequence(col("day") + 1, col("day") + baseline_days)).alias("day")
        )
        .groupBy("day")
        .count()
        .filter(col("count") == baseline_days)
    )
    same_hour = Window.partitionBy("campaign_id", pmod("hour", lit(24))).orderBy("day")
    count = col("view_count")
    baseline_total = col("earlier_count")
    return (
        hourly.withColumn(
            "earlier_count",
            zeroifnull(F.sum(count).over(same_hour.rangeBetween(-baseline_days, -1))),
        )
        .filter(
            (count >= min_views) & (count * baseline_days > baseline_total * factor)
        )
        .join(eligible_days, "day", "left_semi")
        .select(
            "campaign_id",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            count,
            (baseline_total / baseline_days).alias("baseline"),
            avg_duration(),
        )
    )


def detect_traffic_drops(
    views: DataFrame,
    until: str | datetime | None = None,
    min_baseline: int = 3,
    factor: int = 5,
    baseline_days: int = 7,
) -> DataFrame:
    """Find hours in which a network's views fall below 1/``factor`` of its mean for that hour on the preceding days.

    Views are grouped by their own ``network_id``. The mean covers the last ``baseline_days``, or fewer if the network
    has less history. The evaluated range runs from the first to the last hour with normal traffic: a total across
    networks of at least ``min_baseline`` views and at least 1/``factor`` of the hourly median. This keeps outliers
    caused by clock skew from extending the range. With ``until``, the range instead ends at the last hour completed
    by that time, which also detects an ongoing outage of all networks.
    """
    hour, days_later, count, baseline_total = map(
        col, ("hour", "days_later", "view_count", "earlier_count")
    )
    hourly = checkpoint_aggregate(
        views.filter(col("start_timestamp").isNotNull() & col("network_id").isNotNull())
        .groupBy("network_id", period_index("start_timestamp", HOUR).alias("hour"))
        .count()
    )
    totals = hourly.groupBy("hour").agg(F.sum("count").alias("total"))
    is_normal_hour = col("total") >= greatest(
        totals.agg(median("total")).scalar() / factor, lit(min_baseline)
    )
    first_hour, last_hour = map(
        lit, totals.filter(is_normal_hour).agg(F.min(hour), F.max(hour)).first()
    )
    if until:
        last_hour = period_index(timestamp_literal(until), HOUR) - 1

    lookback_days = least(
        floor((col("judged_hour") - col("network_began")) / 24), lit(baseline_days)
    )
    # Hours with no views have no row, so explode each count onto the same hour of the following days.
    return (
        hourly.filter(hour >= first_hour)
        .withColumn("network_began", F.min(hour).over(Window.partitionBy("network_id")))
        .withColumn("days_later", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(
            "network_id", "network_began", (hour + 24 * days_later).alias("judged_hour")
        )
        .agg(
            F.sum(when(days_later == 0, col("count")).otherwise(0)).alias("view_count"),
            F.sum(when(days_later > 0, col("count"))).alias("earlier_count"),
        )
        .filter(
            (baseline_total >= min_baseline * lookback_days)
            & (count * factor * lookback_days < baseline_total)
        )
        .filter(col("judged_hour") <= last_hour)
        .select(
            "network_id",
            timestamp_seconds(col("judged_hour") * HOUR).alias("hour_start"),
            count,
            try_divide(baseline_total, lookback_days).alias("baseline"),
        )
    )


def daily_human_traffic(scored_views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count human and bot (``is_robot``) views per day, network and campaign, with the mean human view duration."""
    totals = _campaign_totals(
        scored_views, utc_date("start_timestamp").alias("view_date"), col("is_robot")
    )

    def sum_for_humans(column: str) -> Column:
        return F.sum(when(~col("is_robot"), col(column)).otherwise(0))

    return (
        attribute_to_networks(totals, campaigns)
        .groupBy("view_date", "network_id", "campaign_id")
        .agg(
            sum_for_humans("view_count").alias("human_count"),
            (F.sum("view_count") - sum_for_humans("view_count")).alias("robot_count"),
            try_divide(
                sum_for_humans("total_duration"), sum_for_humans("timed_count")
            ).alias("avg_duration"),
        )
    )


def _daily_campaign_totals(views: DataFrame) -> DataFrame:
    daily_totals = _campaign_totals(
        views, utc_date("start_timestamp").alias("view_date")
    )
    return daily_totals.filter(col("campaign_id").isNotNull())


def _campaign_totals(views: DataFrame, *keys: Column) -> DataFrame:
    return (
        views.filter(col("start_timestamp").isNotNull())
        .groupBy("campaign_id", *keys)
        .agg(*aggregate_view_totals())
    )
