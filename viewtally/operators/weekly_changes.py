"""Week-over-week changes in view duration. Weeks begin on Monday in UTC; implausible durations are excluded."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from viewtally.functions.times import duration, has_plausible_duration, utc_week_start
from viewtally.operators.campaigns import attribute_to_networks


def decompose_mean_change(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each campaign's contribution, in seconds, to the week-over-week change in its network's mean duration.

    ``duration_effect`` comes from the change in the campaign's own mean duration, and ``mix_effect`` from
    the change in its share of views. Across a network's campaigns they sum to ``network_change``.
    See Kitagawa, "Components of a Difference Between Two Rates" (JASA 1955).
    """
    totals = _group_by_week(views).agg(
        count("*").alias("views"), F.sum(duration()).alias("seconds")
    )
    weekly_totals = _with_previous_week(
        attribute_to_networks(totals, campaigns, ["views", "seconds"]),
        "views",
        "seconds",
    )

    def sum_over_network(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("week_start", "network_id"))

    def compute_metrics(suffix: str) -> tuple[Column, Column, Column]:
        count_column = f"views{suffix}"
        seconds_column = f"seconds{suffix}"
        network_mean = try_divide(
            sum_over_network(seconds_column), sum_over_network(count_column)
        )
        return (
            try_divide(count_column, sum_over_network(count_column)),
            try_divide(seconds_column, count_column),
            network_mean,
        )

    (share, mean, network_mean), (prev_share, prev_mean, prev_network_mean) = (
        compute_metrics(""),
        compute_metrics("_before"),
    )
    # A campaign that ran in only one of the two weeks contributes only to the mix effect.
    mean_vs_network = (
        coalesce((mean + prev_mean) / 2, mean, prev_mean)
        - (network_mean + prev_network_mean) / 2
    )
    return weekly_totals.select(
        "week_start",
        "network_id",
        "campaign_id",
        col("views").alias("view_count"),
        col("views_before").alias("week_before_count"),
        ((share + prev_share) / 2 * zeroifnull(mean - prev_mean)).alias(
            "duration_effect"
        ),
        ((share - prev_share) * mean_vs_network).alias("mix_effect"),
        (network_mean - prev_network_mean).alias("network_change"),
    ).filter(col("network_change").isNotNull())


def detect_distribution_shifts(
    views: DataFrame, significance: float = 0.01
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each campaign's duration distributions in consecutive weeks.

    This detects shifts even when the mean is unchanged. ``has_shifted`` is true when the distance exceeds
    the critical value at the ``significance`` level. Only histograms of whole seconds are sorted.
    """
    histograms = _group_by_week(views, duration().alias("duration")).agg(
        count("*").alias("views")
    )
    campaign_week_window = Window.partitionBy("week_start", "campaign_id")

    def compute_ecdf(name: str) -> Column:
        return try_divide(
            F.sum(name).over(campaign_week_window.orderBy("duration")),
            F.sum(name).over(campaign_week_window),
        )

    critical_value = sqrt(
        -math.log(significance / 2)
        / 2
        * (1 / col("view_count") + 1 / col("week_before_count"))
    )
    return (
        _with_previous_week(histograms, "views")
        .withColumn("gap", F.abs(compute_ecdf("views") - compute_ecdf("views_before")))
        .groupBy("week_start", "campaign_id")
        .agg(
            F.sum("views").alias("view_count"),
            F.sum("views_before").alias("week_before_count"),
            F.max("gap").alias("distance"),
        )
        .filter(col("distance").isNotNull())
        .withColumn("has_shifted", col("distance") > critical_value)
    )


def _group_by_week(views: DataFrame, *keys: Column) -> GroupedData:
    week_start = utc_week_start("start_timestamp").alias("week_start")
    plausible_views = views.filter(
        col("campaign_id").isNotNull() & has_plausible_duration()
    )
    return plausible_views.groupBy(week_start, "campaign_id", *keys)


def _with_previous_week(totals: DataFrame, *metrics: str) -> DataFrame:
    """Add each metric's previous-week value as ``<metric>_before``. A key missing from either week gets 0 there."""
    keys = [name for name in totals.columns if name not in (*metrics, "week_start")]
    days_later = col("days_later")
    return (
        totals.withColumn("days_later", explode(lit([0, 7])))
        .groupBy(date_add("week_start", days_later).alias("week_start"), *keys)
        .agg(
            *[
                F.sum(when(days_later == 0, col(name)).otherwise(0)).alias(name)
                for name in metrics
            ],
            *[
                F.sum(when(days_later == 7, col(name)).otherwise(0)).alias(
                    f"{name}_before"
                )
                for name in metrics
            ],
        )
    )
