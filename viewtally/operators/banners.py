"""Banner performance metrics.

Banner cardinality grows with traffic and may be heavily skewed towards one campaign, so this module
avoids window functions over a campaign's banners. Campaign totals are aggregated and joined back instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, sqrt, try_divide, when

from viewtally.functions.means import avg_duration, sum_totals, aggregate_view_totals
from viewtally.functions.times import duration, has_plausible_duration, utc_date
from viewtally.workspace import checkpoint_aggregate


def compute_performance(views: DataFrame) -> DataFrame:
    """Compute each banner's view count, watch time, mean duration, view share and rank within its campaign.

    Ranks are computed over each campaign's distinct watch times. These have low cardinality, since ``k``
    distinct integers require a total on the order of ``k ** 2`` seconds.
    """
    banner_totals = _banner_totals(views.filter(duration().isNotNull()))
    campaign_window = Window.partitionBy("campaign_id")
    higher_ranked_count = F.sum("banners").over(
        campaign_window.orderBy(desc("total_duration"))
    ) - col("banners")
    ranks = (
        banner_totals.groupBy("campaign_id", "total_duration")
        .agg(F.count("*").alias("banners"), F.sum("view_count").alias("views"))
        .withColumns(
            {
                "banner_rank": (higher_ranked_count + 1).cast("int"),
                "campaign_views": F.sum("views").over(campaign_window),
            }
        )
    )
    return banner_totals.join(ranks, ["campaign_id", "total_duration"]).select(
        "campaign_id",
        "banner_id",
        "view_count",
        "total_duration",
        (col("total_duration") / col("view_count")).alias("avg_duration"),
        (col("view_count") / col("campaign_views")).alias("view_share"),
        "banner_rank",
    )


def compute_lift(views: DataFrame) -> DataFrame:
    """Compare each banner's mean duration with the rest of its campaign using Welch's t-test.

    Sums for the other banners are the campaign's sums minus the banner's. All sums are integers, so the
    variances are exact and a constant duration has exactly zero variance.
    """
    sum_columns = ("view_count", "total_duration", "total_square")
    banner_totals = _banner_totals(
        views.filter(has_plausible_duration()),
        F.sum(duration() * duration()).alias(sum_columns[2]),
    )
    campaign_totals = banner_totals.groupBy("campaign_id").agg(
        *[F.sum(name).alias(f"campaign_{name}") for name in sum_columns]
    )
    banner_sums = [col(name) for name in sum_columns]
    other_sums = [col(f"campaign_{name}") - col(name) for name in sum_columns]
    banner_mean = banner_sums[1] / banner_sums[0]
    other_mean = other_sums[1] / other_sums[0]
    standard_error = sqrt(
        _variance_of_mean(*banner_sums) + _variance_of_mean(*other_sums)
    )
    return (
        banner_totals.join(campaign_totals, "campaign_id")
        .filter((banner_sums[0] >= 2) & (other_sums[0] >= 2))
        .select(
            "campaign_id",
            "banner_id",
            "view_count",
            other_sums[0].alias("other_count"),
            banner_mean.alias("avg_duration"),
            other_mean.alias("other_avg_duration"),
            (banner_mean / other_mean).alias("lift"),
            try_divide(banner_mean - other_mean, standard_error).alias("t_value"),
        )
    )


def compute_fatigue(views: DataFrame) -> DataFrame:
    """Compute view count and mean duration by banner cohort (first view date) and age in days."""
    cohort_size = F.max(when(col("age_days") == 0, col("active_banners")))
    return (
        views.filter(col("start_timestamp").isNotNull() & col("banner_id").isNotNull())
        .groupBy("banner_id", utc_date("start_timestamp").alias("view_date"))
        .agg(*aggregate_view_totals())
        .withColumn(
            "launch_date", F.min("view_date").over(Window.partitionBy("banner_id"))
        )
        .groupBy("launch_date", datediff("view_date", "launch_date").alias("age_days"))
        .agg(F.count("*").alias("active_banners"), *sum_totals())
        .withColumn(
            "launched_banners", cohort_size.over(Window.partitionBy("launch_date"))
        )
        .select(
            "launch_date",
            "age_days",
            "launched_banners",
            "active_banners",
            "view_count",
            avg_duration(),
        )
    )


def _banner_totals(views: DataFrame, *extra_aggs: Column) -> DataFrame:
    return checkpoint_aggregate(
        views.filter(col("campaign_id").isNotNull() & col("banner_id").isNotNull())
        .groupBy("campaign_id", "banner_id")
        .agg(
            F.count("*").alias("view_count"),
            F.sum(duration()).alias("total_duration"),
            *extra_aggs,
        )
    )


def _variance_of_mean(count: Column, total: Column, sum_of_squares: Column) -> Column:
    decimal_type = "decimal(19, 0)"
    numerator = count.cast(decimal_type) * sum_of_squares.cast(
        decimal_type
    ) - total.cast(decimal_type) * total.cast(decimal_type)
    return numerator.cast("double") / count / count / (count - 1)
