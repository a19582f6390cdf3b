"""Mean view duration per banner, adjusted for hour-of-day effects."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
)

from viewtally.functions.times import duration, has_plausible_duration, utc_hour_of_day
from viewtally.workspace import checkpoint_aggregate

_HOURS_PER_DAY = 24


def hour_adjusted_durations(views: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each banner's level in the model ``duration = banner level + hour effect``.

    Uses backfitting: starting from zero effects, each iteration sets the levels and then the effects
    to their mean partial residuals. The update is linear in the 24 effects, so one aggregation
    yields a 24 x 24 update matrix and the iterations need no further passes over the data.
    """
    hourly_totals = (
        views.filter(col("banner_id").isNotNull() & has_plausible_duration())
        .groupBy("banner_id", utc_hour_of_day("start_timestamp").alias("hour"))
        .agg(count("*").alias("views"), F.sum(duration()).alias("seconds"))
    )
    banners = checkpoint_aggregate(
        hourly_totals.groupBy("banner_id").agg(
            F.sum("views").alias("view_count"),
            (F.sum("seconds") / F.sum("views")).alias("avg_duration"),
            collect_list(struct("hour", "views", "seconds")).alias("hours"),
        )
    )
    residuals, update_matrix = _compute_update_coefficients(banners)
    effects = np.zeros(_HOURS_PER_DAY)
    for _ in range(iterations - 1):
        effects = residuals + update_matrix @ effects

    effect_by_hour = lit(effects.tolist())
    summed_effects = aggregate(
        "hours", lit(0.0), lambda acc, x: acc + x.views * effect_by_hour[x.hour]
    )
    level = col("avg_duration") - summed_effects / col("view_count")
    return banners.select(
        "banner_id", "view_count", "avg_duration", level.alias("adjusted_duration")
    )


def _compute_update_coefficients(banners: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(residuals, update_matrix)`` for the update ``effects = residuals + update_matrix @ effects``.

    Over the views in hour ``h``, ``residuals[h]`` is the mean of duration minus the banner's unadjusted
    mean, and ``update_matrix[h, g]`` is the mean fraction of the banner's views that fall in hour ``g``.
    """
    hour_views = col("views")
    other_share = col("other.views") / col("view_count")
    # The double explode stays small: a banner has at most 24 hours, and long-tail banners have only one or two.
    hour_pairs = (
        banners.withColumn("other", explode("hours"))
        .select("view_count", "avg_duration", "other", inline("hours"))
        .groupBy("hour", col("other.hour").alias("other_hour"))
        .agg(
            F.sum(other_share * hour_views),
            F.sum(other_share * (col("seconds") - hour_views * col("avg_duration"))),
        )
    )
    residuals = np.zeros(_HOURS_PER_DAY)
    update_matrix = np.zeros((_HOURS_PER_DAY, _HOURS_PER_DAY))
    for hour, other_hour, weighted_views, residual_seconds in hour_pairs.collect():
        update_matrix[hour, other_hour] = weighted_views
        residuals[hour] += residual_seconds
    views_per_hour = np.maximum(update_matrix.sum(axis=1), 1)
    return residuals / views_per_hour, update_matrix / views_per_hour[:, None]
