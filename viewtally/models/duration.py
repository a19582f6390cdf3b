"""View duration model based on campaign, banner and start time."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    unix_seconds,
    var_pop,
    zeroifnull,
)

from viewtally.functions.times import (
    DAY,
    MAX_DURATION,
    MIN_DURATION,
    duration,
    has_plausible_duration,
    utc_hour_of_day,
)
from viewtally.workspace import checkpoint_aggregate, staged

# Ridge penalties as pseudo-counts: each effect is shrunk as if this many extra views had zero effect.
PRIOR_VIEWS = {"campaign_id": 6.0, "hour": 30.0, "banner_id": 8.0}
# Ridge penalty for the daily change, which is expected to be about 1% or less.
_SLOPE_PENALTY = 10_000.0


@dataclass(frozen=True)
class DurationModel:
    """``ln(duration) = intercept + campaign effect + hour effect + banner effect + daily_change * day``.

    ``day`` is centred on the mean training day and captures banner fatigue. Effects are stored as
    DataFrames with one row per key, so the number of banners is not limited by a single machine's memory.
    """

    intercept: float
    daily_change: float
    mean_day: float
    effects: dict[str, DataFrame]

    def predict(self, views: DataFrame) -> DataFrame:
        """Add ``predicted_duration``. Campaigns and banners not seen in training get a zero effect."""
        scored = views.withColumn("hour", utc_hour_of_day("start_timestamp"))
        scored, total_effect = _with_effects(scored, self.effects)
        seconds = exp(
            self.intercept
            + total_effect
            + self.daily_change * (_epoch_days() - self.mean_day)
        )
        clipped_seconds = least(greatest(seconds, lit(MIN_DURATION)), lit(MAX_DURATION))
        return scored.select(
            *views.columns, clipped_seconds.alias("predicted_duration")
        )


def filter_usable_views(views: DataFrame) -> DataFrame:
    """Return the views that are valid for training and evaluation."""
    return views.filter(
        col("campaign_id").isNotNull()
        & col("banner_id").isNotNull()
        & has_plausible_duration()
    )


def fit(training_views: DataFrame, tolerance: float = 0.01) -> DurationModel | None:
    """Fit ridge-penalised effects by backfitting on aggregates per campaign, banner and hour.

    Stops when the relative improvement in regularised loss is at most ``tolerance``.
    Returns ``None`` if there are no usable views.
    """
    log_seconds = log(duration())
    view_count = col("views")
    group_stats = checkpoint_aggregate(
        filter_usable_views(training_views)
        .groupBy(
            "campaign_id", "banner_id", utc_hour_of_day("start_timestamp").alias("hour")
        )
        .agg(
            count("*").alias("views"),
            avg(log_seconds).alias("log_seconds"),
            avg(_epoch_days()).alias("day"),
            var_pop(_epoch_days()).alias("day_variance"),
            covar_pop(_epoch_days(), log_seconds).alias("covariance"),
        )
    )
    # Estimate the slope within groups so that changes in the banner mix do not confound it.
    intercept, mean_day, daily_change = group_stats.agg(
        F.sum(view_count * col("log_seconds")) / F.sum(view_count),
        F.sum(view_count * col("day")) / F.sum(view_count),
        F.sum(view_count * col("covariance"))
        / (F.sum(view_count * col("day_variance")) + _SLOPE_PENALTY),
    ).first()
    if intercept is None:
        return None

    target = col("log_seconds") - intercept - daily_change * (col("day") - mean_day)
    effects: dict[str, DataFrame] = {}
    loss = math.inf
    while True:
        for key, prior_views in PRIOR_VIEWS.items():
            joined, other_effects = _with_effects(
                group_stats,
                {other: effects[other] for other in effects if other != key},
            )
            effect = F.sum(view_count * (target - other_effects)) / (
                F.sum(view_count) + prior_views
            )
            effects[key] = staged(
                joined.groupBy(key).agg(effect.alias(f"{key}_effect"))
            )
        previous_loss = loss
        loss = _regularised_loss(group_stats, target, effects)
        if previous_loss - loss <= tolerance * loss:
            return DurationModel(intercept, daily_change, mean_day, effects)


def _regularised_loss(
    group_stats: DataFrame, target: Column, effects: dict[str, DataFrame]
) -> float:
    joined, total_effect = _with_effects(group_stats, effects)
    loss_terms = joined.select(
        (col("views") * (target - total_effect) ** 2).alias("term")
    )
    for key, effect_df in effects.items():
        loss_terms = loss_terms.union(
            effect_df.select(PRIOR_VIEWS[key] * col(f"{key}_effect") ** 2)
        )
    return loss_terms.agg(F.sum("term")).first()[0]


def _with_effects(
    df: DataFrame, effects: dict[str, DataFrame]
) -> tuple[DataFrame, Column]:
    total_effect = lit(0.0)
    for key, effect_df in effects.items():
        df = df.join(effect_df, key, "left")
        total_effect += zeroifnull(f"{key}_effect")
    return df, total_effect


def _epoch_days() -> Column:
    return unix_seconds("start_timestamp") / DAY
