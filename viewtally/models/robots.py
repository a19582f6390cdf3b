"""Unsupervised bot detection based on view timing and duration.

A campaign's ten-minute slot is suspect if it has several times the expected views and their duration distribution
differs significantly from the campaign's baseline (non-surge) slots. Each suspect slot is modelled as a mixture of
the campaign's human traffic and bot traffic. Expectation-maximisation (EM) jointly estimates the unknown bot
duration distribution and each slot's bot share. This avoids flagging organic surges with normal durations, or
human views during an attack. A campaign that has only ever had bot traffic is not detected.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    percentile_approx,
    pmod,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewtally.functions.times import HOUR, MINUTE, duration, period_index
from viewtally.workspace import checkpoint_aggregate, staged

SLOT_SECONDS = 10 * MINUTE
# Durations are bucketed by powers of two: up to 0, 1, 2-3, 4-7, ..., and 1024 seconds or more.
NUM_DURATION_BUCKETS = 12
# Campaigns with fewer days of history also use the daily seasonality pooled across all campaigns.
OWN_HISTORY_DAYS = 7

_SLOT_KEY = ["campaign_id", "slot"]
# Prior strength, in view clusters, for shrinking a campaign's duration distribution towards the pooled one.
_POOLED_CLUMPS = 4
# Chi-squared critical value at p = 0.001 with NUM_DURATION_BUCKETS - 1 degrees of freedom.
_G_TEST_THRESHOLD = 31.3


@dataclass(frozen=True)
class BotTrafficModel:
    """The bot duration distribution, plus each suspect slot's human distribution (``people``) and ``robot_share``."""

    robot_durations: list[float]
    suspect_slots: DataFrame

    def score(self, views: DataFrame) -> DataFrame:
        """Add ``robot_probability`` and ``is_robot`` to views from the fitted period, defaulting to human."""
        posterior = _bot_posterior(_duration_bucket(), self.robot_durations)
        return (
            views.withColumn("slot", period_index("start_timestamp", SLOT_SECONDS))
            .join(self.suspect_slots, _SLOT_KEY, "left")
            .select(
                *views.columns, coalesce(posterior, lit(0.0)).alias("robot_probability")
            )
            .withColumn("is_robot", col("robot_probability") > 0.5)
        )


def fit(
    views: DataFrame,
    surge_factor: float = 3.0,
    min_excess: int = 4,
    tolerance: float = 0.001,
) -> BotTrafficModel:
    """Fit on slots exceeding ``surge_factor`` times the views explained by random variation, plus ``min_excess``.

    The threshold is scaled for overdispersion, since human views can arrive in clusters, e.g. from a page
    with several banners. Dispersion is estimated from the median slot, which bots are too rare to affect.
    EM stops when an iteration reassigns less than a ``tolerance`` fraction of the suspect views.
    """
    total = col("total")
    expected = col("expected")
    slots = checkpoint_aggregate(
        _with_expected_views(checkpoint_aggregate(_aggregate_slots(views)))
    )
    median_dispersion = percentile_approx(
        (total - expected) ** 2 / (total + expected), 0.5
    )
    (dispersion,) = slots.agg(greatest(median_dispersion, lit(1.0))).first()
    is_surge = (
        total
        > surge_factor * (expected + sqrt(dispersion * expected))
        + dispersion * min_excess
    )
    excess_share = 1 - (expected + dispersion) / (total + dispersion)
    suspect_slots = checkpoint_aggregate(
        _with_human_baseline(
            slots.filter(is_surge), slots.filter(~is_surge), _POOLED_CLUMPS * dispersion
        )
        .filter(_g_statistic() > _G_TEST_THRESHOLD * dispersion)
        .withColumns({"excess_share": excess_share, "robot_share": excess_share})
    )
    suspect_view_count = _sum_by_bucket(suspect_slots, col("views")).sum()

    # Initialise the bot counts with each bucket's excess over the human baseline.
    bot_counts = _sum_by_bucket(
        suspect_slots,
        greatest(col("views") - total * col("people")[col("band")], lit(0.0)),
    )
    while suspect_view_count:
        previous_counts = bot_counts
        bot_distribution = _normalise(bot_counts)
        bot_counts = _sum_by_bucket(
            suspect_slots, col("views") * _bot_posterior(col("band"), bot_distribution)
        )
        suspect_slots = checkpoint_aggregate(
            suspect_slots.withColumn(
                "robot_share", _updated_bot_share(bot_distribution)
            )
        )
        if np.abs(bot_counts - previous_counts).sum() < tolerance * suspect_view_count:
            break
    return BotTrafficModel(
        _normalise(bot_counts),
        staged(suspect_slots.select(*_SLOT_KEY, "people", "robot_share")),
    )


def _aggregate_slots(views: DataFrame) -> DataFrame:
    """Count views per campaign and slot, in ``total`` and by duration bucket."""
    return (
        views.filter(col("campaign_id").isNotNull() & duration().isNotNull())
        .groupBy(
            "campaign_id",
            period_index("start_timestamp", SLOT_SECONDS).alias("slot"),
            _duration_bucket().alias("band"),
        )
        .agg(count("*").alias("views"))
        .groupBy(*_SLOT_KEY)
        .agg(
            F.sum("views").alias("total"),
            collect_list(struct("band", "views")).alias("bands"),
        )
    )


def _with_expected_views(slots: DataFrame) -> DataFrame:
    """Add ``expected``, the campaign's mean views per slot at the same hour on its other days.

    For campaigns with little history, the lower bound is their median slot count scaled by the pooled daily seasonality.
    """
    slots_per_hour = HOUR // SLOT_SECONDS
    total = col("total")
    hour = floor(col("slot") / slots_per_hour)
    hour_of_day = col("hour_of_day")

    def campaign_window(*keys: Column):
        return Window.partitionBy("campaign_id", *keys)

    slots = slots.withColumn("hour_of_day", pmod(hour, lit(24)).cast("int"))
    medians = dict(
        slots.groupBy(hour_of_day).agg(percentile_approx(total, 0.5)).collect()
    )
    seasonality = lit(
        [
            medians.get(h, 0) * len(medians) / max(sum(medians.values()), 1)
            for h in range(24)
        ]
    )
    active_days = size(collect_set(floor(hour / 24)).over(campaign_window()))
    other_days_total = F.sum(total).over(campaign_window(hour_of_day)) - F.sum(
        total
    ).over(campaign_window(hour))
    pooled_estimate = when(
        active_days < OWN_HISTORY_DAYS,
        percentile_approx(total, 0.5).over(campaign_window())
        * seasonality[hour_of_day],
    )
    return slots.withColumn(
        "expected",
        greatest(
            try_divide(other_days_total, (active_days - 1) * slots_per_hour),
            pooled_estimate,
        ),
    )


def _with_human_baseline(
    surge_slots: DataFrame, baseline_slots: DataFrame, prior_views: float
) -> DataFrame:
    """Add the campaign's smoothed baseline duration distribution (``people``) and its sample size (``evidence``)."""
    prior_counts = [
        prior_views * share
        for share in _normalise(_sum_by_bucket(baseline_slots, col("views")) + 1)
    ]
    bucket_counts = [
        F.sum(when(col("band") == bucket, col("views")))
        for bucket in range(NUM_DURATION_BUCKETS)
    ]
    by_campaign = baseline_slots.select("campaign_id", inline("bands")).groupBy(
        "campaign_id"
    )
    baselines = by_campaign.agg(
        array(*bucket_counts).alias("calm_bands"), F.sum("views").alias("calm_views")
    )
    sample_size = zeroifnull("calm_views") + prior_views
    human_distribution = [
        (zeroifnull(col("calm_bands")[bucket]) + prior_counts[bucket]) / sample_size
        for bucket in range(NUM_DURATION_BUCKETS)
    ]
    return surge_slots.join(baselines, "campaign_id", "left").withColumns(
        {"people": array(*human_distribution), "evidence": sample_size}
    )


def _g_statistic() -> Column:
    """Return the G statistic of a slot's bucket counts against the human baseline, discounted for small baselines."""
    total = col("total")

    def add_bucket_term(acc: Column, x: Column) -> Column:
        return acc + 2 * x.views * log(x.views / (total * col("people")[x.band]))

    return aggregate("bands", lit(0.0), add_bucket_term) / (1 + total / col("evidence"))


def _duration_bucket() -> Column:
    seconds = duration()
    return when(seconds <= 0, 0).when(
        seconds > 0, least(length(F.bin(seconds)), lit(NUM_DURATION_BUCKETS - 1))
    )


def _bot_posterior(bucket: Column, bot_distribution: list[float]) -> Column:
    bot_joint_prob = col("robot_share") * lit(bot_distribution)[bucket]
    return bot_joint_prob / (
        bot_joint_prob + (1 - col("robot_share")) * col("people")[bucket]
    )


def _updated_bot_share(bot_distribution: list[float]) -> Column:
    """Return the mean bot posterior of a slot's views, capped at its ``excess_share``."""
    bot_views = aggregate(
        "bands",
        lit(0.0),
        lambda acc, x: acc + x.views * _bot_posterior(x.band, bot_distribution),
    )
    return least(bot_views / col("total"), col("excess_share"))


def _sum_by_bucket(slots: DataFrame, weight: Column) -> np.ndarray:
    totals = dict(
        slots.select("*", inline("bands")).groupBy("band").agg(F.sum(weight)).collect()
    )
    return np.array(
        [totals.get(bucket, 0) for bucket in range(NUM_DURATION_BUCKETS)], dtype=float
    )


def _normalise(weights: np.ndarray) -> list[float]:
    return (weights / (weights.sum() or 1)).tolist()
