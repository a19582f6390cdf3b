"""Week-ahead forecast of hourly view counts per network."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from viewtally.functions.times import HOUR, timestamp_literal, period_index

HOURS_PER_WEEK = 7 * 24

# The forecast and its backtest each need a dense hourly series for their preceding week.
_FIRST_DENSE_HOUR = -2 * HOURS_PER_WEEK


def forecast_week(
    views: DataFrame, week_start: str | datetime, half_life_weeks: float = 4.0
) -> DataFrame:
    """Return 168 hourly forecasts per network seen before ``week_start``, with actual and previous-week counts.

    The smooth forecast is the previous week's level times the network's daily and weekly seasonal
    factors, with bot spikes clipped and older weeks exponentially down-weighted. It is blended with the
    previous week's counts using the weight that minimises absolute error in a backtest one week earlier.
    Views from ``week_start`` onwards are used only for ``actual_count``.
    """
    origin = period_index(timestamp_literal(week_start), HOUR)
    week_lag_window = (
        Window.partitionBy("network_id")
        .orderBy("hour")
        .rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    series = _build_hourly_series(views, origin, half_life_weeks).withColumn(
        "week_before", zeroifnull(F.sum("count").over(week_lag_window))
    )
    # Duplicate each hour: one row for the forecast and one for the backtest starting a week earlier.
    runs = series.withColumn("weeks_back", explode(lit([0, 1]))).withColumn(
        "hours_ahead", col("hour") + col("weeks_back") * HOURS_PER_WEEK
    )
    forecasts = _with_smooth_forecast(runs, half_life_weeks).filter(
        col("hours_ahead").between(0, HOURS_PER_WEEK - 1)
    )

    smooth = col("smooth")
    difference = col("week_before") - col("smooth")

    def sum_over_backtest(value: Column) -> Column:
        return F.sum(when(col("weeks_back") == 1, value)).over(
            Window.partitionBy("network_id")
        )

    backtest_errors = [
        struct(
            sum_over_backtest(F.abs(col("count") - smooth - weight * difference)),
            lit(weight).alias("weight"),
        )
        for weight in (0.0, 0.25, 0.5, 0.75, 1.0)
    ]
    return (
        forecasts.withColumn("weight", least(*backtest_errors)["weight"])
        .filter(col("weeks_back") == 0)
        .select(
            "network_id",
            timestamp_seconds((origin + col("hour")) * HOUR).alias("hour_start"),
            col("count").alias("actual_count"),
            col("week_before").alias("week_before_count"),
            greatest(smooth + col("weight") * difference, lit(0.0)).alias(
                "forecast_count"
            ),
        )
    )


def _build_hourly_series(
    views: DataFrame, origin: Column, half_life_weeks: float
) -> DataFrame:
    """Return each network's ``count`` per ``hour``, from its first view to the end of the forecast week.

    Hour 0 is the start of the forecast week. Hours before ``_FIRST_DENSE_HOUR`` are not zero-filled, since one
    view from a reset clock would add decades of rows. Weighted means still account for them through ``exposure``:
    each hour of the first dense week also represents the same hour of all earlier weeks, whose decaying weights
    form a geometric series.
    """
    network_window = Window.partitionBy("network_id").orderBy("seen_hour")
    hour = col("hour")
    seen_hour = col("seen_hour")
    decay = 0.5 ** (1 / half_life_weeks)
    gap_start = greatest(seen_hour + 1, lit(_FIRST_DENSE_HOUR))
    gap_end = col("next") - 1
    gap_hours = when(gap_start <= gap_end, sequence(gap_start, gap_end)).otherwise(
        array()
    )
    num_weeks = floor((hour - col("first")) / HOURS_PER_WEEK) + 1
    exposure = (
        when(hour < _FIRST_DENSE_HOUR, 0.0)
        .when(
            hour < _FIRST_DENSE_HOUR + HOURS_PER_WEEK,
            (1 - F.pow(decay, num_weeks)) / (1 - decay),
        )
        .otherwise(1.0)
    )
    return (
        views.filter(col("start_timestamp").isNotNull() & col("network_id").isNotNull())
        .groupBy(
            "network_id",
            (period_index("start_timestamp", HOUR) - origin).alias("seen_hour"),
        )
        .count()
        .filter(seen_hour < HOURS_PER_WEEK)
        .withColumns(
            {
                "first": F.min(seen_hour).over(network_window),
                "next": lead(seen_hour, 1, HOURS_PER_WEEK).over(network_window),
            }
        )
        .filter(col("first") < 0)
        .withColumn("hour", explode(concat(array(seen_hour), gap_hours)))
        .select(
            "network_id",
            hour,
            when(hour == seen_hour, col("count")).otherwise(0),
            exposure,
        )
        .toDF("network_id", "hour", "count", "exposure")
    )


def _with_smooth_forecast(runs: DataFrame, half_life_weeks: float) -> DataFrame:
    run_key = ["network_id", "weeks_back"]
    hours_ahead = col("hours_ahead")
    typical = col("typical")
    clipped = col("clipped")
    observed_count = when(hours_ahead < 0, col("count"))
    decay_weight = when(
        hours_ahead < 0, F.pow(2.0, hours_ahead / (half_life_weeks * HOURS_PER_WEEK))
    )

    def weighted_mean(*keys: str) -> Column:
        window = Window.partitionBy(*run_key, *keys)
        return try_divide(
            F.sum(decay_weight * clipped).over(window),
            F.sum(decay_weight * col("exposure")).over(window),
        )

    def seasonal_factor(key: str) -> Column:
        return coalesce(try_divide(weighted_mean(key), weighted_mean()), lit(1.0))

    level = zeroifnull(
        avg(when(hours_ahead >= -HOURS_PER_WEEK, clipped)).over(
            Window.partitionBy(*run_key)
        )
    )
    last_week_median = percentile(
        when(hours_ahead >= -HOURS_PER_WEEK, observed_count), 0.5
    )
    calendar_columns = {
        "hour_of_day": pmod(hours_ahead, lit(24)),
        "weekday": floor(pmod(hours_ahead, lit(HOURS_PER_WEEK)) / 24),
    }
    return (
        runs.withColumns(calendar_columns)
        .withColumn(
            "typical",
            last_week_median.over(Window.partitionBy(*run_key, "hour_of_day")),
        )
        .withColumn(
            "clipped",
            when(
                hours_ahead < 0,
                least(observed_count, 1.5 * typical + 3 * sqrt(typical + 1)),
            ),
        )
        .withColumn(
            "smooth",
            level * seasonal_factor("hour_of_day") * seasonal_factor("weekday"),
        )
    )
