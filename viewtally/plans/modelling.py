"""Queries that fit models on the stored tables and apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtally.functions.times import duration, timestamp_literal
from viewtally.models import dayparts, forecast, hour_effects, nowcast, robots
from viewtally.models import duration as duration_model
from viewtally.operators import calendar_reports
from viewtally.plans.shared_sql import ARCHIVE_CTE, MESSAGES_CTE
from viewtally.sources import tables

# Default train/test cutoff: models are trained on views before this time and evaluated on the rest.
TRAIN_UNTIL = "2024-03-25"


def hour_adjusted_banner_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each banner's mean duration adjusted for hour-of-day effects, so that banners are comparable."""
    return hour_effects.hour_adjusted_durations(tables.archive(spark, data_dir))


_ITERATIONS = ", ".join(
    f"""
level_{step} AS MATERIALIZED (
    SELECT banner_id, avg(duration - effect) AS level FROM taken JOIN effect_{step - 1} USING (hour) GROUP BY ALL),
effect_{step} AS MATERIALIZED (
    SELECT hour, avg(duration - level) AS effect FROM taken JOIN level_{step} USING (banner_id) GROUP BY ALL)"""
    for step in range(1, 11)
)
HOUR_ADJUSTED_BANNER_DURATION_SQL = f"""
WITH {ARCHIVE_CTE},
taken AS MATERIALIZED (
    SELECT banner_id, hour(start_timestamp) AS hour, duration FROM archive
    WHERE banner_id IS NOT NULL AND duration BETWEEN 1 AND 600),
effect_0 AS (SELECT DISTINCT hour, 0::DOUBLE AS effect FROM taken), {_ITERATIONS}
SELECT banner_id, count(*) AS view_count, avg(duration) AS avg_duration, min(level) AS adjusted_duration
FROM taken JOIN level_10 USING (banner_id) GROUP BY banner_id"""


def view_duration_model(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Train a duration model on views before ``train_until`` and score the rest.

    Return an empty DataFrame if there is no training data.
    """
    views_df = duration_model.filter_usable_views(tables.archive(spark, data_dir))
    is_training = col("start_timestamp") < timestamp_literal(train_until)
    test_df = views_df.filter(~is_training).select(
        "view_id",
        "start_timestamp",
        "campaign_id",
        "banner_id",
        duration().cast("double").alias("view_duration"),
    )
    model = duration_model.fit(views_df.filter(is_training))
    if model is None:
        return test_df.filter(lit(False)).withColumn(
            "predicted_duration", lit(None).cast("double")
        )
    return model.predict(test_df)


def network_traffic_forecast(
    spark: SparkSession, data_dir: str, week_start: str = TRAIN_UNTIL
) -> DataFrame:
    """Forecast one week of hourly views per network, for capacity and campaign delivery planning."""
    return forecast.forecast_week(tables.archive(spark, data_dir), week_start)


def minute_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per minute and network, and estimate the final counts for minutes that are still incomplete."""
    return nowcast.nowcast(tables.topic_views(spark, data_dir))


MINUTE_COUNT_NOWCAST_SQL = f"""
WITH {MESSAGES_CTE},
arrived AS (SELECT network_id, start_minute, date_trunc('second', msg_timestamp) AS arrival FROM valid_messages),
aged AS (
    SELECT *, start_minute >= min(arrival) OVER () AS seen_whole,
           datesub('minute', start_minute, date_trunc('minute', max(arrival) OVER ())) AS age,
           age - datesub('minute', arrival, max(arrival) OVER ()) AS step
    FROM arrived),
cells AS (SELECT network_id, age, step, count(*) AS n FROM aged WHERE seen_whole AND age >= 0 GROUP BY ALL),
shares AS (
    SELECT s.network_id, s.step, sum(if(c.step < s.step, n, 0)) / sum(n) AS there_before
    FROM (SELECT DISTINCT network_id, step FROM cells) s
    JOIN cells c ON c.network_id = s.network_id AND c.age >= s.step AND c.step <= s.step GROUP BY ALL),
minutes AS (
    SELECT start_minute, network_id, age, count(*) AS n,
           age >= 0 AND network_id IN (SELECT network_id FROM cells WHERE cells.age > 0) AS is_known
    FROM aged GROUP BY 1, 2, 3)
SELECT start_minute AS window_start, m.network_id, n AS arrived_count,
       if(is_known, coalesce(product(there_before), 1), NULL) AS completeness,
       n / nullif(completeness, 0) AS expected_count
FROM minutes m LEFT JOIN shares s ON s.network_id = m.network_id AND s.step > m.age
GROUP BY start_minute, m.network_id, n, is_known"""


def campaign_daypart_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into four groups by hourly view distribution, such as morning and evening campaigns."""
    return dayparts.cluster_by_daypart(tables.archive(spark, data_dir))


def invalid_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived view with its bot probability, so that reports can exclude bot traffic."""
    views_df = tables.archive(spark, data_dir)
    return robots.fit(views_df).score(views_df)


def human_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report excluding bot views, which are counted separately."""
    scored_df = invalid_traffic_detection(spark, data_dir)
    return calendar_reports.daily_human_traffic(
        scored_df, tables.campaigns(spark, data_dir)
    )
