"""Hourly, daily and weekly traffic reports over the view archive."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import calendar_reports
from viewtally.plans.shared_sql import ARCHIVE_CTE, CAMPAIGNS_CTE, attributed_views_sql
from viewtally.sources import tables

_CAMPAIGN_DAYS = """
days AS (SELECT campaign_id, view_date, count(*) AS n FROM started WHERE campaign_id IS NOT NULL GROUP BY ALL)"""


def daily_report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up view count and mean duration by day, network and campaign, with subtotals and a grand total."""
    return calendar_reports.compute_daily_subtotals(
        tables.archive(spark, data_dir), tables.campaigns(spark, data_dir)
    )


DAILY_REPORT_SUBTOTALS_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE}
SELECT CASE grouping(view_date, network_id, campaign_id)
           WHEN 0 THEN 'campaign' WHEN 1 THEN 'network' WHEN 3 THEN 'day' ELSE 'total' END AS row_level,
       view_date, network_id, campaign_id, count(*) AS view_count, avg(duration) AS avg_duration
FROM {attributed_views_sql("started")} GROUP BY ROLLUP (view_date, network_id, campaign_id) HAVING count(*) > 0"""


def local_day_report(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Aggregate views by campaign and calendar day in a customer's time zone, accounting for DST transitions."""
    return calendar_reports.aggregate_by_local_day(
        tables.archive(spark, data_dir), zone
    )


LOCAL_DAY_REPORT_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT timezone('America/New_York', timezone('UTC', start_timestamp))::DATE AS local_date, campaign_id,
       count(*) AS view_count, avg(duration) AS avg_duration
FROM started GROUP BY ALL"""


def top_campaigns_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by view count per network and day, with their share of the network's views."""
    return calendar_reports.top_campaigns(
        tables.archive(spark, data_dir), tables.campaigns(spark, data_dir)
    )


TOP_CAMPAIGNS_PER_NETWORK_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE}
SELECT view_date, network_id,
       row_number() OVER (PARTITION BY view_date, network_id ORDER BY count(*) DESC, campaign_id)::INT AS campaign_rank,
       campaign_id, count(*) AS view_count,
       count(*) / sum(count(*)) OVER (PARTITION BY view_date, network_id) AS view_share
FROM {attributed_views_sql("started")} GROUP BY view_date, network_id, campaign_id QUALIFY campaign_rank <= 5"""


def campaign_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily view count, running total, trailing 7-day total and week-over-week ratio."""
    return calendar_reports.compute_daily_trend(tables.archive(spark, data_dir))


CAMPAIGN_DAILY_TREND_SQL = f"""
WITH {ARCHIVE_CTE}, {_CAMPAIGN_DAYS}
SELECT d.campaign_id, d.view_date, d.n AS view_count, sum(e.n)::BIGINT AS running_count,
       sum(if(d.view_date - e.view_date < 7, e.n, 0))::BIGINT AS trailing_7d_count,
       sum(if(d.view_date - e.view_date = 7, e.n, 0))::BIGINT AS week_before_count,
       d.n / nullif(week_before_count, 0) AS week_ratio
FROM days d JOIN days e ON d.campaign_id = e.campaign_id AND e.view_date <= d.view_date GROUP BY 1, 2, 3"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each network's view counts by hour and weekday, for campaign scheduling and stream capacity planning."""
    return calendar_reports.hour_of_week_grid(
        tables.archive(spark, data_dir), tables.campaigns(spark, data_dir)
    )


_WEEKDAY_COUNTS = ", ".join(
    f"count(*) FILTER (hour(start_timestamp) = hour_of_day AND isodow(view_date) = {iso_weekday}) AS {day_name}_count"
    for iso_weekday, day_name in enumerate(calendar_reports.WEEKDAYS, 1)
)
HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE}
SELECT network_id, hour_of_day, {_WEEKDAY_COUNTS}
FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM {attributed_views_sql("started")}) GROUP BY network_id, hour_of_day"""


def campaign_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each campaign's flights (runs of consecutive days with views) and the gaps between them."""
    return calendar_reports.find_campaign_flights(tables.archive(spark, data_dir))


CAMPAIGN_FLIGHTS_SQL = f"""
WITH {ARCHIVE_CTE}, {_CAMPAIGN_DAYS},
paused AS (
    SELECT *, nullif(view_date - lag(view_date) OVER (PARTITION BY campaign_id ORDER BY view_date) - 1, 0) AS pause
    FROM days),
numbered AS (SELECT *, count(pause) OVER (PARTITION BY campaign_id ORDER BY view_date) AS flight FROM paused)
SELECT campaign_id, min(view_date) AS first_date, max(view_date) AS last_date, count(*)::INT AS day_count,
       sum(n)::BIGINT AS view_count, max(pause)::INT AS pause_days
FROM numbered GROUP BY campaign_id, flight"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a campaign's views are far above baseline, suggesting bot traffic or a faulty producer."""
    return calendar_reports.detect_traffic_spikes(tables.archive(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH {ARCHIVE_CTE},
hours AS (
    SELECT campaign_id, date_trunc('hour', start_timestamp) AS hour_start, view_date,
           count(*) AS view_count, avg(duration) AS avg_duration
    FROM started WHERE campaign_id IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, (SELECT coalesce(sum(e.view_count), 0) FROM hours e
               WHERE e.campaign_id = h.campaign_id AND hour(e.hour_start) = hour(h.hour_start)
                 AND h.view_date - e.view_date BETWEEN 1 AND 7) AS earlier
    FROM hours h
    WHERE view_count >= 5
      AND (SELECT count(DISTINCT e.view_date) FROM hours e WHERE h.view_date - e.view_date BETWEEN 1 AND 7) = 7)
SELECT campaign_id, hour_start, view_count, earlier / 7 AS baseline, avg_duration
FROM judged WHERE view_count * 7 > earlier * 3"""


def traffic_dropouts(
    spark: SparkSession, data_dir: str, until: str | None = None
) -> DataFrame:
    """Detect hours when a source network's views are far below baseline, suggesting an outage to backfill."""
    return calendar_reports.detect_traffic_drops(tables.archive(spark, data_dir), until)


TRAFFIC_DROPOUTS_SQL = f"""
WITH {ARCHIVE_CTE},
hours AS (
    SELECT network_id, date_trunc('hour', start_timestamp) AS hour_start, count(*) AS n
    FROM started WHERE network_id IS NOT NULL GROUP BY ALL),
totals AS (SELECT hour_start, sum(n) AS n FROM hours GROUP BY ALL),
ordinary AS (FROM totals QUALIFY n >= greatest(median(n) OVER () / 5, 3)),
calendar AS (
    SELECT network_id,
           unnest(generate_series(min(hour_start), (SELECT max(hour_start) FROM ordinary), INTERVAL 1 HOUR))
               AS hour_start
    FROM hours WHERE hours.hour_start >= (SELECT min(hour_start) FROM ordinary) GROUP BY network_id),
judged AS (
    SELECT network_id, hour_start, coalesce(n, 0) AS view_count, avg(coalesce(n, 0)) OVER days_before AS baseline
    FROM calendar LEFT JOIN hours USING (network_id, hour_start)
    WINDOW days_before AS (
        PARTITION BY network_id, hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
FROM judged WHERE baseline >= 3 AND view_count * 5 < baseline"""
