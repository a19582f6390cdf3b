"""Engagement queries over archived views, per campaign and per banner."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import banners, durations, shared_banners
from viewtally.plans.shared_sql import ARCHIVE_CTE, epoch_seconds_sql
from viewtally.sources import tables

_SHOWN = """
shown AS (
    SELECT DISTINCT campaign_id, banner_id FROM view_archive WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL)"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per campaign, which are robust to a few very long views."""
    return durations.percentiles_by_campaign(tables.archive(spark, data_dir))


DURATION_PERCENTILES_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT campaign_id, n AS view_count, sorted[1] AS min_duration,
       {", ".join(f"sorted[({p} * n + 99) // 100] AS p{p}" for p in (25, 50, 75, 90, 99))}, sorted[n] AS max_duration
FROM (SELECT campaign_id, count(*) AS n, list_sort(list(duration)) AS sorted
      FROM archive WHERE duration IS NOT NULL GROUP BY campaign_id)"""


def view_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's share of views reaching thresholds of 1 to 600 seconds, and its count per duration band."""
    return durations.retention_curve(tables.archive(spark, data_dir))


VIEW_RETENTION_CURVE_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT campaign_id, low AS threshold_seconds, count(*) FILTER (duration >= low) AS reached_count,
       reached_count / count(*) AS reached_share,
       count(*) FILTER (duration >= low AND (high IS NULL OR duration < high)) AS band_count
FROM (SELECT *, unnest([1, 5, 10, 30, 60, 120, 300, 600]) AS low, unnest([5, 10, 30, 60, 120, 300, 600]) AS high
      FROM archive WHERE duration IS NOT NULL)
GROUP BY campaign_id, low"""


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each campaign's peak number of concurrent views and when it first occurred."""
    return durations.peak_concurrency(tables.archive(spark, data_dir))


PEAK_CONCURRENT_VIEWS_SQL = f"""
WITH {ARCHIVE_CTE},
changes AS (
    SELECT campaign_id, unnest([start_timestamp, end_timestamp]) AS instant, unnest([1, -1]) AS change
    FROM archive WHERE campaign_id IS NOT NULL AND end_timestamp > start_timestamp),
levels AS (SELECT *, sum(change) OVER (PARTITION BY campaign_id ORDER BY instant) AS level FROM changes)
SELECT campaign_id, count(*) // 2 AS view_count, max(level)::BIGINT AS peak_views,
       first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels GROUP BY campaign_id"""


def watch_time_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each view's watch time across the minutes it spans, rather than only to its start minute."""
    return durations.compute_watch_time(tables.archive(spark, data_dir))


WATCH_TIME_BY_MINUTE_SQL = f"""
WITH {ARCHIVE_CTE},
seconds AS (
    SELECT network_id, {epoch_seconds_sql("start_timestamp")} AS first_second, unnest(range(duration)) AS elapsed
    FROM archive WHERE duration BETWEEN 1 AND 600)
SELECT date_trunc('minute', make_timestamp((first_second + elapsed) * 1000000)) AS window_start, network_id,
       count(*) AS watch_seconds, count(*) FILTER (elapsed = 0 OR (first_second + elapsed) % 60 = 0) AS open_views,
       count(*) FILTER (elapsed = 0) AS started_views
FROM seconds GROUP BY ALL"""


def banner_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view count, watch time, mean duration, view share and rank per campaign and banner."""
    return banners.compute_performance(tables.archive(spark, data_dir))


BANNER_PERFORMANCE_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT campaign_id, banner_id, count(*) AS view_count, sum(duration)::BIGINT AS total_duration,
       avg(duration) AS avg_duration, count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS view_share,
       rank() OVER (PARTITION BY campaign_id ORDER BY sum(duration) DESC)::INT AS banner_rank
FROM archive WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL AND duration IS NOT NULL
GROUP BY campaign_id, banner_id"""


def banner_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each banner's mean duration with the rest of its campaign, reporting lift and Welch's t-statistic."""
    return banners.compute_lift(tables.archive(spark, data_dir))


BANNER_LIFT_TEST_SQL = f"""
WITH {ARCHIVE_CTE},
taken AS (FROM archive WHERE campaign_id IS NOT NULL AND banner_id IS NOT NULL AND duration BETWEEN 1 AND 600),
own AS (
    SELECT campaign_id, banner_id, count(*) AS n, avg(duration) AS mean, var_samp(duration) AS variance
    FROM taken GROUP BY ALL HAVING n >= 2)
SELECT own.campaign_id, own.banner_id, n AS view_count, count(*) AS other_count,
       mean AS avg_duration, avg(duration) AS other_avg_duration, mean / avg(duration) AS lift,
       (mean - avg(duration)) / nullif(sqrt(variance / n + var_samp(duration) / count(*)), 0) AS t_value
FROM own JOIN taken ON own.campaign_id = taken.campaign_id AND own.banner_id <> taken.banner_id
GROUP BY own.campaign_id, own.banner_id, n, mean, variance HAVING count(*) >= 2"""


def banner_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group banners into cohorts by launch date and track their view count and mean duration by age."""
    return banners.compute_fatigue(tables.archive(spark, data_dir))


BANNER_FATIGUE_SQL = f"""
WITH {ARCHIVE_CTE},
aged AS (
    SELECT *, min(view_date) OVER (PARTITION BY banner_id) AS launch_date FROM started WHERE banner_id IS NOT NULL),
cohorts AS (SELECT launch_date, count(DISTINCT banner_id) AS launched_banners FROM aged GROUP BY launch_date)
SELECT launch_date, (view_date - launch_date)::INT AS age_days, launched_banners,
       count(DISTINCT banner_id) AS active_banners, count(*) AS view_count, avg(duration) AS avg_duration
FROM aged JOIN cohorts USING (launch_date) GROUP BY ALL"""


def campaign_banner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of campaigns that share banners, with the Jaccard similarity of their banner sets."""
    return shared_banners.compute_campaign_overlaps(tables.archive(spark, data_dir))


CAMPAIGN_BANNER_OVERLAP_SQL = f"""
WITH {_SHOWN}, sized AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS banners FROM shown)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_banners,
       a.banners AS banners_a, b.banners AS banners_b, count(*) / (a.banners + b.banners - count(*)) AS overlap
FROM sized a JOIN sized b ON a.banner_id = b.banner_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.banners, b.banners"""


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns into connected components by shared banners, so that related ones can be reported together."""
    return shared_banners.find_campaign_components(tables.archive(spark, data_dir))


CAMPAIGN_FAMILIES_SQL = f"""
WITH RECURSIVE {_SHOWN},
links AS (SELECT DISTINCT a.campaign_id AS one, b.campaign_id AS other FROM shown a JOIN shown b USING (banner_id)),
members AS (SELECT campaign_id, count(*) AS n FROM view_archive WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
reached AS (
    SELECT campaign_id, campaign_id AS relative FROM members
    UNION
    SELECT campaign_id, other FROM reached JOIN links ON one = relative)
SELECT campaign_id, family_id, count(*) OVER family AS family_size, (sum(n) OVER family)::BIGINT AS family_views
FROM members JOIN (SELECT campaign_id, min(relative) AS family_id FROM reached GROUP BY ALL) USING (campaign_id)
WINDOW family AS (PARTITION BY family_id)"""
