"""Billing statements and week-over-week change analysis for advertisers and account managers."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import billing, weekly_changes
from viewtally.plans.shared_sql import ARCHIVE_CTE, CAMPAIGNS_CTE, attributed_views_sql
from viewtally.sources import tables

_PLAUSIBLE = """
plausible AS (
    SELECT *, date_trunc('week', start_timestamp)::DATE AS week_start
    FROM archive WHERE campaign_id IS NOT NULL AND duration BETWEEN 1 AND 600)"""


def billable_view_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable views per day and campaign, excluding null IDs, out-of-range durations and duplicates."""
    return billing.billable_views(tables.archive(spark, data_dir))


BILLABLE_VIEW_STATEMENT_SQL = f"""
WITH {ARCHIVE_CTE},
checked AS (SELECT *, coalesce(duration BETWEEN 1 AND 600, false) AS in_range FROM archive),
judged AS (
    SELECT *, CASE WHEN view_id IS NULL THEN 'no_id' WHEN NOT in_range THEN 'implausible'
                   WHEN row_number() OVER same_view > 1 THEN 'repeat' ELSE 'billable' END AS kind
    FROM checked
    WINDOW same_view AS (
        PARTITION BY view_id, start_timestamp, banner_id, campaign_id, in_range ORDER BY duration DESC))
SELECT view_date, campaign_id, count(*) AS gross_count, count(*) FILTER (kind = 'no_id') AS no_id_count,
       count(*) FILTER (kind = 'implausible') AS implausible_count, count(*) FILTER (kind = 'repeat') AS repeat_count,
       count(*) FILTER (kind = 'billable') AS billable_count,
       sum(if(kind = 'billable', duration, 0))::BIGINT AS billable_seconds
FROM judged GROUP BY ALL"""


def duration_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each network's weekly change in mean duration into per-campaign duration and mix effects."""
    return weekly_changes.decompose_mean_change(
        tables.archive(spark, data_dir), tables.campaigns(spark, data_dir)
    )


DURATION_CHANGE_BREAKDOWN_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE}, {_PLAUSIBLE},
keyed AS (SELECT *, coalesce(network_id::VARCHAR, 'none') AS network FROM {attributed_views_sql("plausible")}),
networks AS (SELECT week_start, network, network_id, count(*) AS n, avg(duration) AS mean FROM keyed GROUP BY ALL),
weeks AS (SELECT week_start, network, campaign_id, count(*) AS n, avg(duration) AS mean FROM keyed GROUP BY ALL)
SELECT week_start, whole.network_id, campaign_id, coalesce(own.n, 0) AS view_count,
       coalesce(own_before.n, 0) AS week_before_count,
       (view_count / whole.n + week_before_count / whole_before.n) / 2
           * coalesce(own.mean - own_before.mean, 0) AS duration_effect,
       (view_count / whole.n - week_before_count / whole_before.n)
           * (list_avg([own.mean, own_before.mean]) - (whole.mean + whole_before.mean) / 2) AS mix_effect,
       whole.mean - whole_before.mean AS network_change
FROM weeks own
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) own_before
    USING (week_start, network, campaign_id)
JOIN networks whole USING (week_start, network)
JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM networks) whole_before USING (week_start, network)"""


def duration_shift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect week-over-week shifts in each campaign's duration distribution, e.g. after a producer update."""
    return weekly_changes.detect_distribution_shifts(tables.archive(spark, data_dir))


DURATION_SHIFT_TEST_SQL = f"""
WITH {ARCHIVE_CTE}, {_PLAUSIBLE},
pooled AS (
    SELECT week_start, campaign_id, duration, true AS is_own FROM plausible
    UNION ALL SELECT week_start + 7, campaign_id, duration, false FROM plausible),
ranked AS (
    SELECT *, count(*) FILTER (is_own) OVER so_far AS own, count(*) FILTER (NOT is_own) OVER so_far AS earlier
    FROM pooled WINDOW so_far AS (PARTITION BY week_start, campaign_id ORDER BY duration)),
sized AS (
    SELECT *, max(own) OVER pair AS n, max(earlier) OVER pair AS m
    FROM ranked WINDOW pair AS (PARTITION BY week_start, campaign_id))
SELECT week_start, campaign_id, n AS view_count, m AS week_before_count, max(abs(own / n - earlier / m)) AS distance,
       distance > sqrt(ln(200) / 2 * (n + m) / (n * m)) AS has_shifted
FROM sized WHERE n > 0 AND m > 0 GROUP BY 1, 2, 3, 4"""
