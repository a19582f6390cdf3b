"""Campaign list queries: load uploaded files, apply the change log, and track network history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtally.operators import campaign_edits
from viewtally.operators.campaigns import parse_campaign_files
from viewtally.plans.shared_sql import (
    ARCHIVE_CTE,
    EDITED_CAMPAIGNS_CTE,
    EDITS_CTE,
    CAMPAIGNS_CTE,
    attributed_views_sql,
    parse_id_sql,
)
from viewtally.sources import tables
from viewtally.sources.campaign_csv import export_campaign_csv, read_campaign_csv
from viewtally.sources.stored_table import StoredTable
from viewtally.workspace import make_unique_path


def load_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded CSV files into one typed campaign list, ignoring column order and header case."""
    return parse_campaign_files(tables.campaign_files(spark, data_dir))


LOAD_CAMPAIGN_FILES_SQL = rf"""
WITH file_lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_name, regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n') AS parts FROM campaign_files)),
split AS (
    SELECT file_name, line_no,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM file_lines WHERE regexp_matches(line, '\S')),
records AS (
    SELECT file_name, cells, list_transform(first(cells) OVER file, lambda name: lower(trim(name))) AS header
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_no) QUALIFY row_number() OVER file > 1)
SELECT file_name,
       {parse_id_sql("cells[list_position(header, 'network_id')]")} AS network_id,
       {parse_id_sql("cells[list_position(header, 'campaign_id')]")} AS campaign_id,
       cells[list_position(header, 'campaign_name')] AS campaign_name,
       network_id IS NOT NULL AND campaign_id IS NOT NULL AS is_usable
FROM records"""


def campaign_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change log to the campaign list, write the result as the job's input CSV, and read it back."""
    updated_df = campaign_edits.apply_edits(
        tables.campaigns(spark, data_dir), tables.campaign_edits(spark, data_dir)
    )
    exported_df = read_campaign_csv(
        spark, export_campaign_csv(updated_df, output), "update_id"
    )
    return exported_df.withColumn("update_id", col("update_id").cast("long"))


CAMPAIGN_UPSERT_SQL = f"WITH {EDITED_CAMPAIGNS_CTE} SELECT * FROM edited_list"


def campaign_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived views the change log would move between networks, for review before restating a report."""
    return campaign_edits.compute_edit_impact(
        tables.archive(spark, data_dir),
        tables.campaigns(spark, data_dir),
        tables.campaign_edits(spark, data_dir),
    )


CAMPAIGN_EDIT_IMPACT_SQL = f"""
WITH {EDITED_CAMPAIGNS_CTE},
counted AS (
    SELECT network_id, campaign_id, count(*) FILTER (NOT edited) AS was, count(*) FILTER (edited) AS becomes
    FROM (SELECT *, false AS edited FROM {attributed_views_sql("view_archive")}
          UNION ALL SELECT *, true FROM {attributed_views_sql("view_archive", "edited_list")})
    GROUP BY ALL)
SELECT network_id, sum(was)::BIGINT AS views_before, sum(becomes)::BIGINT AS views_after,
       sum(becomes - least(was, becomes))::BIGINT AS gained_count, sum(was - least(was, becomes))::BIGINT AS lost_count,
       count(*) FILTER (was <> becomes) AS changed_campaigns
FROM counted GROUP BY network_id"""


def campaign_network_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the network assignment history (SCD Type 2) of each edited campaign."""
    history_table = StoredTable(
        spark, output or make_unique_path(spark, "network-history")
    )
    history_table.replace(
        campaign_edits.build_network_history(tables.campaign_edits(spark, data_dir))
    )
    return history_table.read()


CAMPAIGN_NETWORK_HISTORY_SQL = f"""
WITH {EDITS_CTE},
marked AS (
    SELECT *, NOT is_removed AND (lag(is_removed, 1, true) OVER campaign
                                  OR network_id IS DISTINCT FROM lag(network_id) OVER campaign) AS opens
    FROM edits WINDOW campaign AS (PARTITION BY campaign_id ORDER BY changed_at))
SELECT campaign_id, network_id, changed_at AS valid_from,
       (SELECT min(changed_at) FROM marked later
        WHERE later.campaign_id = e.campaign_id AND later.changed_at > e.changed_at
          AND (later.opens OR later.is_removed)) AS valid_to
FROM marked e WHERE opens"""


def as_of_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily report attributing each archived view to its campaign's network as of the view's start time."""
    return campaign_edits.as_of_daily_report(
        tables.archive(spark, data_dir),
        tables.campaigns(spark, data_dir),
        tables.campaign_edits(spark, data_dir),
    )


AS_OF_NETWORK_REPORT_SQL = f"""
WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE}, {EDITS_CTE},
dated AS (
    SELECT view_date, v.campaign_id, duration, e.network_id, is_removed
    FROM started v ASOF LEFT JOIN edits e ON v.campaign_id = e.campaign_id AND start_timestamp >= changed_at)
SELECT view_date, network_id, campaign_id, count(*) AS view_count, avg(duration) AS avg_duration
FROM (SELECT view_date, network_id, campaign_id, duration FROM dated WHERE NOT is_removed
      UNION ALL
      SELECT view_date, c.network_id, campaign_id, duration FROM dated JOIN listed c USING (campaign_id)
      WHERE is_removed IS NULL)
GROUP BY ALL"""
