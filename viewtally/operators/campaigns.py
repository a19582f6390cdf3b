"""Parse the campaign list and join it to views.

No join here uses a broadcast hint. Spark broadcasts the list while its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. Reports aggregate before joining,
so even in a shuffle join a high-traffic campaign is only a few rows and cannot skew a partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    get,
    lower,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
)

from viewtally.functions.cells import parse_id, split_csv_line, unquote
from viewtally.functions.means import TOTAL_COLUMNS
from viewtally.functions.times import duration
from viewtally.schemas import CAMPAIGN_FIELDS


def cast_campaign_ids(raw_campaigns: DataFrame) -> DataFrame:
    """Cast both id columns to integers; invalid ids become null and their rows are kept."""
    return raw_campaigns.withColumns(
        {name: parse_id(name) for name in ("network_id", "campaign_id")}
    )


def parse_campaign_files(files: DataFrame) -> DataFrame:
    """Parse whole CSV files (``file_name``, ``file_text``) into one typed campaign list, using each file's header.

    The header is resolved before the file is exploded into lines, which avoids a shuffle.
    """
    text = regexp_replace("file_text", "^\ufeff", "")
    lines = F.filter(split(text, r"\r?\n"), lambda line: line.rlike(r"\S"))
    header = transform(
        split_csv_line(get("lines", 0)), lambda cell: lower(trim(unquote(trim(cell))))
    )
    positions = struct(
        *[
            (array_position(header, name) - 1).cast("int").alias(name)
            for name in CAMPAIGN_FIELDS
        ]
    )
    records = (
        files.select("file_name", lines.alias("lines"))
        .withColumn("position", positions)
        .select(
            "file_name", "position", posexplode("lines").alias("line_index", "line")
        )
        .filter(col("line_index") > 0)
        .select("file_name", "position", split_csv_line(col("line")).alias("cells"))
    )
    raw_campaigns = records.select(
        "file_name",
        *[
            unquote(get("cells", col("position")[name])).alias(name)
            for name in CAMPAIGN_FIELDS
        ]
    )
    has_valid_ids = col("network_id").isNotNull() & col("campaign_id").isNotNull()
    return cast_campaign_ids(raw_campaigns).withColumn("is_usable", has_valid_ids)


def count_list_rows(campaigns: DataFrame, *keys: str) -> DataFrame:
    """Count the campaign list rows per combination of ``keys``, as ``list_rows``."""
    return campaigns.groupBy(*keys).agg(count("*").alias("list_rows"))


def attribute_to_networks(
    totals: DataFrame, campaigns: DataFrame, measures: Sequence[str] = TOTAL_COLUMNS
) -> DataFrame:
    """Add the campaign list's ``network_id`` to per-campaign totals, dropping unlisted campaigns.

    A view counts once per matching list row, so the additive columns in ``measures`` are multiplied
    by the number of matches. This is equivalent to joining the views first and then aggregating.
    """
    joined = totals.join(
        count_list_rows(campaigns, "campaign_id", "network_id"), "campaign_id"
    )
    return scale_by_list_rows(joined, measures)


def scale_by_list_rows(
    totals: DataFrame, measures: Sequence[str] = TOTAL_COLUMNS
) -> DataFrame:
    """Multiply the additive columns in ``measures`` by ``list_rows``, then drop that column."""
    return totals.withColumns(
        {name: col(name) * col("list_rows") for name in measures}
    ).drop("list_rows")


def enrich_views(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join each view to every list row of its campaign, renaming the view's ``network_id`` to ``view_network_id``."""
    renamed_views = views.withColumnRenamed("network_id", "view_network_id")
    return renamed_views.join(campaigns.select(*CAMPAIGN_FIELDS), "campaign_id")


def find_unlisted_campaigns(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Summarise traffic for campaigns missing from the list, which the report's inner join silently drops."""
    campaign_totals = views.groupBy("campaign_id").agg(
        count("*").alias("view_count"),
        count_distinct("banner_id").alias("banner_count"),
        F.min("start_timestamp").alias("first_start"),
        F.max("start_timestamp").alias("last_start"),
        F.sum(duration()).alias("total_duration"),
    )
    return campaign_totals.join(campaigns, "campaign_id", "left_anti")
