"""Transformations for merging new rows into stored data. ``viewtally.jobs`` writes the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when, zeroifnull

from viewtally.operators.records import PERMISSIVE_RULES, classify
from viewtally.operators.report import combined_avg_duration
from viewtally.schemas import INTEGER_FIELDS, REPORT_KEY, VIEW_FIELDS, VIEW_SCHEMA

POSITION_COLUMNS = ("msg_partition", "msg_offset")


def merge_reports(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge two reports into one that covers the views of both.

    Columns named ``*_count`` are summed and may be missing from either report. Any extra column must
    be determined by the report key, as partition columns are, and is kept only if it is in ``stored``.
    """
    union = stored.unionByName(increment, allowMissingColumns=True)
    metrics = {
        name: zeroifnull(F.sum(name))
        for name in union.columns
        if name.endswith("_count")
    }
    metrics["avg_duration"] = combined_avg_duration()
    columns = [
        name
        for name in union.columns
        if name in metrics or (name in stored.columns and name not in REPORT_KEY)
    ]
    return union.groupBy(*REPORT_KEY).agg(
        *[metrics.get(name, F.max(name)).alias(name) for name in columns]
    )


def get_latest_versions(topic_views: DataFrame) -> DataFrame:
    """Deduplicate by ``view_id``, keeping the latest arrival and breaking ties by highest partition, then offset."""
    value_fields = [name for name in VIEW_FIELDS if name != "view_id"]
    latest = F.max(struct("msg_timestamp", *POSITION_COLUMNS, *value_fields)).alias(
        "latest"
    )
    return (
        topic_views.groupBy("view_id")
        .agg(latest)
        .select("view_id", *[f"latest.{name}" for name in value_fields])
    )


def repair_rejects(rejects: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the rejected records that become valid views after parsing quoted ids and filling in a missing network.

    The network is filled in only if the campaign list maps the campaign to exactly one network.
    """
    parsed_ids = {name: _parse_quoted_number(name) for name in INTEGER_FIELDS}
    network_id = when(col("network_filled"), col("sole_network_id")).otherwise(
        col("network_id")
    )
    network_lookup = (
        campaigns.groupBy("campaign_id")
        .agg(
            F.min("network_id").alias("sole_network_id"),
            F.max("network_id").alias("highest"),
        )
        .filter(col("sole_network_id") == col("highest"))
    )
    return (
        classify(rejects.select(*POSITION_COLUMNS, "value"), PERMISSIVE_RULES)
        .withColumns(
            {
                "ids_unquoted": coalesce(*parsed_ids.values()).isNotNull(),
                "network_filled": col("network_id").isNull()
                & col("field_text.network_id").isNull(),
                **{
                    name: coalesce(name, parsed_id)
                    for name, parsed_id in parsed_ids.items()
                },
            }
        )
        .filter(
            col("campaign_id").isNotNull()
            & (col("ids_unquoted") | col("network_filled"))
        )
        .join(network_lookup, "campaign_id", "left")
        .withColumn("network_id", network_id)
        .dropna(subset=VIEW_FIELDS)
        .select(*POSITION_COLUMNS, *VIEW_FIELDS, "ids_unquoted", "network_filled")
    )


def _parse_quoted_number(field: str) -> Column:
    text = col("field_text")[field]
    return when(
        col(field).isNull() & text.rlike(r"^[0-9]+\z"),
        text.try_cast(VIEW_SCHEMA[field].dataType),
    )
