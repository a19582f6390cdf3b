"""Reconciliation of recorded views to billable views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from viewtally.functions.times import duration, has_plausible_duration, utc_date


def billable_views(views: DataFrame) -> DataFrame:
    """Count rows per day and campaign in four billing categories that sum to ``gross_count``.

    Rows are excluded first for a missing id, then for an unknown or implausible duration. The rest are
    deduplicated on id, start time, banner and campaign, and each view is billed at its longest duration.
    Rows without a start time or campaign are grouped under a null key, so the gross counts cover every row.
    """
    exclusion_reason = (
        when(col("view_id").isNull(), "no_id")
        .when(has_plausible_duration(), lit(None))
        .otherwise("implausible")
    )
    is_billable = col("struck_as").isNull()
    # Null out the deduplication key of excluded rows so partial aggregation collapses them before the shuffle.
    dedup_key = [
        when(is_billable, col(name)).alias(name)
        for name in ("view_id", "start_timestamp", "banner_id")
    ]

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        views.withColumn("struck_as", exclusion_reason)
        .groupBy(
            utc_date("start_timestamp").alias("view_date"),
            "campaign_id",
            "struck_as",
            *dedup_key
        )
        .agg(count("*").alias("rows"), F.max(duration()).alias("seconds"))
        .groupBy("view_date", "campaign_id")
        .agg(
            F.sum("rows").alias("gross_count"),
            sum_if(col("struck_as") == "no_id", col("rows")).alias("no_id_count"),
            sum_if(col("struck_as") == "implausible", col("rows")).alias(
                "implausible_count"
            ),
            sum_if(is_billable, col("rows") - 1).alias("repeat_count"),
            count_if(is_billable).alias("billable_count"),
            sum_if(is_billable, col("seconds")).alias("billable_seconds"),
        )
    )
