"""Change log of the campaign list. Each edit is either a full-row upsert or a delete of one campaign."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from viewtally.functions.means import avg_duration, sum_totals, aggregate_view_totals
from viewtally.functions.times import DAY, period_start, utc_date
from viewtally.operators.campaigns import count_list_rows, scale_by_list_rows
from viewtally.schemas import CAMPAIGN_FIELDS


def apply_edits(campaigns: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each campaign's latest edit to the campaign list, tagging upserted rows with its ``update_id``.

    Rows without a campaign id are dropped. Applying the same change log is idempotent.
    """
    unedited = campaigns.filter(col("campaign_id").isNotNull()).join(
        edits, "campaign_id", "left_anti"
    )
    upserts = _get_latest_edits(edits, "campaign_id").filter(~col("is_removed"))
    return upserts.select(*CAMPAIGN_FIELDS, "update_id").unionByName(
        unedited.select(*CAMPAIGN_FIELDS), allowMissingColumns=True
    )


def compute_edit_impact(
    views: DataFrame, campaigns: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compare each network's view count before and after the edits, including the views it would gain and lose."""

    def tag_snapshot(snapshot: DataFrame, is_edited: bool) -> DataFrame:
        return snapshot.select(
            "campaign_id", "network_id", lit(is_edited).alias("edited")
        )

    views_before = col("count") * col("rows_before")
    views_after = col("count") * col("rows_after")
    return (
        tag_snapshot(campaigns, False)
        .unionByName(tag_snapshot(apply_edits(campaigns, edits), True))
        .groupBy("campaign_id", "network_id")
        .agg(
            count_if(~col("edited")).alias("rows_before"),
            count_if("edited").alias("rows_after"),
        )
        .join(views.groupBy("campaign_id").count(), "campaign_id")
        .groupBy("network_id")
        .agg(
            F.sum(views_before).alias("views_before"),
            F.sum(views_after).alias("views_after"),
            F.sum(greatest(views_after - views_before, lit(0))).alias("gained_count"),
            F.sum(greatest(views_before - views_after, lit(0))).alias("lost_count"),
            count_if(views_before != views_after).alias("changed_campaigns"),
        )
    )


def build_network_history(edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each campaign's network; current rows have a null ``valid_to``."""
    state = struct("is_removed", "network_id")
    return (
        _get_latest_edits(edits, "campaign_id", "changed_at")
        .withColumn(
            "changes_state", ~state.eqNullSafe(lag(state).over(_edit_order_window()))
        )
        .filter("changes_state")
        .withColumn("valid_to", lead("changed_at").over(_edit_order_window()))
        .filter(~col("is_removed"))
        .select(
            "campaign_id",
            "network_id",
            col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def as_of_daily_report(
    views: DataFrame, campaigns: DataFrame, edits: DataFrame
) -> DataFrame:
    """Aggregate views by day, campaign and the campaign's network as of each view's start time.

    Each campaign's day is split into intervals at its edit times, and views are pre-aggregated per
    interval. The point-in-time join to the campaign history runs on those totals, not on individual views.
    """
    start = col("start_timestamp")
    edits_by_day = edits.groupBy(
        "campaign_id", utc_date("changed_at").alias("view_date")
    ).agg(collect_set("changed_at").alias("edit_times"))
    latest_day_edit = array_max(
        F.filter("edit_times", lambda edit_time: edit_time <= start)
    )
    intervals = (
        views.dropna(subset=["start_timestamp", "campaign_id"])
        .withColumn("view_date", utc_date(start))
        .join(edits_by_day, ["campaign_id", "view_date"], "left")
        .groupBy(
            "campaign_id",
            "view_date",
            coalesce(latest_day_edit, period_start(start, DAY)).alias("since"),
        )
        .agg(*aggregate_view_totals())
    )
    as_of = col("since")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_effective = (valid_from.isNull() | (valid_from <= as_of)) & (
        valid_to.isNull() | (as_of < valid_to)
    )
    return (
        scale_by_list_rows(
            intervals.join(
                _build_campaign_history(campaigns, edits), "campaign_id"
            ).filter(is_effective)
        )
        .groupBy("view_date", "network_id", "campaign_id")
        .agg(*sum_totals())
        .select("view_date", "network_id", "campaign_id", "view_count", avg_duration())
    )


def _build_campaign_history(campaigns: DataFrame, edits: DataFrame) -> DataFrame:
    """Build validity intervals: original rows apply until a campaign's first edit, and each edit until the next."""
    first_edits = edits.groupBy("campaign_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = count_list_rows(campaigns, "campaign_id", "network_id").join(
        first_edits, "campaign_id", "left"
    )
    edited_versions = (
        _get_latest_edits(edits, "campaign_id", "changed_at")
        .withColumns(
            {
                "valid_from": col("changed_at"),
                "valid_to": lead("changed_at").over(_edit_order_window()),
            }
        )
        .filter(~col("is_removed"))
        .select(
            "campaign_id",
            "network_id",
            lit(1).alias("list_rows"),
            "valid_from",
            "valid_to",
        )
    )
    return edited_versions.unionByName(initial_versions, allowMissingColumns=True)


def _get_latest_edits(edits: DataFrame, *keys: str) -> DataFrame:
    value_columns = [name for name in edits.columns if name not in keys]
    latest_edit = max_by(
        struct(*value_columns), struct("changed_at", "update_id")
    ).alias("last")
    return edits.groupBy(*keys).agg(latest_edit).select(*keys, "last.*")


def _edit_order_window() -> WindowSpec:
    return Window.partitionBy("campaign_id").orderBy("changed_at")
