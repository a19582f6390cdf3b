"""The minute report: view count and mean duration per start minute, network and campaign."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    rint,
    struct,
    try_divide,
    when,
)

from viewtally.functions.means import TOTAL_COLUMNS, avg_duration, aggregate_view_totals
from viewtally.functions.times import (
    HOUR,
    MINUTE,
    minute_key,
    minute_key_hour,
    period_start,
)
from viewtally.operators.campaigns import (
    attribute_to_networks,
    count_list_rows,
    scale_by_list_rows,
)
from viewtally.schemas import VIEW_FIELDS, VIEW_DEDUP_KEY


def window_totals(
    views: DataFrame,
    keys: Sequence[str] = ("campaign_id",),
    window_seconds: int = MINUTE,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate view totals by tumbling window on the start time (``window_start``) and ``keys``.

    Views with a null start time are dropped. Views with a null id contribute to the mean but not to the count.
    """
    return (
        views.filter(col("start_timestamp").isNotNull())
        .groupBy(
            period_start("start_timestamp", window_seconds).alias("window_start"), *keys
        )
        .agg(*aggregate_view_totals("view_id"), *extra)
    )


def aggregate_with_rejects(
    classified: DataFrame,
    reject_columns: Sequence[Column | str],
    deduplicate: bool = False,
) -> DataFrame:
    """Compute the ``window_totals`` of valid records and a ``reject`` struct per invalid record in one pass."""
    is_valid = col("reason").isNull()
    records = classified.select(
        *[when(is_valid, col(name)).alias(name) for name in VIEW_FIELDS],
        when(~is_valid, struct(*reject_columns)).alias("reject"),
        # Give each reject a unique grouping key so that duplicate rejects are preserved.
        when(~is_valid, monotonically_increasing_id()).alias("serial"),
    )
    minute = period_start("start_timestamp", MINUTE).alias("window_start")
    grouped = (records.distinct() if deduplicate else records).groupBy(
        minute, "campaign_id", "reject", "serial"
    )
    return grouped.agg(*aggregate_view_totals("view_id")).drop("serial")


def to_report_rows(totals: DataFrame, *extra: str) -> DataFrame:
    """Project totals per minute, network and campaign to the report schema, followed by the ``extra`` columns."""
    return totals.select(
        minute_key("window_start").alias("minute_timestamp"),
        "network_id",
        "campaign_id",
        avg_duration(),
        col("view_count").alias("total_count"),
        *extra,
    )


def minute_report(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build the report for a batch of views using the campaign list's networks, also keeping ``window_start``."""
    return minute_report_from_totals(window_totals(views), campaigns)


def minute_report_from_totals(totals: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build ``minute_report`` from precomputed ``window_totals``, which are independent of the campaign list.

    Any additional ``*_count`` columns in ``totals`` are also attributed to networks and included.
    """
    extra_counts = [
        name
        for name in totals.columns
        if name.endswith("_count") and name not in TOTAL_COLUMNS
    ]
    return to_report_rows(
        attribute_to_networks(totals, campaigns, (*TOTAL_COLUMNS, *extra_counts)),
        "window_start",
        *extra_counts,
    )


def claimed_network_report(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build the report using each view's own ``network_id``; the campaign list only filters and weights the totals."""
    totals = window_totals(views, ("network_id", "campaign_id"))
    return to_report_rows(
        scale_by_list_rows(
            totals.join(count_list_rows(campaigns, "campaign_id"), "campaign_id")
        )
    )


def corrected_report(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build the report from views deduplicated to their latest end time; ``resent_count`` counts the duplicates."""
    deduplicated = views.groupBy(*VIEW_DEDUP_KEY).agg(
        F.max("end_timestamp").alias("end_timestamp"), (count("*") - 1).alias("resends")
    )
    totals = window_totals(deduplicated, extra=[F.sum("resends").alias("resent_count")])
    return to_report_rows(
        attribute_to_networks(totals, campaigns, (*TOTAL_COLUMNS, "resent_count")),
        "resent_count",
    )


def backfilled_totals(topic_views: DataFrame, logged_views: DataFrame) -> DataFrame:
    """Compute ``window_totals`` for the topic's views, backfilling each missing view id from its first log line."""
    view_columns = ["start_timestamp", "end_timestamp", "campaign_id"]
    missing_views = (
        logged_views.groupBy("view_id")
        .agg(F.min(struct("file_name", "line_no", *view_columns)).alias("first_line"))
        .join(topic_views.select("view_id").distinct(), "view_id", "left_anti")
        .select(
            "view_id",
            *[col("first_line")[name].alias(name) for name in view_columns],
            lit(True).alias("logged"),
        )
    )
    views = topic_views.select(
        "view_id", *view_columns, lit(False).alias("logged")
    ).unionByName(missing_views)
    return window_totals(views, extra=[count_if("logged").alias("backfilled_count")])


def with_partition_columns(
    report: DataFrame, partition_by_hour: bool = False
) -> DataFrame:
    """Prepare report rows for storage by copying network and minute to the partition columns.

    ``partition_by_hour`` truncates the minute to the hour, giving a sixtieth of the partitions. ``late_count`` is
    always included, so that all files keep the same schema when late views are merged into some of them.
    """
    if "late_count" not in report.columns:
        report = report.withColumn("late_count", lit(0).cast("long"))
    time_partition = (
        minute_key_hour("minute_timestamp")
        if partition_by_hour
        else col("minute_timestamp")
    )
    return report.withColumns(
        {"network_id_part": col("network_id"), "minute_timestamp_part": time_partition}
    )


def combined_avg_duration() -> Column:
    """Return the mean duration across report rows, weighted by view count.

    Durations are whole seconds, so rounding recovers each row's exact sum and repeated merging
    does not accumulate floating-point error.
    """
    total_seconds = rint(col("avg_duration") * col("total_count"))
    return try_divide(F.sum(total_seconds), F.sum("total_count")).alias("avg_duration")


def roll_up_to_hours(minute_rows: DataFrame) -> DataFrame:
    """Roll up ``minute_report`` rows into the hourly report."""
    return minute_rows.groupBy(
        period_start("window_start", HOUR).alias("hour_start"),
        "network_id",
        "campaign_id",
    ).agg(
        F.sum("total_count").alias("total_count"),
        combined_avg_duration(),
        count("*").alias("active_minutes"),
        F.max("total_count").alias("peak_minute_count"),
    )
