"""Limit report growth by rolling up rows to hourly and then daily grain as they age."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from viewtally.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    period_index,
    period_start,
    utc_date,
)
from viewtally.operators.report import combined_avg_duration
from viewtally.sources.stored_table import StoredTable
from viewtally.workspace import checkpoint_aggregate

HOURLY_ROLLUP_AGE = timedelta(days=7)
DAILY_ROLLUP_AGE = timedelta(days=14)

_ROLLUP_COLUMNS = ("network_id", "campaign_id", "avg_duration", "total_count")


class RetentionError(RuntimeError):
    """The total view count of the rolled-up rows does not match that of the rows they would replace."""


def open_tiered_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a report partitioned by date, where each row has a ``grain`` of minute, hour or day."""
    return StoredTable(spark, path, ("report_date",))


def write_tiered_report(minute_report: DataFrame, path: str) -> StoredTable:
    """Write a minute report to the tiered table, overwriting the date partitions it covers."""
    table = open_tiered_table(minute_report.sparkSession, path)
    window_start = col("window_start")
    period_columns = lit("minute").alias("grain"), window_start.alias("period_start")
    df = minute_report.select(
        *period_columns, *_ROLLUP_COLUMNS, utc_date(window_start).alias("report_date")
    )
    if table.exists():
        table.replace_partitions(df, df)
    else:
        table.replace(df)
    return table


def roll_up_old_rows(
    report: StoredTable,
    as_of: str | datetime,
    hourly_age: timedelta = HOURLY_ROLLUP_AGE,
    daily_age: timedelta = DAILY_ROLLUP_AGE,
) -> None:
    """Roll up hours and days that ended at least ``hourly_age`` and ``daily_age`` before ``as_of``, respectively.

    Only date partitions in which a row changes grain are rewritten, and only if the total view count is preserved.
    """

    def has_reached_age(period_seconds: int, min_age: timedelta) -> Column:
        period_end = (period_index("period_start", period_seconds) + 1) * period_seconds
        return period_end <= unix_seconds(timestamp_literal(as_of)) - int(
            min_age.total_seconds()
        )

    is_daily = (col("grain") == "day") | has_reached_age(DAY, daily_age)
    is_hourly = has_reached_age(HOUR, hourly_age)
    target_grain = when(is_daily, "day").when(is_hourly, "hour").otherwise(col("grain"))
    target_start = when(is_daily, period_start("period_start", DAY)).when(
        is_hourly, period_start("period_start", HOUR)
    )

    affected_partitions = checkpoint_aggregate(
        report.read()
        .filter(target_grain != col("grain"))
        .select("report_date")
        .distinct()
    )
    if affected_partitions.isEmpty():
        return
    existing = report.read(partitions_of=affected_partitions)
    period_columns = target_grain.alias("grain"), target_start.otherwise(
        col("period_start")
    ).alias("period_start")
    rolled_up = existing.groupBy(
        *period_columns, "network_id", "campaign_id", "report_date"
    ).agg(combined_avg_duration(), F.sum("total_count").alias("total_count"))

    def verify_view_count(written: DataFrame) -> None:
        before, after = (
            df.agg(F.sum("total_count")).first()[0] for df in (existing, written)
        )
        if before != after:
            raise RetentionError(
                f"The aged days had {before} views and would have {after}"
            )

    report.replace_partitions(
        affected_partitions,
        rolled_up.select(*existing.columns),
        verify=verify_view_count,
    )
