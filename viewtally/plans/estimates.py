"""Low-cost approximate aggregations over the full archive, for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import sketches
from viewtally.sources import tables
from viewtally.sources.stored_table import StoredTable
from viewtally.workspace import make_unique_path


def approx_distinct_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct view ids per campaign alongside the row count, to show how much duplicates inflate it."""
    return sketches.estimate_distinct_views(tables.archive(spark, data_dir))


def approx_rolling_banners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a banner sketch per network and day, then use the sketches to estimate daily and weekly distinct banners."""
    sketch_table = StoredTable(
        spark, output or make_unique_path(spark, "banner-sketches")
    )
    sketch_table.replace(
        sketches.build_daily_banner_sketches(tables.archive(spark, data_dir))
    )
    return sketches.estimate_rolling_banners(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of view duration per network and day."""
    return sketches.duration_quantiles(tables.archive(spark, data_dir))


def approx_heavy_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: banners that account for at least 0.5% of all views."""
    return sketches.find_frequent_banners(tables.archive(spark, data_dir))
