"""Low-cost dashboard metrics. Each keeps a small sketch or histogram per group instead of the group's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from viewtally.functions.times import duration, utc_date
from viewtally.operators.ordered import exact_percentiles
from viewtally.session import session_settings
from viewtally.workspace import checkpoint_aggregate

# 2 ** 14 HLL registers give a standard error of 0.8% with at most 16 KiB per sketch.
SKETCH_BITS = 14
# A task with more groups than this falls back to sort-based aggregation. Spark's default is 128.
_SKETCHES_IN_MEMORY = 4096
_COUNTERS_PER_HEAVY_BANNER = 30
# Pre-merge per-task sketches in this many groups, so that one task does not have to merge them all in a large job.
_MERGE_GROUPS = 1024


def estimate_distinct_views(views: DataFrame) -> DataFrame:
    """Return the exact count and approximate distinct count of non-null view ids per campaign."""
    # Hash the id first: the HLL sketch skips empty strings, but an empty string is a valid id.
    sketch = hll_sketch_agg(xxhash64("view_id"), SKETCH_BITS)
    return _materialise_sketches(
        views.filter(col("view_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            count("*").alias("total_count"),
            hll_sketch_estimate(sketch).alias("distinct_views"),
        )
        .withColumn("distinct_views", least("distinct_views", "total_count"))
    )


def build_daily_banner_sketches(views: DataFrame) -> DataFrame:
    """Compute the view count and a mergeable HLL sketch of banner ids per day and claimed network."""
    return _materialise_sketches(
        views.filter(col("start_timestamp").isNotNull() & col("banner_id").isNotNull())
        .groupBy(utc_date("start_timestamp").alias("view_date"), "network_id")
        .agg(
            count("*").alias("view_count"),
            hll_sketch_agg("banner_id", SKETCH_BITS).alias("banner_sketch"),
        )
    )


def estimate_rolling_banners(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct banners per day and over the trailing ``window_days``, using only the daily sketches."""
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(
            date_add("view_date", col("days_later")).alias("view_date"), "network_id"
        )
        .agg(
            F.max(when(is_current_day, col("view_count"))).alias("view_count"),
            F.max(when(is_current_day, hll_sketch_estimate("banner_sketch"))).alias(
                "banners_1d"
            ),
            hll_sketch_estimate(hll_union_agg("banner_sketch")).alias(
                f"banners_{window_days}d"
            ),
        )
        .filter(col("view_count").isNotNull())
    )


def duration_quantiles(
    views: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute duration percentiles per day and claimed network.

    Uses a histogram of whole seconds, which is exact and cheaper per row than Spark's quantile sketch.
    """
    views_with_duration = views.filter(duration().isNotNull()).withColumn(
        "view_date", utc_date("start_timestamp")
    )
    percentiles_by_name = {f"p{percentile}": percentile for percentile in percentiles}
    return exact_percentiles(
        views_with_duration,
        ["view_date", "network_id"],
        duration().cast("double"),
        percentiles_by_name,
    )


def find_frequent_banners(views: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find banners with at least ``1 / inverse_support`` of all views, using a frequent-items sketch.

    Each task shuffles one fixed-size sketch regardless of banner cardinality. Counts are never underestimated,
    so no heavy hitter is missed, and are overestimated by less than a tenth of the threshold.
    """
    max_items_tracked = lit(_COUNTERS_PER_HEAVY_BANNER * inverse_support)
    sketch = call_function(
        "approx_top_k_accumulate", col("banner_id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * inverse_support)
    )
    return (
        views.filter(col("banner_id").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("views"))
        # Without a grouping key, a task with no sketches would emit an empty buffer, which Spark cannot serialise.
        .groupBy(lit("all"))
        .agg(top_k.alias("leaders"), F.sum("views").alias("all_views"))
        .select(inline("leaders").alias("banner_id", "approx_count"), "all_views")
        .filter(col("approx_count") * inverse_support >= col("all_views"))
    )


def _materialise_sketches(aggregate: DataFrame) -> DataFrame:
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _SKETCHES_IN_MEMORY
        )
    }
    with session_settings(aggregate.sparkSession, settings):
        return checkpoint_aggregate(aggregate)
