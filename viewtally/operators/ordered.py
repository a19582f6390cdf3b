"""Order-dependent statistics that avoid sorting all rows of a group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, when


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percents: Mapping[str, int],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``view_count`` and each named nearest-rank percentile p (position ceil(p * n / 100)) per group.

    Percentile 0 is the minimum and 100 the maximum. Rows are first aggregated into a histogram, so this
    suits a low-cardinality ``value`` such as whole seconds. ``extra`` holds additional aggregates over the
    histogram's ``value`` and ``frequency`` columns.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value.alias("value"))
        .agg(count("*").alias("frequency"))
        .withColumns(
            {
                "position": F.sum("frequency").over(window.orderBy("value")),
                "size": F.sum("frequency").over(window),
            }
        )
    )
    percentiles = [
        F.min(when(col("position") * 100 >= col("size") * percent, col("value"))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("view_count"), *percentiles, *extra
    )


def with_preceding_max(
    df: DataFrame, output_name: str, sort_key: Column, value: Column, block_size: int
) -> DataFrame:
    """Add column ``output_name``: the maximum ``value`` over rows with a lower integer ``sort_key``, or null if none.

    Rows are partitioned into blocks of ``block_size`` consecutive key values and sorted within each
    block. Only one row per block goes through the global window that carries the maximum forward.
    """
    blocks = df.withColumn("block", floor(sort_key / block_size))
    cross_block_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within_block_window = (
        Window.partitionBy("block")
        .orderBy(sort_key)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    preceding_block_max = (
        blocks.groupBy("block")
        .agg(F.max(value).alias("block_max"))
        .select(
            "block", F.max("block_max").over(cross_block_window).alias("carried_max")
        )
    )
    preceding_max = greatest(F.max(value).over(within_block_window), "carried_max")
    return blocks.join(preceding_block_max, "block").select(
        *df.columns, preceding_max.alias(output_name)
    )
