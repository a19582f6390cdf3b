"""Nowcast of final view counts for minutes whose views are still arriving.

A view is sent when it ends, so live reports undercount the most recent minutes. The shortfall is
estimated from older minutes with the chain-ladder method, which insurers use for unreported claims.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    floor,
    lit,
    product,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from viewtally.functions.times import MINUTE, period_index
from viewtally.workspace import checkpoint_aggregate


def nowcast(topic_views: DataFrame) -> DataFrame:
    """Return the arrived and expected final view counts per reported network and start minute.

    A minute's age is measured at the latest arrival. Its ``completeness`` is the fraction of views that the
    network's older minutes had received at exactly that age, with no limit on lateness. It is null for future
    minutes and for networks with no fully observed minute.
    """
    start_minute, arrival, age, count = map(
        col, ("start_minute", "arrival", "age", "count")
    )
    arrival_counts = checkpoint_aggregate(
        topic_views.groupBy(
            "network_id",
            period_index("start_timestamp", MINUTE).alias("start_minute"),
            unix_seconds("msg_timestamp").alias("arrival"),
        ).count()
    )
    first_arrival, last_arrival = (
        lit(bound).cast("long")
        for bound in arrival_counts.agg(F.min(arrival), F.max(arrival)).first()
    )
    # A view's step is its development lag: the age of its start minute at the first cutoff that includes
    # the view, with cutoffs at whole-minute offsets from the latest arrival.
    arrival_counts = arrival_counts.withColumn(
        "age", floor(last_arrival / MINUTE) - start_minute
    )
    arrival_counts = arrival_counts.withColumn(
        "step", age - floor((last_arrival - arrival) / MINUTE)
    )

    # Minutes that began before the first arrival are missing their earliest views and would bias delays upwards.
    is_training_minute = (start_minute * MINUTE >= first_arrival) & (age >= 0)
    completeness_curves = _completeness_by_age(
        arrival_counts.withColumn("count", when(is_training_minute, count).otherwise(0))
    )
    return (
        arrival_counts.groupBy("network_id", start_minute, age)
        .agg(F.sum(count).alias("arrived_count"))
        .join(completeness_curves, ["network_id", "age"], "left")
        .select(
            timestamp_seconds(start_minute * MINUTE).alias("window_start"),
            "network_id",
            "arrived_count",
            "completeness",
            try_divide("arrived_count", "completeness").alias("expected_count"),
        )
    )


def _completeness_by_age(arrival_counts: DataFrame) -> DataFrame:
    """Compute completeness per network and age as the product of all later steps' inverse development factors.

    A step's inverse factor is the fraction of its cumulative views that arrived before it, over all minutes old
    enough to have reached it. Steps are stored sparsely, so a view from a reset clock adds one row rather than
    decades of them.
    """
    arrived, censored, cumulative = map(col, ("came", "ended", "had"))
    network_window = Window.partitionBy("network_id")
    running_window = network_window.orderBy("age").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later_steps_window = network_window.orderBy(desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    steps = (
        arrival_counts.selectExpr(
            "network_id", "step AS age", "count AS came", "0 AS ended"
        )
        .union(arrival_counts.selectExpr("network_id", "age", "0", "count"))
        .groupBy("network_id", "age")
        .agg(F.sum(arrived).alias("came"), F.sum(censored).alias("ended"))
        .withColumn("had", F.sum(arrived - censored).over(running_window) + censored)
    )
    completeness = coalesce(
        product(1 - try_divide(arrived, cumulative)).over(later_steps_window), lit(1.0)
    )
    has_history = bool_or((col("age") > 0) & (censored > 0)).over(network_window)
    return steps.select(
        "network_id",
        "age",
        when(has_history & (col("age") >= 0), completeness).alias("completeness"),
    )
