"""Average durations stored as a sum and a count, so that partial aggregates can be merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from viewtally.functions.times import duration

TOTAL_COLUMNS = ("view_count", "timed_count", "total_duration")


def aggregate_view_totals(count_column: str = "*") -> list[Column]:
    """Return the ``TOTAL_COLUMNS`` aggregates over views. ``view_count`` counts non-null ``count_column`` values."""
    return [
        count(count_column).alias("view_count"),
        count(duration()).alias("timed_count"),
        F.sum(duration().cast("double")).alias("total_duration"),
    ]


def sum_totals() -> list[Column]:
    """Return aggregates that roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def avg_duration() -> Column:
    """Compute the average duration from a row's totals, or null if none of its views has a duration."""
    return try_divide("total_duration", "timed_count").alias("avg_duration")
