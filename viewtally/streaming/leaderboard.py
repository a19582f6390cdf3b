"""A live ranking of the campaigns with the most watch time in each minute."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.streaming import StreamingQuery

from viewtally.sources.folders import BatchFolderSink
from viewtally.streaming import running
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger
from viewtally.streaming.windows import DEFAULT_WATERMARK_DELAY, aggregate_minute_totals

_SCHEMA = "window_start timestamp, campaign_rank int, campaign_id int, total_duration bigint, view_count bigint"


class Leaderboard:
    """Writes the top ``places`` campaigns for each minute window once, when the window closes.

    All totals for a window are emitted from the state store in the same micro-batch, so ranking
    within a batch covers the whole window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        places: int = 3,
        lateness: str = DEFAULT_WATERMARK_DELAY,
    ):
        self._spark = spark
        self._places = places
        self._lateness = lateness
        self._checkpoint = f"{output}/checkpoint"
        self._rankings = BatchFolderSink(spark, f"{output}/rankings", _SCHEMA)

    def start(
        self, views: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start ranking a stream of valid views."""
        writer = (
            aggregate_minute_totals(views, self._lateness)
            .writeStream.outputMode("append")
            .foreachBatch(self._add_batch)
        )
        return running.start(self._spark, writer, self._checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the rankings for all closed windows."""
        return self._rankings.read().drop("batch_id")

    def _add_batch(self, totals: DataFrame, batch_id: int) -> None:
        # Filtering on the rank lets Spark keep only each task's top N rows before the shuffle.
        by_watch_time = Window.partitionBy("window_start").orderBy(
            desc("total_duration"), "campaign_id"
        )
        ranked = totals.withColumn("campaign_rank", row_number().over(by_watch_time))
        top_campaigns = ranked.filter(col("campaign_rank") <= self._places).select(
            "window_start",
            "campaign_rank",
            "campaign_id",
            col("total_duration").cast("long"),
            "view_count",
        )
        self._rankings.write(top_campaigns, batch_id)
