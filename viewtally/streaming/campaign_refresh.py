"""Streaming view counts that pick up campaign list updates without a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from viewtally.operators.campaigns import attribute_to_networks
from viewtally.schemas import CAMPAIGN_FIELDS
from viewtally.sources.folders import BatchFolderSink
from viewtally.streaming import running
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger

_SCHEMA = "network_id int, campaign_id int, view_count bigint"


class VersionedCampaignList:
    """A campaign list stored as one directory per version, so it can be replaced while a stream reads it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._editions = BatchFolderSink(
            spark, str(path), "network_id int, campaign_id int, campaign_name string"
        )

    def replace(self, campaigns: DataFrame) -> None:
        """Publish a new version."""
        self._editions.write(campaigns.select(*CAMPAIGN_FIELDS), self._editions.count())

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._editions.read_batch(self._editions.count() - 1)


class RefreshingViewCounter:
    """Counts views per micro-batch, using the latest version of the campaign list at processing time.

    A plain stream-static join would keep reading the campaign files that existed when the query started.
    """

    def __init__(self, campaign_list: VersionedCampaignList, output: str):
        self._spark = campaign_list.spark
        self._campaign_list = campaign_list
        self._checkpoint = f"{output}/checkpoint"
        self._counts = BatchFolderSink(self._spark, f"{output}/counts", _SCHEMA)

    def start(
        self, views: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start counting a stream of valid views."""
        writer = views.select("campaign_id").writeStream.foreachBatch(self._add_batch)
        return running.start(self._spark, writer, self._checkpoint, trigger)

    def batches_written(self) -> int:
        """Return the number of micro-batches written, which is also the next ``batch_id``."""
        return self._counts.count()

    def read(self) -> DataFrame:
        """Read view counts per network, campaign and ``batch_id``. Written batches are immutable."""
        return self._counts.read()

    def _add_batch(self, views: DataFrame, batch_id: int) -> None:
        counts_df = views.groupBy("campaign_id").agg(count("*").alias("view_count"))
        self._counts.write(
            attribute_to_networks(
                counts_df, self._campaign_list.read(), ["view_count"]
            ),
            batch_id,
        )
