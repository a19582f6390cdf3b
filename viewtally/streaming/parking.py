"""Handle late-arriving campaigns: park unmatched views and release them once their campaign is listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from viewtally.operators.maintenance import POSITION_COLUMNS
from viewtally.schemas import FIVE_FIELDS, VIEW_SCHEMA
from viewtally.sources.folders import read_parquet
from viewtally.sources.stored_table import StoredTable
from viewtally.streaming import running
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger

_FIELD_TYPES = ", ".join(
    f"{name} {VIEW_SCHEMA[name].dataType.simpleString()}" for name in FIVE_FIELDS
)
_SCHEMA = f"msg_partition int, msg_offset bigint, {_FIELD_TYPES}"


class ParkedViewStore:
    """Stores parked and released views in separate append-only tables, so the query and a release can run concurrently."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/parked"
        self.released = StoredTable(spark, f"{output}/released", ("release",))

    def start(
        self, views: DataFrame, campaigns: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start storing valid views that have no match in ``campaigns``, with their topic partition and offset."""
        unmatched_views = views.join(campaigns, "campaign_id", "left_anti").select(
            *POSITION_COLUMNS, *FIVE_FIELDS
        )
        return running.start_parquet_sink(unmatched_views, self._folder, trigger)

    def waiting(self) -> DataFrame:
        """Return the parked views that have not been released."""
        parked = read_parquet(self._spark, f"{self._folder}/table", _SCHEMA)
        return (
            parked.join(self.released.read(), list(POSITION_COLUMNS), "left_anti")
            if self.released.exists()
            else parked
        )

    def release(self, campaigns: DataFrame) -> int:
        """Release the pending views that now match a campaign and return the release number.

        Each view is stored once, with its campaign's lowest ``(network_id, campaign_name)``. A merge into a report,
        which attributes the view to every row of its campaign, can use the release number as an idempotency key.
        """
        release_number = self.releases() + 1
        campaign_lookup = campaigns.groupBy("campaign_id").agg(
            F.min(struct("network_id", "campaign_name")).alias("row")
        )
        matched_views = (
            self.waiting()
            .join(campaign_lookup, "campaign_id")
            .select(*POSITION_COLUMNS, *FIVE_FIELDS, "row.*")
        )
        self.released.append(
            matched_views.withColumn("release", lit(release_number)),
            notes={"releases": release_number},
        )
        return release_number

    def releases(self) -> int:
        """Return the number of releases so far."""
        return self.released.notes().get("releases", 0)
