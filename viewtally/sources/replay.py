"""Replay stored messages as a stream, in successive deliveries that simulate their original arrival."""

from pyspark.sql import Column, DataFrame

from viewtally.sources.folders import Folder
from viewtally.workspace import make_unique_path


class Replay:
    """Partitions stored messages by an integer ``delivery_id`` for release to ``stream`` in that order.

    The messages are copied once. Releasing a delivery atomically renames its partition directory, so a
    micro-batch never sees a partial delivery.
    """

    def __init__(self, messages: DataFrame, delivery_id: Column):
        spark = messages.sparkSession
        path = make_unique_path(spark, "replay")
        messages.withColumn("delivery", delivery_id.cast("long")).write.partitionBy(
            "delivery"
        ).parquet(f"{path}/waiting")
        Folder(spark, f"{path}/released").create()
        self._folder = Folder(spark, path)
        reader = spark.readStream.schema(messages.schema).option(
            "recursiveFileLookup", True
        )
        self.stream: DataFrame = reader.parquet(f"{path}/released")
        self._released = f"{path}/released"

    def waiting(self) -> list[int]:
        """Return the sorted IDs of the deliveries not yet released."""
        return sorted(
            int(name.partition("=")[2])
            for name in self._folder.glob("waiting/delivery=*")
        )

    def release(self, delivery_id: int) -> None:
        """Make a delivery visible to the stream. This is a no-op if the delivery has no messages."""
        if self._folder.has(f"waiting/delivery={delivery_id}"):
            self._folder.move(
                f"waiting/delivery={delivery_id}", f"released/{delivery_id}"
            )

    def expire(self, delivery_id: int) -> None:
        """Move a released delivery out of the stream's source directory to simulate broker retention."""
        if self._folder.has(f"released/{delivery_id}"):
            self._folder.move(f"released/{delivery_id}", f"expired/{delivery_id}")

    def held(self) -> DataFrame:
        """Read the released, unexpired messages as a batch DataFrame."""
        reader = self.stream.sparkSession.read.schema(self.stream.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._released)
