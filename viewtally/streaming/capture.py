"""Archive a topic to Parquet to keep messages beyond the broker's retention period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from viewtally.sources.topics import StoredTopic
from viewtally.streaming import running
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger


def start_capture(
    messages: DataFrame, target: StoredTopic, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start appending each message to ``target`` exactly once, preserving its metadata and raw payload.

    The checkpoint is stored next to the target directory.
    """
    metadata_columns = "msg_partition", "msg_offset", "msg_timestamp", "msg_key"
    writer = running.parquet_sink(
        messages.select(*metadata_columns, col("value").alias("msg_value")), target.path
    )
    return running.start(
        messages.sparkSession, writer, f"{target.path.rstrip('/')}.checkpoint", trigger
    )
