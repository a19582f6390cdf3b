"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewtally.session import is_local, session_settings
from viewtally.sources.folders import Folder
from viewtally.sources.replay import Replay
from viewtally.streaming.progress import ProgressLogger
from viewtally.workspace import make_unique_path

# Triggers, as keyword arguments of ``DataStreamWriter.trigger``.
UNTIL_CAUGHT_UP = {"availableNow": True}
AS_MESSAGES_COME = {"processingTime": "0 seconds"}
EVERY_MINUTE = {"processingTime": "1 minute"}

Trigger = Mapping[str, str | bool]

_POLL_SECONDS = 0.2
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# For state that grows with traffic: store it in RocksDB instead of on the heap, with changelog checkpointing.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, the default file manager spawns several processes for each checkpoint file it renames.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def parquet_sink(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Return a writer for an exactly-once, append-only Parquet sink."""
    writer = df.writeStream.outputMode("append").format("parquet").option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger = UNTIL_CAUGHT_UP,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query, resuming from ``checkpoint`` if it ran before.

    Set ``large_state`` if the query keeps state per view or banner rather than just totals per campaign.
    """
    with session_settings(spark, _get_stream_defaults(spark, checkpoint, large_state)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def supervise(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging their progress. The first failure stops the others and is raised.

    Avoids ``awaitAnyTermination``, which also reacts to unrelated and previously terminated queries in the session.
    """
    with stopping(*queries):
        active_queries, progress_loggers = list(queries), [
            ProgressLogger(query) for query in queries
        ]
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            for progress_logger in progress_loggers:
                progress_logger.update()


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the context exits, even on an exception."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Wait until a running query has processed all its input and written the windows it closed."""
    # Call twice: the first call may return after a poll that began just before the latest input arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def replay_deliveries(replay: Replay, *queries: StreamingQuery) -> None:
    """Replay pending deliveries one at a time, waiting for the queries to process each, then stop the queries."""
    with stopping(*queries):
        for delivery in replay.waiting():
            replay.release(delivery)
            for query in queries:
                catch_up(query)


def start_parquet_sink(
    df: DataFrame,
    output_dir: str,
    trigger: Trigger = UNTIL_CAUGHT_UP,
    large_state: bool = False,
) -> StreamingQuery:
    """Start appending a stream as Parquet to ``<output_dir>/table``, checkpointing to ``<output_dir>/checkpoint``."""
    return start(
        df.sparkSession,
        parquet_sink(df, f"{output_dir}/table"),
        f"{output_dir}/checkpoint",
        trigger,
        large_state,
    )


def drain(
    df: DataFrame, output_dir: str | None = None, large_state: bool = False
) -> DataFrame:
    """Append all currently available data from a stream to a Parquet table and return that table.

    The table and checkpoint are stored in ``output_dir``, which defaults to a new directory. Later
    calls with the same directory append only new data.
    """
    spark = df.sparkSession
    output_dir = output_dir or make_unique_path(spark, "stream")
    supervise(start_parquet_sink(df, output_dir, large_state=large_state))
    return spark.read.schema(df.schema).parquet(f"{output_dir}/table")


def get_last_batch_ids(checkpoint: Folder) -> list[int | None]:
    """Return the IDs of a query's last started and last committed micro-batches."""
    batch_ids_by_log = [
        [int(name.split("/")[1]) for name in checkpoint.glob(f"{log}/[0-9]*")]
        for log in ("offsets", "commits")
    ]
    return [max(batch_ids, default=None) for batch_ids in batch_ids_by_log]


def get_state_partition_count(spark: SparkSession) -> int:
    """Return a new query's state partition count, which cannot change later: the session setting, or one per core.

    On a cluster, the fallback is at least Spark's default, since the executors may not have started yet.
    """
    if configured := spark.conf.get(_PARTITIONS_SETTING, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark.sparkContext.master)
        else max(cores, int(spark.conf.get(_PARTITIONS_SETTING)))
    )


def _get_stream_defaults(
    spark: SparkSession, checkpoint: str, large_state: bool
) -> dict[str, str]:
    """Return the default settings for starting a query. Values set on the session take precedence."""
    on_local_disk = (
        is_local(spark.sparkContext.master)
        and Folder(spark, checkpoint).scheme == "file"
    )
    defaults = {
        _PARTITIONS_SETTING: str(get_state_partition_count(spark)),
        # Merge session windows before the shuffle to reduce a hot key to a few rows.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        **(_LARGE_STATE_SETTINGS if large_state else {}),
        **(_LOCAL_DISK_SETTINGS if on_local_disk else {}),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
