"""Sources and sinks for view messages. All readers return the payload in ``value``, so they are interchangeable."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from viewtally.schemas import MESSAGE_SCHEMA
from viewtally.sources.folders import read_parquet

# By default Spark also splits lines on a bare carriage return, which is just whitespace inside a JSON record.
_LINE_END = "\n"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    A job that was stopped for longer than the retention period fails because its offsets have expired.
    With ``fail_on_expired_offsets`` disabled, it resumes from the earliest available offset.
    ``ReportJob.run_checked`` records the data loss, and ``outage_backfill_report`` backfills it.
    """

    brokers: str
    name: str = "view_log"
    starting_offsets: str = "earliest"
    fail_on_expired_offsets: bool = True
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, min_partitions: int) -> dict[str, str]:
        """Build the Kafka source options. ``min_partitions`` lets Spark split a hot topic partition across tasks."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_messages_per_batch)}
            if self.max_messages_per_batch
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_expired_offsets).lower(),
            "minPartitions": str(min_partitions),
            **rate_limit,
            **self.options,
        }

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read messages with the same columns as ``StoredTopic.read``."""
        reader = spark.readStream if streaming else spark.read
        records = (
            reader.format("kafka")
            .options(**self.reader_options(spark.sparkContext.defaultParallelism))
            .load()
        )
        metadata_columns = [
            col(name).alias(f"msg_{name}")
            for name in ("partition", "offset", "timestamp", "key")
        ]
        return records.select(*metadata_columns, "value")

    def publish(self, messages: DataFrame) -> None:
        """Publish ``key`` and ``value`` with at-least-once delivery: task retries may produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        messages.select("key", "value").write.format("kafka").options(**options).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class StoredTopic:
    """A raw Parquet copy of a topic: partition, offset, arrival time, key and payload."""

    path: str

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the stored messages, with the payload in ``value``."""
        return read_parquet(
            spark, self.path, MESSAGE_SCHEMA, streaming
        ).withColumnRenamed("msg_value", "value")


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet directory with binary ``key`` and ``value`` columns that emulates a topic."""

    path: str

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the messages as a batch or stream."""
        reader = spark.readStream if streaming else spark.read
        return reader.schema("key binary, value binary").parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append ``key`` and ``value`` to the directory."""
        messages.select("key", "value").write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class JsonLinesFolder:
    """A landing directory for JSON Lines files, with one record per line."""

    path: str

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read each line with its source ``file_name``."""
        reader = spark.readStream if streaming else spark.read
        return reader.text(self.path, lineSep=_LINE_END).select(
            col("_metadata.file_name"), "value"
        )

    def read_in_order(self, spark: SparkSession) -> DataFrame:
        """Read lines with ``line_no`` as a sort key within each file. Consecutive numbers would require a shuffle."""
        line_no = struct(
            "_metadata.file_block_start", monotonically_increasing_id()
        ).alias("line_no")
        return spark.read.text(self.path, lineSep=_LINE_END).select(
            col("_metadata.file_name"), line_no, "value"
        )

    def publish(self, messages: DataFrame) -> None:
        """Append text files with one line per ``value``."""
        messages.select(col("value").cast("string")).write.mode("append").text(
            self.path
        )
