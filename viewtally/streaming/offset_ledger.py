"""Detect and record offsets that expire at the broker while a job is stopped."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from viewtally.operators.maintenance import POSITION_COLUMNS
from viewtally.sources.folders import Folder
from viewtally.sources.stored_table import ChangeId, StoredTable
from viewtally.streaming import running
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger
from viewtally.workspace import checkpoint_aggregate, create_empty_df

_POSITIONS_SCHEMA = "run int, msg_partition int, first_offset bigint, last_offset bigint, message_count bigint"
_LOST_OFFSETS_SCHEMA = "msg_partition int, first_offset bigint, last_offset bigint"


class ExpiredOffsetsError(RuntimeError):
    """Raised when offsets have expired from the source before the job consumed them."""


class OffsetLedger:
    """Tracks consumed offsets per run and partition, and lost offsets, in two small tables under ``output``.

    The ledger is updated by a separate query that reads only partitions and offsets. If a job is killed, its
    other queries may be a micro-batch ahead of or behind the ledger.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._checkpoint = f"{output}/checkpoints/positions"
        self._positions = StoredTable(spark, f"{output}/positions")
        self._losses = StoredTable(spark, f"{output}/lost_offsets")
        self._runs = Folder(spark, f"{output}/checkpoints/runs")

    def positions(self) -> DataFrame:
        """Return the first and last consumed offsets and the ``message_count`` per ``run`` (1-based) and partition."""
        return self._read(self._positions, _POSITIONS_SCHEMA)

    def losses(self) -> DataFrame:
        """Return one row per lost offset range, with inclusive bounds."""
        return self._read(self._losses, _LOST_OFFSETS_SCHEMA)

    def check(self, retained_messages: DataFrame, allow_loss: bool = False) -> None:
        """Check for data loss before a run by comparing each partition's saved offset with its earliest retained one.

        Offsets between the two are lost. Record them if ``allow_loss`` is set; otherwise raise ``ExpiredOffsetsError``.
        """
        if not self._positions.exists():
            return
        recorded_ranges = self.positions().unionByName(
            self.losses(), allowMissingColumns=True
        )
        next_offsets = recorded_ranges.groupBy("msg_partition").agg(
            (F.max("last_offset") + 1).alias("first_offset")
        )
        last_expired = retained_messages.groupBy("msg_partition").agg(
            (F.min("msg_offset") - 1).alias("last_offset")
        )
        lost_ranges = checkpoint_aggregate(
            next_offsets.join(last_expired, "msg_partition").filter(
                col("first_offset") <= col("last_offset")
            )
        )
        if (example := lost_ranges.first()) is None:
            return
        if not allow_loss:
            raise ExpiredOffsetsError(
                "In partition {}, the unread offsets {} to {} have expired".format(
                    *example
                )
            )
        self._losses.append(lost_ranges)

    def start(
        self, messages: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Register a new run and start recording the offsets it consumes."""
        run_id = len(self._runs.glob("[0-9]*")) + 1
        self._runs.publish_text(str(run_id), datetime.now(timezone.utc).isoformat())

        def record_offsets(batch: DataFrame, batch_id: int) -> None:
            offset = col("msg_offset")
            group_keys = ["run", "msg_partition"]
            offset_ranges = self.positions().union(
                batch.select(lit(run_id), "msg_partition", offset, offset, lit(1))
            )
            totals = offset_ranges.groupBy(group_keys).agg(
                F.min("first_offset"), F.max("last_offset"), F.sum("message_count")
            )
            self._positions.replace(
                totals.toDF(*offset_ranges.columns), change=ChangeId("stream", batch_id)
            )

        writer = messages.select(*POSITION_COLUMNS).writeStream.foreachBatch(
            record_offsets
        )
        return running.start(self._spark, writer, self._checkpoint, trigger)

    def _read(self, table: StoredTable, schema: str) -> DataFrame:
        return (
            table.read()
            if table.exists()
            else create_empty_df(self._spark, StructType.fromDDL(schema))
        )
