"""Streaming upserts into the report table: results appear immediately and late views update them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from viewtally.jobs.stored_report import upsert_report, open_report_table
from viewtally.operators.report import minute_report, with_partition_columns
from viewtally.schemas import REPORT_COLUMNS, REPORTED_FIELDS, VIEW_SCHEMA
from viewtally.sources.stored_table import ChangeId
from viewtally.streaming import running
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger
from viewtally.workspace import create_empty_df


class ReportUpsertSink:
    """Upserts each micro-batch into the affected report partitions; the query itself is stateless.

    The table records the last committed batch, so a batch replayed after a restart is skipped. With
    ``hourly_folders`` there are fewer files, but each batch rewrites entire hourly partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        campaigns: DataFrame,
        output: str,
        hourly_folders: bool = False,
    ):
        self._spark = spark
        self._campaigns = campaigns
        self._checkpoint = f"{output}/checkpoint"
        self._table = open_report_table(spark, f"{output}/report")
        self._hourly_folders = hourly_folders

    def start(
        self, views: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start upserting a stream of valid views."""
        writer = views.select(*REPORTED_FIELDS).writeStream
        return running.start(
            self._spark, writer.foreachBatch(self.add_batch), self._checkpoint, trigger
        )

    def add_batch(self, views: DataFrame, batch_id: int) -> None:
        """Upsert the report rows affected by one micro-batch."""
        metadata = {"hourly_folders": self._hourly_folders}
        upsert_report(
            self._table, self._rows_of(views), ChangeId("stream", batch_id), metadata
        )

    def read(self) -> DataFrame:
        """Return the current report; ``delivery_count`` is the number of batches that contributed to a row."""
        rows = (
            self._table.read()
            if self._table.exists()
            else self._rows_of(create_empty_df(self._spark, VIEW_SCHEMA))
        )
        return rows.select(*REPORT_COLUMNS, "delivery_count")

    def _rows_of(self, views: DataFrame) -> DataFrame:
        rows = minute_report(views, self._campaigns).withColumn(
            "delivery_count", lit(1).cast("long")
        )
        return with_partition_columns(rows, self._hourly_folders)
