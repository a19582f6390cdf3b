"""Backfill the report from archived views, then update the same table incrementally from a stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.times import utc_date
from viewtally.jobs.stored_report import upsert_report
from viewtally.operators.report import minute_report, minute_report_from_totals
from viewtally.schemas import REPORTED_FIELDS, TIME_FIELDS
from viewtally.sources.stored_table import ChangeId, StoredTable
from viewtally.streaming import running
from viewtally.streaming.open_minutes import OpenWindowStore
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger
from viewtally.streaming.windows import DEFAULT_WATERMARK_DELAY
from viewtally.workspace import staging

_DEDUP_KEY = ["view_id", "start_second", "start_date"]


class IncrementalReport:
    """A date-partitioned report in which ``streamed_count`` is the number of a row's views that came from the stream.

    Streamed views are deduplicated against the backfill by ID and start second. Those keys are partitioned by date,
    so a micro-batch reads only the partitions for its own start dates, and none once the stream is past the backfill.
    """

    def __init__(
        self, campaigns: DataFrame, output: str, lateness: str = DEFAULT_WATERMARK_DELAY
    ):
        self._spark = campaigns.sparkSession
        self._campaigns = campaigns
        self._checkpoint = f"{output}/checkpoint"
        self.table = StoredTable(self._spark, f"{output}/report", ("report_date",))
        self._counted = StoredTable(
            self._spark, f"{output}/history_ids", ("start_date",)
        )
        self._minutes = OpenWindowStore(self._spark, f"{output}/open_minutes", lateness)

    def load_history(self, archive: DataFrame) -> None:
        """Backfill the report from archived views that have an ID and both timestamps. No-op if the report exists."""
        if not self.table.exists():
            views = archive.dropna(subset=["view_id", *TIME_FIELDS])
            self._counted.replace(_with_dedup_key(views).select(*_DEDUP_KEY))
            self.table.replace(
                _with_streamed_count_and_date(
                    minute_report(views, self._campaigns), lit(0)
                )
            )

    def start(
        self, views: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start upserting closed minute windows from a stream of valid views."""
        if not self.table.exists():
            raise FileNotFoundError(
                f"Load the history into {self.table.path} before the stream starts"
            )
        writer = views.select(*REPORTED_FIELDS).writeStream.foreachBatch(
            self._add_batch
        )
        return running.start(self._spark, writer, self._checkpoint, trigger)

    def _add_batch(self, views: DataFrame, batch_id: int) -> None:
        is_on_time = coalesce(
            col("start_timestamp") >= self._minutes.closed_before(batch_id), lit(True)
        )
        with staging(self._spark) as stage:
            views = stage(_with_dedup_key(views))
            backfilled_keys = (
                self._counted.read(partitions_of=views)
                .join(views, _DEDUP_KEY, "left_semi")
                .distinct()
            )
            flagged_views = views.join(
                backfilled_keys.withColumn("in_history", lit(True)), _DEDUP_KEY, "left"
            )
            closed_totals = self._minutes.add(
                flagged_views, is_on_time & col("in_history").isNull(), batch_id
            )
        rows = _with_streamed_count_and_date(
            minute_report_from_totals(closed_totals, self._campaigns),
            col("total_count"),
        )
        upsert_report(self.table, rows, ChangeId("stream", batch_id))


def _with_dedup_key(views: DataFrame) -> DataFrame:
    start = col("start_timestamp")
    return views.withColumns(
        {"start_second": unix_seconds(start), "start_date": utc_date(start)}
    )


def _with_streamed_count_and_date(
    report: DataFrame, streamed_count: Column
) -> DataFrame:
    return report.withColumns(
        {
            "streamed_count": streamed_count.cast("long"),
            "report_date": utc_date("window_start"),
        }
    )
