"""Report on closed minute windows and route late-arriving views to a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from viewtally.jobs.stored_report import upsert_report, open_report_table
from viewtally.operators.report import minute_report_from_totals, with_partition_columns
from viewtally.sources.stored_table import ChangeId, StoredTable
from viewtally.streaming import running
from viewtally.streaming.open_minutes import OpenWindowStore
from viewtally.streaming.running import UNTIL_CAUGHT_UP, Trigger
from viewtally.workspace import staging


def late_table(spark: SparkSession, output: str) -> StoredTable:
    """Return a job's table of late views, each with the ``closed_before`` cutoff it missed and its ``batch_id``."""
    return StoredTable(spark, f"{output}/late")


class LateCapturingReport:
    """Writes both tables from a single query, so each view goes to either the report or the late table."""

    def __init__(
        self,
        campaigns: DataFrame,
        output: str,
        lateness: str,
        hourly_folders: bool = False,
    ):
        self._spark = campaigns.sparkSession
        self._campaigns = campaigns
        self._hourly_folders = hourly_folders
        self._report, self._late = open_report_table(
            self._spark, f"{output}/report"
        ), late_table(self._spark, output)
        self._minutes = OpenWindowStore(
            self._spark, f"{output}/checkpoints/open_minutes", lateness
        )
        self._checkpoint = f"{output}/checkpoints/report"

    def start(
        self, views: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start the query on a stream of valid views. The late table retains all input columns."""
        return running.start(
            self._spark,
            views.writeStream.foreachBatch(self._add_batch),
            self._checkpoint,
            trigger,
        )

    def _add_batch(self, views: DataFrame, batch_id: int) -> None:
        change_id = ChangeId("stream", batch_id)
        closed_before = self._minutes.closed_before(batch_id)
        is_late = coalesce(col("start_timestamp") < closed_before, lit(False))
        with staging(self._spark) as stage:
            views = stage(views)
            late_views = views.filter(is_late).withColumns(
                {"closed_before": closed_before, "batch_id": lit(batch_id)}
            )
            self._late.append(late_views, change=change_id)
            closed_totals = self._minutes.add(views, ~is_late, batch_id)
        rows = with_partition_columns(
            minute_report_from_totals(closed_totals, self._campaigns),
            self._hourly_folders,
        )
        upsert_report(
            self._report, rows, change_id, {"hourly_folders": self._hourly_folders}
        )
