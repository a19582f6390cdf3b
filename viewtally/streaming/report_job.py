"""The main job: read view messages, quarantine invalid records and write closed windows to a partitioned report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtally.jobs.stored_report import read_report, open_report_table
from viewtally.operators.records import (
    SIX_FIELD_RULES,
    ValidationRules,
    accepted,
    rejected,
)
from viewtally.operators.report import with_partition_columns
from viewtally.schemas import REPORT_PARTITIONS
from viewtally.sources.campaign_csv import read_campaign_csv
from viewtally.sources.folders import Folder
from viewtally.streaming import running
from viewtally.streaming.late_capture import LateCapturingReport
from viewtally.streaming.offset_ledger import OffsetLedger
from viewtally.streaming.running import (
    AS_MESSAGES_COME,
    EVERY_MINUTE,
    UNTIL_CAUGHT_UP,
    Trigger,
)
from viewtally.streaming.upsert import ReportUpsertSink
from viewtally.streaming.windows import DEFAULT_WATERMARK_DELAY, minute_report


@dataclass(frozen=True)
class ReportJob:
    """Runs the report and quarantine queries over one source, each with its own checkpoint under ``output``.

    Attributes:
        campaign_csv: path to the campaign list, which is joined to each minute window when it closes.
        output: the output directory for ``report``, ``quarantine`` and ``checkpoints``.
        rules: the record validation rules, such as required fields.
        lateness: the watermark delay, i.e. how long a window stays open after a later view has started.
        drop_repeats: deduplicate views on all six fields.
        hourly_folders: partition the report by network and hour instead of by network and minute.
        keep_late: upsert each micro-batch instead of appending closed windows, so that results appear
            immediately and late views are never dropped.
        capture_late: store views that arrive after their window has closed in ``late`` instead of dropping them.
    """

    campaign_csv: str
    output: str
    rules: ValidationRules = SIX_FIELD_RULES
    lateness: str = DEFAULT_WATERMARK_DELAY
    drop_repeats: bool = False
    hourly_folders: bool = False
    keep_late: bool = False
    capture_late: bool = False

    def __post_init__(self):
        if self.keep_late and self.drop_repeats:
            raise ValueError(
                "Repeats can be dropped only while minutes close, or every view would be remembered"
            )
        if self.capture_late and (self.keep_late or self.drop_repeats):
            raise ValueError(
                "Late views can be captured only from the plain report of closed minutes"
            )

    @property
    def report_path(self) -> str:
        return f"{self.output}/report"

    @property
    def quarantine_path(self) -> str:
        return f"{self.output}/quarantine"

    @property
    def report_checkpoint(self) -> str:
        return f"{self.output}/checkpoints/report"

    def run(self, messages: DataFrame, live: bool = False) -> None:
        """Process all available messages and return. With ``live``, keep running and update the report every minute.

        If either query fails, the other is stopped and the exception is raised.
        """
        running.supervise(
            *self.start(messages, EVERY_MINUTE if live else UNTIL_CAUGHT_UP)
        )

    def run_checked(
        self,
        messages: DataFrame,
        retained_messages: DataFrame,
        live: bool = False,
        allow_loss: bool = False,
    ) -> None:
        """Like ``run``, with a data loss check. ``retained_messages`` is a batch read of the source's unexpired messages.

        If unread offsets have expired since the last run, this fails before any query starts. With ``allow_loss``
        it records their ranges in ``lost_offsets`` and continues.
        """
        ledger = OffsetLedger(messages.sparkSession, self.output)
        trigger = EVERY_MINUTE if live else UNTIL_CAUGHT_UP
        ledger.check(retained_messages, allow_loss)
        queries = self.start(messages, trigger)
        with running.stopping(*queries):
            running.supervise(*queries, ledger.start(messages, trigger))

    def start(
        self, messages: DataFrame, trigger: Trigger
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start the report query with ``trigger`` and the quarantine query with no trigger interval."""
        report_query = self.start_report(messages, trigger)
        try:
            return report_query, self.start_quarantine(
                messages, trigger if trigger == UNTIL_CAUGHT_UP else AS_MESSAGES_COME
            )
        except BaseException:
            report_query.stop()
            raise

    def start_report(
        self, messages: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start only the report query."""
        spark = messages.sparkSession
        self._require_same_kind(spark)
        views = accepted(messages, self.rules)
        campaigns = read_campaign_csv(spark, self.campaign_csv)
        if self.keep_late:
            return ReportUpsertSink(
                spark, campaigns, self.output, self.hourly_folders
            ).start(views, trigger)
        if self.capture_late:
            return LateCapturingReport(
                campaigns, self.output, self.lateness, self.hourly_folders
            ).start(views, trigger)
        report = minute_report(views, campaigns, self.lateness, self.drop_repeats)
        # Write one file per output partition, not one per state partition. Each has one row per minute and campaign.
        partitioned_report = with_partition_columns(
            report, self.hourly_folders
        ).repartition(*REPORT_PARTITIONS)
        writer = running.parquet_sink(
            partitioned_report, self.report_path, REPORT_PARTITIONS
        )
        return running.start(
            spark,
            writer,
            self.report_checkpoint,
            trigger,
            large_state=self.drop_repeats,
        )

    def start_quarantine(
        self, messages: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start only the quarantine query."""
        writer = running.parquet_sink(
            rejected(messages, self.rules), self.quarantine_path
        )
        return running.start(
            messages.sparkSession,
            writer,
            f"{self.output}/checkpoints/quarantine",
            trigger,
        )

    def read_report(self, spark: SparkSession) -> DataFrame:
        """Return the report written so far. Filtering on the two partition columns enables partition pruning."""
        return read_report(spark, self.report_path)

    def _require_same_kind(self, spark: SparkSession) -> None:
        """Validate the late-data mode, since a checkpoint is only compatible with the mode that created it."""
        checkpoints = Folder(spark, f"{self.output}/checkpoints")
        mode = f"keep_late={self.keep_late}, capture_late={self.capture_late}"
        if (
            checkpoints.has("kind")
            and (saved_mode := checkpoints.read_text("kind")) != mode
        ):
            raise ValueError(f"{self.report_path} was begun with {saved_mode}")
        if (
            not (self.keep_late or self.capture_late)
            and open_report_table(spark, self.report_path).exists()
        ):
            raise ValueError(
                f"{self.report_path} was drained or written by a batch job, so no stream can append to it"
            )
        if not checkpoints.has("kind"):
            checkpoints.publish_text("kind", mode)
