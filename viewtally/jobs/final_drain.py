"""Decommission a report stream without losing its open one-minute windows.

A window is emitted only after a later view advances the watermark past it, so a permanently stopped stream would
never emit its final windows. Their totals are recovered from the checkpoint with Spark's state store reader.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    substring_index,
    unix_seconds,
)

from viewtally.functions.means import TOTAL_COLUMNS
from viewtally.jobs.stored_report import WITHOUT_REPEATS, read_report, open_report_table
from viewtally.operators.report import (
    minute_report_from_totals,
    with_partition_columns,
    window_totals,
)
from viewtally.schemas import REPORT_PARTITIONS, STORED_REPORT_SCHEMA, VIEW_SCHEMA
from viewtally.sources.campaign_csv import read_campaign_csv
from viewtally.sources.folders import Folder, escape_glob_path
from viewtally.streaming.report_job import ReportJob
from viewtally.streaming.running import get_last_batch_ids
from viewtally.workspace import checkpoint_aggregate, create_empty_df


class UnfinishedBatchError(RuntimeError):
    """The stream is running or was stopped during a micro-batch, so its state may be missing consumed messages."""


def drain_open_minutes(spark: SparkSession, job: ReportJob) -> DataFrame:
    """Flush a stopped job's open windows to its report, and return the report with those rows flagged ``was_open``.

    No messages are consumed. The report becomes a regular table that batch jobs can update, and the stream can no
    longer be restarted on it. This operation is idempotent.
    """
    if job.keep_late or job.capture_late:
        raise ValueError(
            "Only a stream that drops late views holds open minutes in its checkpoint"
        )
    report = open_report_table(spark, job.report_path)
    if not report.exists():
        totals = checkpoint_aggregate(_read_open_window_totals(spark, job))
        drained = minute_report_from_totals(
            totals, read_campaign_csv(spark, job.campaign_csv)
        )
        drained = with_partition_columns(drained, job.hourly_folders)
        finalized = job.read_report(spark)
        affected_partitions = checkpoint_aggregate(
            drained.select(*REPORT_PARTITIONS).union(
                _find_partitions_with_orphan_files(spark, job.report_path)
            )
        )
        partition_key = struct(*REPORT_PARTITIONS)
        existing = finalized.join(
            affected_partitions.select(partition_key.alias("touched")),
            partition_key == col("touched"),
            "left_semi",
        )
        metadata = {
            "hourly_folders": job.hourly_folders,
            **({WITHOUT_REPEATS: True} if job.drop_repeats else {}),
        }
        (metadata["open_from"],) = totals.agg(
            F.min(unix_seconds("window_start"))
        ).first()
        report.replace_partitions(
            affected_partitions, existing.unionByName(drained), notes=metadata
        )
    was_open = unix_seconds("window_start") >= lit(report.notes()["open_from"])
    return report.read().withColumn("was_open", coalesce(was_open, lit(False)))


def _read_open_window_totals(spark: SparkSession, job: ReportJob) -> DataFrame:
    started_batch_id, committed_batch_id = get_last_batch_ids(
        Folder(spark, job.report_checkpoint)
    )
    if started_batch_id != committed_batch_id:
        raise UnfinishedBatchError(
            f"Let the stream finish batch {started_batch_id} before it is drained"
        )
    if committed_batch_id is None:
        return window_totals(create_empty_df(spark, VIEW_SCHEMA))
    # A deduplicating stream stores the views of open windows as the state keys of a second operator.
    state = (
        spark.read.format("statestore")
        .option("operatorId", int(job.drop_repeats))
        .load(job.report_checkpoint)
    )
    if job.drop_repeats:
        return window_totals(state.select("key.*"))
    # The state store preserves the order of grouping keys and aggregates, but not their names.
    return (
        state.select("key.*", "value.*")
        .toDF("window_start", "window", "campaign_id", *TOTAL_COLUMNS)
        .drop("window")
    )


def _find_partitions_with_orphan_files(spark: SparkSession, path: str) -> DataFrame:
    """Find partitions with uncommitted files from failed tasks, which only the sink's commit log hides from readers."""
    partition_columns = [
        col(name).cast(STORED_REPORT_SCHEMA[name].dataType)
        for name in REPORT_PARTITIONS
    ]
    if not Folder(spark, path).glob("*=*"):
        return create_empty_df(spark, STORED_REPORT_SCHEMA).select(*partition_columns)
    committed_files = read_report(spark, path).select("_metadata.file_name").distinct()
    # A glob pattern makes Spark list the directories instead of reading the commit log.
    all_files = (
        spark.read.format("binaryFile")
        .option("basePath", path)
        .load(f"{escape_glob_path(path)}/*=*")
    )
    files_with_names = all_files.withColumn(
        "file_name", substring_index("path", "/", -1)
    )
    return files_with_names.join(committed_files, "file_name", "left_anti").select(
        *partition_columns
    )
