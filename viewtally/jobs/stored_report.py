"""Build, read and update the stored minute report."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, left, length, lit, xxhash64

from viewtally.functions.times import HOUR_KEY_LENGTH, minute_key_date, utc_date
from viewtally.operators.campaign_edits import apply_edits
from viewtally.operators.maintenance import merge_reports
from viewtally.operators.records import (
    SIX_FIELD_RULES,
    ValidationRules,
    classify,
    quarantine_columns,
)
from viewtally.operators.report import (
    backfilled_totals,
    minute_report_from_totals,
    roll_up_to_hours,
    with_partition_columns,
    aggregate_with_rejects,
    window_totals,
)
from viewtally.schemas import (
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_PARTITIONS,
    REPORTED_FIELDS,
    STORED_REPORT_SCHEMA,
)
from viewtally.sources.campaign_csv import read_campaign_csv
from viewtally.sources.folders import Folder, read_parquet
from viewtally.sources.stored_table import (
    MAX_NAMED_PARTITIONS,
    SINK_LOG,
    ChangeId,
    StoredTable,
    Validator,
    partition_folder,
    read_partitions,
)
from viewtally.workspace import checkpoint_aggregate, staging

# Optional processing steps applied on top of a topic's base report, recorded as flags in the table metadata.
BACKFILLED, LATE_MERGED, WITHOUT_REPEATS = TREATMENTS = (
    "backfilled",
    "late_merged",
    "without_repeats",
)

_MINUTE_KEY_FORMAT = "%Y-%m-%d-%H-%M"


class CompactionError(RuntimeError):
    """The compacted data does not match the source report."""


class RestatementError(ValueError):
    """The given views do not match the report's source data, so restating it would undercount or overcount."""


def open_report_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a report partitioned by network and by either minute or hour."""
    return StoredTable(spark, path, REPORT_PARTITIONS)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a full report. Filtering on its two partition columns enables partition pruning."""
    return read_parquet(spark, path, STORED_REPORT_SCHEMA)


def overwrite_report(
    report: DataFrame,
    path: str,
    hourly_folders: bool = False,
    treatments: Collection[str] = (),
) -> StoredTable:
    """Write report rows to ``path``, overwriting any existing report."""
    table = open_report_table(report.sparkSession, path)
    metadata = {"hourly_folders": hourly_folders, **dict.fromkeys(treatments, True)}
    table.replace(with_partition_columns(report, hourly_folders), notes=metadata)
    return table


def rebuild(
    messages: DataFrame,
    campaign_csv: str,
    output_path: str,
    rules: ValidationRules = SIX_FIELD_RULES,
    hourly_folders: bool = False,
    drop_repeats: bool = False,
) -> tuple[StoredTable, StoredTable]:
    """Rebuild the ``report`` and ``quarantine`` tables under ``output_path`` from a batch of messages.

    Records are validated as in the stream, but no view is treated as late and every window is emitted. The input
    is read once, so both outputs cover the same messages even while the topic grows.
    """
    spark = messages.sparkSession
    campaigns = read_campaign_csv(spark, campaign_csv)
    quarantine = StoredTable(spark, f"{output_path}/quarantine")
    with staging(spark) as stage:
        totals_and_rejects = stage(
            aggregate_with_rejects(
                classify(messages, rules), quarantine_columns(messages), drop_repeats
            )
        )
        quarantine.replace(
            totals_and_rejects.filter(col("reject").isNotNull()).select("reject.*")
        )
        report = minute_report_from_totals(
            totals_and_rejects.filter(col("campaign_id").isNotNull()).drop("reject"),
            campaigns,
        )
        return (
            overwrite_report(
                report,
                f"{output_path}/report",
                hourly_folders,
                [WITHOUT_REPEATS] if drop_repeats else [],
            ),
            quarantine,
        )


def backfill(
    topic_views: DataFrame,
    logged_views: DataFrame,
    campaigns: DataFrame,
    path: str,
    hourly_folders: bool = False,
) -> StoredTable:
    """Overwrite the report, backfilling missing views from producer logs and counting them in ``backfilled_count``."""
    with staging(topic_views.sparkSession) as stage:
        totals = backfilled_totals(
            stage(topic_views.select(*REPORTED_FIELDS)), logged_views
        )
        return overwrite_report(
            minute_report_from_totals(totals, campaigns),
            path,
            hourly_folders,
            [BACKFILLED],
        )


def read_minute_range(
    spark: SparkSession,
    path: str,
    network_id: int | None,
    start_minute: str,
    end_minute: str,
) -> DataFrame:
    """Read one network's rows with minute keys in ``[start_minute, end_minute)``, scanning only matching partitions.

    For a short range, partitions are read directly by path, regardless of how much history the report has.
    A report written by a stream is read through the sink's commit log instead.
    """
    if Folder(spark, path).has(SINK_LOG):
        report = read_report(spark, path)
    else:
        partition_paths = _get_partition_paths(network_id, start_minute, end_minute)
        report = read_partitions(spark, path, partition_paths, STORED_REPORT_SCHEMA)
    network_part, time_part = map(col, REPORT_PARTITIONS)
    # Partitions may be hourly, so truncate the lower bound to the length of the partition value before comparing.
    in_range = (left(lit(start_minute), length(time_part)) <= time_part) & (
        time_part < end_minute
    )
    pruned = report.filter(network_part.eqNullSafe(network_id) & in_range)
    return pruned.filter(
        (col("minute_timestamp") >= start_minute)
        & (col("minute_timestamp") < end_minute)
    )


def merge_late_views(
    report: StoredTable,
    late_totals: DataFrame,
    campaigns: DataFrame,
    change_id: ChangeId,
) -> None:
    """Merge the ``window_totals`` of late-arriving views into the report, also counting them in ``late_count``.

    Only the affected partitions are read and rewritten, and each ``change_id`` is applied only once.
    """
    late_report = minute_report_from_totals(late_totals, campaigns).withColumn(
        "late_count", col("total_count")
    )
    upsert_report(
        report,
        _to_partition_layout(report, late_report),
        change_id,
        {LATE_MERGED: True},
    )


def merge_incremental_views(
    report: StoredTable, views: StoredTable, batch_column: str, campaigns: DataFrame
) -> None:
    """Apply ``merge_late_views`` to new batches of ``views``, numbered by ``batch_column``. Each is merged once."""
    source_uri = Folder(views.spark, views.path).uri
    new_views = views.read().filter(col(batch_column) > report.last_applied(source_uri))
    if (latest_batch_id := new_views.agg(F.max(batch_column)).first()[0]) is not None:
        merge_late_views(
            report,
            window_totals(new_views),
            campaigns,
            ChangeId(source_uri, latest_batch_id),
        )


def upsert_report(
    report: StoredTable,
    incoming: DataFrame,
    change_id: ChangeId,
    metadata: dict | None = None,
) -> None:
    """Upsert report rows unless ``change_id`` was already applied. Counts are summed and averages weighted by count.

    If all rows are new, they are appended without rewriting any existing files.
    """
    if report.has_applied(change_id):
        return
    if not report.exists():
        report.replace(incoming, change=change_id, notes=metadata)
        return
    incoming = checkpoint_aggregate(incoming)
    existing = report.read(partitions_of=incoming)
    matched_keys = existing.select(*REPORT_KEY).intersect(incoming.select(*REPORT_KEY))
    if set(existing.columns) == set(incoming.columns) and matched_keys.isEmpty():
        report.append(incoming, change=change_id, notes=metadata)
    else:
        report.replace_partitions(
            incoming,
            merge_reports(existing, incoming),
            change=change_id,
            notes=metadata,
        )


def get_applied_treatments(report: StoredTable) -> set[str]:
    """Return the ``TREATMENTS`` recorded in the report's metadata."""
    return set(TREATMENTS) & set(report.notes())


def restate(
    report: StoredTable,
    totals: DataFrame,
    campaigns: DataFrame,
    edits: DataFrame,
    treatments: Collection[str] = (),
) -> None:
    """Restate the stored report to reflect edits to the campaign list.

    Only partitions that contain or gain rows of an edited campaign are overwritten. The views' ``window_totals``
    are required because a newly added campaign has no existing rows to update. Nothing is written unless the totals
    have the same ``treatments`` as the report and reconcile with every existing row that would be replaced.
    """
    if (applied := get_applied_treatments(report)) != set(treatments):
        raise RestatementError(
            f"The report is {sorted(applied) or 'plain'}, the views {sorted(treatments) or 'plain'}"
        )
    edited_ids = edits.select("campaign_id")
    existing = report.read()
    totals = checkpoint_aggregate(totals.join(edited_ids, "campaign_id", "left_semi"))
    stale = checkpoint_aggregate(existing.join(edited_ids, "campaign_id", "left_semi"))
    recomputed = checkpoint_aggregate(
        _to_partition_layout(
            report, minute_report_from_totals(totals, apply_edits(campaigns, edits))
        )
    )

    compare_columns = [*REPORT_KEY, "total_count"]
    expected = (
        minute_report_from_totals(totals, campaigns)
        .select(compare_columns)
        .union(recomputed.select(compare_columns))
    )
    if unmatched_row := stale.select(compare_columns).subtract(expected).first():
        raise RestatementError(
            f"The views do not account for the stored {unmatched_row}"
        )

    affected_rows = stale.unionByName(recomputed, allowMissingColumns=True)
    unchanged = report.read(partitions_of=affected_rows).join(
        edited_ids, "campaign_id", "left_anti"
    )
    restated = unchanged.unionByName(recomputed, allowMissingColumns=True).select(
        *existing.columns
    )
    report.replace_partitions(
        affected_rows,
        restated.fillna(
            0, [name for name in existing.columns if name.endswith("_count")]
        ),
    )


def compact(report: DataFrame, path: str, since: date | None = None) -> StoredTable:
    """Compact a report into a few large files per network and day, publishing the copy only if it matches the source.

    If ``since`` is set, earlier dates are neither read nor overwritten. The source is never modified, so it
    can be the output directory of a running stream.
    """
    source = read_report_since(report, since).select(
        *REPORT_COLUMNS, minute_key_date("minute_timestamp").alias("report_date")
    )

    def verify_fingerprint(written: DataFrame) -> None:
        before = _compute_fingerprint(source)
        after = _compute_fingerprint(written)
        if before != after:
            raise CompactionError(
                f"The report has {before}, its compacted copy {after}"
            )

    return _overwrite_daily_partitions(
        StoredTable(report.sparkSession, path, ("network_id", "report_date")),
        source,
        since,
        verify_fingerprint,
    )


def roll_up(report: DataFrame, path: str, since: date | None = None) -> StoredTable:
    """Roll up a stored minute report into an hourly report partitioned by date, optionally starting at ``since``."""
    hourly_report = roll_up_to_hours(read_report_since(report, since)).withColumn(
        "report_date", utc_date("hour_start")
    )
    return _overwrite_daily_partitions(
        StoredTable(report.sparkSession, path, ("report_date",)), hourly_report, since
    )


def read_report_since(report: DataFrame, since: date | None) -> DataFrame:
    """Filter a stored minute report to dates on or after ``since``, if set. Earlier partitions are pruned."""
    return (
        report.filter(col("minute_timestamp_part") >= since.isoformat())
        if since
        else report
    )


def _overwrite_daily_partitions(
    table: StoredTable,
    df: DataFrame,
    since: date | None,
    validator: Validator | None = None,
) -> StoredTable:
    if since and table.exists():
        existing = table.read().filter(col("report_date") >= since)
        table.replace_partitions(existing.unionByName(df), df, verify=validator)
    else:
        table.replace(df, verify=validator)
    return table


def _to_partition_layout(report: StoredTable, df: DataFrame) -> DataFrame:
    return with_partition_columns(df, report.notes().get("hourly_folders", False))


def _get_partition_paths(
    network_id: int | None, start_minute: str, end_minute: str
) -> list[str]:
    """Return a range's candidate minute and hour partition paths, or the network's path if there are too many."""
    network_path = partition_folder({REPORT_PARTITIONS[0]: network_id})
    try:
        start, end = (
            datetime.strptime(key, _MINUTE_KEY_FORMAT)
            for key in (start_minute, end_minute)
        )
    except ValueError:
        return [network_path]
    if (num_minutes := (end - start) // timedelta(minutes=1)) > MAX_NAMED_PARTITIONS:
        return [network_path]
    keys = {
        f"{start + timedelta(minutes=minute):{_MINUTE_KEY_FORMAT}}"
        for minute in range(num_minutes)
    }
    return [
        f"{network_path}/{REPORT_PARTITIONS[1]}={key}"
        for key in keys | {key[:HOUR_KEY_LENGTH] for key in keys}
    ]


def _compute_fingerprint(report: DataFrame) -> Row:
    return report.agg(
        count("*").alias("rows"),
        F.sum("total_count").alias("views"),
        bit_xor(xxhash64(*REPORT_COLUMNS)).alias("checksum"),
    ).first()
