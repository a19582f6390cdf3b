"""CLI subcommands. Each builds its sources from the parsed arguments and passes them to a job."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewtally.cli import options
from viewtally.cli.options import Option, UsageError, flag, option, path
from viewtally.jobs import archive, quarantine, retention, stored_report
from viewtally.jobs.final_drain import drain_open_minutes
from viewtally.operators.campaign_edits import apply_edits
from viewtally.operators.maintenance import POSITION_COLUMNS
from viewtally.operators.records import ValidationRules, accepted, encode
from viewtally.operators.report import backfilled_totals, window_totals
from viewtally.plans.catalog import QUERIES
from viewtally.schemas import CAMPAIGN_EDIT_SCHEMA, VIEW_FIELDS, VIEW_SCHEMA
from viewtally.session import build_session
from viewtally.sources.campaign_csv import export_campaign_csv, read_campaign_csv
from viewtally.sources.folders import read_parquet
from viewtally.sources.stored_table import ChangeId, StoredTable
from viewtally.sources.topics import JsonLinesFolder, StoredTopic
from viewtally.streaming import running
from viewtally.streaming.alerts import SilenceMonitor, reject_rate_alerts
from viewtally.streaming.capture import start_capture
from viewtally.streaming.handover import IncrementalReport
from viewtally.streaming.late_capture import late_table
from viewtally.streaming.parking import ParkedViewStore
from viewtally.streaming.report_job import ReportJob
from viewtally.workspace import create_empty_df

Command = Callable[[Namespace], None]

COMMANDS: dict[str, tuple[Command, tuple[Option, ...]]] = {}

_JOB_OPTIONS = (
    options.source,
    options.campaigns,
    path("--output", "receives the report and the quarantine"),
    options.hourly_folders,
    options.drop_repeats,
)


def _register_command(
    name: str, *command_options: Option
) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[name] = command, command_options
        return command

    return register


@_register_command(
    "stream",
    *_JOB_OPTIONS,
    options.live,
    options.lateness,
    flag("--keep-late", "show minutes at once and let late views correct them"),
    flag(
        "--capture-late",
        "store the views of closed minutes in a table instead of dropping them",
    ),
)
def _stream(arguments: Namespace) -> None:
    """Run the report and quarantine streams, resuming from their checkpoints."""
    try:
        job = ReportJob(
            arguments.campaigns,
            arguments.output,
            options.get_validation_rules(arguments),
            lateness=arguments.lateness,
            drop_repeats=arguments.drop_repeats,
            hourly_folders=arguments.hourly_folders,
            keep_late=arguments.keep_late,
            capture_late=arguments.capture_late,
        )
    except ValueError as error:
        raise UsageError(error) from error
    messages = _read_messages(arguments, streaming=True)
    if options.has_message_metadata(arguments):
        job.run_checked(
            messages,
            _read_messages(arguments),
            arguments.live,
            arguments.allow_data_loss,
        )
    else:
        job.run(messages, arguments.live)


@_register_command(
    "capture", options.source, path("--data", "receives view_log.parquet"), options.live
)
def _capture(arguments: Namespace) -> None:
    """Store every raw message with its partition and offset, for batch reports and audits such as offset_gaps."""
    options.require_arrival_times(arguments, "capture")
    sink = StoredTopic(f"{arguments.data}/view_log.parquet")
    running.supervise(
        start_capture(
            _read_messages(arguments, streaming=True),
            sink,
            options.get_trigger(arguments),
        )
    )


@_register_command(
    "handover",
    options.source,
    path("--archive", "past views, as Parquet"),
    options.campaigns,
    path("--output", "receives the report"),
    options.live,
    options.lateness,
)
def _handover(arguments: Namespace) -> None:
    """Bootstrap a report from the archive if needed, then update it incrementally from the stream."""
    report = IncrementalReport(
        _campaigns(arguments), arguments.output, arguments.lateness
    )
    report.load_history(read_parquet(build_session(), arguments.archive, VIEW_SCHEMA))
    running.supervise(
        report.start(
            _read_valid_views(arguments, streaming=True), options.get_trigger(arguments)
        )
    )


@_register_command(
    "drain",
    options.campaigns,
    path("--output", "the stream's output"),
    options.hourly_folders,
    options.drop_repeats,
)
def _drain(arguments: Namespace) -> None:
    """Decommission a stopped stream, flushing its open windows to the report. Use the stream's original options."""
    job_kwargs = {
        "hourly_folders": arguments.hourly_folders,
        "drop_repeats": arguments.drop_repeats,
    }
    drain_open_minutes(
        build_session(), ReportJob(arguments.campaigns, arguments.output, **job_kwargs)
    )


@_register_command(
    "park",
    options.source,
    options.campaigns,
    path("--output", "receives the parked views"),
    options.live,
)
def _park(arguments: Namespace) -> None:
    """Store views that have no match in the campaign list yet."""
    options.require_arrival_times(arguments, "park")
    store = ParkedViewStore(build_session(), arguments.output)
    views = _read_valid_views(arguments, streaming=True)
    running.supervise(
        store.start(views, _campaigns(arguments), options.get_trigger(arguments))
    )


@_register_command(
    "release",
    path("--parked", "the output of park"),
    options.campaigns,
    path("--report", "a report to merge the released views into", required=False),
)
def _release(arguments: Namespace) -> None:
    """Release parked views that now have a match in the campaign list."""
    store = ParkedViewStore(build_session(), arguments.parked)
    campaigns = _campaigns(arguments)
    store.release(campaigns)
    if arguments.report:
        stored_report.merge_incremental_views(
            _open_updatable_report(arguments), store.released, "release", campaigns
        )


@_register_command("batch", *_JOB_OPTIONS)
def _batch(arguments: Namespace) -> None:
    """Rebuild the report and the quarantine from all messages."""
    stored_report.rebuild(
        _read_messages(arguments),
        arguments.campaigns,
        arguments.output,
        options.get_validation_rules(arguments),
        hourly_folders=arguments.hourly_folders,
        drop_repeats=arguments.drop_repeats,
    )


@_register_command(
    "alerts",
    options.source,
    path("--output", "receives the alerts"),
    options.live,
    options.lateness,
)
def _alerts(arguments: Namespace) -> None:
    """Write alerts for high per-minute reject rates and for campaigns that become inactive."""
    options.require_arrival_times(arguments, "alerts")
    spark = build_session()
    rules = options.get_validation_rules(arguments)
    trigger = options.get_trigger(arguments)
    messages = _read_messages(arguments, streaming=True)
    reject_rates = reject_rate_alerts(
        messages, lateness=arguments.lateness, rules=rules
    )
    inactivity_query = SilenceMonitor(spark, f"{arguments.output}/silences").start(
        accepted(messages, rules), trigger
    )
    with running.stopping(inactivity_query):
        running.supervise(
            inactivity_query,
            running.start_parquet_sink(
                reject_rates, f"{arguments.output}/reject_rates", trigger
            ),
        )


@_register_command(
    "publish", options.destination, path("--views", "typed views, as Parquet")
)
def _publish(arguments: Namespace) -> None:
    """Publish a table of typed views as JSON messages."""
    views = read_parquet(build_session(), arguments.views, VIEW_SCHEMA)
    options.get_topic(arguments).publish(encode(views, arguments.fields))


@_register_command(
    "lookup",
    options.report,
    option("--network", type=int, help="leave out for campaigns without a network"),
    option("--from-minute", required=True, metavar="yyyy-MM-dd-HH-mm"),
    option(
        "--until-minute", required=True, metavar="yyyy-MM-dd-HH-mm", help="not included"
    ),
    options.optional_output,
)
def _lookup(arguments: Namespace) -> None:
    """Read the report rows for one network and minute range."""
    filter_args = arguments.network, arguments.from_minute, arguments.until_minute
    _write_or_show(
        stored_report.read_minute_range(
            build_session(), arguments.report, *filter_args
        ),
        arguments.output,
    )


@_register_command(
    "compact",
    options.report,
    path("--output", "receives the compacted report"),
    options.since,
)
def _compact(arguments: Namespace) -> None:
    """Write a compacted copy of a report, with a few large files per network and day."""
    stored_report.compact(_read_report(arguments), arguments.output, arguments.since)


@_register_command(
    "roll-up",
    options.report,
    path("--output", "receives the hourly report"),
    options.since,
)
def _roll_up(arguments: Namespace) -> None:
    """Roll up a per-minute report into an hourly report."""
    stored_report.roll_up(_read_report(arguments), arguments.output, arguments.since)


@_register_command(
    "age",
    path("--table", "the report of minutes, hours and days"),
    option("--as-of", required=True, metavar="TIME"),
    path(
        "--report",
        "a minute report whose days are copied into the table first",
        required=False,
    ),
    options.since,
)
def _age(arguments: Namespace) -> None:
    """Roll up report rows to hourly granularity after 7 days and daily granularity after 14."""
    if arguments.report:
        retention.write_tiered_report(
            stored_report.read_report_since(_read_report(arguments), arguments.since),
            arguments.table,
        )
    retention.roll_up_old_rows(
        retention.open_tiered_table(build_session(), arguments.table), arguments.as_of
    )


@_register_command(
    "merge-captured",
    options.campaigns,
    path("--output", "the output of a stopped stream --capture-late"),
)
def _merge_captured(arguments: Namespace) -> None:
    """Merge captured late views into a stream's report, skipping those already merged."""
    report = stored_report.open_report_table(
        build_session(), f"{arguments.output}/report"
    )
    late_views = late_table(report.spark, arguments.output)
    stored_report.merge_incremental_views(
        report, late_views, "batch_id", _campaigns(arguments)
    )


@_register_command(
    "merge-late",
    options.source,
    options.campaigns,
    options.report,
    option(
        "--name",
        required=True,
        help="a name for these messages; merging the same name again changes nothing",
    ),
)
def _merge_late(arguments: Namespace) -> None:
    """Merge late messages into a report that has not counted them yet."""
    report = _open_updatable_report(arguments)
    totals = window_totals(_read_valid_views(arguments))
    stored_report.merge_late_views(
        report, totals, _campaigns(arguments), ChangeId(f"late:{arguments.name}")
    )


@_register_command(
    "restate",
    options.source,
    path(
        "--logs",
        "the senders' own JSON-lines files, if the report was backfilled from them",
        required=False,
    ),
    options.campaigns,
    options.edits,
    options.report,
)
def _restate(arguments: Namespace) -> None:
    """Restate a report from its original source messages to reflect edits to the campaign list."""
    report = _open_updatable_report(arguments)
    views = _read_valid_views(arguments)
    treatments = stored_report.get_applied_treatments(report) & {
        stored_report.WITHOUT_REPEATS
    }
    if treatments:
        views = views.select(*VIEW_FIELDS).distinct()
    if arguments.logs:
        treatments.add(stored_report.BACKFILLED)
    totals = (
        backfilled_totals(views, _read_logged_views(arguments))
        if arguments.logs
        else window_totals(views)
    )
    try:
        stored_report.restate(
            report,
            totals,
            _campaigns(arguments),
            _read_campaign_edits(arguments),
            treatments,
        )
    except stored_report.RestatementError as error:
        raise UsageError(error) from error


@_register_command(
    "backfill",
    options.source,
    path("--logs", "the senders' own JSON-lines files"),
    options.campaigns,
    path("--output", "receives the completed report"),
    options.hourly_folders,
)
def _backfill(arguments: Namespace) -> None:
    """Build the report from the topic, backfilling missing views from producer logs."""
    source_dfs = _read_valid_views(arguments), _read_logged_views(arguments)
    stored_report.backfill(
        *source_dfs, _campaigns(arguments), arguments.output, arguments.hourly_folders
    )


@_register_command(
    "recover",
    path("--quarantine", "the quarantine's folder"),
    options.campaigns,
    path("--output", "the table of recovered views"),
)
def _recover(arguments: Namespace) -> None:
    """Recover quarantined views whose only validation errors are quoted ids or a missing network."""
    spark = build_session()
    quarantine_table = StoredTable(spark, arguments.quarantine)
    rejected_df = (
        quarantine_table.read()
        if quarantine_table.exists()
        else spark.read.parquet(arguments.quarantine)
    )
    if not set(POSITION_COLUMNS) <= set(rejected_df.columns):
        raise UsageError(
            "recover needs topic positions, which only a quarantine of a broker or stored topic has"
        )
    if quarantine_table.exists():
        quarantine.replay(
            quarantine_table,
            StoredTable(spark, arguments.output),
            _campaigns(arguments),
        )
    else:
        quarantine.recover(
            rejected_df, StoredTable(spark, arguments.output), _campaigns(arguments)
        )


@_register_command(
    "archive",
    options.source,
    path("--output", "the archive, which is created if there is none"),
)
def _archive(arguments: Namespace) -> None:
    """Upsert the topic's valid views into the archive by view id."""
    options.require_arrival_times(arguments, "archive")
    table = archive.open_archive_table(build_session(), arguments.output)
    if not table.exists():
        archive.write_archive(
            create_empty_df(table.spark, VIEW_SCHEMA), arguments.output
        )
    archive.upsert(table, _read_valid_views(arguments))


@_register_command(
    "edit-campaigns",
    options.campaigns,
    options.edits,
    path("--output", "a new folder for the edited list"),
)
def _edit_campaigns(arguments: Namespace) -> None:
    """Apply a changelog of edits to the campaign list."""
    export_campaign_csv(
        apply_edits(_campaigns(arguments), _read_campaign_edits(arguments)),
        arguments.output,
    )


@_register_command(
    "superseded",
    path("--table", "a table that a batch job or stream --keep-late wrote"),
)
def _superseded(arguments: Namespace) -> None:
    """Print the folders that a table no longer uses, for cleanup by a retention job."""
    for folder in StoredTable(build_session(), arguments.table).superseded_folders():
        print(folder)


@_register_command(
    "query",
    option("name", choices=QUERIES, metavar="NAME"),
    path("--data", "the folder of stored tables"),
    options.optional_output,
)
def _query(arguments: Namespace) -> None:
    """Run a predefined query against a directory of stored tables."""
    _write_or_show(
        QUERIES[arguments.name](build_session(), arguments.data), arguments.output
    )


@_register_command("list")
def _list(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _read_messages(arguments: Namespace, streaming: bool = False) -> DataFrame:
    return options.get_topic(arguments).read(build_session(), streaming)


def _read_valid_views(arguments: Namespace, streaming: bool = False) -> DataFrame:
    return accepted(
        _read_messages(arguments, streaming), options.get_validation_rules(arguments)
    )


def _read_logged_views(arguments: Namespace) -> DataFrame:
    lines = JsonLinesFolder(arguments.logs).read_in_order(build_session())
    return accepted(lines, ValidationRules(arguments.fields, arguments.reject_reversed))


def _campaigns(arguments: Namespace) -> DataFrame:
    return read_campaign_csv(build_session(), arguments.campaigns)


def _read_campaign_edits(arguments: Namespace) -> DataFrame:
    return read_parquet(build_session(), arguments.edits, CAMPAIGN_EDIT_SCHEMA)


def _read_report(arguments: Namespace) -> DataFrame:
    return stored_report.read_report(build_session(), arguments.report)


def _open_updatable_report(arguments: Namespace) -> StoredTable:
    report = stored_report.open_report_table(build_session(), arguments.report)
    if not report.exists():
        raise UsageError(
            "a report can be corrected unless it is missing or a plain stream still appends to it"
        )
    return report


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
