"""Shared CLI options, and helpers that build topics, validation rules and triggers from them."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from viewtally.operators.records import ValidationRules
from viewtally.schemas import FIVE_FIELDS, VIEW_FIELDS
from viewtally.sources.topics import (
    FolderTopic,
    JsonLinesFolder,
    KafkaTopic,
    StoredTopic,
)
from viewtally.streaming.running import EVERY_MINUTE, UNTIL_CAUGHT_UP, Trigger
from viewtally.streaming.windows import DEFAULT_WATERMARK_DELAY

Option = Callable[[ArgumentParser], object]


class UsageError(Exception):
    """Raised when individually valid options are incompatible with each other or with the input data."""


def option(name: str, **kwargs) -> Option:
    """Define an option, forwarding ``kwargs`` to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def flag(name: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(name, action="store_true", help=help_text)


def path(name: str, help_text: str, required: bool = True) -> Option:
    """Define an option for a file or directory on any file system accessible to Spark."""
    return option(name, required=required, metavar="PATH", help=help_text)


campaigns = path("--campaigns", "the campaign list, as CSV")
edits = path("--edits", "the journal of edits to the campaign list, as Parquet")
report = path("--report", "the report's folder")
optional_output = path(
    "--output",
    "write all rows to this new folder instead of showing some",
    required=False,
)
hourly_folders = flag("--hourly-folders", "one report folder per network and hour")
drop_repeats = flag("--drop-repeats", "count a view that was sent again once")
live = flag("--live", "keep running, once a minute, instead of stopping once caught up")
since = option(
    "--since",
    type=date.fromisoformat,
    metavar="yyyy-MM-dd",
    help="leave the days before as they are",
)
lateness = option(
    "--lateness",
    default=DEFAULT_WATERMARK_DELAY,
    help="how long a minute stays open (default: %(default)s)",
)


def destination(parser: ArgumentParser, stored_topic: bool = False) -> None:
    """Add options for the message location and record schema."""
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--brokers", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    location_group.add_argument(
        "--json-lines", metavar="PATH", help="text files with one record per line"
    )
    location_group.add_argument(
        "--message-folder",
        metavar="PATH",
        help="Parquet files with binary key and value",
    )
    if stored_topic:
        location_group.add_argument(
            "--stored-topic",
            metavar="PATH",
            help="a Parquet copy of a topic, with offsets and times",
        )
    parser.add_argument(
        "--topic",
        default=KafkaTopic.name,
        help="the Kafka topic (default: %(default)s)",
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    parser.add_argument(
        "--five-fields",
        dest="fields",
        action="store_const",
        const=FIVE_FIELDS,
        help="records have no network_id",
    )
    parser.set_defaults(stored_topic=None, allow_data_loss=False, fields=VIEW_FIELDS)


def source(parser: ArgumentParser) -> None:
    """Add options for the message source and validation rules."""
    destination(parser, stored_topic=True)
    parser.add_argument(
        "--allow-data-loss",
        action="store_true",
        help="go on if unread messages have expired",
    )
    parser.add_argument(
        "--reject-reversed",
        action="store_true",
        help="refuse views that end before they start",
    )
    parser.add_argument(
        "--max-clock-lead",
        type=int,
        metavar="SECONDS",
        help="refuse views that start so long after they arrive",
    )


def get_topic(
    arguments: Namespace,
) -> KafkaTopic | StoredTopic | JsonLinesFolder | FolderTopic:
    """Return the topic selected by the ``source`` or ``destination`` options."""
    if arguments.brokers:
        fail_on_data_loss = not arguments.allow_data_loss
        kafka_options = dict(arguments.kafka_option)
        return KafkaTopic(
            arguments.brokers,
            arguments.topic,
            fail_on_expired_offsets=fail_on_data_loss,
            options=kafka_options,
        )
    if arguments.stored_topic:
        return StoredTopic(arguments.stored_topic)
    return (
        JsonLinesFolder(arguments.json_lines)
        if arguments.json_lines
        else FolderTopic(arguments.message_folder)
    )


def get_validation_rules(arguments: Namespace) -> ValidationRules:
    """Build the validation rules from the ``source`` options."""
    if arguments.max_clock_lead is not None:
        require_arrival_times(arguments, "--max-clock-lead")
    return ValidationRules(
        arguments.fields, arguments.reject_reversed, arguments.max_clock_lead
    )


def get_trigger(arguments: Namespace) -> Trigger:
    """Return a one-minute trigger if ``--live`` is set, otherwise one that stops after the available data."""
    return EVERY_MINUTE if arguments.live else UNTIL_CAUGHT_UP


def has_message_metadata(arguments: Namespace) -> bool:
    """Return whether the source provides each message's partition, offset and arrival time."""
    return bool(arguments.brokers or arguments.stored_topic)


def require_arrival_times(arguments: Namespace, required_by: str) -> None:
    """Raise ``UsageError`` if the source provides only payloads, without arrival times."""
    if not has_message_metadata(arguments):
        raise UsageError(
            f"{required_by} needs arrival times, which only --brokers and --stored-topic provide"
        )
