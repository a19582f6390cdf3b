"""UTC time expressions that are independent of the session and system time zones."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    current_timezone,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Minimum and maximum time that producers display a banner, in seconds.
MIN_DURATION = 1
MAX_DURATION = 600

HOUR_KEY_LENGTH = len("yyyy-MM-dd-HH")

_DATETIME_PATTERN = r"^\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++|)"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def timestamp_literal(value: str | datetime) -> Column:
    """Create a timestamp literal from an ISO string or a datetime. Naive values are treated as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def parse_timestamp(text: Column) -> Column:
    """Parse a full ISO timestamp, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because a plain cast also accepts date-only and time-only strings.
    """
    # Resolving a time zone for each row is slow, and unnecessary in a UTC session.
    utc_text = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, lit("Z"))
    )
    return (
        when(text.rlike(rf"{_DATETIME_PATTERN}\z"), utc_text)
        .when(text.rlike(rf"{_DATETIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text)
        .try_cast("timestamp")
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as producers do: ``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, omitting a zero fraction."""
    text = replace(_format_utc(timestamp), lit(" "), lit("T"))
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    fraction = when(micros != 0, lpad(micros.cast("string"), 6, "0"))
    return when(micros.isNotNull(), concat_ws(".", text, fraction))


def minute_key(timestamp: Column | str) -> Column:
    """Format a timestamp as the report's UTC minute key, ``yyyy-MM-dd-HH-mm``."""
    return translate(substring_index(_format_utc(timestamp), ":", 2), " :", "--")


def minute_key_date(key: Column | str) -> Column:
    """Extract the date from a minute key."""
    return substring_index(key, "-", 3).try_cast("date")


def minute_key_hour(key: Column | str) -> Column:
    """Extract the ``yyyy-MM-dd-HH`` prefix from a minute key."""
    return substring(key, 1, HOUR_KEY_LENGTH)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, such as a UTC minute or hour."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return date_sub(utc_date(timestamp), weekday(utc_date(timestamp)))


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    """The calendar date in a named zone, such as ``America/New_York``."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, flooring each timestamp to a whole second first."""
    return unix_seconds(end) - unix_seconds(start)


def duration() -> Column:
    """Return a view's duration in whole seconds: negative if it ends before it starts, null if a timestamp is null."""
    return seconds_between("start_timestamp", "end_timestamp")


def has_plausible_duration() -> Column:
    """Check whether a view's duration is within the range that producers can emit."""
    return duration().between(MIN_DURATION, MAX_DURATION)


def _format_utc(timestamp: Column | str) -> Column:
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
