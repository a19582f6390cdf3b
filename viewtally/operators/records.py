"""Decoding, validating and encoding view records.

The input is any DataFrame, batch or streaming, with the JSON payload in a string or binary column
``value``. Its other columns, such as a topic offset or a file name, are passed through.
Invalid payloads never raise an error.

The larger expressions are cached, because building them from Python takes longer than running a small batch.
"""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from viewtally.functions.times import (
    duration,
    parse_timestamp,
    seconds_between,
    format_timestamp,
)
from viewtally.schemas import (
    FIVE_FIELDS,
    INTEGER_FIELDS,
    TIME_FIELDS,
    VIEW_FIELDS,
    VIEW_SCHEMA,
)

_STRING_FIELDS = tuple(StructField(name, StringType()) for name in VIEW_FIELDS)
# Read timestamps as strings first, since the JSON reader would accept a bare number or a date as a timestamp.
_RAW_FIELDS = tuple(
    field if field.name in TIME_FIELDS else VIEW_SCHEMA[field.name]
    for field in _STRING_FIELDS
)
_RAW_COLUMN_NAMES = {
    name: f"{name}_text" if name in TIME_FIELDS else name for name in VIEW_FIELDS
}

_CORRUPT_RECORD_COLUMN = "unread_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class ValidationRules:
    """Rules that a JSON object must satisfy to be a valid view.

    Attributes:
        required: the fields that must be present, of their declared type and, for timestamps, parseable.
        reject_reversed: reject views with a negative duration, with reason ``reversed_times``.
        max_clock_lead: reject views that start more than this many seconds after their arrival time
            (``msg_timestamp``), with reason ``future_start``. Otherwise a single producer with a fast
            clock closes minute windows early for all the others.
    """

    required: tuple[str, ...] = VIEW_FIELDS
    reject_reversed: bool = False
    max_clock_lead: int | None = None

    def __post_init__(self):
        if unknown := set(self.required) - set(VIEW_FIELDS):
            raise ValueError(f"Not fields of a view: {sorted(unknown)}")

    def required_among(self, names: Collection[str]) -> list[str]:
        """Return the required fields in ``names``, in the order in which errors are reported."""
        return [name for name in VIEW_FIELDS if name in names and name in self.required]

    def implausible(self) -> dict[str, Column]:
        """Return the enabled optional checks, mapping each reject reason to its condition on a typed view."""
        conditions = {}
        if self.reject_reversed:
            conditions["reversed_times"] = duration() < 0
        if self.max_clock_lead is not None:
            conditions["future_start"] = (
                seconds_between("msg_timestamp", "start_timestamp")
                > self.max_clock_lead
            )
        return conditions


SIX_FIELD_RULES = ValidationRules()
FIVE_FIELD_RULES = ValidationRules(required=FIVE_FIELDS)
PERMISSIVE_RULES = ValidationRules(required=())


def accepted(records: DataFrame, rules: ValidationRules = SIX_FIELD_RULES) -> DataFrame:
    """Return the valid records as typed views, with ``view_duration`` in seconds."""
    valid = _decode(records).filter(_is_valid(rules))
    return valid.select(
        *_passthrough_columns(records),
        *VIEW_FIELDS,
        duration().cast("double").alias("view_duration"),
    )


def rejected(records: DataFrame, rules: ValidationRules = SIX_FIELD_RULES) -> DataFrame:
    """Return exactly the records that ``accepted`` filters out, projected to ``quarantine_columns``."""
    invalid = _with_diagnostics(
        _decode(records).filter(~_is_valid(rules)), records.columns, rules
    )
    return invalid.select(*quarantine_columns(records))


def parse_raw_records(records: DataFrame) -> DataFrame:
    """Parse every record without validating it, adding:

    * ``shape``: ``empty``, ``malformed`` or ``object``.
    * ``parsed_value``: the six raw fields, with timestamps as strings; null where missing or of the wrong type.
    """
    return _with_shape(_read_json(records)).select(
        *records.columns, "shape", _parsed_value()
    )


def classify(records: DataFrame, rules: ValidationRules = SIX_FIELD_RULES) -> DataFrame:
    """Parse and validate every record, returning the columns of ``parse_raw_records`` plus:

    * ``field_text``: the six fields as strings, only for a record with a type mismatch.
    * the six typed fields, with null for an unparseable timestamp.
    * ``reason``: the first validation error under ``rules``, or null for a valid record.
    """
    return _with_diagnostics(_decode(records), records.columns, rules)


def quarantine_columns(records: DataFrame) -> list[Column | str]:
    """Return the quarantine columns of a classified record. ``value`` becomes a string, with U+FFFD for invalid bytes."""
    value_string = make_valid_utf8(col("value").cast("string")).alias("value")
    return [*_passthrough_columns(records), value_string, "parsed_value", "reason"]


def decode_typed(records: DataFrame) -> DataFrame:
    """Decode every record to the types of ``VIEW_SCHEMA`` without validation; unparseable values become null."""
    return classify(records, PERMISSIVE_RULES).select(
        *_passthrough_columns(records), *VIEW_FIELDS
    )


def with_view_id(records: DataFrame) -> DataFrame:
    """Add the ``view_id`` of each record that is a JSON object. This is cheaper than decoding the full record."""
    parsed = records.select("*", _expand_struct(_parse(_STRING_FIELDS[:1])))
    return parsed.select(
        *records.columns,
        when(col(_CORRUPT_RECORD_COLUMN).isNull(), col("view_id")).alias("view_id"),
    )


def encode(views: DataFrame, fields: Collection[str] = FIVE_FIELDS) -> DataFrame:
    """Serialise typed views to the producers' message format: binary ``key`` (the view id) and JSON ``value``."""
    record = F.struct(
        *[
            format_timestamp(name).alias(name) if name in TIME_FIELDS else name
            for name in fields
        ]
    )
    return views.select(
        col("view_id").cast("binary").alias("key"),
        to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def error_class() -> Column:
    """Return a classified record's ``reason`` without the field name, or null for a valid record."""
    return substring_index("reason", ":", 1)


def _read_json(records: DataFrame) -> DataFrame:
    return records.select(
        "*",
        _expand_struct(_parse(_RAW_FIELDS)).alias(
            *_RAW_COLUMN_NAMES.values(), _CORRUPT_RECORD_COLUMN
        ),
    )


def _decode(records: DataFrame) -> DataFrame:
    return _read_json(records).select("*", _expand_struct(_parse_timestamps()))


def _with_shape(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("field_text", _reparse_as_strings()).withColumn(
        "shape", _shape()
    )


def _with_diagnostics(
    decoded: DataFrame, input_columns: list[str], rules: ValidationRules
) -> DataFrame:
    field_text = (
        col("field_text").dropFields(_CORRUPT_RECORD_COLUMN).alias("field_text")
    )
    reason = _first_error(rules).alias("reason")
    return _with_shape(decoded).select(
        *input_columns, "shape", _parsed_value(), field_text, *_typed_fields(), reason
    )


def _passthrough_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name != "value"]


def _expand_struct(struct: Column) -> Column:
    """Expand a struct through a one-row generator, so that it is evaluated once per record.

    A plain projection would be inlined into every filter that is pushed down through it.
    """
    return inline(array(struct))


@cache
def _parse(fields: tuple[StructField, ...]) -> Column:
    schema = StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    return from_json(col("value").cast("string"), schema, _STRICT_JSON_OPTIONS)


@cache
def _parse_timestamps() -> Column:
    return F.struct(
        *[
            parse_timestamp(col(_RAW_COLUMN_NAMES[name])).alias(name)
            for name in TIME_FIELDS
        ]
    )


def _reparse_as_strings() -> Column:
    """Reparse a record that failed typed parsing, using an all-string schema.

    This is the only way to distinguish malformed JSON from a type mismatch. Other records skip the second parse.
    """
    return when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), _parse(_STRING_FIELDS))


def _has_content() -> Column:
    return col("view_id").isNotNull() | coalesce(
        col("value").cast("string"), lit("")
    ).rlike(r"[^ \t\r\n]")


@cache
def _shape() -> Column:
    is_malformed = col("field_text")[_CORRUPT_RECORD_COLUMN].isNotNull()
    return (
        when(is_malformed, "malformed")
        .when(_has_content(), "object")
        .otherwise("empty")
    )


def _null_if_malformed(column: str) -> Column:
    """Return ``column``, or null for malformed JSON, where the reader can return partially parsed results."""
    return when(col("field_text")[_CORRUPT_RECORD_COLUMN].isNull(), col(column))


@cache
def _parsed_value() -> Column:
    return F.struct(
        *[
            _null_if_malformed(_RAW_COLUMN_NAMES[name]).alias(name)
            for name in VIEW_FIELDS
        ]
    ).alias("parsed_value")


@cache
def _typed_fields() -> tuple[Column, ...]:
    return tuple(_null_if_malformed(name).alias(name) for name in VIEW_FIELDS)


@cache
def _is_valid(rules: ValidationRules) -> Column:
    """Return whether ``_first_error`` would be null, avoiding a second parse where possible."""
    if len(rules.required_among(INTEGER_FIELDS)) == len(INTEGER_FIELDS):
        well_formed = col(_CORRUPT_RECORD_COLUMN).isNull()
    else:
        well_formed = _reparse_as_strings()[_CORRUPT_RECORD_COLUMN].isNull()
    not_null_checks = [
        col(name).isNotNull() for name in rules.required_among(VIEW_FIELDS)
    ]
    optional_checks = [
        ~condition.eqNullSafe(True) for condition in rules.implausible().values()
    ]
    return reduce(
        operator.and_,
        [well_formed, *(not_null_checks or [_has_content()]), *optional_checks],
    )


@cache
def _first_error(rules: ValidationRules) -> Column:
    shape = col("shape")
    field_text = col("field_text")
    reason = when(shape != "object", shape)
    for name in rules.required_among(VIEW_FIELDS):
        reason = reason.when(
            col(_RAW_COLUMN_NAMES[name]).isNull() & field_text[name].isNull(),
            f"missing:{name}",
        )
    for name in rules.required_among(INTEGER_FIELDS):
        reason = reason.when(col(name).isNull(), f"wrong_type:{name}")
    for name in rules.required_among(TIME_FIELDS):
        reason = reason.when(col(name).isNull(), "bad_timestamp")
    for name, condition in rules.implausible().items():
        reason = reason.when(condition, name)
    return reason
