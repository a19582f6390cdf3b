"""Tests for record decoding, validation and encoding. All invalid payloads are synthetic."""

import json
import random
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tests.builders import ABSENT, utc_datetime, make_df, record, make_topic_rows, view
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from viewtally.functions.times import timestamp_literal
from viewtally.operators import message_quality, records
from viewtally.plans.messages import publish_views
from viewtally.schemas import FIVE_FIELDS, INTEGER_FIELDS, TIME_FIELDS, VIEW_FIELDS
from viewtally.session import session_settings
from viewtally.sources import tables

REJECT_REASON_CASES = [
    (record(), None),
    (record(view_id=""), None),
    (record(view_id=12), None),
    (record(seconds=-5), None),
    (record(extra={"view_id": None}), None),
    (record(unread_text="a field like any other"), None),
    (f" \n{record()}\r\n", None),
    (record(banner_id=2**63 - 1, campaign_id=-(2**31)), None),
    (None, "empty"),
    ("", "empty"),
    (" \t\r\n", "empty"),
    ("\u00a0", "malformed"),
    ("null", "malformed"),
    ('"{a root string}"', "malformed"),
    (f"[{record()}]", "malformed"),
    (record()[:-1], "malformed"),
    ("\ufeff" + record(), "malformed"),
    (record().encode("utf-16"), "malformed"),
    (record(view_id="@").replace("@", "\\q"), "malformed"),
    ("[" * 5000, "malformed"),
    ("{}", "missing:view_id"),
    (record().replace("view_id", "VIEW_ID"), "missing:view_id"),
    (record(end_timestamp=None, campaign_id=ABSENT), "missing:end_timestamp"),
    (record(banner_id="7", network_id=ABSENT), "missing:network_id"),
    (record(banner_id=2**63), "wrong_type:banner_id"),
    (record(banner_id=7.0, network_id="x"), "wrong_type:banner_id"),
    (record(campaign_id=2**31), "wrong_type:campaign_id"),
    (record(campaign_id={"id": [1]}), "wrong_type:campaign_id"),
    (record(network_id="", start_timestamp="soon"), "wrong_type:network_id"),
    (record(start_timestamp=1711929600), "bad_timestamp"),
    (record(end_timestamp="2024-04-01"), "bad_timestamp"),
]


def messages(spark, payloads):
    view_log_df = make_df(
        spark,
        "view_log",
        make_topic_rows(*[("00:00:00", payload) for payload in payloads]),
    )
    return view_log_df.select("msg_offset", col("msg_value").alias("value"))


def expected_reject_reason(text: str) -> str | None:
    if not text.strip(" \t\r\n"):
        return "empty"
    try:
        parsed = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))[0]
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    for name in VIEW_FIELDS:
        if parsed.get(name) is None:
            return f"missing:{name}"
    for name, limit in zip(INTEGER_FIELDS, (2**63, 2**31, 2**31), strict=True):
        if type(parsed[name]) is not int or not -limit <= parsed[name] < limit:
            return f"wrong_type:{name}"
    for name in TIME_FIELDS:
        try:
            datetime.fromisoformat(
                re.fullmatch(
                    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?Z?", str(parsed[name])
                )[0]
            )
        except (TypeError, ValueError):
            return "bad_timestamp"
    return None


def test_classify_reports_first_validation_error(spark):
    classified_df = records.classify(
        messages(spark, [payload for payload, _ in REJECT_REASON_CASES])
    )
    assert collect_sorted_rows(classified_df.select("msg_offset", "reason")) == list(
        enumerate(reason for _, reason in REJECT_REASON_CASES)
    )


@pytest.fixture(scope="module")
def payloads():
    rng, fuzzed_payloads = random.Random(5), []
    for _ in range(20_000):
        payload = bytearray(record(note={"tags": ["é", 1.5]}).encode())
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(payload) + 1)
            replacement = bytes(
                rng.choices(
                    b'"\\{}[],: 0.-eZ\t\x00\xc3\xe2\x82\xff', k=rng.choice([0, 1, 1, 2])
                )
            )
            payload[position : position + rng.choice([0, 1, 1, 5, 200])] = replacement
        fuzzed_payloads.append(bytes(payload))
    return fuzzed_payloads


def test_validation_matches_reference_parser_on_fuzzed_payloads(spark, payloads):
    texts = [payload.decode(errors="replace") for payload in payloads]
    expected = [
        (offset, text, expected_reject_reason(text))
        for offset, text in enumerate(texts)
    ]

    fuzzed_df = messages(spark, payloads)
    assert_same_rows(
        collect_sorted_rows(records.rejected(fuzzed_df).drop("parsed_value")),
        [row for row in expected if row[2]],
    )
    assert collect_sorted_rows(records.accepted(fuzzed_df).select("msg_offset")) == [
        row[:1] for row in expected if not row[2]
    ]


def test_lightweight_parsers_match_full_parser_on_fuzzed_payloads(spark, payloads):
    fuzzed_df = messages(spark, payloads).withColumn(
        "msg_timestamp", timestamp_literal(utc_datetime("00:00"))
    )
    decoded_df = records.classify(fuzzed_df, records.PERMISSIVE_RULES)
    id_columns = ["msg_offset", make_valid_utf8("view_id")]
    assert collect_sorted_rows(
        records.with_view_id(fuzzed_df).select(*id_columns)
    ) == collect_sorted_rows(decoded_df.select(*id_columns))

    drift_df = message_quality.detect_schema_drift(fuzzed_df).filter(
        "field_name = 'view_id' AND json_type != 'null'"
    )
    assert (
        drift_df.agg(F.sum("message_count")).first()[0]
        == decoded_df.filter("view_id IS NOT NULL").count()
    )


def test_rejected_records_preserve_parseable_fields(spark):
    rejected_df = records.rejected(
        messages(spark, [record(campaign_id=[1], view_id=True), record()[:-8]])
    )
    assert collect_sorted_rows(rejected_df.select("msg_offset", "parsed_value.*")) == [
        (0, "true", "2024-04-01T00:00:05", "2024-04-01T00:00:15", 7, None, 21),
        (1, None, None, None, None, None, None),
    ]


def test_optional_field_may_be_missing_or_have_wrong_type(spark):
    messages_df = messages(
        spark,
        [
            record(network_id=ABSENT),
            record(network_id="x"),
            record(network_id="x")[:-1],
            "{}",
        ],
    )
    rules = records.FIVE_FIELD_RULES
    assert collect_sorted_rows(
        records.accepted(messages_df, rules).select("msg_offset", "network_id")
    ) == [(0, None), (1, None)]
    assert collect_sorted_rows(
        records.rejected(messages_df, rules).select("reason")
    ) == [("malformed",), ("missing:view_id",)]


def test_unknown_required_field_raises():
    with pytest.raises(ValueError, match="viewer"):
        records.ValidationRules(("view_id", "viewer"))


def test_optional_checks_have_lowest_precedence(spark):
    payloads = [
        record("00:00:30"),
        record("00:00:31"),
        record(seconds=0),
        record(seconds=-1),
        record("01:00", -1),
    ]
    payloads.append(record("01:00", banner_id=None))
    messages_df = messages(spark, payloads).withColumn(
        "msg_timestamp", timestamp_literal(utc_datetime("00:00"))
    )
    classified_df = records.classify(
        messages_df, records.ValidationRules(reject_reversed=True, max_clock_lead=30)
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            classified_df.select("msg_offset", "reason")
        )
    ]
    assert reasons == [
        None,
        "future_start",
        None,
        "reversed_times",
        "reversed_times",
        "missing:banner_id",
    ]


@pytest.mark.parametrize(
    "rules",
    [
        records.SIX_FIELD_RULES,
        records.FIVE_FIELD_RULES,
        records.PERMISSIVE_RULES,
        records.ValidationRules(("view_id",), True, 0),
    ],
)
def test_accepted_and_rejected_records_match_classification(spark, awkward_dir, rules):
    messages_df = tables.messages(spark, awkward_dir)
    reasons = collect_sorted_rows(
        records.classify(messages_df, rules).select("msg_offset", "reason")
    )
    assert collect_sorted_rows(
        records.accepted(messages_df, rules).select("msg_offset")
    ) == [row[:1] for row in reasons if not row[1]]
    assert collect_sorted_rows(
        records.rejected(messages_df, rules).select("msg_offset", "reason")
    ) == [row for row in reasons if row[1]]


def test_encode_decode_round_trip(spark):
    views = [
        view("2024-03-10 02:30:00", view_id='"quoted" \\ \n\t\x00 視 🎈'),
        view("1969-12-31 23:59:59.000100", view_id="", banner_id=-(2**63)),
        view("0001-01-01 00:00:00", view_id=" "),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        decoded_df = records.accepted(
            records.encode(make_df(spark, "view_archive", views), VIEW_FIELDS)
        )
        assert_same_rows(
            collect_sorted_rows(decoded_df.select(*VIEW_FIELDS, "key")),
            [(*row, row[0].encode()) for row in views],
        )


@pytest.mark.parametrize("tables_fixture", ["awkward_dir", "sample_dir"])
def test_published_messages_match_producer_format(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    archived_rows = collect_sorted_rows(
        run_sql(f"SELECT {', '.join(FIVE_FIELDS)} FROM view_archive", data_dir)
    )
    published_rows = collect_sorted_rows(publish_views(spark, data_dir))

    for key, value, *fields in published_rows:
        assert key == fields[0]
        assert list(json.loads(value).items()) == list(
            zip(FIVE_FIELDS, fields, strict=True)
        )
    expected = [
        tuple(cell.isoformat() if isinstance(cell, datetime) else cell for cell in row)
        for row in archived_rows
    ]
    assert sorted((row[2:] for row in published_rows), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_only_complete_and_valid_timestamps(spark, zone):
    valid_timestamps = [
        "2024-03-10 02:30:00",
        "2024-02-29T23:59:59.9999999",
        "2024-04-01T00:00:00.5Z",
        "2024-04-01 05:29:45.691+05:30",
        "1970-01-01T00:00:00-05:00",
    ]
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-04-01T00:00",
        "2024-4-1 00:00:00",
        "2024-04-01 00:00:60",
        " 2024-04-01 00:00:00",
        "2024-04-01 00:00:00\n",
        "２０２４-04-01 00:00:00",
    ]
    parsed_timestamps = [datetime.fromisoformat(text) for text in valid_timestamps]
    expected = [
        utc_datetime(
            ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
        )
        for ts in parsed_timestamps
    ]
    payloads = [
        record(start_timestamp=text) for text in valid_timestamps + invalid_timestamps
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        decoded_df = records.decode_typed(messages(spark, payloads))
        actual = collect_sorted_rows(decoded_df.select("msg_offset", "start_timestamp"))
    assert actual == list(enumerate(expected + [None] * len(invalid_timestamps)))
