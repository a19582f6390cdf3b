"""Examples for queries over the topic and the sender logs. The malformed payloads are synthetic."""

from tests.builders import ABSENT, utc_datetime, record, make_topic_rows
from tests.examples import example
from tests.examples.archive import CAMPAIGN_ROWS


def make_message_rows(*payloads, arrival: str = "00:00:30") -> list[tuple]:
    return make_topic_rows(*[(arrival, payload) for payload in payloads])


def make_log_rows(*lines: str, file_name: str = "a.log") -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


# The second view's watermark closes the first window, but applies only to later arrival minutes (here, the last view).
_MESSAGES_WITH_LATE_VIEW = make_topic_rows(
    ("00:00:30", record("00:00:05", 10)),
    ("00:01:20", record("00:01:10", 10)),
    ("00:01:59", record("00:00:06", 40)),
    ("00:01:59", None),
    ("00:02:00", record("00:00:07", 100, campaign_id=2)),
)

EXAMPLES = [
    example(
        "json_lines_batch_report",
        # Views are grouped by their own network_id, not the campaign table's, and are not deduplicated.
        [("2024-04-01-09-15", 70, 1, 12.0, 2), ("2024-04-01-09-16", 80, 2, 45.0, 2)],
        view_lines=make_log_rows(
            record("09:15:00", 9, view_id="a", network_id=70),
            record("09:15:59.999999", 15, view_id="b", network_id=70),
            *[record("09:16:00", 45, campaign_id=2, network_id=80)] * 2,
        ),
        campaigns=[("21", "1", "Spring"), ("34", "2", "Autumn")],
    ),
    example(
        "json_lines_batch_report",
        [("2024-04-01-00-00", None, 1, 10.0, 0), ("2024-04-01-00-00", 21, 1, None, 2)],
        view_lines=make_log_rows(
            record(view_id=None, network_id="21"),
            record(end_timestamp="2024-04-01"),
            "{",
            "",
        )
        + make_log_rows(
            record(start_timestamp=ABSENT), record(campaign_id=404), file_name="b.log"
        ),
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "enriched_views",
        [
            (
                0,
                0,
                "v",
                utc_datetime("00:00:05"),
                utc_datetime("00:00:04"),
                7,
                1,
                21,
                34,
                "Spring",
                -1.0,
            )
        ]
        * 2
        + [
            (
                0,
                1,
                "v",
                utc_datetime("00:00:05"),
                utc_datetime("00:00:15"),
                7,
                2,
                None,
                21,
                None,
                10.0,
            )
        ],
        view_log=make_message_rows(
            record(seconds=-1, network_id=34),
            record(campaign_id=2),
            record(campaign_id=404),
            None,
        ),
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "unmatched_views",
        [(9, 3, 2, utc_datetime("00:00:05"), utc_datetime("00:03"), 15)],
        view_log=make_message_rows(
            *[record(campaign_id=campaign_id) for campaign_id in (1, 2, 9, 9, None)],
            record("00:03:00", -5, campaign_id=9, banner_id=8),
        ),
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "message_accounting",
        [
            (utc_datetime("00:00"), 6, 2, 1, 1, 1, 1, 0, 0, 0),
            (utc_datetime("00:01"), 3, 0, 0, 0, 0, 0, 1, 2, 3),
        ],
        view_log=make_topic_rows(
            *[
                ("00:00:59.999999", payload)
                for payload in (None, " ", "[1]", record(view_id=None, banner_id="7"))
            ],
            ("00:00:00", record(banner_id=7.0, end_timestamp="soon")),
            ("00:00:00", record(end_timestamp="soon")),
            *[
                ("00:01:00", record(campaign_id=campaign_id))
                for campaign_id in (1, 2, 404)
            ],
        ),
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "field_fault_profile",
        [
            ("view_id", 1, 1, 0, 0, 1),
            ("start_timestamp", 1, 0, 0, 1, 1),
            ("end_timestamp", 1, 0, 0, 0, 2),
            ("banner_id", 1, 0, 0, 0, 2),
            ("campaign_id", 1, 0, 1, 0, 1),
            ("network_id", 1, 0, 0, 0, 2),
        ],
        view_log=make_message_rows(
            record(view_id=None, start_timestamp=5, campaign_id=2**31),
            record(campaign_id=2**31 - 1),
            "{}",
        ),
    ),
    example(
        "payload_schema_drift",
        [
            (
                name,
                json_type,
                name == "view_id",
                count,
                utc_datetime("00:00:30"),
                utc_datetime("00:00:30"),
            )
            for name, json_type, count in [
                ("view_id", "string", 1),
                ("view_id", "null", 1),
                ("extra", "object", 1),
                ("n", "number", 2),
                ("n", "string", 1),
                ('a":', "array", 1),
                ("N", "boolean", 1),
            ]
        ],
        view_log=make_message_rows(
            '{"view_id": "{\\": 7", "extra": {"a": 1, "a": 2}, "n": -1.5}',
            '{"view_id": null, "n": 1, "n": 2, "n": "3", "a\\":" : ["x"], "N": false}',
            '{"cut": 1',
            "[{}]",
            None,
        ),
    ),
    example(
        "quarantine_summary",
        [
            ("empty", 3, 2, utc_datetime("00:01"), utc_datetime("00:02"), 0, 9),
            (
                "missing:view_id",
                1,
                1,
                utc_datetime("00:03"),
                utc_datetime("00:03"),
                1,
                6,
            ),
        ],
        view_log=[
            (1, 5, utc_datetime("00:01"), None, None),
            (0, 9, utc_datetime("00:01"), None, b""),
            (0, 8, utc_datetime("00:02"), None, b" "),
            (1, 6, utc_datetime("00:03"), None, b"{}"),
            (1, 7, utc_datetime("00:04"), None, record().encode()),
        ],
    ),
    example(
        "reject_incidents",
        # The third minute has a reject rate of exactly 10%, which ends the first incident.
        [
            ("empty", utc_datetime("00:00"), utc_datetime("00:02"), 5, 2, 1.0),
            ("empty", utc_datetime("00:03"), utc_datetime("00:04"), 2, 1, 0.5),
        ],
        view_log=make_topic_rows(
            *[
                (f"00:0{minute}", payload)
                for minute, valid_count in enumerate([3, 0, 9, 1])
                for payload in [None, *[record()] * valid_count]
            ]
        ),
    ),
    example(
        "late_loss_by_campaign",
        [(1, 3, 0, 20.0, 20.0), (2, 1, 1, 100.0, None)],
        view_log=_MESSAGES_WITH_LATE_VIEW,
    ),
    example(
        "watermark_delay_sweep",
        [
            (0, 4, 1, 0.25),
            (10, 4, 1, 0.25),
            *[(delay, 4, 0, 0.0) for delay in (30, 60, 120, 300, 600, 1800, 3600)],
        ],
        view_log=_MESSAGES_WITH_LATE_VIEW,
    ),
    example(
        "window_close_latency",
        [
            (utc_datetime("00:00"), 3, utc_datetime("00:01:20"), 20, 1),
            (utc_datetime("00:01"), 1, None, None, None),
        ],
        view_log=_MESSAGES_WITH_LATE_VIEW,
    ),
    example(
        "arrival_lag_percentiles",
        [
            (utc_datetime("00:00"), 21, 4, 0, 884, 884, 884, 1),
            (utc_datetime("00:15"), 21, 1, 885, 885, 885, 885, 0),
        ],
        view_log=make_topic_rows(
            *[
                (arrival, record())
                for arrival in (
                    "00:00:14.9",
                    "00:00:15.9",
                    "00:00:20",
                    "00:14:59.9",
                    "00:15:00",
                )
            ],
            ("00:15:00", record(network_id=None)),
        ),
    ),
    example(
        "topic_partition_health",
        [
            (0, utc_datetime("00:00"), 4, 31, 3, 9, 1, 1),
            (0, utc_datetime("00:01"), 1, 0, 10, 10, 0, 0),
        ],
        view_log=[
            (0, 3, utc_datetime("00:00:00"), b"v", b'{"view_id":"v"}'),
            (0, 4, utc_datetime("00:00:01"), b"V", b'{"view_id":"v"}'),
            (0, 5, utc_datetime("00:00:02"), b"v", b"{"),
            (0, 9, utc_datetime("00:00:59.999999"), None, b""),
            (0, 10, utc_datetime("00:01:00"), b"v", None),
        ],
    ),
    example(
        "topic_retention_sizing",
        [(0, 3, 2, 7), *[(0, minutes, 3, 10) for minutes in (15, 60, 360)]],
        view_log=make_topic_rows(
            ("00:00:59", b"1234567"), ("00:02:59", None), ("00:03:00", b"123")
        ),
    ),
    example(
        "resend_audit",
        [(21, 5, 3, 2, 1, 6.0, 11), (34, 1, 1, 0, 0, None, None)],
        view_log=make_topic_rows(
            ("00:00:20.9", record()),
            ("00:00:21.1", record()),
            ("00:00:20", record(view_id="corrected")),
            ("00:00:31", record(view_id="corrected", seconds=20)),
            ("00:00:40", record("00:00:06")),
            ("00:00:50", record(network_id=34)),
            ("00:00:50", None),
        ),
    ),
    example(
        "file_topic_reconciliation",
        [(1, 1, 1, 0, 0.5), (2, 0, 0, 1, None)],
        view_lines=make_log_rows(
            record(), record(seconds=99), record(view_id="V"), record(view_id=None)
        ),
        view_log=make_message_rows(
            record(),
            record(),
            record(campaign_id=2),
            record(view_id="V", banner_id=None),
        ),
    ),
    example(
        "sender_file_audit",
        [("a.log", 4, 1, 2, 1, 0.5), ("b.log", 1, 1, 0, 0, None)],
        view_lines=make_log_rows(
            record(), record(), record(view_id="V"), record(view_id=None)
        )
        + make_log_rows("", file_name="b.log"),
        view_log=make_message_rows(record(), record(view_id="V", banner_id=None)),
    ),
    example(
        "stream_sliding_report",
        [
            (utc_datetime("00:56"), utc_datetime("01:01"), None, 1, 10.0),
            (utc_datetime("00:57"), utc_datetime("01:02"), None, 2, 20.0),
        ],
        view_log=make_message_rows(
            record("01:00:59", 10, campaign_id=2),
            record("01:01:00", 30, campaign_id=2),
            record("01:02:10", campaign_id=404),
        ),
        campaigns=CAMPAIGN_ROWS,
    ),
]
