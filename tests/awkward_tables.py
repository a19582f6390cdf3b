"""Synthetic tables with many edge cases: ties, boundary values, nulls, duplicates and malformed payloads.

Values have low cardinality so that they collide often, and the data is skewed: one campaign has a third of the rows.
"""

import random
from datetime import timedelta

from tests.builders import ABSENT, utc_datetime, record

# Synthetic payloads that are intentionally malformed.
MALFORMED_TEXTS = [
    "",
    " \t",
    "null",
    "7",
    '"{text}"',
    "[]",
    f"[{record()}]",
    "{}",
    record()[:-1],
    record()[:60],
    "oops",
]
MALFORMED_BYTES = [
    None,
    b"\xff\xfe",
    b"a\xe2\x82b\xf0\x9f",
    record(view_id="@").encode().replace(b"@", b"\xff"),
]
INVALID_INTEGERS = [
    ABSENT,
    None,
    "1",
    "02",
    "-1",
    " 1",
    "",
    1.0,
    True,
    [1],
    {"id": 1},
    2**31,
    2**63,
    str(2**31),
]
INVALID_TIMESTAMPS = [
    ABSENT,
    None,
    "",
    "2024-04-01",
    "10:00:00",
    1711929600,
    "2024-02-30T00:00:00",
    "2024-04-01 24:00:00",
]

_VIEW_IDS = ["", " a", "a", "A", 'q"\\', "é", "é", "0", *(f"v{i}" for i in range(60))]
_CAMPAIGN_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -9]
_NETWORK_IDS = [21, 21, 34, 47]
_ONE_MICROSECOND = timedelta(microseconds=1)

RAW_CAMPAIGN_ROWS = [
    ("21", "1", 'Quoted "name", with a comma'),
    ("21", " 02 ", " padded "),
    ("21", "2", ""),
    ("34", "+2", None),
    (None, "3", "two\nlines"),
    ("tbd", "3", "back\\slash\\"),
    ("047", "\t4", "春季 🎈"),
    ("34", "5", "#hash"),
    (None, "5", "carriage\r\nreturn"),
    ("-1", "-9", "null"),
    ("21", "6.0", "no integer"),
    ("21", "4294967302", "too large"),
    ("network_id", "campaign_id", "campaign_name"),
    ("34", "99", '""'),
    (None, None, None),
]

CAMPAIGN_FILES = [
    (
        "plain.csv",
        'network_id,campaign_id,campaign_name\n1,10,"a, ""b"""\n1,10,"a, ""b"""\n\n2\n,,\n3,x,"",spare',
    ),
    (
        "turned.csv",
        '﻿\r\n Campaign_Name ,note,"CAMPAIGN_ID",network_id,campaign_id\r\n é ,"x,y"," 07 ",+2,9\r\n',
    ),
    ("no_name.csv", "campaign_id,network_id\n2147483648,1\n  \n-5,1\n"),
    ("header_only.csv", "campaign_id,network_id,campaign_name\r\n"),
    ("empty.csv", ""),
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    messages = [_generate_view_message(rng) for _ in range(900)]
    messages += rng.choices(messages, k=90)
    payloads = [(arrival, text.encode()) for arrival, text in messages[100:]]
    payloads += [(messages[0][0], payload) for payload in MALFORMED_BYTES]
    offsets = rng.sample(range(2**16 - 600, 2**16 + 600), len(payloads) - 2) + [
        3,
        2**40,
    ]
    return {
        "view_log": [
            (
                rng.choice([0, 0, 0, 1]),
                offset,
                arrival,
                rng.choice([None, b"a", b"", "é".encode()]),
                payload,
            )
            for offset, (arrival, payload) in zip(offsets, payloads, strict=True)
        ],
        "view_lines": [
            (rng.choice(["a.log", "B.log", "～.log", "🎈.log"]), line_no, text)
            for line_no, (_, text) in enumerate(messages[:400] + messages[:30], 1)
        ],
        "view_archive": _generate_archive_rows(rng),
        "campaigns": RAW_CAMPAIGN_ROWS,
        "campaign_updates": [
            _generate_campaign_edit(rng, update_id)
            for update_id in rng.sample(range(100), 24)
        ],
        "campaign_files": CAMPAIGN_FILES,
    }


def _generate_view_message(rng: random.Random) -> tuple:
    """Return a random (arrival time, payload) pair."""
    minute = utc_datetime(
        rng.choice(
            [
                "2024-03-31 23:59",
                "00:28",
                "00:29",
                "00:30",
                "00:35",
                "00:58",
                "00:59",
                "01:00",
            ]
        )
    )
    start = (
        minute
        + timedelta(seconds=rng.choice([0, 0, 9, 10, 10]))
        - rng.choice([0, 0, 1, 1500]) * _ONE_MICROSECOND
    )
    seconds = rng.choice([-3, 0, 0.5, 1, 60, 600, 601])
    arrival = start + timedelta(
        seconds=seconds + rng.choice([-61, -60, 0, 0, 10, 70, 300, 600, 601])
    )
    if rng.random() < 0.04:
        start = utc_datetime("1970-01-01") + timedelta(
            seconds=rng.choice([-4000, -130, -70, -1, 0, 59])
        )
    overrides = {
        "view_id": (
            rng.choice(_VIEW_IDS)
            if rng.random() < 0.5
            else f"rare{rng.randrange(10**6)}"
        ),
        "banner_id": rng.choice([1, 2, 2**40]),
        "campaign_id": rng.choice(_CAMPAIGN_IDS),
        "network_id": rng.choice(_NETWORK_IDS),
    }
    overrides |= rng.choice(
        [
            {},
            {"start_timestamp": f"{start}Z"},
            {"start_timestamp": f"{start + timedelta(hours=5, minutes=30)}+05:30"},
            {"start_timestamp": f"{start.isoformat(timespec='microseconds')}999"},
            {
                rng.choice(["Sdk", "a.b", "VIEW_ID"]): rng.choice(
                    [None, 1.5, "1", [], {"campaign_id": 2}, False]
                )
            },
        ]
    )
    for field, invalid_values in [
        ("view_id", [ABSENT, None, 12, True]),
        *[(name, INVALID_TIMESTAMPS) for name in ("start_timestamp", "end_timestamp")],
        *[
            (name, INVALID_INTEGERS)
            for name in ("banner_id", "campaign_id", "network_id")
        ],
        ("network_id", [ABSENT]),
    ]:
        if rng.random() < 0.035:
            overrides[field] = rng.choice(invalid_values)
    return arrival, (
        rng.choice(MALFORMED_TEXTS)
        if rng.random() < 0.04
        else record(start, seconds, **overrides)
    )


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        day = rng.choice([day for day in range(1, 32) if day != 3])
        hour = rng.choice([0, 4, 5, 7])
        second = rng.choice([0, 1, 59])
        start = utc_datetime(f"2024-03-{day:02d}") + timedelta(
            hours=hour, seconds=second
        )
        start -= rng.choice([0, 0, 0, 1]) * _ONE_MICROSECOND
        if rng.random() < 0.01:
            start = utc_datetime("1969-12-31 23:59:30.5")
        end = start + timedelta(
            seconds=rng.choice([-2, 0, 0.5, 1, 1, 5, 58, 60, 300, 600, 601, 90_000])
        )
        campaign_id = (
            rng.choice(_CAMPAIGN_IDS) if rng.random() < 0.9 else rng.randrange(20, 60)
        )
        banner_id = (
            campaign_id + rng.choice([0, 1])
            if campaign_id >= 20
            else rng.choice([1, 2, 3, 2**40 + campaign_id])
        )
        view_id = (
            rng.choice(_VIEW_IDS) if rng.random() < 0.1 else f"old{rng.randrange(3000)}"
        )
        row = (view_id, start, end, banner_id, campaign_id, rng.choice(_NETWORK_IDS))
        rows.append(tuple(None if rng.random() < 0.03 else value for value in row))
    updates = [
        (*row[:2], utc_datetime("00:00:00"), *row[3:])
        for row in rng.choices(rows, k=30)
    ]
    duplicates = [
        row for row in rng.choices(rows, k=12) for _ in range(rng.choice([1, 4, 9]))
    ]
    return (
        rows
        + updates
        + duplicates
        + [(None,) * 6, ("lonely", None, None, None, 70, None)]
    )


def _generate_campaign_edit(rng: random.Random, update_id: int) -> tuple:
    changed_at = utc_datetime(
        rng.choice(
            [
                "2024-03-05",
                "2024-03-10 04:00:01",
                "2024-03-10 05:00",
                "2024-03-20 07:00",
            ]
        )
    )
    campaign_id = rng.choice([1, 1, 1, 4, 6, 7, 98])
    network_id = rng.choice([21, 21, 58, None])
    return (
        update_id,
        changed_at,
        campaign_id,
        network_id,
        rng.choice([None, "", " new "]),
        rng.random() < 0.3,
    )
