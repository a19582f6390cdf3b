"""Examples for queries over the view archive."""

from datetime import date

from tests.builders import utc_datetime, view
from tests.examples import example

# Campaign 1 is duplicated, campaign 2 has no valid network id, and one row has an unparseable campaign id.
CAMPAIGN_ROWS = [
    ("21", "1", "Spring"),
    (" 21", "01", "Spring"),
    ("x", "2", None),
    ("34", "none", "Broken"),
]
APRIL_1 = date(2024, 4, 1)
VIEW_WITHOUT_END = ("v", utc_datetime("00:00:05"), None, 7, 1, 21)
VIEW_WITHOUT_TIMESTAMPS = ("v", None, None, 7, 1, 21)
UUID = "0a1b2c3d-0000-4000-8000-00000000000f"


def make_views_with_durations(*durations: int, **fields) -> list[tuple]:
    return [view(seconds=duration, **fields) for duration in durations]


def march(day: int, time: str = "12:00", **fields) -> tuple:
    return view(f"2024-03-{day:02d} {time}", **fields)


# Network 21 has 10 views at noon for two days, then 2 (exactly 20% of its baseline), then none. Network 34 is steady.
_OUTAGE_VIEWS = (
    [march(1), march(2)] * 10
    + [march(3)] * 2
    + [march(day, network_id=34) for day in range(1, 5)] * 5
)

EXAMPLES = [
    example(
        "network_mismatch_audit",
        [
            (1, 34, 21, 2, 0.5, utc_datetime("00:00:05"), utc_datetime("00:00:05")),
            (2, 21, None, 1, 1.0, None, None),
        ],
        view_archive=[
            view(),
            view(),
            view(network_id=34),
            (*VIEW_WITHOUT_TIMESTAMPS[:5], 34),
            view(network_id=None),
        ]
        + [("v", None, None, 7, 2, 21), view(campaign_id=404)],
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "duplicate_view_audit",
        [("", 2, 1, "repeat"), ("c", 2, 2, "clash"), ("v", 3, 2, "update")],
        view_archive=[view(view_id=""), view(view_id=None)] * 2
        + [
            view(),
            view(),
            VIEW_WITHOUT_END,
            view(view_id="V"),
            view(view_id="c"),
            view(view_id="c", banner_id=None),
        ],
    ),
    example(
        "duration_range_audit",
        [(1, 6, 1, 1, 1, 2, 1, 240.0, 300.5), (None, 1, 1, 0, 0, 0, 0, None, None)],
        view_archive=[
            *make_views_with_durations(-2, 0, 1, 600, 601),
            VIEW_WITHOUT_END,
            (None,) * 6,
        ],
    ),
    example(
        "campaign_list_audit",
        [(1, 2, 1, 0, 3, 3), (2, 1, 0, 1, 0, 0), (None, 1, 1, 0, 0, 0)],
        view_archive=[
            view(),
            view(),
            VIEW_WITHOUT_TIMESTAMPS,
            view(campaign_id=None),
            view(campaign_id=404),
        ],
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "campaign_list_proposals",
        [(2, "no_network", 21, 1, 0.5), (404, "unlisted", 21, 1, 1.0)],
        view_archive=[
            view(campaign_id=2, network_id=network_id) for network_id in (34, 21, None)
        ]
        + [view(), view(campaign_id=404), view(campaign_id=None)],
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "view_id_form_audit",
        [
            (21, id_format, 1, 0.2)
            for id_format in ("uuid", "upper_case", "padded", "blank", "other")
        ]
        + [(None, "missing", 1, 1.0)],
        view_archive=[
            view(view_id=view_id)
            for view_id in (UUID, UUID.upper(), f" {UUID}", " ", UUID[:-1])
        ]
        + [(None,) * 6],
    ),
    example(
        "banner_performance",
        [
            (1, 7, 2, 30, 15.0, 0.5, 1),
            (1, 8, 1, 30, 30.0, 0.25, 1),
            (1, 9, 1, -5, -5.0, 0.25, 3),
        ],
        view_archive=[
            *make_views_with_durations(10, 20),
            *make_views_with_durations(30, banner_id=8),
            *make_views_with_durations(-5, banner_id=9),
            VIEW_WITHOUT_END,
        ]
        + [view(banner_id=None)],
    ),
    example(
        "banner_lift_test",
        # The variances are 18 and 32, so the standard error is 5. Campaign 2's durations have zero variance.
        [
            (1, 7, 2, 2, 20.0, 5.0, 4.0, 3.0),
            (1, 8, 2, 2, 5.0, 20.0, 0.25, -3.0),
            (2, 7, 2, 2, 600.0, 600.0, 1.0, None),
        ],
        view_archive=[
            *make_views_with_durations(17, 23, 601),
            *make_views_with_durations(0, 1, 9, banner_id=8),
            VIEW_WITHOUT_END,
        ]
        + [
            view(seconds=600, campaign_id=2, banner_id=banner_id)
            for banner_id in (7, 7, 8, 9, None)
        ],
    ),
    example(
        "banner_fatigue",
        [(date(2024, 3, 31), 0, 2, 2, 2, 20.0), (date(2024, 3, 31), 1, 2, 1, 1, None)],
        view_archive=[
            march(31, "23:59:59"),
            march(31, seconds=30, banner_id=8),
            VIEW_WITHOUT_END,
            VIEW_WITHOUT_TIMESTAMPS,
        ]
        + [march(1, banner_id=None)],
    ),
    example(
        "campaign_banner_overlap",
        [(1, 2, 2, 3, 2, 2 / 3), (1, 3, 1, 3, 1, 1 / 3), (2, 3, 1, 2, 1, 0.5)],
        view_archive=[
            view(campaign_id=campaign_id, banner_id=banner_id)
            for campaign_id, banner_ids in {
                1: [7, 7, 8, 9],
                2: [7, 8],
                3: [7, None],
                4: [None, 5],
                None: [7],
            }.items()
            for banner_id in banner_ids
        ],
    ),
    example(
        "daily_report_subtotals",
        [
            ("campaign", APRIL_1, 21, 1, 4, 10.0),
            ("campaign", APRIL_1, None, 2, 1, 40.0),
            ("network", APRIL_1, 21, None, 4, 10.0),
            ("network", APRIL_1, None, None, 1, 40.0),
            ("day", APRIL_1, None, None, 5, 20.0),
            ("total", None, None, None, 5, 20.0),
        ],
        view_archive=[
            view("00:00:00"),
            VIEW_WITHOUT_END,
            VIEW_WITHOUT_TIMESTAMPS,
            view("23:59:59", 40, campaign_id=2),
            view(campaign_id=9),
        ],
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "local_day_report",
        # In New York, March 10 ran from 05:00 UTC to 04:00 UTC the next day, and DST started at 07:00 UTC.
        [
            (date(2024, 3, 9), 1, 1, 10.0),
            (date(2024, 3, 10), 1, 3, 10.0),
            (date(2024, 3, 11), None, 1, 10.0),
        ],
        view_archive=[march(10, time) for time in ("04:59:59", "05:00", "06:59:55")]
        + [
            march(11, "03:59:59"),
            march(11, "04:00", campaign_id=None),
            VIEW_WITHOUT_TIMESTAMPS,
        ],
    ),
    example(
        "top_campaigns_per_network",
        [
            (APRIL_1, None, 1, 6, 5, 0.5),
            *[
                (APRIL_1, None, campaign_id + 1, campaign_id, 1, 0.1)
                for campaign_id in range(1, 5)
            ],
        ],
        view_archive=[
            view(campaign_id=campaign_id)
            for campaign_id in (5, 4, 3, 2, 1, 6, 6, 6, 6, 6)
        ]
        + [VIEW_WITHOUT_TIMESTAMPS],
        campaigns=[(None, str(campaign_id), None) for campaign_id in range(1, 7)],
    ),
    example(
        "campaign_daily_trend",
        [
            (1, date(2024, 3, 1), 2, 2, 2, 0, None),
            (1, date(2024, 3, 7), 1, 3, 3, 0, None),
            (1, date(2024, 3, 8), 3, 6, 4, 2, 1.5),
        ],
        view_archive=[
            *map(march, (1, 1, 7, 8, 8, 8)),
            march(8, campaign_id=None),
            VIEW_WITHOUT_TIMESTAMPS,
        ],
    ),
    example(
        "hour_of_week_profile",
        [
            (None, hour, int(hour == 0), 0, 0, 0, 0, 0, 2 * (hour == 23))
            for hour in range(24)
        ],
        view_archive=[march(day, "23:59:59", campaign_id=2) for day in (24, 31)]
        + [view(campaign_id=2), VIEW_WITHOUT_TIMESTAMPS],
        campaigns=CAMPAIGN_ROWS,
    ),
    example(
        "campaign_flights",
        [
            (1, date(2024, 3, 1), date(2024, 3, 2), 2, 2, None),
            (1, date(2024, 3, 4), date(2024, 3, 4), 1, 1, 1),
        ],
        view_archive=[
            march(1, "00:00"),
            march(2, "23:59:59"),
            march(4, "00:00"),
            march(3, campaign_id=None),
            VIEW_WITHOUT_TIMESTAMPS,
        ],
    ),
    example(
        "traffic_spikes",
        # Campaign 1 has exactly three times its baseline. Campaign 3's spike has only six days of history.
        [(2, utc_datetime("2024-03-08 12:00"), 5, 0.0, 10.0)],
        view_archive=[*map(march, range(1, 8))] * 2
        + [march(8)] * 6
        + [march(8, campaign_id=2), march(7, campaign_id=3), march(8, campaign_id=None)]
        * 5
        + [march(8, campaign_id=4)] * 4,
    ),
    example(
        "traffic_dropouts",
        [(21, utc_datetime("2024-03-04 12:00"), 0, 22 / 3)],
        view_archive=_OUTAGE_VIEWS,
    ),
    example(
        "traffic_dropouts",
        [(21, utc_datetime("2024-03-04 12:00"), 0, 22 / 3)],
        view_archive=[
            *_OUTAGE_VIEWS,
            view("2031-01-01"),
            view("1970-01-01"),
            march(9, network_id=None),
            VIEW_WITHOUT_TIMESTAMPS,
        ],
    ),
    example(
        "as_of_network_report",
        [(APRIL_1, 21, 1, 2, 10.0), (APRIL_1, None, 1, 1, 20.0)],
        view_archive=[
            view("00:59:59"),
            view("01:00", 20),
            view("02:00", 30),
            VIEW_WITHOUT_TIMESTAMPS,
        ],
        campaigns=CAMPAIGN_ROWS,
        campaign_updates=[
            (1, utc_datetime("02:00"), 1, 21, None, True),
            (2, utc_datetime("01:00"), 1, 55, None, False),
            (3, utc_datetime("01:00"), 1, None, None, False),
        ],
    ),
    example(
        "campaign_edit_impact",
        [(21, 6, 1, 1, 6, 2), (None, 1, 4, 3, 0, 1)],
        view_archive=[
            view(),
            view(),
            VIEW_WITHOUT_TIMESTAMPS,
            view(campaign_id=2),
            view(campaign_id=404),
            view(campaign_id=None),
        ],
        campaigns=CAMPAIGN_ROWS,
        campaign_updates=[
            (1, utc_datetime("00:00"), 1, None, None, False),
            (2, utc_datetime("00:00"), 404, 21, "New", False),
        ],
    ),
    example(
        "duration_percentiles",
        [(1, 4, -1, -1, 5, 7, 100, 100, 100), (None, 1, *[10] * 7)],
        view_archive=[
            *make_views_with_durations(100, 5, -1, 7),
            VIEW_WITHOUT_END,
            view(campaign_id=None),
        ],
    ),
    example(
        "view_retention_curve",
        [(None, 1, 3, 0.75, 1), (None, 5, 2, 0.5, 1), (None, 600, 1, 0.25, 1)]
        + [(None, threshold, 1, 0.25, 0) for threshold in (10, 30, 60, 120, 300)],
        view_archive=[
            *make_views_with_durations(0, 4, 5, 600, campaign_id=None),
            VIEW_WITHOUT_END,
        ],
    ),
    example(
        "watch_time_by_minute",
        [
            (utc_datetime("00:00"), 21, 11, 2, 2),
            (utc_datetime("00:01"), 21, 60, 1, 0),
            (utc_datetime("00:00"), None, 10, 1, 1),
        ],
        view_archive=[
            view("00:00:50.9", 70),
            view("00:00:59", 1),
            view(network_id=None),
            *make_views_with_durations(0, 601),
            VIEW_WITHOUT_END,
        ],
    ),
    example(
        "peak_concurrent_views",
        [(1, 4, 2, utc_datetime("00:01:09.999999"))],
        view_archive=[
            view("00:00:50"),
            view("00:01:00"),
            view("00:01:09.999999"),
            view("00:01:15"),
            *make_views_with_durations(0),
        ]
        + [VIEW_WITHOUT_END, view(campaign_id=None)],
    ),
    example(
        "hour_adjusted_banner_duration",
        # The banner effects are equal, and the evening hour adds 30 seconds. Each iteration reduces the error by 75%.
        [(7, 2, 25.0, 30 - 5 / 4**9), (8, 1, 40.0, 30 + 10 / 4**9)],
        view_archive=[
            view("08:00", 10),
            view("20:00", 40),
            view("20:59:59", 40, banner_id=8),
            *make_views_with_durations(0, 601),
        ]
        + [view(banner_id=None)],
    ),
]
