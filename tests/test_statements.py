"""Tests for billing and weekly-change statements: worked examples and reconciliation of totals."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import make_campaigns_df, make_df, view
from tests.comparison import assert_same_rows, collect_sorted_rows
from viewtally.operators.billing import billable_views
from viewtally.operators.weekly_changes import (
    detect_distribution_shifts,
    decompose_mean_change,
)
from viewtally.plans.statements import duration_change_breakdown

SUNDAY = "2024-03-31 23:59:59"
MONDAY = "2024-04-01 00:00:00"


def test_excluded_rows_have_one_reason_and_longest_valid_duration_is_billed(spark):
    same_view_rows = [view(seconds=seconds) for seconds in (10, 10, 25, 601)]
    other_view = view("00:00:06", 5)
    invalid_rows = [view(view_id=None, seconds=0), (*view()[:2], None, 7, 1, 21)]
    statement = billable_views(
        make_df(spark, "view_archive", [*same_view_rows, other_view, *invalid_rows])
    )
    assert collect_sorted_rows(statement) == [(date(2024, 4, 1), 1, 7, 1, 2, 2, 2, 30)]


def test_gross_count_includes_rows_with_null_date_or_campaign(spark):
    rows = [view(), view(campaign_id=None), ("v", None, None, 7, 1, 21), (None,) * 6]
    assert collect_sorted_rows(
        billable_views(make_df(spark, "view_archive", rows))
    ) == [
        (None, None, 1, 1, 0, 0, 0, 0),
        (None, 1, 1, 0, 1, 0, 0, 0),
        (date(2024, 4, 1), None, 1, 0, 0, 0, 1, 10),
        (date(2024, 4, 1), 1, 1, 0, 0, 0, 1, 10),
    ]


def test_mean_change_from_campaign_shares_is_attributed_to_mix_effect(spark):
    def make_week_views(start: str, short_count: int, long_count: int) -> list[tuple]:
        return [view(start, 10)] * short_count + [
            view(start, 50, campaign_id=2)
        ] * long_count

    views = make_df(
        spark,
        "view_archive",
        make_week_views(SUNDAY, 3, 1) + make_week_views(MONDAY, 1, 3),
    )
    assert_same_rows(
        collect_sorted_rows(
            decompose_mean_change(views, make_campaigns_df(spark, (None, 1), (None, 2)))
        ),
        [
            (date(2024, 4, 1), None, 1, 1, 3, 0.0, 10.0, 20.0),
            (date(2024, 4, 1), None, 2, 3, 1, 0.0, 10.0, 20.0),
        ],
    )


def test_duration_and_mix_effects_sum_to_network_change(spark, awkward_dir):
    by_network = duration_change_breakdown(spark, awkward_dir).groupBy(
        "week_start", "network_id", "network_change"
    )
    totals = by_network.agg(
        F.sum(col("duration_effect") + col("mix_effect")).alias("effects")
    ).collect()
    assert totals and all(
        row.effects == pytest.approx(row.network_change) for row in totals
    )


def test_detects_distribution_shift_with_unchanged_mean(spark):
    before = [
        view(SUNDAY, seconds, campaign_id=campaign)
        for campaign in (1, 2)
        for seconds in (29, 31) * 30
    ]
    after = [view(MONDAY, seconds) for seconds in (1, 59) * 30] + [
        view(MONDAY, 29, campaign_id=2)
    ]
    shifts = detect_distribution_shifts(make_df(spark, "view_archive", before + after))
    assert collect_sorted_rows(
        shifts.select("campaign_id", "distance", "has_shifted")
    ) == [(1, 0.5, True), (2, 0.5, False)]
