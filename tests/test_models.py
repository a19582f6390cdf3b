"""Tests for model accuracy on held-out data and for data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import utc_datetime, make_campaigns_df, make_df, view, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from viewtally.functions.times import timestamp_literal
from viewtally.models import dayparts, forecast, robots
from viewtally.operators.calendar_reports import daily_human_traffic
from viewtally.plans import modelling
from viewtally.plans.shared_sql import ARCHIVE_CTE, CAMPAIGNS_CTE, attributed_views_sql
from viewtally.sources import tables

TRAIN_CUTOFF = utc_datetime(modelling.TRAIN_UNTIL)


def load_started_views(data_dir: str) -> pd.DataFrame:
    return run_sql(f"WITH {ARCHIVE_CTE} FROM started", data_dir).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("tables_fixture", ["sample_dir", "large_sample_dir"])
def test_duration_model_beats_campaign_mean_baseline(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    valid_pdf = (
        load_started_views(data_dir)
        .dropna(subset=["campaign_id", "banner_id"])
        .query("1 <= duration <= 600")
    )
    train_pdf = valid_pdf[valid_pdf.start_timestamp < TRAIN_CUTOFF]
    train_log_duration = np.log(train_pdf.duration)

    scored_pdf = to_pandas(modelling.view_duration_model(spark, data_dir))
    actual_log_duration = np.log(scored_pdf.view_duration)
    baseline = scored_pdf.campaign_id.map(
        train_log_duration.groupby(train_pdf.campaign_id).mean()
    ).fillna(train_log_duration.mean())
    assert len(scored_pdf) == len(valid_pdf) - len(train_pdf)
    assert np.linalg.norm(
        np.log(scored_pdf.predicted_duration) - actual_log_duration
    ) < 0.97 * np.linalg.norm(baseline - actual_log_duration)


def test_duration_predictions_are_in_range_without_target_leakage(spark, tmp_path):
    train_rows = [view("2024-03-20", 600)] * 30 + [
        view("2024-03-21", 1, campaign_id=2),
        (None,) * 6,
    ]
    predictions = []
    for seconds in (1, 600):
        holdout_rows = [
            view(TRAIN_CUTOFF, seconds),
            view("9000-01-01", seconds, view_id=None, campaign_id=3, banner_id=8),
        ]
        data_dir = write_tables(
            tmp_path / str(seconds), view_archive=train_rows + holdout_rows
        )
        scored_df = modelling.view_duration_model(spark, data_dir)
        predictions.append(
            collect_sorted_rows(scored_df.select("campaign_id", "predicted_duration"))
        )
    assert_same_rows(*predictions)
    assert [1 <= seconds <= 600 for _, seconds in predictions[0]] == [True, True]


def test_duration_model_returns_no_rows_without_training_data(spark, tmp_path):
    assert modelling.view_duration_model(
        spark, write_tables(tmp_path, view_archive=[view(TRAIN_CUTOFF)])
    ).isEmpty()


@pytest.mark.parametrize(
    "tables_fixture", ["awkward_dir", "sample_dir", "large_sample_dir"]
)
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables_fixture):
    data_dir = request.getfixturevalue(tables_fixture)
    views_pdf = load_started_views(data_dir).dropna(subset="network_id")
    counts = (
        views_pdf.groupby(
            [views_pdf.network_id, views_pdf.start_timestamp.dt.floor("h")]
        )
        .size()
        .to_dict()
    )
    expected = [
        (
            int(network_id),
            hour,
            counts.get((network_id, hour), 0),
            counts.get((network_id, hour - timedelta(weeks=1)), 0),
        )
        for network_id in views_pdf[
            views_pdf.start_timestamp < TRAIN_CUTOFF
        ].network_id.unique()
        for hour in pd.date_range(TRAIN_CUTOFF, periods=168, freq="h")
    ]

    forecast_rows = collect_sorted_rows(
        modelling.network_traffic_forecast(spark, data_dir)
    )
    assert_same_rows([row[:4] for row in forecast_rows], expected)
    actual, baseline, predicted = np.array([row[2:] for row in forecast_rows]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert abs(predicted - actual).mean() < abs(baseline - actual).mean()


def test_forecast_ignores_data_after_training_cutoff(spark, awkward_dir):
    views_df = tables.archive(spark, awkward_dir)
    train_df = views_df.where(col("start_timestamp") < timestamp_literal(TRAIN_CUTOFF))
    assert_same_rows(
        *[
            collect_sorted_rows(
                forecast.forecast_week(df, TRAIN_CUTOFF).drop("actual_count")
            )
            for df in (views_df, train_df)
        ]
    )


def test_forecast_weights_include_old_views_and_empty_hours(spark):
    # The week before last is empty, so the backtest has no reason to blend in last week's raw counts.
    hours = np.arange(-40 * 168, 0)
    has_view = (hours >= -168) | (hours == hours[0])
    weights = 2 ** (hours / (4 * 168))
    views_df = make_df(
        spark,
        "view_archive",
        [view(TRAIN_CUTOFF + timedelta(hours=int(hour))) for hour in hours[has_view]],
    )

    def compute_seasonal_factor(mask):
        return np.average(has_view[mask], weights=weights[mask]) / np.average(
            has_view, weights=weights
        )

    expected = [
        compute_seasonal_factor(hours % 24 == hour % 24)
        * compute_seasonal_factor(hours % 168 // 24 == hour // 24)
        for hour in range(168)
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(forecast.forecast_week(views_df, TRAIN_CUTOFF))
    ] == pytest.approx(expected, rel=1e-9)


def test_forecast_covers_full_week_for_networks_with_sparse_history(spark):
    start_by_network = {
        1: "2024-03-24 23:59:59",
        2: "2023-01-01",
        3: TRAIN_CUTOFF,
        4: "0001-01-01",
    }
    views_df = make_df(
        spark,
        "view_archive",
        [
            view(start, network_id=network_id)
            for network_id, start in start_by_network.items()
        ],
    )
    forecast_pdf = to_pandas(forecast.forecast_week(views_df, TRAIN_CUTOFF))
    assert forecast_pdf.network_id.value_counts().to_dict() == {1: 168, 2: 168, 4: 168}
    assert forecast_pdf.forecast_count.between(0, 1).all()


@pytest.mark.parametrize("tables_fixture", ["awkward_dir", "sample_dir"])
def test_daypart_clustering_converges_and_reduces_variance(
    spark, request, tables_fixture
):
    data_dir = request.getfixturevalue(tables_fixture)
    views_pdf = load_started_views(data_dir)
    counts = pd.crosstab(views_pdf.campaign_id, views_pdf.start_timestamp.dt.hour).loc[
        lambda pdf: pdf.sum(axis=1) >= 10
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters_pdf = (
        to_pandas(modelling.campaign_daypart_clusters(spark, data_dir))
        .set_index("campaign_id")
        .sort_index()
    )
    assert clusters_pdf.view_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    centroids = profiles.groupby(clusters_pdf.cluster_id.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(clusters_pdf)), clusters_pdf.cluster_id
    ]
    assert np.allclose(
        assigned_distances, clusters_pdf.centre_distance, atol=1e-3
    ) and np.allclose(assigned_distances, distances.min(axis=1), atol=1e-3)
    assert (assigned_distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clusters_are_stable_across_seeds(spark, large_sample_dir):
    views_df = tables.archive(spark, large_sample_dir)
    first_run, second_run = (
        collect_sorted_rows(
            dayparts.cluster_by_daypart(views_df, seed=seed).drop("centre_distance")
        )
        for seed in (1, 4)
    )
    assert first_run == second_run


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    views = (
        [view("20:00")] * 10
        + [view("20:30", campaign_id=2)] * 30
        + [view("08:00", campaign_id=3)] * 10
    )
    clusters_df = dayparts.cluster_by_daypart(
        make_df(spark, "view_archive", views + [view("12:00", campaign_id=4)] * 9)
    )
    assert collect_sorted_rows(clusters_df) == [
        (1, 10, 1, 0.0),
        (2, 30, 1, 0.0),
        (3, 10, 0, 0.0),
    ]


def make_synthetic_traffic(
    label: str, campaign_id: int, start_time: str, minutes: int, count: int
) -> list[tuple]:
    """Generate views with the ground-truth label in `view_id`, which the robot model never reads."""
    rng = random.Random(f"{label}{campaign_id}{start_time}")
    log_median = 5 if label == "fan" else 3
    return [
        view(
            utc_datetime(start_time) + timedelta(seconds=rng.randrange(minutes * 60)),
            (
                rng.choice([1, 2])
                if label == "robot"
                else round(rng.lognormvariate(log_median, 0.8))
            ),
            view_id=label,
            campaign_id=campaign_id,
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def people():
    baseline_traffic = [
        make_synthetic_traffic("person", campaign_id, "2024-03-04", 14 * 24 * 60, 4000)
        for campaign_id in (1, 2, 3)
    ]
    surge_traffic = make_synthetic_traffic("surge", 3, "2024-03-09 20:00", 20, 300)
    return [
        *sum(baseline_traffic, surge_traffic),
        (None,) * 6,
        ("unfinished", utc_datetime("2024-03-06 03:05"), None, 7, 1, 21),
    ]


def compute_robot_rates(spark, rows) -> dict:
    views_df = make_df(spark, "view_archive", rows)
    scored_pdf = to_pandas(robots.fit(views_df).score(views_df))
    assert (
        len(scored_pdf) == len(rows)
        and scored_pdf.robot_probability.between(0, 1).all()
    )
    return scored_pdf.groupby("view_id").is_robot.mean().to_dict()


def test_distinguishes_robots_from_humans_and_organic_surge(spark, people):
    attacks = [
        (1, "2024-03-06 03:00", 20, 400),
        (2, "2024-03-12 15:02", 5, 60),
        (1, "2024-03-15 11:00", 10, 90),
    ]
    robot_rates = compute_robot_rates(
        spark,
        sum((make_synthetic_traffic("robot", *attack) for attack in attacks), people),
    )
    assert (
        robot_rates["robot"] > 0.98
        and robot_rates["person"] < 0.001
        and robot_rates["surge"] < 0.02
    )
    assert robot_rates["unfinished"] == 0


def test_bursty_human_traffic_is_not_flagged(spark):
    sparse_views = [
        row
        for campaign_id in range(20)
        for row in make_synthetic_traffic(
            "person", campaign_id, "2024-03-04", 20_000, 50
        )
    ]
    robot_rates = compute_robot_rates(
        spark,
        sparse_views * 12
        + make_synthetic_traffic("robot", 1, "2024-03-06 03:00", 20, 400),
    )
    assert robot_rates["robot"] > 0.98 and robot_rates["person"] < 0.001


@pytest.mark.parametrize("attackers", [0, 400])
def test_new_campaigns_with_long_views_are_not_flagged(spark, people, attackers):
    launches = [
        (4, "2024-03-10", 24 * 60, 1500),
        (5, "2024-03-10", 24 * 60, 60),
        (5, "2024-03-11 09:00", 60, 1500),
    ]
    long_views = [
        row for launch in launches for row in make_synthetic_traffic("fan", *launch)
    ]
    robot_rates = compute_robot_rates(
        spark,
        people
        + long_views
        + make_synthetic_traffic("robot", 1, "2024-03-06 03:00", 20, attackers),
    )
    assert robot_rates["fan"] < 0.01 and robot_rates.get("robot", 1) > 0.98


def test_detects_attack_on_single_day_campaign(spark, people):
    long_views = make_synthetic_traffic("fan", 4, "2024-03-10", 24 * 60, 1500)
    robot_rates = compute_robot_rates(
        spark,
        people
        + long_views
        + make_synthetic_traffic("robot", 4, "2024-03-10 03:00", 20, 400),
    )
    assert robot_rates["fan"] < 0.01 and robot_rates["robot"] > 0.98


def test_false_positive_rate_is_low_without_robots(spark, people):
    assert max(compute_robot_rates(spark, people).values()) < 0.02


def test_robots_are_counted_separately_and_excluded_from_mean_duration(spark):
    human_views = [
        view(seconds=10),
        view(seconds=30),
        ("unfinished", utc_datetime("00:00"), None, 7, 1, 21),
        (None,) * 6,
    ]
    robot_views = [
        view(seconds=1, view_id="robot", campaign_id=campaign_id)
        for campaign_id in (1, 2, 404)
    ]
    scored_df = make_df(spark, "view_archive", human_views + robot_views).withColumn(
        "is_robot", col("view_id").eqNullSafe("robot")
    )
    report_df = daily_human_traffic(
        scored_df, make_campaigns_df(spark, (21, 1), (None, 2), (None, 2))
    )
    view_date = utc_datetime("00:00").date()
    assert collect_sorted_rows(report_df) == [
        (view_date, None, 2, 0, 2, None),
        (view_date, 21, 1, 3, 1, 20.0),
    ]


def test_human_and_robot_counts_sum_to_daily_totals(spark, sample_dir):
    report_df = modelling.human_traffic_report(spark, sample_dir)
    counts_df = report_df.select(
        "view_date",
        "network_id",
        "campaign_id",
        col("human_count") + col("robot_count"),
    )
    sql = f"WITH {ARCHIVE_CTE}, {CAMPAIGNS_CTE} SELECT view_date, network_id, campaign_id, count(*) FROM {attributed_views_sql('started')}"
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        run_sql(f"{sql} GROUP BY ALL", sample_dir)
    )
