from tests.builders import utc_datetime, make_df, view
from tests.comparison import collect_sorted_rows
from viewtally.operators.calendar_reports import detect_traffic_drops
from viewtally.sources import tables


def test_single_future_dated_view_does_not_affect_alerts(spark, large_sample_dir):
    views = tables.archive(spark, large_sample_dir)
    future_view = make_df(spark, "view_archive", [view("2031-01-01")])
    assert (
        collect_sorted_rows(detect_traffic_drops(views.union(future_view)))
        == collect_sorted_rows(detect_traffic_drops(views))
        != []
    )


def test_total_outage_is_detected_once_cutoff_reaches_end_of_hour(spark):
    views = make_df(spark, "view_archive", [view("2024-03-01 12:00")] * 10)
    assert (
        collect_sorted_rows(detect_traffic_drops(views, until="2024-03-02 12:59")) == []
    )
    assert collect_sorted_rows(
        detect_traffic_drops(views, until="2024-03-02 13:00")
    ) == [(21, utc_datetime("2024-03-02 12:00"), 0, 10.0)]
