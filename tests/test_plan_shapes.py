"""Check physical plans for performance problems that small datasets would not reveal."""

import re

import pytest

from viewtally.plans.catalog import QUERIES
from viewtally.session import session_settings

LAZY_MODULES = ("attention", "data_quality", "estimates", "topic_watch", "traffic")


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query_name: str) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[query_name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(LAZY_MODULES)
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, plan_of, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["minute_report", "enriched_views", "unmatched_views", "arrival_lag_percentiles"],
)
def test_messages_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_minute_report_reads_only_payload_and_aggregates_before_join(plan_of):
    plan = plan_of("minute_report")
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert re.search(
        r"BroadcastHashJoin.*\n.*HashAggregate.*\n.*Exchange.*\n.*partial_count", plan
    )


def test_offset_gaps_prunes_payload_column(plan_of):
    assert "msg_value" not in plan_of("offset_gaps")


def test_archive_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("campaign_flights")
    assert "PushedFilters: [IsNotNull(start_timestamp), IsNotNull(campaign_id)]" in plan
    assert "ReadSchema: struct<start_timestamp:timestamp,campaign_id:int>" in plan
