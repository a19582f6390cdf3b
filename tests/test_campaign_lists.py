import pytest

from tests.awkward_tables import RAW_CAMPAIGN_ROWS, CAMPAIGN_FILES
from tests.builders import utc_datetime, make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from viewtally.operators.campaign_edits import apply_edits, build_network_history
from viewtally.operators.campaigns import cast_campaign_ids
from viewtally.sources import tables
from viewtally.sources.campaign_csv import (
    export_campaign_csv,
    read_campaign_csv,
    read_campaign_files,
)


def test_id_cast_accepts_only_ascii_int32_after_trimming(spark):
    valid_ids = {"02": 2, " +7\t": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid_ids = dict.fromkeys(
        ["", "2147483648", "7.0", "1e3", "1 2", "--1", "٣", "tbd"]
    )
    expected = valid_ids | invalid_ids
    typed_df = cast_campaign_ids(
        make_df(spark, "campaigns", [(raw, raw, raw) for raw in expected])
    )
    assert_same_rows(
        collect_sorted_rows(typed_df),
        [(parsed, parsed, raw) for raw, parsed in expected.items()],
    )


@pytest.mark.parametrize(
    "text",
    [
        'network_id,campaign_id,campaign_name\n3,60,"Sale, ""big"""\n',
        '\ufeffCampaign_ID, campaign_name ,note,NETWORK_ID\r\n060,"Sale, ""big""",x,3\r\n\r\n',
        'network_id,campaign_id,campaign_name\r\n3,60,"Sale, ""big"""\r\n',
    ],
)
def test_csv_columns_are_resolved_by_header_name(spark, tmp_path, text):
    (tmp_path / "list.csv").write_bytes(text.encode())
    assert collect_sorted_rows(read_campaign_csv(spark, tmp_path / "list.csv")) == [
        (3, 60, 'Sale, "big"')
    ]


def test_csv_with_missing_id_column_is_rejected(spark, tmp_path):
    (tmp_path / "list.csv").write_text("campaign_id,campaign_name\n1,Spring\n")
    with pytest.raises(ValueError, match="network_id"):
        read_campaign_csv(spark, tmp_path / "list.csv")


def test_campaign_list_round_trips_through_csv(spark):
    raw_df = make_df(spark, "campaigns", RAW_CAMPAIGN_ROWS)
    assert collect_sorted_rows(
        read_campaign_csv(spark, export_campaign_csv(raw_df))
    ) == collect_sorted_rows(cast_campaign_ids(raw_df))


def test_each_csv_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    for name, text in CAMPAIGN_FILES:
        (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        collect_sorted_rows(read_campaign_files(spark, tmp_path)),
        [
            *[("plain.csv", 1, 10, 'a, "b"', True)] * 2,
            ("plain.csv", 2, None, None, False),
            ("plain.csv", None, None, None, False),
            ("plain.csv", 3, None, None, False),
            ("turned.csv", 2, 7, " é ", True),
            ("no_name.csv", 1, None, None, False),
            ("no_name.csv", 1, -5, None, True),
        ],
    )


def test_apply_edits_is_idempotent(spark, awkward_dir):
    edits = tables.campaign_edits(spark, awkward_dir)
    edited_df = apply_edits(tables.campaigns(spark, awkward_dir), edits)
    assert collect_sorted_rows(
        apply_edits(read_campaign_csv(spark, export_campaign_csv(edited_df)), edits)
    ) == collect_sorted_rows(edited_df)


def test_validity_period_starts_only_on_network_change_or_reinsert(spark):
    edits = [
        (1, utc_datetime("01:00"), 1, None, "first", False),
        (2, utc_datetime("02:00"), 1, None, "renamed", False),
        (4, utc_datetime("03:00"), 1, 21, "moved", False),
        (3, utc_datetime("03:00"), 1, 34, "overruled", False),
        (5, utc_datetime("04:00"), 1, 21, None, True),
        (6, utc_datetime("05:00"), 1, 47, None, True),
        (7, utc_datetime("06:00"), 1, 47, "back", False),
        (8, utc_datetime("01:00"), 2, 21, None, True),
    ]
    assert collect_sorted_rows(
        build_network_history(make_df(spark, "campaign_updates", edits))
    ) == [
        (1, None, utc_datetime("01:00"), utc_datetime("03:00")),
        (1, 21, utc_datetime("03:00"), utc_datetime("04:00")),
        (1, 47, utc_datetime("06:00"), None),
    ]
