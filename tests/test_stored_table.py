import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparison import read_plain_parquet_rows, collect_sorted_rows
from tests.crashes import crashing_at_rename
from viewtally.sources.stored_table import ChangeId, StoredTable

INITIAL_ROWS = [(1, "a"), (2, "b"), (3, None)]


def make_values_df(spark, values: str):
    return spark.sql(
        f"SELECT number, string(part) AS part FROM VALUES {values} AS rows(number, part)"
    )


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "a table", ["part"])
    table.replace(make_values_df(spark, "(1, 'a'), (2, 'b'), (3, NULL)"))
    return table


@pytest.mark.parametrize("opened_by_name", [10, 0])
def test_special_partition_values_round_trip(spark, table, monkeypatch, opened_by_name):
    monkeypatch.setattr(
        "viewtally.sources.stored_table.MAX_NAMED_PARTITIONS", opened_by_name
    )
    special_df = make_values_df(
        spark, "(1, 'a/b=c'), (2, '100% {x}*'), (3, '007'), (4, NULL)"
    )
    table.replace_partitions(special_df, special_df)
    assert collect_sorted_rows(
        table.read(partitions_of=special_df)
    ) == collect_sorted_rows(special_df)
    assert table.read().count() == 6


def test_replace_partitions_preserves_others_and_can_clear_a_partition(spark, table):
    (partition_a_file,) = table.read(
        partitions_of=make_values_df(spark, "(0, 'a')")
    ).inputFiles()
    table.replace_partitions(
        make_values_df(spark, "(0, 'b'), (0, 'c'), (0, NULL)"),
        make_values_df(spark, "(4, 'b'), (5, 'c')"),
    )
    assert read_plain_parquet_rows(spark, table.path, "number", "part") == [
        (1, "a"),
        (4, "b"),
        (5, "c"),
    ]
    assert partition_a_file in table.read().inputFiles()


def test_append_keeps_existing_files_and_partition_overwrite_replaces_both_writes(
    spark, table
):
    initial_files = set(table.read().inputFiles())
    partition_a_df = make_values_df(spark, "(6, 'a')")
    table.append(make_values_df(spark, "(4, 'a'), (5, 'c')"))
    assert collect_sorted_rows(table.read(partitions_of=partition_a_df)) == [
        (1, "a"),
        (4, "a"),
    ] and initial_files < set(table.read().inputFiles())
    table.replace_partitions(partition_a_df, partition_a_df)
    assert collect_sorted_rows(table.read()) == [
        (2, "b"),
        (3, None),
        (5, "c"),
        (6, "a"),
    ]


def test_replace_partitions_does_not_list_other_partitions(spark, table, tmp_path):
    # This conflicting partition directory makes Spark fail if it lists the whole table.
    (tmp_path / "a table" / "part=b" / "other=1").mkdir()
    (tmp_path / "a table" / "part=b" / "other=1" / "stray").write_text("not Parquet")
    partition_a_df = make_values_df(spark, "(6, 'a')")
    for _ in range(2):
        table.replace_partitions(
            partition_a_df,
            table.read(partitions_of=partition_a_df).union(partition_a_df),
        )
    assert table.read(partitions_of=partition_a_df).count() == 3
    assert len(list((tmp_path / "a table.changes" / "latest").glob("[0-9]*"))) == 1


@pytest.mark.parametrize(
    ("write", "renames", "expected"),
    [
        *[("replace", renames, [(4, "a"), (5, "c")]) for renames in range(4)],
        *[
            ("replace_partitions", renames, [(3, None), (4, "a"), (5, "c")])
            for renames in range(7)
        ],
        *[
            ("append", renames, [*INITIAL_ROWS, (4, "a"), (5, "c")])
            for renames in range(4)
        ],
    ],
)
def test_write_is_applied_exactly_once_after_crash_at_any_rename(
    spark, table, monkeypatch, write, renames, expected
):
    partitions = (
        [make_values_df(spark, "(0, 'a'), (0, 'b'), (0, 'c')")]
        if write == "replace_partitions"
        else []
    )
    write_args = [*partitions, make_values_df(spark, "(4, 'a'), (5, 'c')")]
    with crashing_at_rename(monkeypatch, renames):
        getattr(table, write)(*write_args, change=ChangeId("job"))
    reopened = StoredTable(spark, table.path, ["part"])
    assert collect_sorted_rows(reopened.read()) == (
        expected if renames else INITIAL_ROWS
    )
    getattr(reopened, write)(*write_args, change=ChangeId("job"))
    assert collect_sorted_rows(spark.read.parquet(table.path)) == expected


def test_conflicting_concurrent_write_fails_without_modifying_table(spark, table):
    other_writer = StoredTable(spark, table.path, ["part"])
    with pytest.raises(FileExistsError):
        table.replace(
            make_values_df(spark, "(8, 'a')"),
            verify=lambda _: other_writer.replace(make_values_df(spark, "(9, 'a')")),
        )
    assert collect_sorted_rows(table.read()) == [(9, "a")]


def test_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(
            make_values_df(spark, "(0, 'b')"), make_values_df(spark, "(9, 'a')")
        )
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table):
    failing_df = table.read().withColumn(
        "number", when(col("number") < 3, 0).otherwise(raise_error(lit("lost")))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    table.replace(table.read().filter("number = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b")]


def test_superseded_folders_retain_replaced_rows_and_exclude_in_progress_write(
    spark, table
):
    listed_during_write = []
    table.replace(
        make_values_df(spark, "(7, 'z')"),
        verify=lambda _: listed_during_write.extend(table.superseded_folders()),
    )
    first, second = table.superseded_folders()
    assert (
        listed_during_write == [first]
        and collect_sorted_rows(spark.read.parquet(f"{second}/old")) == INITIAL_ROWS
    )


def test_change_ids_and_notes_persist_until_table_is_replaced(spark, table):
    table.append(
        make_values_df(spark, "(1, 'a')"),
        change=ChangeId("stream", 4),
        notes={"merged": True},
    )
    changes = [
        ChangeId("stream", 3),
        ChangeId("stream", 4),
        ChangeId("stream", 5),
        ChangeId("other"),
    ]
    assert [table.has_applied(change) for change in changes] == [
        True,
        True,
        False,
        False,
    ]
    assert table.notes() == {"merged": True}
    table.replace(make_values_df(spark, "(1, 'a')"))
    assert not table.has_applied(changes[0]) and table.notes() == {}


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        StoredTable(spark, tmp_path).replace(make_values_df(spark, "(1, 'a')"))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
