"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "view_log",
    "view_lines",
    "view_archive",
    "campaigns",
    "campaign_updates",
    "campaign_files",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted rows, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*columns, strict=True))


def read_plain_parquet_rows(spark, path, *columns: str) -> list[tuple]:
    """Read a Parquet directory as an external consumer would, asserting that Spark and DuckDB return the same rows."""
    with duckdb.connect() as connection:
        duckdb_result = pa.table(
            connection.sql(f"SELECT {', '.join(columns)} FROM '{path}/**/*.parquet'")
        )
    rows = collect_sorted_rows(spark.read.parquet(str(path)).select(*columns))
    assert rows == collect_sorted_rows(duckdb_result)
    return rows


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot change which rows are compared."""

    def sort_key(row):
        cells = [(isinstance(value, float), value is not None, value) for value in row]
        return [cell[:2] if cell[0] else cell for cell in cells], [
            cell for cell in cells if cell[0]
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected) -> None:
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, sql: str, data_dir: str, min_rows: int = 0) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows >= min_rows
    assert result.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))


def _to_naive_utc(value):
    return (
        (value - value.utcoffset()).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
