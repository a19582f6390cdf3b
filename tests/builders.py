"""Builders for small test inputs. All ids, names and payloads are synthetic."""

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ABSENT = object()

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    "view_log": {
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_timestamp": _TIMESTAMP_TYPE,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "view_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "view_archive": {
        "view_id": pa.string(),
        "start_timestamp": _TIMESTAMP_TYPE,
        "end_timestamp": _TIMESTAMP_TYPE,
        "banner_id": pa.int64(),
        "campaign_id": pa.int32(),
        "network_id": pa.int32(),
    },
    "campaigns": {
        "network_id": pa.string(),
        "campaign_id": pa.string(),
        "campaign_name": pa.string(),
    },
    "campaign_updates": {
        "update_id": pa.int64(),
        "changed_at": _TIMESTAMP_TYPE,
        "campaign_id": pa.int32(),
        "network_id": pa.int32(),
        "campaign_name": pa.string(),
        "is_removed": pa.bool_(),
    },
    "campaign_files": {"file_name": pa.string(), "file_text": pa.string()},
}


def utc_datetime(time: str | datetime) -> datetime:
    """Return a naive UTC datetime. The date defaults to 2024-04-01 if only a time of day is given."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"2024-04-01 {time}")


def view(
    start="00:00:05", seconds=10, view_id="v", banner_id=7, campaign_id=1, network_id=21
) -> tuple:
    """Build a typed ``view_archive`` row."""
    return (
        view_id,
        utc_datetime(start),
        utc_datetime(start) + timedelta(seconds=seconds),
        banner_id,
        campaign_id,
        network_id,
    )


def record(start="00:00:05", seconds=10, **changes) -> str:
    """Build a view's JSON payload. ``changes`` can set a field to any value, or to ``ABSENT`` to omit it."""
    fields = (
        dict(zip(SCHEMAS["view_archive"], view(start, seconds), strict=True)) | changes
    )
    present_fields = {
        name: value for name, value in fields.items() if value is not ABSENT
    }
    return json.dumps(present_fields, default=datetime.isoformat)


def make_topic_rows(*messages: tuple, first_offset: int = 0) -> list[tuple]:
    """Build ``view_log`` rows from (arrival time, payload) pairs."""
    return [
        (
            0,
            offset,
            utc_datetime(arrival),
            None,
            payload.encode() if isinstance(payload, str) else payload,
        )
        for offset, (arrival, payload) in enumerate(messages, first_offset)
    ]


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name: str, rows):
    """Build a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_campaigns_df(spark, *id_pairs: tuple):
    """Build a typed campaigns DataFrame from (network_id, campaign_id) pairs."""
    schema = pa.schema(
        {
            "network_id": pa.int32(),
            "campaign_id": pa.int32(),
            "campaign_name": pa.string(),
        }
    )
    rows = [
        {"network_id": network_id, "campaign_id": campaign_id}
        for network_id, campaign_id in id_pairs
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def append_rows(data_dir, table_name: str, rows) -> None:
    """Add a Parquet file to a table atomically, as a streaming file source requires."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f"_{uuid.uuid4().hex}"
    pq.write_table(make_arrow_table(table_name, rows), temp_file)
    temp_file.rename(table_dir / f"part{temp_file.name}.parquet")


def write_tables(data_dir, **tables) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are empty; larger ones span two files."""
    for table_name in SCHEMAS:
        rows = list(tables.get(table_name, ()))
        for part in (rows[::2], rows[1::2]) if len(rows) > 50 else (rows,):
            append_rows(data_dir, table_name, part)
    return str(data_dir)
