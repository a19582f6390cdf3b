"""DataFrame helpers that work with arbitrary ids, column names and table sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

# Maximum size of a broadcast table. The hash table that Spark builds from it can be twice as large.
BROADCAST_BYTES = 64 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def fits_broadcast(df: DataFrame, row_bytes: Column | int = 64) -> bool:
    """Return whether a materialized DataFrame fits within ``BROADCAST_BYTES``, given ``row_bytes`` per row."""
    return (
        df.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint if it fits within ``BROADCAST_BYTES``.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed keys.
    """
    return broadcast(df) if fits_broadcast(df, row_bytes) else df


def join_lookup_table(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, row_bytes: Column | int = 64
) -> DataFrame:
    """Left join a materialized lookup table that has one row per ``key``, adding its non-key columns.

    The added columns are null for unmatched rows and replace existing columns of the same name. ``row_bytes`` is
    the size of one lookup row.
    """
    struct_name = get_unused_column_name(df)
    lookup_struct = col(struct_name)
    packed_df = broadcast_if_small(lookup_df, row_bytes).select(
        struct("*").alias(struct_name)
    )
    added_columns = {
        column: lookup_struct[column] for column in lookup_df.columns if column != "key"
    }
    return (
        df.join(packed_df, join_key == lookup_struct["key"], "left")
        .withColumns(added_columns)
        .drop(struct_name)
    )


def bounded_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest values of the 64-bit hash ``hash_col``.

    Rows are pre-filtered by hash as they are read, so only about twice ``max_rows`` end up in a single task.
    """
    fraction = 2 * max_rows / max(df.count(), 2 * max_rows)
    return (
        df.filter(hash_col <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_col)
        .limit(max_rows)
    )
