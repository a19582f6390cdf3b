"""Builders for small tables used in the corpus tests. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_spare key count doc item words lines line site page fingerprint root keeper mask digest anchors holder copies "
    "spans start end offset file node content cells grade draw word blocks depth length"
).split()


def table(spark, rows, **column_types):
    """Build a DataFrame from tuples, with at most three partitions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_documents_df(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed, num_words, vocabulary=100_000):
    """Generate a random word sequence that is unlikely to be produced by any other seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def read_stored_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
