"""Run vectorized Arrow code in Spark tasks, on blocks of rows sized independently of the session config.

Block size is measured on the first column or struct field: roughly ``block_size`` bytes, list elements or, for
integers, the sum of the values. Arrow batches are held in both the JVM and the Python worker, so a batch byte
limit is set on the session if it doesn't already have one.
"""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import viewtally
from viewtally.llm.arrays import split_by_size
from viewtally.llm.frames import get_unused_column_name
from viewtally.sources.folders import Folder
from viewtally.workspace import get_checkpoint_dir

BLOCK_SIZE = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Output columns of a compute function, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to blocks of ``source``.

    Only ``source`` is sent to the Python worker; all other columns stay in the JVM.
    """
    fields = _prepare_arrow_map(rows, schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_memory_release(batches):
            for block in _block_slices(batch, block_size):
                yield _to_record_batch(compute(batch[block]), fields).to_struct_array()

    tmp_col = get_unused_column_name(rows)
    return (
        rows.withColumn(tmp_col, compute_udf(source))
        .withColumns({n: col(tmp_col)[n] for n in fields.names})
        .drop(tmp_col)
    )


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[list[pa.Array]]], Iterable[Columns]],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``compute`` to each partition's blocks, producing any number of rows with the given ``schema``."""
    fields = _prepare_arrow_map(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = _iter_with_memory_release(batches)
        blocks = (
            batch[block].columns
            for batch in batches
            for block in _block_slices(batch.column(0), block_size)
        )
        return (_to_record_batch(columns, fields) for columns in compute(blocks))

    return rows.mapInArrow(process_partition, schema)


def map_blocks(
    rows: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like ``map_partitions``, but call ``compute`` once per block with the block's columns as arguments."""
    return map_partitions(
        rows, lambda blocks: (compute(*block) for block in blocks), schema, block_size
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to rows of ``schema``. Each group is loaded into memory, so the caller must bound its size."""
    fields = _prepare_arrow_map(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), fields)])

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def _prepare_arrow_map(rows: DataFrame, schema: str) -> pa.Schema:
    spark = rows.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so that they don't need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(viewtally.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    checkpoint_dir = get_checkpoint_dir(spark)
    archive_name = f"viewtally-{uuid.uuid4().hex}.zip"
    Folder(spark, checkpoint_dir).publish_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{checkpoint_dir}/{archive_name}")
    _contexts_with_library.add(spark.sparkContext)


def _iter_with_memory_release(batches: Iterable) -> Iterator:
    """Release unused memory to the OS after each batch. Otherwise a reused worker retains each step's peak memory."""
    for batch in batches:
        yield batch
        # NumPy allocates from the system memory pool.
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()


def _block_slices(values: pa.Array, block_size: int) -> list[slice]:
    if pa.types.is_struct(values.type):
        values = values.field(0)
    if pa.types.is_list(values.type):
        values = pc.list_value_length(values)
    elif not pa.types.is_integer(values.type):
        values = pc.binary_length(values)
    return split_by_size(values.fill_null(0).to_numpy(), block_size)


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
