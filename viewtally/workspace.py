"""Manage the shared checkpoint directory, where intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from viewtally.session import is_local
from viewtally.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without one gets a folder until it exits."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="viewtally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_aggregate(aggregate_df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to avoid recomputing it in plans that reuse it or iterate."""
    get_checkpoint_dir(aggregate_df.sparkSession)
    return aggregate_df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    This enables column pruning downstream and gives Spark accurate size statistics, so a join with
    the views can broadcast a small DataFrame without shuffling the views first.
    """
    return _read_back_parquet(df, make_unique_path(df.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``staged`` whose Parquet files are deleted when the context exits.

    The job must write its output before leaving the context.
    """
    with Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder() as staging_dir:
        yield lambda df: _read_back_parquet(df, f"{staging_dir}/{uuid.uuid4().hex}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker, unlike ``createDataFrame([])``."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def _read_back_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
