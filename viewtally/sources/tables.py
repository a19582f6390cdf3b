"""Readers for the Parquet tables in a data directory. Each table may be a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from viewtally import schemas
from viewtally.operators.campaigns import cast_campaign_ids
from viewtally.operators.records import accepted
from viewtally.sources.folders import read_parquet
from viewtally.sources.topics import StoredTopic


def messages(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Read the stored topic: partition, offset, arrival time, key, and the payload in ``value``."""
    return StoredTopic(f"{data_dir}/view_log.parquet").read(spark, streaming)


def topic_views(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the valid views from the stored topic."""
    return accepted(messages(spark, data_dir, streaming))


def log_lines(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    """Read the producer logs: ``file_name``, ``line_no``, and the line text in ``value``."""
    lines_df = read_parquet(
        spark, f"{data_dir}/view_lines.parquet", schemas.LINE_SCHEMA, streaming
    )
    return lines_df.withColumnRenamed("line_text", "value")


def logged_views(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the valid views from the producer logs."""
    return accepted(log_lines(spark, data_dir, streaming))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical views. They are typed but not validated, so any column may be null."""
    return read_parquet(spark, f"{data_dir}/view_archive.parquet", schemas.VIEW_SCHEMA)


def campaign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw campaign list, with all columns as strings."""
    return read_parquet(
        spark, f"{data_dir}/campaigns.parquet", schemas.RAW_CAMPAIGN_SCHEMA
    )


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaign list with its IDs cast to integers."""
    return cast_campaign_ids(campaign_cells(spark, data_dir))


def campaign_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log of edits not yet applied to the campaign list."""
    return read_parquet(
        spark, f"{data_dir}/campaign_updates.parquet", schemas.CAMPAIGN_EDIT_SCHEMA
    )


def campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the submitted campaign CSV files, one row per file."""
    return read_parquet(
        spark, f"{data_dir}/campaign_files.parquet", schemas.CAMPAIGN_FILE_SCHEMA
    )
