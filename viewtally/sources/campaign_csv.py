"""Read and write the campaign list as CSV."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtally.operators.campaigns import parse_campaign_files, cast_campaign_ids
from viewtally.schemas import CAMPAIGN_FIELDS
from viewtally.workspace import make_unique_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_campaign_csv(spark: SparkSession, path: str, *extra_columns: str) -> DataFrame:
    """Read typed campaigns from a CSV file or a directory of files that share a header.

    Columns are resolved by header name, because an explicit schema would be applied by position.
    ``extra_columns`` are included as strings. Only ``campaign_name`` is optional.
    """
    # Use a nullValue that never occurs in the data to distinguish a quoted empty name from a missing one.
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(str(path))
    header = [name.strip().lower() for name in raw_df.columns]
    if missing_columns := {"network_id", "campaign_id", *extra_columns} - set(header):
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")

    def resolve_column(name: str) -> Column:
        return (
            col(f"cell_{header.index(name)}")
            if name in header
            else lit(None).cast("string")
        )

    indexed_df = raw_df.toDF(*[f"cell_{index}" for index in range(len(header))])
    return cast_campaign_ids(
        indexed_df.select(
            *[
                resolve_column(name).alias(name)
                for name in (*CAMPAIGN_FIELDS, *extra_columns)
            ]
        )
    )


def export_campaign_csv(campaigns: DataFrame, output_dir: str | None = None) -> str:
    """Write campaigns as CSV with a header to a new directory and return its path. Names are preserved exactly."""
    output_dir = str(
        output_dir or make_unique_path(campaigns.sparkSession, "campaigns")
    )
    campaigns.hint("rebalance").write.options(**_CSV_OPTIONS).csv(output_dir)
    return output_dir


def read_campaign_files(spark: SparkSession, path: str) -> DataFrame:
    """Read typed campaigns from a directory of CSV files whose headers may differ."""
    files_df = spark.read.text(str(path), wholetext=True)
    return parse_campaign_files(
        files_df.select(col("_metadata.file_name"), col("value").alias("file_text"))
    )
