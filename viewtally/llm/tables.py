"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from viewtally.sources.folders import read_parquet

JUNK_GRADE, TOXIC_GRADE, CLEAN_GRADE = 0, 1, 2

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents. ``source`` is the site that a document came from."""
    return read_parquet(spark, f"{data_dir}/documents.parquet", DOCUMENT_SCHEMA)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, which must not leak into the training data."""
    return read_parquet(
        spark, f"{data_dir}/benchmark.parquet", "item_id long, text string"
    )


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as one ``grade``: junk, high quality but toxic, or clean. Null if a required flag is missing."""
    labels = read_parquet(
        spark, f"{data_dir}/labels.parquet", "doc_id long, quality int, toxic int"
    )
    quality, toxic = col("quality"), col("toxic")
    toxicity_grade = when(toxic == 1, TOXIC_GRADE).when(toxic == 0, CLEAN_GRADE)
    return labels.select(
        "doc_id",
        when(quality == 0, JUNK_GRADE)
        .when(quality == 1, toxicity_grade)
        .alias("grade"),
    )


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id``, ``embedding`` and ``label``. Vectors may be stored in single or double precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return read_parquet(
        spark, f"{data_dir}/pages.parquet", "page_id long, url string, html string"
    )
