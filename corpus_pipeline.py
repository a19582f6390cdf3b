"""Five-stage pipeline that turns raw documents into the token ids of a training corpus.

Each stage consumes the output of the previous one. Results are written as Parquet to the shared directory and read
back, so losing an executor recomputes at most part of one stage. Every stage processes text without truncation,
accepts nulls in any column, returns no rows for empty input, and ignores columns outside the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from viewtally.llm import bpe, tables
from viewtally.llm.boilerplate import drop_boilerplate
from viewtally.llm.decontamination import drop_contaminated
from viewtally.llm.quality import grade_documents, train_quality_model
from viewtally.llm.queries import read_vocabulary
from viewtally.llm.simhash import drop_near_duplicates
from viewtally.workspace import staged

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out likely junk or toxic documents using a classifier trained on the rated documents in ``sf_dir``.

    Null, empty and blank texts are dropped. Duplicate rows and documents exactly 50% likely to be clean are kept.
    """
    model = train_quality_model(
        tables.documents(spark, sf_dir), tables.ratings(spark, sf_dir)
    )
    return (
        grade_documents(docs, model, tables.CLEAN_GRADE)
        .filter("accepted")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a document's source and recompute ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, and a text containing only boilerplate becomes empty. Null sources are grouped
    together, each duplicate row counts as a page, and a line exactly at the boilerplate ratio threshold is kept.
    """
    cleaned = drop_boilerplate(docs.select(*DOCUMENT_COLUMNS), host="source")
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping one row with the lowest id per cluster.

    Null and empty texts form one cluster. Duplicate rows collapse to one, and null ids rank last within a cluster.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    A match needs at least 80% of an item's shingles. Null and empty texts are kept; duplicate rows are treated alike.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), tables.benchmark(spark, sf_dir)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to its text).

    Null and empty texts produce no tokens, and every duplicate row is encoded.
    """
    encoded = bpe.encode(
        docs.select(*DOCUMENT_COLUMNS), read_vocabulary(), round_trip=True
    )
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        n_tokens,
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
