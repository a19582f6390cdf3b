"""Predefined corpus queries, each applying one operator to a full table with its production settings.

The data directory contains the ``documents``, ``benchmark``, ``labels``, ``embeddings`` and ``pages`` Parquet tables.
Tokenizer files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    shiftright,
    size,
    transform,
    trim,
)

from viewtally.llm import bpe, tables
from viewtally.llm.boilerplate import drop_boilerplate
from viewtally.llm.decontamination import find_contamination
from viewtally.llm.embedding_dedup import find_near_duplicate_vectors
from viewtally.llm.frames import text_or_empty
from viewtally.llm.merge_replay import Vocabulary
from viewtally.llm.pii import find_pii
from viewtally.llm.quality import grade_documents, train_quality_model
from viewtally.llm.simhash import find_near_duplicate_groups
from viewtally.llm.substring_dedup import remove_repeats
from viewtally.llm.token_store import TokenStore
from viewtally.llm.url_filter import classify_urls, create_rule_table
from viewtally.workspace import make_unique_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0

# The verdict, host and path of each URL rule.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# PII kinds that get their own count column.
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with the fraction of each item's shingles matched."""
    return find_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed."""
    cleaned_df = drop_boilerplate(tables.documents(spark, data_dir), host="source")
    return cleaned_df.select(
        "doc_id",
        "source",
        "text",
        size("dropped_lines").cast("long").alias("n_dropped_lines"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(tables.documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of the top grade, and whether it is accepted."""
    docs_df = tables.documents(spark, data_dir)
    graded_df = grade_documents(
        docs_df,
        train_quality_model(docs_df, tables.ratings(spark, data_dir)),
        tables.CLEAN_GRADE,
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "accepted")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    encoded_df = bpe.encode(
        tables.documents(spark, data_dir),
        read_vocabulary(tokenizer_dir),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_output(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, make_unique_path(spark, "tokens"))
    store.write(
        tables.documents(spark, data_dir),
        _tokenizer_path(tokenizer_dir, TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    n_tokens = shiftright(length("packed_ids"), 2).cast("long").alias("n_tokens")
    return store.read_packed().select(
        "doc_id", "start", n_tokens, crc32("packed_ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings and return each document's total and removed word counts and cleaned-text digest."""
    normalised_text = trim(regexp_replace(text_or_empty(), r"[ \x09-\x0D]+", " "))
    cleaned_df = remove_repeats(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is retained."""
    return find_near_duplicate_vectors(tables.embeddings(spark, data_dir))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    classified_df = classify_urls(
        tables.pages(spark, data_dir), create_rule_table(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def pii_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest for ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary used to encode the corpus."""
    return Vocabulary.read(_tokenizer_path(tokenizer_dir, RANK_FILE))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
