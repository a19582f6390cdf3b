"""Benchmark decontamination by size-partitioned MinHash containment search, using only Spark SQL functions.

An item of 10 shingles inside a document of 20,000 has a Jaccard similarity of 0.0005, so fixed-length signatures
would almost never collide. As in LSH Ensemble (Zhu et al., VLDB 2016), the indexed sets are therefore
partitioned by size and each partition is tuned from its upper bound. Signatures are bottom-k MinHash
sketches (Broder, 1997), which lets the tuning rule out false negatives:

* A matching document may be missing up to ``n - ceil(t * n)`` of an item's n shingles. A partition's sketch length
  is that limit at its upper bound plus ``EXTRA_MINHASHES``, so a true match always shares the remaining minhashes.
* A document's sketch holds all its hashes up to the largest minhash in the partitions whose items it is long enough
  to contain. The sketch therefore grows with the document instead of becoming sparser.
* The guarantee holds for any subset of an item's shingles. Boilerplate shingles shared by many items, such as a
  question template, are therefore ranked last and included in a sketch only if they alone could produce a match.
  Otherwise every document containing such a shingle would join with every item containing it.

Documents that share enough minhashes with an item are then verified by exact comparison of the shingle text.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.llm.frames import (
    broadcast_if_small,
    row_key,
    get_unused_column_name,
    text_or_empty,
)
from viewtally.workspace import staged

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
EXTRA_MINHASHES = 3
# Shingles found in more items than this are treated as boilerplate. The value does not affect the result.
MAX_ITEMS_PER_SHINGLE = 8


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs where the document has at least ``min_containment`` of the item's shingles.

    The output also includes ``item_shingles``, ``shared_shingles`` and their ratio, ``containment``. Words are
    lowercased runs of letters and digits. An item shorter than a shingle must appear in full.

    Null and empty texts never match, and long texts are not truncated. Null ids are reported as null. Rows with the
    same id and text are deduplicated; rows that share only an id are evaluated separately. The threshold is
    inclusive. Empty input produces no pairs, and other columns are ignored.
    """
    matches_df = _find_matches(docs_df, benchmark_df, shingle_words, min_containment)
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    return matches_df.select(
        "doc.doc_id", "item.item_id", "item_shingles", "shared_shingles", containment
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` matches to a benchmark item, preserving all columns."""
    key_name = get_unused_column_name(docs_df)
    contaminated_df = staged(
        _find_matches(docs_df, benchmark_df, shingle_words, min_containment).select(
            col("doc").alias(key_name)
        )
    )
    return docs_df.join(
        broadcast_if_small(contaminated_df), row_key() == col(key_name), "left_anti"
    )


def _find_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "A shingle needs a word, and the containment must be above 0 and at most 1"
        )
    items_df = staged(_sketch_items(benchmark_df, shingle_words, min_containment))
    texts_df = docs_df.select(row_key().alias("doc"), "text")
    return _verify_candidates(
        staged(_find_candidate_pairs(texts_df, items_df)), texts_df, items_df
    )


def _verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return the candidate pairs that share enough shingles. A document's shingles are reused across its items."""
    item_shingles_df = items_df.select(
        "item", "item_shingles", "needed", explode("shingles").alias("shingle")
    )
    shingle_lookup_df = broadcast_if_small(
        item_shingles_df.select("shingle"), 48 + octet_length("shingle")
    )
    candidate_docs_df = texts_df.join(
        broadcast_if_small(candidates_df.select("doc", "width").distinct()), "doc"
    )
    doc_shingles_df = (
        _explode_shingle_starts(
            _with_column_evaluated_once(candidate_docs_df, "words", _words())
        )
        .select("doc", _shingle(col("start")).alias("shingle"))
        .join(shingle_lookup_df, "shingle", "left_semi")
        .distinct()
    )
    return (
        candidates_df.join(item_shingles_df, "item")
        .join(doc_shingles_df, ["doc", "shingle"], "left_semi")
        .groupBy("doc", "item", "item_shingles", "needed")
        .agg(count("*").alias("shared_shingles"))
        .filter(col("shared_shingles") >= col("needed"))
    )


def _sketch_items(
    benchmark_df: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Compute each item's distinct shingles, size partition and MinHash sketch."""

    def required_shingles(size: Column) -> Column:
        return ceil(size * lit(min_containment).cast("decimal(10,9)")).cast("int")

    size = col("item_shingles")
    upper_bound = col("upper_bound")
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items_df = staged(
        benchmark_df.select(item_key.alias("item"), _words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .withColumn("shingles", array_distinct(transform(_shingle_starts(), _shingle)))
        .withColumn("item_shingles", F.size("shingles"))
        .withColumns(
            {
                "needed": required_shingles(size),
                "upper_bound": F.pow(2, ceil(log2(size))).cast("int"),
            }
        )
        .drop("words")
    )
    max_length = greatest(col("rare_shingles"), size - col("needed") + 1)
    sketch_length = least(
        upper_bound - required_shingles(upper_bound) + EXTRA_MINHASHES, max_length
    ).cast("int")
    return (
        items_df.join(_rank_shingle_hashes(items_df), "item")
        .withColumn("minima", F.slice("hashes", 1, sketch_length))
        .drop("hashes")
    )


def _rank_shingle_hashes(items_df: DataFrame) -> DataFrame:
    """Return each item's ranked ``hashes`` and its ``rare_shingles`` count.

    Rare shingles come first, ordered by hash, followed by boilerplate shingles in ascending order of frequency.
    """
    hashes_df = (
        items_df.select("item", explode("shingles"))
        .select("item", xxhash64("col").alias("hash"))
        .distinct()
    )
    boilerplate_df = (
        hashes_df.groupBy("hash")
        .agg(count("*").alias("items"))
        .filter(col("items") > MAX_ITEMS_PER_SHINGLE)
    )
    ranked_hashes = sort_array(collect_list(struct(coalesce("items", lit(0)), "hash")))[
        "hash"
    ]
    return (
        hashes_df.join(boilerplate_df, "hash", "left")
        .groupBy("item")
        .agg(
            ranked_hashes.alias("hashes"),
            count_if(col("items").isNull()).alias("rare_shingles"),
        )
    )


def _find_candidate_pairs(texts_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the document-item pairs whose missing minhashes do not exceed the allowed number of missing shingles."""
    # Safe to collect: one row per power of two and shingle width, regardless of benchmark size.
    partitions_df = items_df.groupBy("width", "upper_bound").agg(
        F.min("needed").alias("needed"), F.max(array_max("minima")).alias("ceiling")
    )
    required_minhashes = (
        F.size("minima") - col("item_shingles") + col("needed")
    ).alias("needed_minima")
    index_df = items_df.select(
        "item", "width", required_minhashes, explode("minima").alias("minimum")
    )
    return (
        _compute_document_minhashes(texts_df, partitions_df.collect())
        .join(broadcast_if_small(index_df, 80), "minimum")
        .groupBy("doc", "item", "width", "needed_minima")
        .agg(count_distinct("minimum").alias("shared_minima"))
        .filter(col("shared_minima") >= col("needed_minima"))
        .select("doc", "item", "width")
    )


def _compute_document_minhashes(
    texts_df: DataFrame, partitions: list[Row]
) -> DataFrame:
    """Return one row per hash in each document's sketch."""

    def build_sketch_spec(shingle_words: int) -> Column:
        max_hashes = [
            when(
                F.size("words") - shingle_words + 1 >= partition.needed,
                lit(partition.ceiling),
            )
            for partition in partitions
            if partition.width == shingle_words
        ]
        return struct(lit(shingle_words), array_max(array(*max_hashes)).cast("long"))

    sketch_specs = array(
        *map(build_sketch_spec, sorted({partition.width for partition in partitions}))
    )
    typed_specs = sketch_specs.cast("array<struct<width:int,ceiling:bigint>>")
    doc_specs_df = _with_column_evaluated_once(texts_df, "words", _words()).select(
        "doc", "words", inline(typed_specs)
    )
    return (
        _explode_shingle_starts(doc_specs_df.filter(col("ceiling").isNotNull()))
        .withColumn("minimum", xxhash64(_shingle(col("start"))))
        .filter(col("minimum") <= col("ceiling"))
        .select("doc", "minimum")
    )


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_starts() -> Column:
    """Return the 1-based start position in ``words`` of each shingle of length ``width``."""
    return sequence(lit(1), greatest(F.size("words") - col("width") + 1, lit(1)))


def _explode_shingle_starts(df: DataFrame) -> DataFrame:
    return df.withColumn("start", explode(_shingle_starts()))


def _shingle(start: Column) -> Column:
    return concat_ws(" ", F.slice("words", start, col("width")))


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so that predicate pushdown cannot duplicate an expensive expression."""
    return df.withColumn(name, explode(array(expr)))
