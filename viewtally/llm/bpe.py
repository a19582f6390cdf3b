"""Byte-level BPE encoding and decoding of a corpus by merge replay.

Merges are applied to distinct words rather than to the full text. Spark first collects the words that recur across
the corpus into a lexicon and encodes them once. The lexicon is broadcast, so its size is capped; rare words that
are missing from it are batch-encoded within the block of documents that contains them. Neither the texts nor
their tokens are shuffled, and the token ids do not depend on the contents of the lexicon.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, log2

from viewtally.llm.frames import text_or_empty
from viewtally.llm.merge_replay import Vocabulary
from viewtally.llm.word_table import WordTable
from viewtally.llm.workers import Columns, map_blocks, with_computed_columns
from viewtally.workspace import staging

LEXICON_BYTES = 32 << 20

# Merge replay costs a few array operations per merge regardless of word count, so use larger blocks than usual.
_BLOCK_BYTES = 4 << 20
# Extracting a block's distinct words needs far less memory than encoding them, and larger blocks shuffle fewer words.
_LISTING_BYTES = 8 << 20


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    lexicon_bytes: int = LEXICON_BYTES,
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without special tokens. With ``round_trip``, also add ``decoded``.

    Null and empty texts produce no ids, and long texts are not truncated. When occurrences of a merge overlap, the
    leftmost is applied. Rows are encoded independently, so null document ids and duplicate rows are allowed. Empty
    input produces empty output. Other columns are preserved unless an output column has the same name.
    """
    sc = docs_df.sparkSession.sparkContext
    vocabulary_bc = sc.broadcast(vocabulary)
    lexicon_bc = sc.broadcast(_build_lexicon(docs_df, vocabulary_bc, lexicon_bytes))

    def encode_block(texts: pa.BinaryArray) -> Columns:
        word_table = WordTable.of(texts)
        ids = word_table.spread(
            _word_ids(word_table.words, lexicon_bc.value, vocabulary_bc.value)
        )
        return [ids, vocabulary_bc.value.decode(ids)] if round_trip else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return with_computed_columns(
        docs_df, text_or_empty().cast("binary"), encode_block, schema, _BLOCK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null or empty list decodes to empty bytes.

    The output stays binary because a slice of a document's ids may end in the middle of a character.
    """
    vocabulary_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        col("token_ids"),
        lambda ids: [vocabulary_bc.value.decode(ids)],
        "decoded binary",
    )


def _build_lexicon(
    docs_df: DataFrame, vocabulary_bc: Broadcast, max_bytes: int
) -> pa.Table:
    """Return ``word`` and ``ids`` for the words found in the most blocks, conservatively capped at ``max_bytes``."""
    texts_df = docs_df.select(text_or_empty().cast("binary").alias("text"))
    block_words_df = map_blocks(
        texts_df,
        lambda block: [WordTable.of(block).words],
        "word binary",
        _LISTING_BYTES,
    )
    recurring_df = block_words_df.groupBy("word").count().filter(col("count") > 1)
    with staging(docs_df.sparkSession) as stage:
        # Four frequency tiers per doubling of the count limit the collect to 252 rows.
        tiered_df = stage(
            recurring_df.select("word", floor(4 * log2("count")).alias("tier"))
        )
        # Upper bound on a word's size: two offsets, its bytes, and one id per byte.
        tier_sizes = (
            tiered_df.groupBy("tier")
            .agg(F.sum(8 + 5 * length("word").cast("long")))
            .collect()
        )
        tiers = [
            tier
            for tier, _ in tier_sizes
            if sum(size for other, size in tier_sizes if other >= tier) <= max_bytes
        ]
        words_df = tiered_df.filter(col("tier").isin(tiers)).select("word")
        encoded_df = map_blocks(
            words_df,
            lambda w: [w, vocabulary_bc.value.encode_words(w)],
            "word binary, ids array<int>",
        )
        return encoded_df.toArrow()


def _word_ids(
    words: pa.BinaryArray, lexicon: pa.Table, vocabulary: Vocabulary
) -> pa.ListArray:
    indices = (
        pc.index_in(words, value_set=lexicon["word"]).fill_null(-1).to_numpy().copy()
    )
    is_rare = indices < 0
    indices[is_rare] = len(lexicon) + np.arange(is_rare.sum())
    rare_ids = vocabulary.encode_words(words.filter(is_rare)).cast(lexicon["ids"].type)
    return pa.concat_arrays([*lexicon["ids"].chunks, rare_ids]).take(indices)
