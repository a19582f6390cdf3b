"""Exact substring deduplication: remove long repeated passages using one compressed FM-index per shard.

Querying every shard with every document would take quadratic time, so the data is sharded by content. A window's
anchor is the minimum hash of its word n-grams (a minimizer; Roberts et al., 2004). Identical windows have the same
anchor, so all duplicates of a window land in the same shard:

1. Deduplicate identical texts and count anchors. Windows whose anchor occurs only once are pruned.
2. Extract each run of windows with the same repeated anchor as a passage, and shard the passages by anchor.
3. Index each shard's passages and query the index with those same passages. Backward search computes their
   matching statistics, and intervals at least one window long are emitted.

Hashes are only used to route passages; the index compares the actual words. Passages of a hot anchor (one too
frequent for a single shard) are processed recursively as separate texts, with whole windows as anchors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from viewtally.llm import arrays
from viewtally.llm.fm_index import SEPARATOR, FMIndex
from viewtally.llm.frames import broadcast_if_small, text_or_empty, join_lookup_table
from viewtally.llm.workers import Columns, map_blocks, map_groups, with_computed_columns
from viewtally.workspace import staged, staging

WINDOW_WORDS = 35
PASSAGES_PER_SHARD = 8192

_SPANS_TYPE = "array<struct<start:int,end:int>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window_words`` words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, along with
    their trailing whitespace, so no tie-breaking is needed. Adds ``n_words``, ``n_removed`` and ``removed_spans``
    (zero-based, end-exclusive word index ranges). ``shard_passages`` only controls the size of each index.

    Null texts, empty texts and texts shorter than a window are unchanged. Long texts are searched in full, including
    for internal repeats. Every window of a duplicate row counts as repeated. IDs may be null or non-unique. Empty
    input returns no rows. Other columns are preserved unless their names collide with the added columns.
    """
    if window_words < 1:
        raise ValueError("A window needs a word")
    text = text_or_empty().cast("binary")
    spans = col("removed_spans")
    texts = docs.select(
        text.alias("text"), xxhash64("doc_id").alias("holder"), lit(1).alias("copies")
    )
    with staging(docs.sparkSession) as scratch:
        search = _DuplicateSubstringSearch(window_words, shard_passages, scratch)
        spans_df = staged(
            search.repeated_spans(texts, math.ceil(window_words / 3)).toDF(
                "key", "removed_spans"
            )
        )
    joined_df = join_lookup_table(docs, _digest(text), spans_df, 96 + 32 * size(spans))
    joined_df = joined_df.withColumn(
        "removed_spans", coalesce(spans, array().cast(_SPANS_TYPE))
    )
    source = struct(col("text").cast("binary").alias("text"), spans)
    deduped_df = with_computed_columns(
        joined_df, source, _remove_spans, "text binary, n_words long, n_removed long"
    )
    return deduped_df.withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    window: int
    shard_passages: int
    scratch: Callable[[DataFrame], DataFrame]

    def repeated_spans(self, texts: DataFrame, anchor_words: int) -> DataFrame:
        """Return the ``digest`` and merged ``spans`` of each distinct ``text`` that contains a repeated window.

        Each row represents ``copies`` occurrences. Among rows with the same text, the lowest ``holder`` is used.
        """
        build_runs = partial(_Runs.of, window=self.window, anchor_words=anchor_words)
        anchored_df = with_computed_columns(
            texts,
            col("text"),
            lambda b: [build_runs(b).anchor_lists()],
            "anchors array<long>",
        )
        distinct_df = self.scratch(
            anchored_df.select(
                _digest(col("text")).alias("digest"), "holder", "copies", "anchors"
            )
            .groupBy("digest")
            .agg(
                F.min("holder").alias("holder"),
                F.sum("copies").alias("copies"),
                F.first("anchors").alias("anchors"),
            )
            .withColumn("text_id", monotonically_increasing_id())
        )
        passages = self.scratch(
            map_blocks(
                self._suspects(texts, distinct_df).select(
                    "text", "anchors", "text_id", "copies"
                ),
                lambda block, *other_cols: build_runs(block).passages(*other_cols),
                "anchor long, text binary, offset int, text_id long, copies long",
                block_size=1 << 20,
            )
        )
        spans_df = _merge_intervals(self._intervals(passages))
        return spans_df.join(distinct_df.select("text_id", "digest"), "text_id").select(
            "digest", "spans"
        )

    def _suspects(self, texts: DataFrame, distinct_df: DataFrame) -> DataFrame:
        """Return the candidate texts that contain repeated anchors, along with those ``anchors``."""
        occurrences = distinct_df.select(
            "text_id", "copies", explode("anchors").alias("anchor")
        )
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.sum("copies").alias("copies")
        )
        repeated_anchors = self.scratch(
            anchor_counts.filter(col("copies") > 1).select("anchor")
        )
        candidates = self.scratch(
            occurrences.join(
                broadcast_if_small(repeated_anchors, 32), "anchor", "left_semi"
            )
            .groupBy("text_id")
            .agg(collect_set("anchor").alias("anchors"))
            .join(distinct_df.drop("anchors"), "text_id")
        )
        keyed_df = texts.select("text", "holder", _digest(col("text")).alias("digest"))
        return keyed_df.join(
            broadcast_if_small(candidates, 128 + 8 * size("anchors")),
            ["digest", "holder"],
        )

    def _intervals(self, passages: DataFrame) -> DataFrame:
        """Return ``text_id``, ``start`` and ``end`` for each repeated word interval. Intervals may overlap."""
        # Distinct passages made up of a single repeating window share an anchor no matter how often they are split.
        threshold = max(self.shard_passages // 2, self.window)
        hot_anchors = self.scratch(
            passages.groupBy("anchor")
            .count()
            .filter(col("count") > threshold)
            .select("anchor")
        )
        if hot_anchors.isEmpty():
            return self._searched(passages)

        hot_anchors = broadcast_if_small(hot_anchors)
        skewed_df = passages.join(hot_anchors, "anchor", "left_semi")
        texts = self.scratch(
            skewed_df.groupBy("text").agg(
                lit(0).alias("holder"), F.sum("copies").alias("copies")
            )
        )
        passage_spans = self.scratch(self.repeated_spans(texts, self.window))
        shifted_df = (
            skewed_df.select("text_id", "offset", _digest(col("text")).alias("digest"))
            .join(broadcast_if_small(passage_spans, 96 + 32 * size("spans")), "digest")
            .select("text_id", "offset", inline("spans"))
            .select(
                "text_id",
                *[
                    (col(bound) + col("offset")).alias(bound)
                    for bound in ("start", "end")
                ]
            )
        )
        return self._searched(
            passages.join(hot_anchors, "anchor", "left_anti")
        ).unionByName(shifted_df)

    def _searched(self, passages: DataFrame) -> DataFrame:
        num_shards = passages.count() // self.shard_passages + 1
        sharded_df = passages.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(num_shards))
        ).drop("anchor")
        return map_groups(
            sharded_df,
            ["shard"],
            partial(_find_duplicate_spans, self.window),
            "text_id long, start int, end int",
        )


class _Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor in a block of texts. Each has at most ``window`` windows."""

    words: pa.BinaryArray
    text_starts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    has_anchor_twice: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, window: int, anchor_words: int) -> "_Runs":
        """Build the runs. ``starts`` and ``lengths`` give each run's word range, and ``owners`` its text index."""
        words, word_counts = arrays.split_words(texts)
        text_starts = arrays.lengths_to_offsets(word_counts)[:-1]
        window_counts = np.maximum(word_counts - window + 1, 0)
        window_starts = arrays.concat_ranges(text_starts, window_counts)
        text_idx = arrays.get_parent_indices(window_counts)
        hashes = _ngram_hashes(arrays.hash_strings(words), anchor_words)
        anchor_positions = _window_min_positions(hashes, window - anchor_words + 1)[
            window_starts
        ]
        anchors = hashes[anchor_positions].view(np.int64)

        bounds = np.union1d(
            arrays.find_run_boundaries(anchors), arrays.find_run_boundaries(text_idx)
        )
        num_chunks = -(-np.diff(bounds) // window)
        first = np.repeat(bounds[:-1], num_chunks) + window * arrays.concat_ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        last = np.append(first, len(window_starts))[1:] - 1
        lengths = last - first + window
        has_anchor_twice = anchor_positions[first] != anchor_positions[last]
        return cls(
            words,
            text_starts,
            text_idx[first],
            window_starts[first],
            lengths,
            anchors[first],
            has_anchor_twice,
        )

    def anchor_lists(self) -> pa.ListArray:
        """Return each text's run anchors. An anchor that recurs in a run is listed twice, as the run may self-match."""
        repeats = 1 + self.has_anchor_twice
        counts = np.bincount(
            np.repeat(self.owners, repeats), minlength=len(self.text_starts)
        )
        return arrays.to_list_array(counts, np.repeat(self.anchors, repeats))

    def passages(
        self, target_anchors: pa.ListArray, *passthrough_cols: pa.Array
    ) -> Columns:
        """Return the anchor, text and word offset of each run whose anchor is in ``target_anchors``."""
        run_idx = np.flatnonzero(
            np.isin(self.anchors, target_anchors.flatten().to_numpy())
        )
        text_idx = self.owners[run_idx]
        starts = self.starts[run_idx]
        lengths = self.lengths[run_idx]
        texts = pc.binary_join(
            arrays.to_list_array(
                lengths, self.words.take(arrays.concat_ranges(starts, lengths))
            ),
            b" ",
        )
        offsets = starts - self.text_starts[text_idx]
        return [
            self.anchors[run_idx],
            texts,
            offsets,
            *(column.take(text_idx) for column in passthrough_cols),
        ]


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram that starts at each position."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return arrays.mix64(hashes)


def _window_min_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window, comparing the upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return (keys & 0xFFFFFFFF).view(np.int64)


def _find_duplicate_spans(window: int, shard: pa.Table) -> Columns:
    encoded = shard["text"].combine_chunks().dictionary_encode()
    words, word_counts = arrays.split_words(encoded.dictionary)
    text = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1,
        np.cumsum(word_counts),
        SEPARATOR,
    )
    copies = np.bincount(encoded.indices.to_numpy(), shard["copies"].to_numpy())

    starts, ends = FMIndex(
        text, np.repeat(copies > 1, word_counts + 1)
    ).repeated_intervals(text, window)

    passage_starts = arrays.lengths_to_offsets(word_counts + 1)
    passage_idx = np.searchsorted(passage_starts, starts, side="right") - 1
    spans = {
        "passage": passage_idx,
        "start": starts - passage_starts[passage_idx],
        "end": ends - passage_starts[passage_idx],
    }
    rows = shard.select(["text_id", "offset"]).append_column(
        "passage", encoded.indices.cast(pa.int64())
    )
    matches = rows.join(
        pa.table(spans), "passage", join_type="inner", use_threads=False
    )
    text_ids, offsets, starts, ends = (
        matches[name].to_numpy() for name in ("text_id", "offset", "start", "end")
    )
    return text_ids, offsets + starts, offsets + ends


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals into a sorted ``spans`` array per text."""
    window_spec = Window.partitionBy("text_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("text_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("text_id")
        .agg(array_sort(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(docs: pa.StructArray) -> Columns:
    texts, word_counts, removed_counts = [], [], []
    for text, spans in zip(*(field.to_pylist() for field in docs.flatten())):
        is_space = _IS_SPACE[np.frombuffer(b" " + (text or b""), np.uint8)]
        word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
        if spans:
            bounds = np.append(word_starts, len(text))[
                [bound for span in spans for bound in span.values()]
            ]
            text = b"".join(
                text[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
            )
        texts.append(text)
        word_counts.append(len(word_starts))
        removed_counts.append(sum(span["end"] - span["start"] for span in spans))
    return texts, word_counts, removed_counts


def _digest(text: Column) -> Column:
    # Make the column non-nullable so that joins don't hash each text a second time for a null check.
    return coalesce(unhex(sha2(text, 256)), lit(b""))
