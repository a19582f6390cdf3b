"""Near-duplicate detection by SimHash (Charikar, STOC 2002) with pigeonring filtering (Qin and Xiao, VLDB 2018).

The m segments of a fingerprint are treated as a ring. If two fingerprints differ in at most d bits, there is a
start segment from which every chain of l consecutive segments has at most ``l * d / m`` differing bits. These
distance budgets define the bucket keys for short chains; for longer chains, they prune each bucket's candidate
pairs before the full Hamming distance check.

Only distinct fingerprints are searched. Oversized buckets are split on additional bits without losing any edge,
and buckets emit a spanning forest instead of all pairs, so output is linear in the size of a duplicate group.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    inline,
    lit,
    size,
    struct,
)

from viewtally.llm.arrays import SpanningForest, get_list_lengths, lengths_to_offsets
from viewtally.llm.frames import (
    broadcast_if_small,
    row_key,
    get_unused_column_name,
    text_or_empty,
)
from viewtally.llm.workers import Columns, map_blocks, with_computed_columns
from viewtally.operators.components import connected_components
from viewtally.workspace import staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 2048

_FINGERPRINT_BITS = 64
_NUM_SEGMENTS = 8
_SEGMENT_BITS = _FINGERPRINT_BITS // _NUM_SEGMENTS
_KEY_CHAIN_LENGTH = 5
_HASH_SEED = 42
_BUCKET_KEYS = ["start", "mask", "bits"]


@dataclass(frozen=True)
class PigeonringFilter:
    """The pigeonring filter for fingerprints that differ in at most ``max_distance`` bits."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < _NUM_SEGMENTS:
            raise ValueError(f"The distance must be from 0 to {_NUM_SEGMENTS - 1}")

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // _NUM_SEGMENTS

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``(start, mask)`` bucket keys.

        A pair whose short chains from ``start`` are within budget matches under at least one of that start's masks.
        """
        chain = range(_KEY_CHAIN_LENGTH)
        matching_offsets = [
            [offset for offset in chain if offset not in mismatches]
            for mismatches in combinations(chain, self.budget(_KEY_CHAIN_LENGTH))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(mismatches, 1)
            )
        ]
        return [
            (start, _segment_mask(start, offsets))
            for start in range(_NUM_SEGMENTS)
            for offsets in matching_offsets
        ]

    def survivors(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the XORed pairs whose chains from their start segment are all within budget."""
        candidates = np.arange(len(diff_bits))
        for length in range(1, _NUM_SEGMENTS):
            # Check only the longest chain for each budget, since it implies the shorter ones.
            if self.budget(length) < self.budget(length + 1):
                masks = np.array(
                    [
                        _segment_mask(start, range(length))
                        for start in range(_NUM_SEGMENTS)
                    ],
                    np.uint64,
                )
                candidates = candidates[
                    np.bitwise_count(diff_bits[candidates] & masks[starts[candidates]])
                    <= self.budget(length)
                ]
        return candidates

    def narrower_masks(self, mask: int) -> list[int]:
        """Split the unmasked bits into ``max_distance + 1`` groups and return ``mask`` extended by each group.

        By the pigeonhole principle, a pair within ``max_distance`` matches exactly on at least one group.
        """
        free_bits = [
            1 << bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1
        ]
        num_groups = self.max_distance + 1
        return sorted(
            {mask | sum(free_bits[group::num_groups]) for group in range(num_groups)}
        )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle,
    and long texts are not truncated. A bit is set if it is set in more than half of the shingles' XXH64 hashes, so
    a tie gives 0. Fingerprints are connected if their Hamming distance is at most ``max_distance``.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows and rows that share an id
    each produce an output row. Rows with null ids can connect other rows, but ``component_id`` is null only if
    every id in the group is null. Empty input gives empty output, and other columns are ignored.
    """
    members_df = _assign_duplicate_groups(docs_df, shingle_words, max_distance)
    return members_df.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group, preserving all columns."""
    key_col = get_unused_column_name(docs_df)
    duplicates_df = _assign_duplicate_groups(
        docs_df, shingle_words, max_distance
    ).filter("has_duplicates")
    key_counts_df = duplicates_df.groupBy(
        col("key").alias(key_col), (col("key") == col("keeper")).alias("is_keeper")
    ).count()
    duplicate_keys_df = staged(
        key_counts_df.filter(~col("is_keeper") | (col("count") > 1))
    )
    retained_df = docs_df.join(
        broadcast_if_small(duplicate_keys_df.select(key_col)),
        row_key() == col(key_col),
        "left_anti",
    )

    tied_keys_df = duplicate_keys_df.filter("is_keeper").select(key_col)
    if tied_keys_df.isEmpty():
        return retained_df
    tied_rows_df = docs_df.join(
        broadcast_if_small(tied_keys_df), row_key() == col(key_col)
    )
    return retained_df.union(tied_rows_df.dropDuplicates([key_col]).drop(key_col))


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values just as all pairs within ``max_distance`` would.

    Buckets larger than ``max_bucket`` are split before comparison. This limit does not affect the components.
    """
    ring = PigeonringFilter(max_distance)
    # A bucket of up to 2**max_distance members may have too few unmasked bits to split further.
    max_bucket = max(max_bucket, 2**max_distance)
    keys = [
        struct(lit(start).alias("start"), _long_literal(mask).alias("mask"))
        for start, mask in ring.keys()
    ]
    entries_df = fingerprints_df.select("fingerprint", inline(array(*keys)))
    bounded_dfs = []
    while True:
        entries_df = entries_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_df = staged(
            entries_df.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > max_bucket)
            .select(*_BUCKET_KEYS)
        )
        # Safe to collect: the number of masks is bounded by the filter and the split depth, not by the data size.
        masks = [
            row.mask % 2**_FINGERPRINT_BITS
            for row in oversized_df.select("mask").distinct().collect()
        ]
        if not masks:
            break
        oversized_df = broadcast_if_small(oversized_df)
        bounded_dfs.append(entries_df.join(oversized_df, _BUCKET_KEYS, "left_anti"))
        split_masks = create_map(
            *[
                c
                for m in masks
                for c in (
                    _long_literal(m),
                    array(*map(_long_literal, ring.narrower_masks(m))),
                )
            ]
        )
        to_split_df = entries_df.join(oversized_df, _BUCKET_KEYS, "left_semi")
        entries_df = staged(
            to_split_df.select(
                "fingerprint", "start", explode(split_masks[col("mask")]).alias("mask")
            )
        )

    buckets_df = (
        reduce(DataFrame.unionByName, bounded_dfs, entries_df)
        .repartition(*_BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    return map_blocks(
        buckets_df.select("members", "start"),
        partial(_find_bucket_edges, ring),
        "one long, other long",
        1 << 17,
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _assign_duplicate_groups(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``keeper`` (its group's canonical key) and ``has_duplicates``."""
    hashed_df = with_computed_columns(
        docs_df.select(row_key().alias("key"), "text"),
        text_or_empty().cast("binary"),
        lambda texts: [
            [compute_simhash(text, shingle_words) for text in texts.to_pylist()]
        ],
        "fingerprint long",
    )
    fingerprints_df = staged(hashed_df.drop("text"))
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )

    roots_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    roots_df = roots_df.union(roots_df.select("root", "root").distinct())
    duplicates_df = staged(
        distinct_df.join(roots_df, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("rows") > 1))
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    canonical_keys_df = duplicates_df.groupBy("root").agg(
        F.min("first")["key"].alias("keeper")
    )
    canonical_lookup_df = staged(
        duplicates_df.join(canonical_keys_df, "root").select("fingerprint", "keeper")
    )
    return fingerprints_df.join(
        broadcast_if_small(canonical_lookup_df), "fingerprint", "left"
    ).withColumns(
        {
            "has_duplicates": col("keeper").isNotNull(),
            "keeper": coalesce("keeper", "key"),
        }
    )


def _find_bucket_edges(
    ring: PigeonringFilter, buckets: pa.ListArray, starts: pa.Array
) -> Columns:
    """Return spanning forest edges for a batch of buckets, comparing members at offset 1, then 2, and so on."""
    sizes = get_list_lengths(buckets)
    members = buckets.flatten().to_numpy()
    starts = np.repeat(starts.to_numpy(), sizes)
    bits = members.view(np.uint64)
    bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    fingerprints, nodes = np.unique(members, return_inverse=True)
    forest = SpanningForest(len(fingerprints))
    left = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        diff_bits = bits[left] ^ bits[left + offset]
        candidates = ring.survivors(diff_bits, starts[left])
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= ring.max_distance]
        ]
        forest.link(nodes[matches], nodes[matches + offset])
    roots = fingerprints[forest.roots()]
    return fingerprints[fingerprints != roots], roots[fingerprints != roots]


def _segment_mask(start: int, offsets: range | list[int]) -> int:
    return sum(
        (2**_SEGMENT_BITS - 1) << (start + offset) % _NUM_SEGMENTS * _SEGMENT_BITS
        for offset in offsets
    )


def _long_literal(bits: int) -> Column:
    return lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")
