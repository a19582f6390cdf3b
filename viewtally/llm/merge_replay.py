"""Vectorized byte-pair encoding of a table of words, by replaying the vocabulary's merges in rank order."""

import base64
import heapq
from collections import defaultdict
from collections.abc import Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from viewtally.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    concat_lists,
    get_list_lengths,
    to_list_array,
    lengths_to_offsets,
    find_run_boundaries,
)
from viewtally.llm.word_table import SPLIT_PATTERN

_NONE = -1


class Vocabulary:
    """The vocabulary of a byte-level BPE tokenizer. A token's id is the rank of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (self._pair(*_find_merge_pair(token, ranks)), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        # Append a sentinel greater than every pair so that a binary search never goes out of bounds.
        self._pairs, self._pair_ranks = np.array(
            [*merges, (len(self._tokens) ** 2, _NONE)]
        ).T.copy()

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a rank file on the driver. Each line holds a Base64-encoded token and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge."""
        pairs = self._pair(left.astype(np.int64), right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._pair_ranks[indices], _NONE)

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word, encoding each match of the split pattern separately."""
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pieces = [
            pretokenize(word.decode(errors="replace"))
            for word in words.to_numpy(zero_copy_only=False)
        ]
        piece_ids = _MergeReplayer(
            self, pa.array(chain.from_iterable(pieces), pa.binary())
        ).run()
        return concat_lists(
            piece_ids, np.fromiter(map(len, pieces), np.int64, len(pieces))
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Null lists and null ids produce no bytes; an out-of-range id raises."""
        data, offsets = get_bytes_and_offsets(self._tokens.take(ids.flatten()))
        return to_binary_array(data, offsets[lengths_to_offsets(get_list_lengths(ids))])

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * len(self._tokens) + right


class _MergeReplayer:
    """Applies merges to pieces stored as doubly linked token lists, using an inverted index from pair to positions.

    Pairs are indexed by merge rank. Stale entries are not removed when a merge invalidates their pair;
    ``_rank_at`` identifies the entries that are still valid.
    """

    def __init__(self, vocabulary: Vocabulary, pieces: pa.BinaryArray):
        data, self._offsets = get_bytes_and_offsets(pieces)
        self._vocabulary = vocabulary
        self._tokens = vocabulary.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[self._offsets[1:] - 1] = self._previous[self._offsets[:-1]] = _NONE
        self._rank_at = np.full(len(data), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self._pending_ranks: list[int] = []
        self._file_pairs(positions)

    def run(self) -> pa.ListArray:
        """Apply all applicable merges in ascending rank order and return the token ids of each piece."""
        while self._pending_ranks:
            rank = heapq.heappop(self._pending_ranks)
            candidates = np.concatenate(self._positions.pop(rank))
            if len(valid_positions := candidates[self._rank_at[candidates] == rank]):
                self._merge(self._without_overlaps(np.sort(valid_positions)), rank)
        has_token = self._tokens != _NONE
        return to_list_array(
            np.diff(lengths_to_offsets(has_token)[self._offsets]),
            self._tokens[has_token],
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run of identical tokens, keep every other pair starting from the left."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._next[left]
        self._tokens[left] = rank
        self._tokens[right] = self._rank_at[right] = self._rank_at[left] = _NONE
        self._next[left] = successors = self._next[right]
        self._previous[successors[successors != _NONE]] = left[successors != _NONE]
        predecessors = self._previous[left]
        self._file_pairs(
            np.concatenate(
                [
                    predecessors[
                        (predecessors != _NONE) & (self._tokens[predecessors] != rank)
                    ],
                    left,
                ]
            )
        )

    def _file_pairs(self, positions: np.ndarray) -> None:
        """Add the mergeable pairs starting at ``positions`` to the inverted index."""
        positions = positions[self._next[positions] != _NONE]
        ranks = self._vocabulary.merge_ranks(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        for start, end in pairwise(find_run_boundaries(ranks).tolist()):
            rank = int(ranks[start])
            if rank not in self._positions:
                heapq.heappush(self._pending_ranks, rank)
            self._positions[rank].append(positions[start:end])


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Find the unique pair that merges into ``token`` by applying all lower-ranked merges to its bytes."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, position = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"The ranks are not an order of merges: no earlier pair makes {token!r}"
            )
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
    return ranks[parts[0]], ranks[parts[1]]
