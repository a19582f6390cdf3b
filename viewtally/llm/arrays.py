"""Helpers for ragged data in NumPy and Arrow arrays."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy())


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding each slice's last row, is less than ``limit``."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_boundaries(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes, producing one list per group."""
    return to_list_array(
        np.diff(lists.offsets.to_numpy()[lengths_to_offsets(group_sizes)]),
        lists.flatten(),
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and the offsets of the strings within it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of ``get_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = parts.flatten().view(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def hash_strings(strings: pa.BinaryArray, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string, computed once per distinct value."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return mix64(hashes + np.uint64(seed))[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanningForest:
    """Union-find over ``size`` nodes that reduces any number of edges to fewer than ``size``, preserving connectivity."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the connected components of ``src[i]`` and ``dst[i]`` for each ``i``."""
        while len(src):
            src, dst = self._roots(src), self._roots(dst)
            is_disjoint = src != dst
            src, dst = src[is_disjoint], dst[is_disjoint]
            np.minimum.at(self._parent, np.maximum(src, dst), np.minimum(src, dst))

    def roots(self) -> np.ndarray:
        """Return each node's root, which is the smallest node index in its connected component."""
        return self._roots(np.arange(len(self._parent)))

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parent[nodes]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[nodes] = roots = parents
        return roots
