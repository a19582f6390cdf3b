"""Dictionary-encode texts by word, so that a byte-level tokenizer processes each distinct word only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import to_binary_array, get_bytes_and_offsets, concat_lists

# Pre-tokenization regex of GPT-2-style byte-level BPE tokenizers. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)
_IS_VISIBLE_ASCII = np.array([0x20 < byte < 0x7F for byte in range(256)])


class WordTable(NamedTuple):
    """Dictionary-encoded texts: the distinct ``words``, the word index at each position, and word counts per text."""

    words: pa.BinaryArray
    occurrences: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray) -> "WordTable":
        """Build the table, splitting only at ``SPLIT_PATTERN`` boundaries that don't depend on surrounding context.

        Splits occur before a space followed by a visible character, and before a line feed preceded by one. Words
        keep their leading whitespace, so concatenating them reproduces the text.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = _IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]
        # Ignore the lookahead at the last byte of each text, since it reads into the next text.
        is_boundary[offsets - 1] = False
        line_feeds = np.flatnonzero(data == ord("\n"))
        is_boundary[line_feeds] = _IS_VISIBLE_ASCII[data[line_feeds - 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices,
            np.diff(np.searchsorted(boundaries, offsets)),
        )

    def spread(self, word_ids: pa.ListArray) -> pa.ListArray:
        """Assemble each text's token IDs from the token IDs of the distinct words."""
        return concat_lists(word_ids.take(self.occurrences), self.counts)
