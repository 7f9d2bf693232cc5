"""Vectorized tokenization of texts into 64-bit word hashes.

A word is a maximal run of letters, marks and digits, converted to lowercase.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    lengths_to_offsets,
    sliding_byte_view,
    concat_ranges,
    mix64,
)

NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word tokens of non-null `texts`, in order. `counts` holds the number of words per text."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR, " "
        )
        data, offsets = flatten_bytes(normalized)
        # Insert a space after each text so that words don't merge across text boundaries.
        data = np.insert(data, offsets[1:], ord(" "))
        boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE[data], prepend=False))
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._octets = sliding_byte_view(data, "<u8")
        self.counts = np.diff(
            np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        hashes = self.stem_hashes(8)
        long_indices = np.flatnonzero(self._lengths > 8)
        extra_chunk_counts = (self._lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._octets[self._starts[word_indices] + byte_offsets]
        chunks &= LOW_BYTE_MASKS[
            np.minimum(self._lengths[word_indices] - byte_offsets, 8)
        ]
        chunk_hashes = mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each word's first `length` bytes (at most 8). Shorter words are hashed in full."""
        return mix64(
            self._octets[self._starts]
            & LOW_BYTE_MASKS[np.minimum(self._lengths, length)]
        )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word shingles in order, and the number of shingles per text."""
    words = Words(texts)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    offsets = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        hashes = (hashes ^ hashes >> 29) * GOLDEN_GAMMA + padded[
            position : position + len(hashes)
        ]
    return mix64(hashes[concat_ranges(offsets[:-1], counts)]), counts
