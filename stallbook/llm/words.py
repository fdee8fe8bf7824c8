"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from stallbook.llm.arrays import (
    to_binary_array,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    mix64,
)

# An odd multiplier that makes sequence hashes order-sensitive: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern, or 0 for a separator."""
    numbered = list(enumerate(patterns, start=1))
    return bytes(
        next((n for n, pattern in numbered if re.match(pattern, bytes([byte]))), 0)
        for byte in range(256)
    )


# Every byte of a non-ASCII character counts as part of a word.
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges of `data`. Text i spans words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: bytes = ALPHANUMERIC, lower: bool = True
    ) -> "Words":
        """Tokenize `texts` into runs of bytes of the same class. `lower` affects A-Z only. Null texts have no words."""
        raw, text_starts = to_bytes_and_offsets(texts)
        class_ids = np.frombuffer(raw.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(raw) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
        return cls(
            data,
            text_starts,
            starts,
            boundaries[1:][word_runs],
            np.searchsorted(starts, text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_segment_ids(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.full(2 * len(self) + 1, len(self.data))
        offsets[0:-1:2], offsets[1::2] = self.starts, self.ends
        return to_binary_array(self.data, offsets).take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def character_offsets(
        self, byte_offsets: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert `byte_offsets` in `data` to character offsets within the texts given by `text_idx`."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_starts = self.text_starts[text_idx]
        return (
            byte_offsets
            - text_starts
            - np.searchsorted(continuations, byte_offsets)
            + np.searchsorted(continuations, text_starts)
        )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
