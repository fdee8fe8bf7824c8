"""Length-limited canonical Huffman coding, with table-based decoding of independent blocks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stallbook.llm.arrays import lengths_to_offsets, run_starts

# A codeword must fit in a 32-bit read from its starting byte.
MAX_CODE_BITS = 24


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical code defined entirely by `lengths`: each id's code length in bits, or 0 if it cannot be encoded."""

    lengths: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> "HuffmanCode":
        """Build the optimal code for `counts` with code lengths limited to `max_bits`, using package-merge."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
            raise ValueError(
                f"max_bits must be 1 to {MAX_CODE_BITS}, and enough for {len(used_ids)} ids"
            )
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        leaves = counts[ids_by_count]
        packages = counts[:0]
        levels = []
        for _ in range(max_bits):
            weights = np.concatenate([leaves, packages])
            order = np.argsort(weights, kind="stable")
            levels.append(order < len(leaves))
            packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

        lengths = np.zeros(len(counts), np.uint8)
        n_selected = max(2 * len(used_ids) - 2, 1)
        for is_leaf in reversed(levels):
            n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
            lengths[ids_by_count[:n_selected_leaves]] += 1
            n_selected = 2 * (n_selected - n_selected_leaves)
        return cls(lengths)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode `ids` and return the MSB-first bitstream and the bit offset of each block of `block_size` ids."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id was not counted when the code was made")
        bit_offsets = lengths_to_offsets(lengths)[:-1].view(np.uint64)
        # Pack each codeword into the 64 bits starting at its 32-bit word, since it may overflow into the next word.
        packed = np.bitwise_or.reduceat(
            self._left_aligned[ids] >> (bit_offsets & 31), run_starts(bit_offsets >> 5)
        )
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::block_size]

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Decode the first `count` ids from the blocks at `block_offsets`. Decoding is vectorized across blocks."""
        # Zero-pad the stream, since decoding a partial final block reads past the end.
        padded = stream + bytes(block_size * self._longest // 8 + 8)
        uint32_windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = block_offsets.astype(np.int64)
        ids = np.empty((min(block_size, count), len(bit_offsets)), np.uint32)
        for step_ids in ids:
            step_ids[:] = self._table[
                (
                    uint32_windows[bit_offsets >> 3]
                    << (bit_offsets & 7).astype(np.uint32)
                )
                >> (32 - self._longest)
            ]
            bit_offsets += self.lengths[step_ids]
        return ids.T.ravel()[:count]

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each `_longest`-bit pattern to its first id. Codewords are ordered by length, then id."""
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return np.repeat(
            sorted_ids.astype(np.uint32),
            1 << (self._longest - self.lengths[sorted_ids].astype(np.int64)),
        )

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        first_patterns = run_starts(self._table)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[first_patterns]] = first_patterns.astype(np.uint64) << (
            64 - self._longest
        )
        return codes
