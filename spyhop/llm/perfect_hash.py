"""Minimal perfect hash for 128-bit keys, using about three bits per key (Limasset et al., 2017).

Each level is a bitmap. A key that hashes to a collision-free position sets that bit, and colliding
keys fall through to the next level. A key's index is its rank: the number of preceding set bits.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np

from spyhop.llm.batches import lengths_to_offsets, mix64

_KEYS_PER_WORD = 32


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)


class PerfectHash:
    """Maps ``n`` distinct keys to indices 0 to ``n - 1``. Each key is a row of two uint64s."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes):
        self.level_sizes = list(level_sizes)
        self.bits = bits
        self._set_before = lengths_to_offsets(
            np.bitwise_count(np.frombuffer(bits, "<u8"))
        )

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash over ``keys``, which must be distinct."""
        sizes, bitmaps = [], []
        while len(keys):
            size = 64 * -(-len(keys) // _KEYS_PER_WORD)
            positions = _hash_positions(keys, len(sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            sizes.append(size)
            bitmaps.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(sizes, b"".join(bitmaps))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        words = np.frombuffer(self.bits, "<u8")
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_positions(keys[pending], level, size), 64
            )
            prefix_bits = words[word] << (63 - bit).astype(np.uint64)
            is_set = (prefix_bits >> 63).astype(bool)
            rank = self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return indices
