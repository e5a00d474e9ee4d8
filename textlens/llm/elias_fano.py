"""Elias-Fano encoding of sorted integers, with vectorized access and search on the encoded data."""

from __future__ import annotations

import numpy as np

from textlens.llm.common.arrays import lengths_to_offsets

# A value's low bits plus their offset within a byte must fit in one 64-bit load.
MAX_LOW_BITS = 56
HEADER_BYTES = 24
VALUES_PER_PACK = 1 << 16
# Row `b` starts with the positions of the set bits in byte `b`.
SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


def encode(values: np.ndarray) -> np.ndarray:
    """Encode `n` non-decreasing integers in `[0, u]` using about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: value `i` sets bit
    `high + i + 1` in a bit vector, so zeros separate the buckets of values with equal high bits.
    """
    values = values.astype(np.int64)
    max_value = int(values.max(initial=0))
    low_bits = min(
        max((max_value // max(len(values), 1)).bit_length() - 1, 0), MAX_LOW_BITS
    )

    highs = np.zeros((max_value >> low_bits) + len(values) + 3, bool)
    highs[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
    highs = np.packbits(highs, bitorder="little")
    parts = [
        np.array([len(values), low_bits, len(highs)], np.int64).view(np.uint8),
        highs,
    ]
    for start in range(0, len(values) if low_bits else 0, VALUES_PER_PACK):
        chunk_bytes = values[start : start + VALUES_PER_PACK, None].view(np.uint8)
        bits = np.unpackbits(chunk_bytes, axis=1, count=low_bits, bitorder="little")
        parts.append(np.packbits(bits, bitorder="little"))
    return np.concatenate([*parts, np.zeros(8, np.uint8)])


class _SelectIndex:
    """Select index that locates the `k`th set bit using cumulative per-byte popcounts."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = lengths_to_offsets(np.bitwise_count(bits))
        self.count = self._before[-1]

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_indices = np.searchsorted(self._before, ranks, side="right") - 1
        return (
            8 * byte_indices
            + SET_BIT_POSITIONS[
                self._bits[byte_indices], ranks - self._before[byte_indices]
            ]
        )


class EliasFano:
    """A view of a sequence produced by `encode`. Queries are fastest in ascending order."""

    def __init__(self, encoded: np.ndarray):
        self._count, self._low_bits, n_bytes = (
            encoded[:HEADER_BYTES].view(np.int64).tolist()
        )
        highs, lows = np.split(encoded[HEADER_BYTES:], [n_bytes])
        self._loads = np.ndarray((len(lows) - 7,), "<i8", lows, strides=(1,))
        self._one = _SelectIndex(highs)
        self._zero = _SelectIndex(~highs)

    def __len__(self) -> int:
        return self._count

    def _lows(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._loads[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._one(indices) - indices - 1) << self._low_bits | self._lows(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and a mask of exact matches."""
        highs = np.minimum(targets >> self._low_bits, self._zero.count - 2)
        lows = targets & (1 << self._low_bits) - 1
        left = self._zero(highs) - highs
        bucket_ends = self._zero(highs + 1) - highs - 1

        right = bucket_ends.copy()
        active = np.flatnonzero(left < bucket_ends)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_less = self._lows(mid) < lows[active]
            left[active[is_less]], right[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[left[active] < right[active]]
        return left, (left < bucket_ends) & (self._lows(left) == lows)
