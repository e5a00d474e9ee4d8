"""Vectorized tokenization and shingling of Arrow text columns, using 64-bit hashes of the bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textlens.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

# The two definitions of a word. Each matches the same text on characters and on UTF-8 bytes.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def dictionary_encode(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in first-seen order and each input value's dictionary index."""
    # Arrow's default allocator would retain the hash table's memory, so NumPy could not reuse it.
    encoded = pc.dictionary_encode(values, memory_pool=pa.system_memory_pool())
    chunks = encoded.chunks if isinstance(encoded, pa.ChunkedArray) else [encoded]
    indices = np.concatenate(
        [np.zeros(0, np.int32), *(chunk.indices.to_numpy() for chunk in chunks)]
    )
    return chunks[-1].dictionary if chunks else pa.array([], values.type), indices


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group rows into contiguous slices totalling about `limit`. Oversized rows are not split."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes + 1)[:-1] // limit)) + 1
    )
    bounds = [0, *split_points.tolist(), len(sizes)]
    return map(slice, bounds[:-1], bounds[1:])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return each text's length in bytes, or 0 for nulls."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy()


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `width` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes by repeatedly doubling the hashed width."""
    hashed_width = min(width, 8)
    multiplier = np.array([GOLDEN_GAMMA])
    hashes = mix64(sliding_uint64_view(data) & LEADING_BYTE_MASKS[hashed_width])
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        multiplier = mix64(multiplier) | 1
        hashes[step:] += hashes[:-step] * multiplier
        hashes = hashes[step:]
        hashed_width += step
    return hashes[: max(len(data) - width + 1, 0)]


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words, with ASCII letters lowercased.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` up to
    `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, pattern: str) -> TokenizedTexts:
        """Tokenize texts into matches of `pattern`, which must be a single repeated byte class."""
        data, bounds = bytes_and_offsets(texts)
        lowercased = data.tobytes().lower()
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        lookup_table = (
            np.bincount(list(word_bytes), minlength=256).astype(np.uint8).tobytes()
        )
        in_word = np.frombuffer(
            b"\0" + lowercased.translate(lookup_table) + b"\0", bool
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_start = next_in_word > prev_in_word
        is_end = prev_in_word > next_in_word
        is_start[bounds], is_end[bounds] = next_in_word[bounds], prev_in_word[bounds]
        starts = np.flatnonzero(is_start)
        offsets = np.searchsorted(starts, bounds)
        return cls(
            np.frombuffer(lowercased, np.uint8), starts, np.flatnonzero(is_end), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first `max_bytes` bytes, in eight-byte chunks."""
        chunks = sliding_uint64_view(self.data)
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        hashes = mix64(chunks[self.starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = chunks[self.starts[word_indices] + byte_offsets]
        tail_chunks &= LEADING_BYTE_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, 8)
        ]
        tail_chunks += byte_offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long_words] += row_sums(
            mix64(tail_chunks), lengths_to_offsets(n_tail_chunks)
        )
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles in order, and per-text offsets.

        A text with fewer than `width` words, but at least one, produces a single shingle.
        """
        padding = (width - 1) * np.arange(len(self.offsets))
        padded_hashes = np.zeros(len(self.starts) + padding[-1], np.uint64)
        padded_hashes[
            np.arange(len(self.starts)) + padding[offsets_to_row_indices(self.offsets)]
        ] = self.hashes()
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        shingle_starts = concat_ranges((self.offsets + padding)[:-1], counts)
        return window_hashes(padded_hashes, width)[shingle_starts], lengths_to_offsets(
            counts
        )
