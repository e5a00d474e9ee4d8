"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer with full avalanche, to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.int64 if values.dtype == bool else values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the values and their new row offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window by repeatedly doubling up to `window_size`."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in `sorted_values`, and their indices in that array."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]


def composite_sort_key(key: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Combine non-negative integer columns into one key that preserves lexicographic order.

    Packing as many columns as fit into an int64 takes far fewer sorts than one per column.
    """
    for column in columns:
        if _domain_size(key) * _domain_size(column) >= 2**63:
            key = sorted_groups(key)[1]
        if _domain_size(key) * _domain_size(column) >= 2**63:
            column = sorted_groups(column)[1]
        key = key.astype(np.int64, copy=False) * _domain_size(column) + column.astype(
            np.int64, copy=False
        )
    return key


def sorted_groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows, returning one row index per group in key order and each row's group ID."""
    key = composite_sort_key(*columns)
    return _groups_from_sort_order(key, np.argsort(key))


def hash_groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group unsigned hashes like `sorted_groups`, but faster. In rare cases a group may be split.

    The low bits of each hash are replaced with its row index, so a plain sort can replace argsort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    return _groups_from_sort_order(hashes, keys.view(np.int64))


def _groups_from_sort_order(
    key: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_group_start = run_start_mask(key[order])
    group_ids = np.empty(len(key), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def group_sums(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Sum integer values by the group IDs returned by `sorted_groups`."""
    return np.bincount(group_ids, values).astype(np.int64)


def _domain_size(values: np.ndarray) -> int:
    return int(values.max(initial=0)) + 1
