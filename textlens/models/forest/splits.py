"""Best-split search for a batch of nodes in a single pass over the training rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textlens.models.forest.bins import Bins, iter_dense_chunks, pack_arrays
from textlens.models.forest.trees import Node, FlattenedTrees, gini

# Number of nodes whose histograms are shuffled and aggregated under one key.
NODES_PER_GROUP = 64
NO_SPLIT = -1.0

_SPLIT_SCHEMA = (
    "place long, gain double, slot int, cut long, left array<long>, right array<long>"
)


@dataclass(frozen=True)
class _SplitSearch:
    """Split search over a batch of nodes. Each node's candidate slots end with the row-count slot.

    Histograms are stored in one flat array, ordered by node, slot, bin and label.
    """

    bins: Bins
    routes: FlattenedTrees
    n_trees: int
    slots: np.ndarray

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's bootstrap-weighted histograms by node group, skipping bin 0."""
        slots = self.slots.astype(np.intp)
        per_node = self.slots.shape[1]
        offsets = np.r_[0, np.cumsum(2 * self.bins.widths[slots])]
        counts = np.zeros(offsets[-1], np.int64)
        for block in (block for batch in batches for block in batch.to_pylist()):
            for labels, weights, binned in iter_dense_chunks(
                block, self.bins, self.n_trees
            ):
                rows, trees = np.divmod(np.flatnonzero(weights > 0), self.n_trees)
                node_idx = self.routes.follow(trees, binned, rows * binned.shape[1])
                rows, trees, node_idx = (
                    arr[node_idx >= 0] for arr in (rows, trees, node_idx)
                )
                candidate_idx = slots.take(node_idx, axis=0)
                candidate_idx += (rows * binned.shape[1])[:, None]
                bin_idx = binned.take(candidate_idx.ravel())
                nonzero = np.flatnonzero(bin_idx > 0)
                pair_idx = nonzero // per_node
                hist_idx = offsets.take(
                    nonzero + (node_idx.take(pair_idx) - pair_idx) * per_node
                )
                hist_idx += 2 * bin_idx.take(nonzero).astype(np.intp) + labels.take(
                    rows
                ).take(pair_idx)
                np.add.at(
                    counts,
                    hist_idx,
                    weights[rows, trees].astype(np.int64).take(pair_idx),
                )

        group_offsets = offsets[: -1 : NODES_PER_GROUP * per_node]
        for group_id, group_counts in enumerate(np.split(counts, group_offsets[1:])):
            hist_idx = np.flatnonzero(group_counts > 0)
            yield pack_arrays(
                group_id, cells=hist_idx.astype(np.int32), counts=group_counts[hist_idx]
            )

    def choose(
        self, batches: Iterable[pa.RecordBatch], group_id: int
    ) -> pa.RecordBatch:
        """Merge a group's histograms and select each node's highest-gain split (first on ties)."""
        first_node = group_id * NODES_PER_GROUP
        slots = self.slots[first_node : first_node + NODES_PER_GROUP]
        candidates = slots.ravel()
        per_node = slots.shape[1]
        n_bins = self.bins.widths[candidates]
        offsets = np.cumsum(n_bins) - n_bins
        candidate_idx = np.repeat(np.arange(len(candidates)), n_bins)
        counts = np.zeros((len(candidate_idx), 2), np.int64)
        for histogram in (row for batch in batches for row in batch.to_pylist()):
            hist_idx = np.frombuffer(histogram["cells"], np.int32)
            counts.ravel()[hist_idx] += np.frombuffer(histogram["counts"], np.int64)

        # Derive bin 0, which usually holds the zeros, as the node total minus the other bins.
        other_bin_totals = np.add.reduceat(counts, offsets)
        totals = np.repeat(other_bin_totals[per_node - 1 :: per_node], per_node, axis=0)
        counts[offsets] = totals - other_bin_totals
        cumulative = counts.cumsum(axis=0)
        left = cumulative - (cumulative[offsets] - counts[offsets])[candidate_idx]
        right = totals[candidate_idx] - left

        gains = _gini_gains(left, right)
        node_offsets = offsets[::per_node]
        best_idx = node_offsets + [
            node_gains.argmax() for node_gains in np.split(gains, node_offsets[1:])
        ]
        return pa.record_batch(
            {
                "place": first_node + np.arange(len(slots)),
                "gain": gains[best_idx],
                "slot": candidates[candidate_idx[best_idx]],
                "cut": best_idx - offsets[candidate_idx[best_idx]],
                "left": left[best_idx].tolist(),
                "right": right[best_idx].tolist(),
            }
        )


def _gini_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Gini gain of each split, or `NO_SPLIT` if either child is empty."""
    n_left = np.add(*left.T)
    n_right = np.add(*right.T)
    with np.errstate(invalid="ignore"):
        gains = gini(*(left + right).T) - n_left / (n_left + n_right) * gini(*left.T)
        gains -= n_right / (n_left + n_right) * gini(*right.T)
    return np.where(gains >= 0, gains, NO_SPLIT)


def find_best_splits(
    blocks: DataFrame,
    bins: Bins,
    roots: Sequence[Node],
    nodes: Sequence[Node],
    slots: np.ndarray,
) -> list[dict]:
    """Return the `gain`, `slot` and `cut` of each node's best split within its row of `slots`.

    `left` and `right` hold each child's bootstrap-weighted label counts. Counts for the other
    candidate splits are never collected to the driver.
    """
    padded_slots = np.pad(slots, ((0, 0), (0, 1)), constant_values=bins.n_slots)
    search = _SplitSearch(
        bins, FlattenedTrees.to(nodes, roots), len(roots), padded_slots
    )

    def select_splits(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield search.choose(batches, key[0].as_py())

    histograms = blocks.mapInArrow(
        search.count, "key long, cells binary, counts binary"
    )
    splits = histograms.groupBy("key").applyInArrow(select_splits, _SPLIT_SCHEMA)
    return splits.toArrow().sort_by("place").to_pylist()
