"""Random forest estimator that trains in repeated passes over sparse data."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from textlens.models.forest.bins import Bins, fit_bins, store_blocks
from textlens.models.forest.draws import FeatureSubsetSampler, get_tree_order
from textlens.models.forest.splits import find_best_splits
from textlens.models.forest.trees import Node, to_mllib_model

SPARSE_PARAMS = {"numTrees", "maxDepth", "seed", "maxMemoryInMB"}
BYTES_PER_BIN = 16


class SparseForestClassifier(RandomForestClassifier):
    """Trains the same trees as `RandomForestClassifier` without storing or counting zero values.

    Labels must be 0 or 1, and row partitioning and order must be stable across reads.
    Falls back to MLlib if any parameter outside `SPARSE_PARAMS` differs from its default.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        params = self.extractParamMap()
        defaults = self._defaultParamMap
        overridden = {
            param.name for param in params if params[param] != defaults.get(param)
        }
        if overridden - SPARSE_PARAMS:
            return super()._fit(dataset)
        bins = fit_bins(dataset, self.getMaxBins(), self.getSeed())
        roots = self._grow(
            store_blocks(dataset, bins, self.getNumTrees(), self.getSeed()), bins
        )
        for root in roots:
            root.prune()
        return to_mllib_model(dataset.sparkSession, self, roots, bins)

    def _grow(self, blocks: DataFrame, bins: Bins) -> list[Node]:
        """Grow the trees. Each pass splits the newest nodes whose histograms fit `maxMemoryInMB`."""
        spark = blocks.sparkSession
        roots = [Node(tree_id) for tree_id in range(self.getNumTrees())]
        sampler = FeatureSubsetSampler(spark, bins.n_slots, len(roots), self.getSeed())
        stack = roots[::-1]
        while stack:
            slots = sampler.peek(len(stack))
            n_bytes = BYTES_PER_BIN * bins.widths[slots].sum(axis=1).cumsum()
            n_nodes = max(
                1, np.searchsorted(n_bytes, self.getMaxMemoryInMB() << 20, "right")
            )
            # Also discard the feature subset of the first node that does not fit in this pass.
            sampler.discard(n_nodes + 1)
            nodes = stack[:n_nodes]
            splits = dict(
                zip(
                    nodes, find_best_splits(blocks, bins, roots, nodes, slots[:n_nodes])
                )
            )
            tree_order = get_tree_order(spark, (node.tree for node in nodes))
            nodes.sort(key=lambda node: tree_order.index(node.tree))
            new_nodes = [
                child for node in nodes for child in self._split(node, splits[node])
            ]
            stack = new_nodes[::-1] + stack[n_nodes:]
        return roots

    def _split(self, node: Node, split: dict) -> list[Node]:
        """Split a node if the gain is positive, and return the children that can split further."""
        child_counts = split["left"], split["right"]
        node.counts, node.gain = [
            left + right for left, right in zip(*child_counts)
        ], split["gain"]
        if node.gain > 0 and node.depth < self.getMaxDepth():
            node.slot, node.cut = split["slot"], split["cut"]
            node.children = tuple(
                Node(node.tree, node.depth + 1, counts) for counts in child_counts
            )
        return [
            child
            for child in node.children
            if child.depth < self.getMaxDepth() and all(child.counts)
        ]
