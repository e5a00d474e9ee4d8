"""Decision tree structures, traversal and conversion to an MLlib model."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from textlens.models.forest.bins import Bins
from textlens.plans.scratch import create_scratch_dir
from textlens.sources.small import create_local_dataframe

LAST_BIN = 255

_MODEL_PACKAGE = "org.apache.spark.ml.classification"
_FOREST_ONLY_PARAMS = (
    "bootstrap",
    "featureSubsetStrategy",
    "numTrees",
    "subsamplingRate",
)
_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


def gini(
    negatives: np.ndarray | int, positives: np.ndarray | int
) -> np.ndarray | float:
    """Return the Gini impurity of two label counts. At least one must be greater than zero."""
    p_neg = negatives / (negatives + positives)
    p_pos = positives / (negatives + positives)
    return 1 - p_neg * p_neg - p_pos * p_pos


@dataclass(eq=False)
class Node:
    """A node with bootstrap-weighted label counts. If split, bins of `slot` up to `cut` go left."""

    tree: int
    depth: int = 0
    counts: Sequence[int] = (0, 0)
    gain: float = 0.0
    slot: int = 0
    cut: int = LAST_BIN
    children: tuple[Node, ...] = ()

    @property
    def prediction(self) -> float:
        """The majority label, or 0 on a tie."""
        return float(self.counts[1] > self.counts[0])

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def prune(self) -> None:
        """Merge sibling leaves that predict the same label, working bottom-up."""
        for child in self.children:
            child.prune()
        if [child.prediction for child in self.children if not child.children] in (
            [0, 0],
            [1, 1],
        ):
            self.children = ()


@dataclass(frozen=True)
class FlattenedTrees:
    """Trees as arrays indexed by node ID. Roots come first, and a right child follows its sibling.

    Attributes:
        lefts: The ID of each node's left child. A leaf points to itself.
        places: Each node's index in the batch of nodes to split, or -1 if it is not in the batch.
    """

    slots: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    places: np.ndarray
    depth: int

    @classmethod
    def to(cls, targets: Sequence[Node], roots: Sequence[Node]) -> FlattenedTrees:
        """Flatten the trees for traversal from the roots to the target leaves."""
        nodes = list(roots)
        left_ids = []
        target_idx = dict(zip(targets, count()))
        for node_id, node in enumerate(nodes):
            left_ids.append(len(nodes) if node.children else node_id)
            nodes.extend(node.children)
        return cls(
            np.array([node.slot for node in nodes]),
            np.array([node.cut for node in nodes], np.uint8),
            np.array(left_ids),
            np.array([target_idx.get(node, -1) for node in nodes]),
            max(node.depth for node in targets),
        )

    def follow(
        self, tree_ids: np.ndarray, binned: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each (tree, row) pair's target index or -1, given row offsets into `binned`."""
        node_ids = tree_ids
        for _ in range(self.depth):
            goes_right = binned.take(
                offsets + self.slots.take(node_ids)
            ) > self.cuts.take(node_ids)
            node_ids = self.lefts.take(node_ids) + goes_right
        return self.places.take(node_ids)


def _node_rows(root: Node, bins: Bins) -> Iterator[tuple]:
    node_ids = dict(zip(root.walk(), count()))
    for node, node_id in node_ids.items():
        if node.children:
            split = node.slot, [bins.thresholds[node.slot, node.cut]], -1
            split_fields = (
                node.gain,
                *(node_ids[child] for child in node.children),
                split,
            )
        else:
            split_fields = -1.0, -1, -1, (-1, [], -1)
        impurity = gini(*node.counts) if node.gain >= 0 else -1.0
        yield root.tree, (
            node_id,
            node.prediction,
            impurity,
            node.counts,
            sum(node.counts),
            *split_fields,
        )


def to_mllib_model(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    roots: Sequence[Node],
    bins: Bins,
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's persistence format and load them back as a model."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_params = {
        name: params[name] for name in params if name not in _FOREST_ONLY_PARAMS
    }

    def build_metadata(
        model_type: str, uid: str, model_params: dict, **sizes: int
    ) -> str:
        header = {
            "class": f"{_MODEL_PACKAGE}.{model_type}ClassificationModel",
            "uid": uid,
        }
        header |= {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {}}
        return json.dumps(header | {"paramMap": model_params} | sizes)

    sizes = {"numFeatures": bins.n_slots, "numClasses": 2, "numTrees": len(roots)}
    forest_rows = [(build_metadata("RandomForest", estimator.uid, params, **sizes),)]
    tree_rows = [
        (
            root.tree,
            build_metadata("DecisionTree", f"{estimator.uid}_{root.tree}", tree_params),
            1.0,
        )
        for root in roots
    ]
    node_rows = [row for root in roots for row in _node_rows(root, bins)]
    path = create_scratch_dir(spark)
    create_local_dataframe(spark, forest_rows, "value string").coalesce(1).write.text(
        f"{path}/metadata"
    )
    create_local_dataframe(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    create_local_dataframe(spark, node_rows, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)
