"""Compare the sparse random forest with MLlib's dense implementation."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from textlens.models.forest import bins
from textlens.models.forest.estimator import SparseForestClassifier
from textlens.plans.scratch import pin_partitions


def train_rows(spark, n_rows, n_slots, n_sampled_slots=8):
    """Generate sparse counts with noisy labels. The last slot is a signed continuous feature."""
    rng, rows = np.random.default_rng(n_rows), []
    for row_index in range(n_rows):
        label = row_index % 2
        slots = rng.integers(
            label * n_slots // 20, n_slots - 1, n_sampled_slots
        ).tolist()
        counts = dict(zip(slots, rng.geometric(0.3, n_sampled_slots).tolist()))
        vector = Vectors.sparse(n_slots, counts | {n_slots - 1: rng.normal(label / 2)})
        rows.append(
            (label, vector if row_index % 50 else Vectors.dense(vector.toArray()))
        )
    return pin_partitions(spark.createDataFrame(rows, ["label", "features"]))


def assert_same_forest(model, expected, df):
    assert (
        model.toDebugString.splitlines()[1:] == expected.toDebugString.splitlines()[1:]
    )
    assert model.featureImportances == expected.featureImportances
    scores = [
        forest.transform(df).select("probability").collect()
        for forest in (model, expected)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    ("n_rows", "n_slots", "params"),
    [
        (12_000, 300, {"numTrees": 40, "maxDepth": 6, "maxMemoryInMB": 1}),
        (300, 40, {"numTrees": 3, "maxDepth": 8}),
        (300, 40, {"numTrees": 1, "maxDepth": 3}),
        (2, 40, {"numTrees": 20, "maxDepth": 3}),
        (300, 40, {"numTrees": 3, "maxDepth": 3, "impurity": "entropy"}),
    ],
    ids=[
        "sampled bins and little memory",
        "few trees",
        "one tree",
        "two rows",
        "entropy",
    ],
)
def test_trees_match_mllib(spark, monkeypatch, n_rows, n_slots, params):
    monkeypatch.setattr(bins, "BLOCK_ROWS", 1024)
    train_df = train_rows(spark, n_rows, n_slots)
    model = SparseForestClassifier(seed=7, **params).fit(train_df)
    assert_same_forest(
        model, RandomForestClassifier(seed=7, **params).fit(train_df), train_df
    )


def test_blocks_use_sparse_storage(spark):
    train_df = train_rows(spark, 2000, 4099)
    blocks = bins.store_blocks(
        train_df, bins.fit_bins(train_df, 32, seed=1), 60, seed=1
    ).collect()
    assert sum(len(block.labels) for block in blocks) == 2000
    assert sum(len(field) for block in blocks for field in block) < 2000 * 200
