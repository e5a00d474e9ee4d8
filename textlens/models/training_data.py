"""A split corpus, featurized once and shared by every fit and evaluation in a job."""

from __future__ import annotations

from collections import Counter
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from textlens.labels import LABELS, TRAIN
from textlens.models.feature_state import FeatureState
from textlens.operators.features import store_raw_features
from textlens.plans.partitioning import task_count
from textlens.plans.scratch import pin_partitions
from textlens.rules import TextRules

# Bootstrap sampling runs per partition, so changing the partitioning changes the trees.
ROWS_PER_FOREST_PARTITION = (500, 20_000)
# Below the lower bound, a gradient aggregation task takes longer to schedule than to run.
ROWS_PER_GRADIENT_TASK = (25_000, 250_000)


class TrainingData:
    """Materialized raw features with `doc_id`, `split` and `label`, plus their scaling state.

    `counts` holds the number of rows by split and label.
    """

    def __init__(
        self,
        raw: DataFrame,
        state: FeatureState,
        counts: Counter[tuple[str, int]],
        max_train_rows: int | None = None,
    ):
        self.raw = raw
        self.state = state
        self.counts = counts
        self.max_train_rows = max_train_rows
        self._forest_rows: DataFrame | None = None
        self._forest_rows_lock = Lock()

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        rules: TextRules,
        fit_on_all: bool = False,
        max_train_rows: int | None = None,
    ) -> TrainingData:
        """Featurize a clean corpus that has a `split` column.

        Scaling factors are fitted on the training rows. With `fit_on_all` they are fitted on every
        row, which leaks held-out texts, but not their labels, into the features.

        Random forests are the slowest to fit, so `max_train_rows` downsamples their input to about
        that many rows by hashing `doc_id`. Other classifiers always use the full training set.
        """
        raw = store_raw_features(corpus, rules, "doc_id", "split", "label")
        state = FeatureState.fit(
            raw if fit_on_all else raw.filter(col("split") == TRAIN), rules
        )
        count_rows = raw.groupBy("split", "label").count().collect()
        counts = Counter({(split, label): n for split, label, n in count_rows})
        return cls(raw, state, counts, max_train_rows)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.raw.sparkSession

    def size(self, split: str) -> int:
        """Return the number of rows in a split."""
        return sum(self.counts[split, label] for label in LABELS)

    @property
    def has_both_labels(self) -> bool:
        """Whether the training set has both human and generated texts, as a useful fit requires."""
        return all(self.counts[TRAIN, label] for label in LABELS)

    def raw_rows(self, *splits: str) -> DataFrame:
        """Return the raw features of the given splits."""
        return self.raw.filter(col("split").isin(*splits))

    def vectors(self, *splits: str) -> DataFrame:
        """Return the rows of the given splits with their scaled `features` vectors."""
        scaled = self.state.add_vectors(self.raw_rows(*splits))
        return scaled.select("doc_id", "split", "label", "features")

    def forest_rows(self) -> DataFrame:
        """Return the forest training vectors, built only once even across concurrent fits.

        Bootstrap sampling depends on row order. Partitioning and sorting by `doc_id`, then
        checkpointing, keeps that order stable across reruns and when a lost partition is reread.
        """
        with self._forest_rows_lock:
            if self._forest_rows is None:
                raw, n_rows = self.raw_rows(TRAIN), self.size(TRAIN)
                if self.max_train_rows is not None and n_rows > self.max_train_rows:
                    raw = raw.filter(
                        pmod(xxhash64("doc_id"), n_rows) < self.max_train_rows
                    )
                    n_rows = self.max_train_rows
                raw = raw.repartition(
                    task_count(n_rows, ROWS_PER_FOREST_PARTITION), "doc_id"
                )
                vectors = self.state.add_vectors(raw.sortWithinPartitions("doc_id"))
                self._forest_rows = pin_partitions(vectors.select("label", "features"))
            return self._forest_rows

    def gradient_rows(self) -> DataFrame:
        """Return the training vectors, coalesced without a shuffle to cut scheduling overhead."""
        return self.vectors(TRAIN).coalesce(
            task_count(self.size(TRAIN), ROWS_PER_GRADIENT_TASK)
        )

    def with_state(self, state: FeatureState) -> TrainingData:
        """Return a copy that scales the same rows with the given feature state."""
        return TrainingData(self.raw, state, self.counts, self.max_train_rows)
