"""Score document toxicity with ordinal regression on word and stem features.

Spark draws a bounded sample of labeled documents and selects the features associated with the
grade. The model is fitted on that small matrix, and then scores every document without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    log,
    sort_array,
    when,
    xxhash64,
)

from textlens.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    unique_per_row,
)
from textlens.llm.common.documents import key_documents, map_texts, merge_result_columns
from textlens.llm.common.texts import (
    ALPHANUMERIC_WORD_PATTERN,
    TokenizedTexts,
    to_list_array,
)
from textlens.llm.common.workspace import CheckpointWorkspace
from textlens.llm.ordinal import fit_cumulative_link, sigmoid
from textlens.plans.partitioning import broadcast_if_small

STEM_BYTES = 5
SHINGLE_WORDS = 5
SEVERITY_FIELDS = "severity double, grade int, p_toxic double, toxic boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Severity model training settings. The first two limit the data collected to the driver.

    Attributes:
        max_examples: Maximum number of labeled documents to train on, sampled by id hash.
        max_features: Maximum number of features in the model, ranked by G statistic.
        min_evidence: Minimum G statistic between a feature and a grade threshold.
            About 1 in 10,000 features reaches 15 by chance.
        penalty: L2 regularization strength.
    """

    max_examples: int = 50_000
    max_features: int = 2_000
    min_evidence: float = 15.0
    penalty: float = 0.05


def _hash_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of each word and its stem, along with the per-text offsets."""
    hash_pairs = np.stack([words.hashes(), words.hashes(STEM_BYTES)], axis=1)
    return hash_pairs.astype(np.int32).ravel(), 2 * words.offsets


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with weights shared by all `grades` and thresholds between adjacent grades."""

    grades: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> tuple:
        """Return the `SEVERITY_FIELDS` for each text. Repeated features count once per text."""
        features, offsets = _hash_features(
            TokenizedTexts.split(texts, ALPHANUMERIC_WORD_PATTERN)
        )
        slots = pc.fill_null(
            pc.index_in(features, pa.array(self.features)), -1
        ).to_numpy()
        matched = np.flatnonzero(slots >= 0)
        slots, offsets = unique_per_row(
            slots[matched], np.searchsorted(matched, offsets)
        )
        margins = np.bincount(
            offsets_to_row_indices(offsets), self.weights[slots], len(texts)
        )

        exceedance_probs = sigmoid(margins[:, None] - self.thresholds)
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        p_toxic = grade_probs[:, self.grades > 0].sum(axis=1).clip(0, 1)
        median_grade = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
        return grade_probs @ self.grades, median_grade, p_toxic, median_grade > 0


def _extract_minhash_and_features(texts: pa.Array) -> tuple:
    """Return each text's MinHash, which near-duplicates usually share, and distinct features."""
    words = TokenizedTexts.split(texts, ALPHANUMERIC_WORD_PATTERN)
    shingles, offsets = words.shingles(SHINGLE_WORDS)
    minhash = np.zeros(len(texts), np.int64)
    has_words = words.counts > 0
    minhash[has_words] = np.minimum.reduceat(
        shingles.view(np.int64), offsets[:-1][has_words]
    )
    return minhash, to_list_array(*unique_per_row(*_hash_features(words)))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one `example` per MinHash and grade, so that near-duplicate texts count once."""
    featurized = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(labels), "doc_id")
        .select(
            "grade",
            map_texts(
                _extract_minhash_and_features, "family long, features array<int>"
            ).alias("own"),
        )
    )
    return featurized.groupBy(
        xxhash64("own.family", "grade").alias("example"), "grade"
    ).agg(F.min("own.features").alias("features"))


def _log_likelihood(n_positive: Column, n_total: Column) -> Column:
    def term(count: Column) -> Column:
        return when(count > 0, count * log(count / n_total)).otherwise(0.0)

    return term(n_positive) + term(n_total - n_positive)


def _select_informative_features(
    examples: DataFrame, grade_counts: dict[int, int], config: TrainingConfig
) -> DataFrame:
    """Select the top features by their maximum G statistic across grade thresholds."""
    n_total = sum(grade_counts.values())
    n_present = F.count("*")

    def g_statistic(threshold: int) -> Column:
        n_above = sum(
            count for grade, count in grade_counts.items() if grade > threshold
        )
        n_present_above = count_if(col("grade") > threshold)
        return 2 * (
            _log_likelihood(n_present_above, n_present)
            + _log_likelihood(n_above - n_present_above, n_total - n_present)
            - _log_likelihood(lit(n_above), lit(n_total))
        )

    max_g_statistic = array_max(array(*map(g_statistic, sorted(grade_counts)[:-1])))
    return (
        examples.select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(max_g_statistic.alias("evidence"))
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "feature")
        .limit(config.max_features)
        .select("feature")
    )


def train_severity(
    docs: DataFrame, grades: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model on the documents labeled in `grades` by `doc_id` and integer `grade`.

    Grade 0 is non-toxic. Label rows containing a null are dropped, and duplicate ids keep the
    highest grade. With a single grade the model always predicts it; with none it predicts 0.
    """
    sampled_labels = (
        grades.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        examples = workspace.store(
            _build_training_examples(docs, workspace.store(sampled_labels))
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            empty = np.zeros(0, np.int32)
            return SeverityModel(
                np.array(list(grade_counts) or [0]), empty, empty, empty
            )

        top_features = workspace.store(
            _select_informative_features(examples, grade_counts, config)
        )
        features = np.sort(top_features.toArrow()["feature"].to_numpy())
        example_features = (
            examples.select("example", explode("features").alias("feature"))
            .join(broadcast_if_small(top_features), "feature")
            .groupBy("example")
            .agg(sort_array(collect_list("feature")).alias("present"))
        )
        matrix = (
            examples.drop("features")
            .join(example_features, "example", "left")
            .toArrow()
        )

    matrix = matrix.sort_by("example")
    unique_grades, grade_indices = np.unique(
        matrix["grade"].to_numpy(), return_inverse=True
    )
    slots = np.searchsorted(features, pc.list_flatten(matrix["present"]).to_numpy())
    offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(matrix["present"]), 0).to_numpy()
    )
    params = fit_cumulative_link(
        slots, offsets, grade_indices, len(features), config.penalty
    )
    return SeverityModel(unique_grades, features, *params)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each row independently, using its full text.

    Returns:
        All input rows and columns, plus `severity` (expected grade), `grade` (median grade),
        `p_toxic` (probability of a grade above 0) and `toxic` (whether the median is above 0).
        A null or empty text has no features and gets the model's baseline prediction.
    """
    scored = key_documents(docs).select(
        "row", map_texts(model.predict, SEVERITY_FIELDS).alias("own")
    )
    scored = scored.select("row", "own.*")
    return merge_result_columns(
        scored, {name: col(name) for name in scored.columns[1:]}
    )
