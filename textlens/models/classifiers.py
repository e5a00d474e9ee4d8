"""The three MLlib classifier types that a detector can use."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from textlens.labels import GENERATED, HUMAN, LABELS, TRAIN
from textlens.models.forest.estimator import SparseForestClassifier
from textlens.models.training_data import TrainingData
from textlens.sources.small import create_local_dataframe

logger = logging.getLogger(__name__)

LOGISTIC_REGRESSION = "LogisticRegression"
NAIVE_BAYES = "NaiveBayes"
RANDOM_FOREST = "RandomForest"

_MLLIB_OUTPUTS = ("rawPrediction", "probability", "prediction")
ABSENT_LABEL_WEIGHT = 1e-12


class UnknownClassifierError(ValueError):
    """Raised for a classifier name that is not in `CLASSIFIERS`."""


@dataclass(frozen=True)
class ClassifierSpec:
    """An MLlib estimator with its model class, default parameters and training data accessor."""

    estimator: type[Estimator]
    model: type[Model]
    defaults: Mapping[str, Any]
    train_rows: Callable[[TrainingData], DataFrame]


CLASSIFIERS = {
    LOGISTIC_REGRESSION: ClassifierSpec(
        LogisticRegression,
        LogisticRegressionModel,
        {"maxIter": 30, "regParam": 0.01},
        TrainingData.gradient_rows,
    ),
    NAIVE_BAYES: ClassifierSpec(
        NaiveBayes,
        NaiveBayesModel,
        {"smoothing": 1.0},
        lambda data: data.vectors(TRAIN),
    ),
    RANDOM_FOREST: ClassifierSpec(
        SparseForestClassifier,
        RandomForestClassificationModel,
        # Caching node ids gives the same trees, but uses dense rows and reads them twice per level.
        {"numTrees": 60, "maxDepth": 10, "seed": 42, "cacheNodeIds": False},
        TrainingData.forest_rows,
    ),
}


def get_classifier_spec(name: str) -> ClassifierSpec:
    """Look up a classifier spec by its exact name."""
    if name not in CLASSIFIERS:
        known = ", ".join(CLASSIFIERS)
        raise UnknownClassifierError(
            f"There is no classifier {name!r}; the known ones are {known}"
        )
    return CLASSIFIERS[name]


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its classifier name and wall-clock training time."""

    name: str
    model: Model
    fit_seconds: float = 0.0

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Replace `features` with `raw_human`, `raw_generated`, `p_generated` and `prediction`.

        The raw scores are model-specific: opposite margins for logistic regression, log
        likelihoods for naive Bayes and summed votes for a random forest.
        """
        raw_prediction = vector_to_array(col("rawPrediction"))
        p_generated = vector_to_array(col("probability"))[GENERATED]
        scores = {
            "raw_human": raw_prediction[HUMAN],
            "raw_generated": raw_prediction[GENERATED],
        }
        return (
            self.model.transform(vectors.drop(*_MLLIB_OUTPUTS))
            .withColumns({**scores, "p_generated": p_generated})
            .drop("features", *_MLLIB_OUTPUTS)
            .withColumn("prediction", (col("p_generated") > 0.5).cast("double"))
        )


def _fit_class_priors(estimator: Estimator, data: TrainingData) -> Model:
    """Fit on one weighted, all-zero row per label, which gives a finite two-class model.

    Given only one label, MLlib would return an infinite intercept or a one-entry probability.
    """
    weights = [
        (label, data.counts[TRAIN, label] + ABSENT_LABEL_WEIGHT) for label in LABELS
    ]
    zero_vector = array_to_vector(array_repeat(lit(0.0), data.state.rules.n_features))
    weights_df = create_local_dataframe(data.spark, weights, "label int, weight double")
    params = {estimator.weightCol: "weight"}
    if estimator.hasParam("bootstrap"):
        params[estimator.bootstrap] = False
    return estimator.fit(weights_df.withColumn("features", zero_vector), params)


def _drop_training_summary(model: Model, spark: SparkSession) -> None:
    """Clear the training summary so the session it references isn't serialized into scoring tasks.

    In Spark 4.1 that serialization fails once anything in the session has used an `Observation`.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())


def fit_classifier(
    name: str, data: TrainingData, params: Mapping[str, Any] | None = None
) -> Classifier:
    """Fit the named classifier on the train split. `params` override individual defaults.

    Raises:
        UnknownClassifierError: If the name is not in `CLASSIFIERS`.
    """
    spec = get_classifier_spec(name)
    estimator = spec.estimator(**{**spec.defaults, **(params or {})})
    start_time = time.perf_counter()
    if data.has_both_labels:
        model = estimator.fit(spec.train_rows(data))
    else:
        logger.warning(
            "The train rows lack a label, so %s will score all texts alike", name
        )
        model = _fit_class_priors(estimator, data)
    fit_seconds = time.perf_counter() - start_time
    _drop_training_summary(model, data.spark)
    logger.info("Fitted %s on %d rows in %.2f s", name, data.size(TRAIN), fit_seconds)
    return Classifier(name, model, fit_seconds)
