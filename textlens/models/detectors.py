"""End-to-end detectors that turn raw text into predictions.

Scoring is a projection with the weights embedded in the plan. It needs no join, shuffle or state,
so the same call works on batch and streaming DataFrames.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from textlens.functions.vectors import sigmoid, sparse_dot
from textlens.models.classifiers import CLASSIFIERS, Classifier, get_classifier_spec
from textlens.models.feature_state import FeatureState
from textlens.operators.features import add_raw_features
from textlens.operators.text import clean_texts
from textlens.rules import STYLE_FEATURES, TextRules
from textlens.sources.documents import read_document, write_document
from textlens.sources.paths import replacing_own_output


class Detector(ABC):
    """Base class for detectors, which score texts using the text rules they were built with."""

    name: str
    rules: TextRules

    @abstractmethod
    def classify(self, raw: DataFrame) -> DataFrame:
        """Add `p_generated` and `prediction` to a DataFrame of raw features."""

    def score(self, texts: DataFrame) -> DataFrame:
        """Classify every `text` that meets the minimum token count, and drop the others.

        The output retains the token and raw feature columns. Select the ones that you need.
        """
        return self.classify(
            add_raw_features(clean_texts(texts, self.rules), self.rules)
        )


@dataclass(frozen=True)
class LinearDetector(Detector):
    """A detector whose `margin` is an intercept plus a weighted sum of the raw features."""

    name: str
    rules: TextRules
    intercept: float
    weights: tuple[float, ...] = field(repr=False)

    @classmethod
    def from_tables(
        cls, detectors: DataFrame, slots: DataFrame, name: str, rules: TextRules
    ) -> LinearDetector:
        """Load a detector from an intercept table and a table of per-slot factors and coefficients.

        Missing slots get a weight of 0. The number of rows collected is bounded by the slot count.

        Raises:
            LookupError: If no detector has that name.
            ValueError: If the detector has duplicate slots.
        """
        matches_name = col("detector") == name
        detector_row = detectors.filter(matches_name).select("intercept").first()
        if detector_row is None:
            raise LookupError(f"There is no saved detector named {name!r}")
        rows = (
            slots.filter(matches_name & col("slot").between(0, rules.n_features - 1))
            .select("slot", col("factor") * col("coefficient"))
            .take(rules.n_features + 1)
        )
        weight_by_slot = dict(rows)
        if len(weight_by_slot) < len(rows):
            raise ValueError(f"The saved detector {name!r} lists a slot more than once")
        weights = tuple(
            weight_by_slot.get(slot, 0.0) for slot in range(rules.n_features)
        )
        return cls(name, rules, detector_row["intercept"], weights)

    def classify(self, raw: DataFrame) -> DataFrame:
        """Add `margin`, `p_generated` and `prediction` to a DataFrame of raw features."""
        term_sum = sparse_dot(col("term_counts"), self.weights)
        style_weights = zip(
            STYLE_FEATURES, self.weights[self.rules.hash_slots :], strict=True
        )
        weighted_sum = sum(
            (col(name) * weight for name, weight in style_weights), start=term_sum
        )
        margin = col("margin")
        return raw.withColumn("margin", self.intercept + weighted_sum).withColumns(
            {"p_generated": sigmoid(margin), "prediction": (margin > 0).cast("double")}
        )


@dataclass(frozen=True)
class TrainedDetector(Detector):
    """An MLlib classifier of any type, together with the feature state that it was fitted on."""

    state: FeatureState
    classifier: Classifier

    @property
    def name(self) -> str:
        """The name of the classifier type."""
        return self.classifier.name

    @property
    def rules(self) -> TextRules:
        """The text rules used during training."""
        return self.state.rules

    def classify(self, raw: DataFrame) -> DataFrame:
        """Add the classifier's raw scores, `p_generated` and `prediction` to raw features."""
        return self.classifier.predict(self.state.add_vectors(raw))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to `path`, replacing an existing one only once the write completes."""
        manifest = {
            "classifier": self.name,
            "model_uid": self.classifier.model.uid,
            "fit_seconds": self.classifier.fit_seconds,
            "features": self.state.to_document(),
        }
        with replacing_own_output(spark, path) as staging_path:
            self.classifier.model.save(f"{staging_path}/classifier")
            write_document(spark, manifest, f"{staging_path}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainedDetector:
        """Load a saved detector, reading its classifier type from the manifest.

        Raises:
            ValueError: If the saved classifier and feature state come from different detectors.
        """
        manifest = read_document(spark, f"{path}/manifest")
        name = manifest["classifier"]
        model = get_classifier_spec(name).model.load(f"{path}/classifier")
        if model.uid != manifest["model_uid"]:
            raise ValueError(
                f"The classifier and the features in {path} don't belong together"
            )
        classifier = Classifier(name, model, manifest["fit_seconds"])
        return cls(FeatureState.from_document(manifest["features"]), classifier)

    @classmethod
    def from_mllib(
        cls,
        spark: SparkSession,
        pipeline_path: str,
        classifier_path: str,
        rules: TextRules,
    ) -> TrainedDetector:
        """Load a feature pipeline and a classifier saved in MLlib's native format.

        `rules` describe how the training texts were tokenized. See `FeatureState.from_pipeline`.

        Raises:
            UnknownClassifierError: If the classifier type is not supported.
        """
        class_name = read_document(spark, f"{classifier_path}/metadata")[
            "class"
        ].rpartition(".")[2]
        name = {spec.model.__name__: name for name, spec in CLASSIFIERS.items()}.get(
            class_name, class_name
        )
        classifier = Classifier(
            name, get_classifier_spec(name).model.load(classifier_path)
        )
        state = FeatureState.from_pipeline(PipelineModel.load(pipeline_path), rules)
        return cls(state, classifier)


def score_with_detectors(
    texts: DataFrame, detectors: Mapping[str, Detector]
) -> DataFrame:
    """Score texts with several detectors, tokenizing them once.

    Each key becomes a struct column holding that detector's `p_generated` and `prediction`.

    Raises:
        ValueError: If the detectors use different text rules.
    """
    rules, *other_rules = {detector.rules for detector in detectors.values()}
    if other_rules:
        raise ValueError(
            "Detectors can only be scored side by side under the same text rules"
        )
    scored = add_raw_features(clean_texts(texts, rules), rules)
    for output_col, detector in detectors.items():
        prediction_struct = struct("p_generated", "prediction").alias(output_col)
        scored = detector.classify(scored).select(*scored.columns, prediction_struct)
    return scored
