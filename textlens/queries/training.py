"""Queries that train detectors on the cleaned corpus and evaluate how well they generalize.

Two split strategies are used. The row-level split assigns texts independently and fits the feature
scaling factors on the whole corpus. The paper-level split keeps a paper's versions together and
fits the factors on the training set only, which prevents leakage from held-out data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from textlens.jobs.train import fit_all_detectors, train_and_select_best
from textlens.labels import TEST, TRAIN, VALIDATION
from textlens.models import bayes, experiments, inspection, reports
from textlens.models.classifiers import (
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
    fit_classifier,
)
from textlens.models.detectors import (
    LinearDetector,
    TrainedDetector,
    score_with_detectors,
)
from textlens.models.training_data import TrainingData
from textlens.operators.features import store_raw_features
from textlens.operators.sampling import assign_paper_folds, split_papers, split_rows
from textlens.plans.partitioning import run_in_parallel
from textlens.plans.scratch import create_scratch_dir
from textlens.queries.inputs import Inputs

# Classifier names mapped to hyperparameter overrides. The last name is intentionally misspelled.
CLASSIFIER_REQUESTS = {
    LOGISTIC_REGRESSION: {"regParam": 0.1, "maxIter": 50},
    NAIVE_BAYES: {"smoothing": 0.5},
    RANDOM_FOREST: {"numTrees": 20, "maxDepth": 5},
    "naivebayes": None,
}


def _build_row_split_data(inputs: Inputs) -> TrainingData:
    return TrainingData.build(
        split_rows(inputs.corpus()), inputs.rules, fit_on_all=True
    )


def _build_paper_split_data(inputs: Inputs) -> TrainingData:
    return TrainingData.build(split_papers(inputs.corpus()), inputs.rules)


def _build_attribution_features(inputs: Inputs) -> DataFrame:
    corpus = split_papers(inputs.corpus())
    return store_raw_features(corpus, inputs.rules, "split", "label", "model")


def _score_held_out(
    inputs: Inputs, name: str, *raw_score_cols: Column | str
) -> DataFrame:
    data = _build_row_split_data(inputs)
    scored = fit_classifier(name, data).predict(data.vectors(VALIDATION, TEST))
    return scored.select(
        "doc_id", "split", "label", *raw_score_cols, "p_generated", "prediction"
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train L2-regularized logistic regression and return its weights (intercept in slot -1)."""
    classifier = fit_classifier(
        LOGISTIC_REGRESSION, _build_row_split_data(Inputs(spark, data_dir))
    )
    return inspection.logistic_weights(spark, classifier)


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and score the validation and test sets."""
    margin = col("raw_generated").alias("margin")
    return _score_held_out(Inputs(spark, data_dir), LOGISTIC_REGRESSION, margin)


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the log priors and log weights of multinomial naive Bayes with Laplace smoothing."""
    data = _build_row_split_data(Inputs(spark, data_dir))
    return bayes.fit_parameters(data.raw_rows(TRAIN), data.state)


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes and score the validation and test sets."""
    return _score_held_out(
        Inputs(spark, data_dir), NAIVE_BAYES, "raw_human", "raw_generated"
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest with 60 trees and score the validation and test sets."""
    return _score_held_out(Inputs(spark, data_dir), RANDOM_FOREST)


def stylometry_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances for the three stylometric features."""
    classifier = fit_classifier(
        RANDOM_FOREST, _build_row_split_data(Inputs(spark, data_dir))
    )
    return inspection.style_importance(spark, classifier)


def train_classifier_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validate each classifier in `CLASSIFIER_REQUESTS`, flagging unknown names."""
    return experiments.validate_requests(
        _build_row_split_data(Inputs(spark, data_dir)), CLASSIFIER_REQUESTS
    )


def train_detector(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Train three classifiers on a row-level split, then test and save the best on validation."""
    data = _build_row_split_data(Inputs(spark, data_dir))
    return train_and_select_best(
        data, f"{save_to or create_scratch_dir(spark)}/detector"
    ).summary(spark)


def train_detector_by_paper(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Train, select, test and save a detector, using a paper-level split to prevent leakage."""
    data = _build_paper_split_data(Inputs(spark, data_dir))
    return train_and_select_best(
        data, f"{save_to or create_scratch_dir(spark)}/detector"
    ).summary(spark)


def save_reload_detector(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Score the incoming records with each detector type, before saving and after reloading."""
    inputs = Inputs(spark, data_dir)
    model_dir = save_to or create_scratch_dir(spark)
    trained = fit_all_detectors(_build_row_split_data(inputs))

    def save_and_reload(name: str) -> TrainedDetector:
        trained[name].save(spark, f"{model_dir}/{name}")
        return TrainedDetector.load(spark, f"{model_dir}/{name}")

    loaded = run_in_parallel(spark, save_and_reload, trained)
    reloaded = {f"{name}_reloaded": detector for name, detector in loaded.items()}
    comparisons = (
        struct(
            lit(name).alias("classifier"),
            "record_id",
            col(f"{name}.p_generated").alias("p_before"),
            col(f"{name}_reloaded.p_generated").alias("p_after"),
            col(f"{name}_reloaded.prediction"),
        )
        for name in trained
    )
    scored = score_with_detectors(inputs.texts("incoming_texts"), trained | reloaded)
    return scored.select(inline(array(*comparisons)))


def trial_retrained_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed and retrained detectors' predictions on the incoming records.

    Logistic regression is trained on a paper-level split, exported to detector tables and reloaded,
    as in a real rollout. The deployed detector produces `previous_prediction`, and the retrained
    detector produces the current prediction.
    """
    inputs = Inputs(spark, data_dir)
    name = "retrained"
    trained = experiments.fit_detector(
        LOGISTIC_REGRESSION, _build_paper_split_data(inputs)
    )
    tables = inspection.linear_detector_tables(spark, trained, name)
    retrained = LinearDetector.from_tables(*tables, name, inputs.rules)
    return reports.count_prediction_changes(
        inputs.texts("incoming_texts"), inputs.detector(), retrained
    )


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression regularization on the validation set of a paper-level split."""
    return experiments.compare_penalties(
        _build_paper_split_data(Inputs(spark, data_dir))
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation metrics for TF-IDF features, stylometric features and both combined."""
    return experiments.compare_feature_sets(
        _build_paper_split_data(Inputs(spark, data_dir))
    )


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of naive Bayes, grouped by paper."""
    inputs = Inputs(spark, data_dir)
    corpus = assign_paper_folds(inputs.corpus(), n_folds=5)
    raw_features = store_raw_features(corpus, inputs.rules, "fold", "label")
    return bayes.cross_validate(raw_features, inputs.rules)


def unseen_generator_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive Bayes recall for each generator when it is held out from training."""
    inputs = Inputs(spark, data_dir)
    return bayes.recall_on_unseen_generators(
        _build_attribution_features(inputs), inputs.rules
    )


def attribute_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for naive Bayes authorship attribution on held-out texts."""
    inputs = Inputs(spark, data_dir)
    return bayes.author_confusion_matrix(
        _build_attribution_features(inputs), inputs.rules
    )
