"""Test trained models against reference results, save/load round trips and held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, StandardScaler, VectorAssembler
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from tests.support import assert_rows, pairwise_auc, collect_sorted_rows, run_sql
from textlens.cli import main
from textlens.jobs.train import fit_all_detectors, train_and_select_best
from textlens.labels import TEST, TRAIN, VALIDATION
from textlens.models import bayes, experiments, inspection
from textlens.models.classifiers import (
    CLASSIFIERS,
    Classifier,
    UnknownClassifierError,
    fit_classifier,
)
from textlens.models.detectors import LinearDetector, TrainedDetector
from textlens.models.forest.estimator import SparseForestClassifier
from textlens.models.training_data import TrainingData
from textlens.operators.sampling import split_rows
from textlens.operators.text import add_stylometry, clean_texts
from textlens.plans import partitioning
from textlens.queries import preparation_sql, scoring_sql, training, training_sql
from textlens.queries.evaluation_sql import classification_metrics_sql
from textlens.queries.inputs import Inputs
from textlens.rules import STYLE_FEATURES, TextRules
from textlens.stop_words import ARABIC_STOP_WORDS


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def corpus(inputs):
    return split_rows(inputs.corpus())


@pytest.fixture(scope="module")
def data(inputs, corpus):
    return TrainingData.build(corpus, inputs.rules)


@pytest.fixture(scope="module")
def detectors(data):
    return fit_all_detectors(data)


def count_split_rows(sql, split, data_dir):
    return run_sql(f"FROM ({sql}) WHERE split = '{split}'", data_dir).num_rows


def regularized_loss(x, y, intercept, weights):
    margins = intercept + x @ weights
    return np.logaddexp(0, (1 - 2 * y) * margins).mean() + 0.01 / 2 * weights @ weights


def min_regularized_loss(x, y):
    """Minimize the loss with Newton's method in the row space of `x`, which holds the optimum."""
    eigenvalues, eigenvectors = np.linalg.eigh(x @ x.T)
    reduced = eigenvectors * np.sqrt(eigenvalues.clip(0))
    design = np.column_stack([np.ones(len(y)), reduced])
    penalty = np.r_[0, np.full(len(y), 0.01)]
    theta = np.zeros(len(y) + 1)
    for _ in range(20):
        p = 1 / (1 + np.exp(-design @ theta))
        hessian = design.T * (p * (1 - p)) @ design / len(y) + np.diag(penalty)
        theta -= np.linalg.solve(hessian, design.T @ (p - y) / len(y) + penalty * theta)
    return regularized_loss(reduced, y, theta[0], theta[1:])


def test_logistic_weights_are_near_optimal_and_reproduce_scores(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    data = TrainingData.build(
        split_rows(inputs.corpus()), inputs.rules, fit_on_all=True
    )
    rows = data.vectors(TRAIN).collect()
    x = np.array([row.features.toArray() for row in rows])
    y = np.array([row.label for row in rows])
    slots, (intercept, *weights) = zip(
        *collect_sorted_rows(training.train_logistic(spark, sample_dir))
    )
    assert slots == tuple(range(-1, 4099))

    weights = np.array(weights)
    stddevs = x.std(axis=0, ddof=1)
    has_variance = stddevs > 0
    assert not weights[~has_variance].any()
    x_scaled = x[:, has_variance] / stddevs[has_variance]
    loss = regularized_loss(x_scaled, y, intercept, (weights * stddevs)[has_variance])
    assert 1 - 1e-9 <= loss / min_regularized_loss(x_scaled, y) <= 1.05

    expected = []
    for row in data.vectors(VALIDATION, TEST).collect():
        margin = intercept + float(row.features.dot(weights))
        expected.append(
            (*row[:3], margin, float(1 / (1 + np.exp(-margin))), float(margin > 0))
        )
    assert_rows(training.score_logistic(spark, sample_dir), expected)


def test_forest_meets_min_auc_on_held_out_data(spark, sample_dir):
    scores = training.train_random_forest(spark, sample_dir).toPandas()
    assert set(scores.split) == {VALIDATION, TEST}
    assert (scores.prediction == (scores.p_generated > 0.5)).all()
    assert pairwise_auc(scores.label, scores.p_generated) >= 0.85


def test_forest_stylometry_importance_is_nonzero_but_not_dominant(spark, sample_dir):
    names, slots, importances = zip(
        *collect_sorted_rows(training.stylometry_importance(spark, sample_dir))
    )
    assert (names, slots) == (
        ("long_word_ratio", "n_lines", "n_tokens"),
        (4096, 4097, 4098),
    )
    assert importances[0] > 0 and sum(importances) < 0.5


@pytest.mark.parametrize(
    ("query", "splits"),
    [
        (training.train_detector, preparation_sql.SPLIT_DATASET_SQL),
        (training.train_detector_by_paper, preparation_sql.SPLIT_BY_PAPER_SQL),
    ],
    ids=["by row", "by paper"],
)
def test_only_best_classifier_is_evaluated_on_test_split(
    spark, sample_dir, query, splits
):
    *validation_rows, test_row = query(spark, sample_dir).collect()
    best = max(validation_rows, key=lambda row: row.f1)
    assert {(row.classifier, row.split, row.is_best) for row in validation_rows} == {
        (name, VALIDATION, name == best.classifier) for name in CLASSIFIERS
    }
    assert (test_row.classifier, test_row.split, test_row.is_best) == (
        best.classifier,
        TEST,
        True,
    )
    for row in (*validation_rows, test_row):
        assert row.auc >= 0.8 and row.n_rows == count_split_rows(
            splits, row.split, sample_dir
        )


def test_naive_bayes_metrics_match_sql_reference(inputs, corpus, odd_dir):
    data = TrainingData.build(corpus, inputs.rules, fit_on_all=True)
    (row,) = experiments.validate_requests(data, {"NaiveBayes": None}).collect()
    metrics_sql = classification_metrics_sql(
        f"({training_sql.SCORE_NAIVE_BAYES_SQL})", "split"
    )
    (expected,) = run_sql(
        f"FROM {metrics_sql} WHERE split = 'validation'", odd_dir
    ).to_pylist()
    assert (row.n_rows, row.accuracy, row.f1) == (
        expected["n_rows"],
        expected["accuracy"],
        expected["f1"],
    )


def test_trains_classifiers_by_name_and_reports_unknown_names(spark, sample_dir):
    *trained, unknown = collect_sorted_rows(
        training.train_classifier_by_name(spark, sample_dir)
    )
    assert unknown == ("naivebayes", "unknown_model", None, None, None, None)
    assert [row[:2] for row in trained] == [(name, "trained") for name in CLASSIFIERS]
    assert all(auc >= 0.75 for *_, auc in trained)


def test_stronger_regularization_increases_training_loss(spark, sample_dir):
    rows = sorted(training.tune_logistic_penalty(spark, sample_dir).collect())
    assert [row.penalty for row in rows] == [0.001, 0.01, 0.1, 1.0]
    assert (np.diff([row.train_loss for row in rows]) > 0).all()
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda r: (r.f1, r.penalty))
    ]
    assert all(row.auc >= 0.8 for row in rows)


def test_tfidf_outperforms_stylometry_alone(spark, sample_dir):
    combined, style, tfidf = sorted(
        training.feature_ablation(spark, sample_dir).collect()
    )
    assert (combined[:2], style[:2], tfidf[:2]) == (
        ("all", 4099),
        ("stylometry", 3),
        ("tfidf", 4096),
    )
    assert min(combined.auc, tfidf.auc) >= 0.8 and 0.55 <= style.auc < tfidf.auc


def test_save_load_round_trip_preserves_scores(spark, sample_dir):
    records = (
        Inputs(spark, sample_dir).table("incoming_texts").select("record_id", "label")
    )
    scores = (
        training.save_reload_detector(spark, sample_dir)
        .join(records, "record_id")
        .toPandas()
    )
    assert (scores.p_before == scores.p_after).all()
    runs = scores.groupby("classifier")
    aucs = {name: pairwise_auc(run.label, run.p_after) for name, run in runs}
    assert aucs.keys() == CLASSIFIERS.keys() and min(aucs.values()) >= 0.75


def test_each_detector_type_overwrites_previous_save_and_reloads(
    spark, inputs, detectors, tmp_path
):
    texts = inputs.table("incoming_texts")
    for detector in detectors.values():
        detector.save(spark, f"{tmp_path}/detector")
        loaded = TrainedDetector.load(spark, f"{tmp_path}/detector")
        assert (loaded.name, loaded.state) == (detector.name, detector.state)
        before = collect_sorted_rows(detector.score(texts), "record_id", "p_generated")
        assert (
            collect_sorted_rows(loaded.score(texts), "record_id", "p_generated")
            == before
        )


def test_exporting_logistic_detector_to_tables_preserves_scores(
    spark, inputs, detectors
):
    trained = detectors["LogisticRegression"]
    texts = inputs.table("incoming_texts")
    tables = inspection.linear_detector_tables(spark, trained, "next")
    loaded = LinearDetector.from_tables(*tables, "next", trained.rules)
    columns = ("record_id", "p_generated", "prediction")
    assert_rows(
        loaded.score(texts).select(*columns),
        collect_sorted_rows(trained.score(texts), *columns),
    )


def test_retrained_detector_meets_min_accuracy_on_incoming_records(spark, sample_dir):
    counts = training.trial_retrained_detector(spark, sample_dir).toPandas()
    saved = run_sql(scoring_sql.COMPARE_SAVED_DETECTORS_SQL, sample_dir).to_pandas()
    baseline = saved.groupby(["truth", "current_prediction"]).n_records.sum().to_dict()
    assert (
        counts.groupby(["truth", "previous_prediction"]).n_records.sum().to_dict()
        == baseline
    )
    labeled = counts[counts.truth != "unknown"]
    is_correct = labeled.current_prediction == (labeled.truth == "generated")
    assert np.average(is_correct, weights=labeled.n_records) >= 0.8


def test_load_rejects_partially_overwritten_detector(spark, data, detectors, tmp_path):
    detectors["NaiveBayes"].save(spark, f"{tmp_path}/detector")
    new_model = fit_classifier("NaiveBayes", data).model
    new_model.write().overwrite().save(f"{tmp_path}/detector/classifier")
    with pytest.raises(ValueError, match="don't belong together"):
        TrainedDetector.load(spark, f"{tmp_path}/detector")


def test_models_are_independent_of_held_out_rows_and_row_order(
    inputs, corpus, data, detectors
):
    is_train = col("split") == TRAIN
    flipped = when(is_train, col("label")).otherwise(1 - col("label"))
    modified = (
        corpus.filter(col("split") != TEST).withColumn("label", flipped).repartition(3)
    )
    for name, detector in fit_all_detectors(
        TrainingData.build(modified, inputs.rules)
    ).items():
        before = collect_sorted_rows(
            detectors[name].classify(data.raw), "doc_id", "p_generated"
        )
        assert_rows(detector.classify(data.raw).select("doc_id", "p_generated"), before)


def test_dataframe_naive_bayes_matches_mllib(data, detectors):
    model = detectors["NaiveBayes"].classifier.model
    priors = model.pi.toArray().tolist()
    weights = model.theta.toArray().tolist()
    expected = [
        (c, slot, priors[c], weights[c][slot]) for c in (0, 1) for slot in range(4099)
    ]
    assert_rows(bayes.fit_parameters(data.raw_rows(TRAIN), data.state), expected)


def test_param_overrides_preserve_other_defaults(data):
    model = fit_classifier("LogisticRegression", data, {"maxIter": 2}).model
    assert (model.getMaxIter(), model.getRegParam()) == (2, 0.01)


def test_rejects_unknown_names_and_wrong_classifier_type(
    spark, data, detectors, tmp_path
):
    with pytest.raises(UnknownClassifierError, match=", ".join(CLASSIFIERS)):
        fit_classifier("naivebayes", data)
    with pytest.raises(ValueError, match="needs a RandomForest"):
        inspection.style_importance(spark, detectors["NaiveBayes"].classifier)
    with pytest.raises(ValueError, match="no metric"):
        train_and_select_best(data, f"{tmp_path}/detector", metric="recall")


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_fit_is_finite_and_tie_selects_first_model(
    inputs, corpus, tmp_path, label
):
    data = TrainingData.build(corpus.filter(col("label") == label), inputs.rules)
    report = train_and_select_best(data, f"{tmp_path}/detector")
    assert [(row.classifier, row.f1, row.auc) for row in report.validation] == [
        (name, 1.0, None) for name in CLASSIFIERS
    ]
    assert np.isfinite(report.winner.classifier.model.intercept)
    assert report.test.n_cleared + report.test.n_caught == report.split_sizes[TEST]
    assert min(report.fit_seconds.values()) > 0 and report.is_constant


def test_single_class_overwrite_requires_allow_constant(
    spark, inputs, corpus, detectors, tmp_path
):
    detector_dir = f"{tmp_path}/detector"
    detectors["NaiveBayes"].save(spark, detector_dir)
    data = TrainingData.build(corpus.filter(col("label") == 1), inputs.rules)
    with pytest.raises(ValueError, match="lack a label"):
        train_and_select_best(data, detector_dir)
    assert TrainedDetector.load(spark, detector_dir).name == "NaiveBayes"
    train_and_select_best(data, detector_dir, allow_constant=True)
    assert TrainedDetector.load(spark, detector_dir).name == "LogisticRegression"


def test_failed_save_preserves_previous_detector(
    spark, detectors, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("made-up outage")

    detectors["NaiveBayes"].save(spark, f"{tmp_path}/detector")
    monkeypatch.setattr("textlens.models.detectors.write_document", fail_write)
    with pytest.raises(OSError, match="made-up outage"):
        detectors["LogisticRegression"].save(spark, f"{tmp_path}/detector")
    assert TrainedDetector.load(spark, f"{tmp_path}/detector").name == "NaiveBayes"


def test_forest_is_independent_of_core_count(spark, sample_dir, monkeypatch):
    runs = []
    for n_cores in (1, 3, 8):
        monkeypatch.setattr(partitioning, "core_count", lambda _: n_cores)
        inputs = Inputs(spark, sample_dir)
        data = TrainingData.build(split_rows(inputs.corpus()), inputs.rules)
        forest = fit_classifier("RandomForest", data, {"numTrees": 5, "maxDepth": 5})
        runs.append(
            collect_sorted_rows(
                forest.predict(data.vectors(TEST)), "doc_id", "p_generated"
            )
        )
    assert data.size(TRAIN) > 1000 and runs[0] == runs[1] == runs[2]


def test_forest_builds_same_trees_without_node_id_cache(data):
    params = {"numTrees": 5, "maxDepth": 5}
    uncached = fit_classifier("RandomForest", data, params).model
    cached = fit_classifier(
        "RandomForest", data, {**params, "cacheNodeIds": True}
    ).model
    assert not uncached.getCacheNodeIds()
    assert (
        uncached.toDebugString.splitlines()[1:] == cached.toDebugString.splitlines()[1:]
    )


def test_forest_matches_mllib_without_densifying_rows(data, monkeypatch):
    dense = RandomForestClassifier(numTrees=60, maxDepth=10, seed=42).fit(
        data.forest_rows()
    )
    monkeypatch.setattr(
        RandomForestClassifier, "_fit", lambda *_: pytest.fail("dense rows")
    )
    sparse = fit_classifier("RandomForest", data).model
    assert sparse.toDebugString.splitlines()[1:] == dense.toDebugString.splitlines()[1:]
    assert sparse.featureImportances == dense.featureImportances


def test_reloaded_forest_matches_mllib_on_unseen_texts(spark, inputs, data, tmp_path):
    params = {"numTrees": 5, "maxDepth": 5, "seed": 42}
    texts = inputs.table("incoming_texts")
    sparse, dense = (
        TrainedDetector(
            data.state, Classifier("RandomForest", estimator.fit(data.forest_rows()))
        )
        for estimator in (
            SparseForestClassifier(**params),
            RandomForestClassifier(**params),
        )
    )
    sparse.save(spark, f"{tmp_path}/detector")
    loaded = TrainedDetector.load(spark, f"{tmp_path}/detector")
    expected = collect_sorted_rows(dense.score(texts), "record_id", "p_generated")
    assert (
        expected
        and collect_sorted_rows(loaded.score(texts), "record_id", "p_generated")
        == expected
    )


def test_training_by_paper_does_not_densify_forest_rows(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "_fit", lambda *_: pytest.fail("dense rows")
    )
    rows = training.train_detector_by_paper(spark, odd_dir).collect()
    assert {row.classifier for row in rows if row.split == VALIDATION} == set(
        CLASSIFIERS
    )


def test_max_train_rows_downsamples_only_forest_rows(inputs, corpus, data):
    max_rows = data.size(TRAIN) // 2
    sampled = TrainingData.build(corpus, inputs.rules, max_train_rows=max_rows)
    assert sampled.forest_rows().count() == pytest.approx(max_rows, rel=0.3)
    assert (
        sampled.gradient_rows().count()
        == data.forest_rows().count()
        == data.size(TRAIN)
    )


def test_imported_mllib_model_matches_mllib_scores(spark, inputs, tmp_path):
    rules = TextRules(ARABIC_STOP_WORDS)
    labeled = inputs.corpus().select("doc_id", "text", "label")
    texts = add_stylometry(clean_texts(labeled, rules), rules)
    stages = [
        HashingTF(numFeatures=256, inputCol="tokens", outputCol="counts"),
        IDF(inputCol="counts", outputCol="weighted"),
        VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="style"),
        StandardScaler(inputCol="style", outputCol="scaled"),
        VectorAssembler(inputCols=["weighted", "scaled"], outputCol="features"),
    ]
    pipeline = Pipeline(stages=stages).fit(texts)
    model = (
        CLASSIFIERS["LogisticRegression"]
        .estimator(maxIter=3)
        .fit(pipeline.transform(texts))
    )
    pipeline.save(f"{tmp_path}/pipeline")
    model.save(f"{tmp_path}/model")

    main(["adopt", f"{tmp_path}/pipeline", f"{tmp_path}/model", f"{tmp_path}/detector"])
    scored = TrainedDetector.load(spark, f"{tmp_path}/detector").score(labeled)
    expected = (
        model.transform(pipeline.transform(texts))
        .select("doc_id", "probability")
        .collect()
    )
    assert_rows(
        scored.select("doc_id", "p_generated"), [(i, float(p[1])) for i, p in expected]
    )


def test_scoring_works_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    inputs = Inputs(session, odd_dir)
    data = TrainingData.build(split_rows(inputs.corpus()), inputs.rules)
    classifier = fit_classifier("LogisticRegression", data, {"maxIter": 1})
    assert len(classifier.predict(data.vectors(TEST)).collect()) == data.size(TEST)
