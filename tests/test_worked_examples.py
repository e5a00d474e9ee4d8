"""Test reports on small synthetic datasets against hand-computed values."""

import math
from datetime import date, datetime, timezone

from tests.support import assert_rows
from textlens.models.detectors import LinearDetector
from textlens.models.reports import most_influential_tokens
from textlens.operators import evaluation, profile, selection, vocabulary
from textlens.rules import TextRules
from textlens.sources.small import create_local_dataframe

RULES = TextRules(min_tokens=2)
TEXT_STATS_SCHEMA = (
    "tokens array<string>, long_word_ratio double, n_lines int, n_tokens int"
)


def create_scores_df(spark, runs):
    """Build a scores DataFrame from `{(classifier, split): (human scores, generated scores)}`."""
    rows = [
        (*run, label, float(score > 0.5), score)
        for run, scores_by_label in runs.items()
        for label, scores in enumerate(scores_by_label)
        for score in scores
    ]
    schema = "classifier string, split string, label int, prediction double, p_generated double"
    return create_local_dataframe(spark, rows, schema)


def test_distinctive_terms(spark):
    rows = [(1, ["aa", "aa", "aa", "bb"]), (0, ["bb", "cc"])]
    corpus = create_local_dataframe(spark, rows, "label int, tokens array<string>")
    assert_rows(
        vocabulary.most_distinctive_tokens(corpus, k=1),
        [
            ("generated", 1, "aa", 3, 0, math.log((4 / 7) / (1 / 5))),
            ("human", 1, "cc", 0, 1, math.log((1 / 7) / (2 / 5))),
        ],
    )


def test_stop_word_hits(spark):
    with_hamza = "\u0623\u0646"
    normalized = "\u0627\u0646"
    texts = create_local_dataframe(
        spark, [(f"the The the {with_hamza} {normalized}",), (None,)], "text string"
    )
    stop_words = create_local_dataframe(
        spark, [("the",), ("the",), (with_hamza,), ("absent",)], "word string"
    )
    assert_rows(
        vocabulary.count_stop_word_hits(texts, stop_words, TextRules()),
        [
            ("the", "the", 2, 0),
            (with_hamza, normalized, 0, 2),
            ("absent", "absent", 0, 0),
        ],
    )


def test_paired_style_gap(spark):
    rows = [("aa bb", "aa aa\nlengthy bb"), ("aa bb cc", "dd ee"), ("short", "aa bb")]
    wide_df = create_local_dataframe(
        spark, rows, "original_abstract string, jais_generated_abstract string"
    )
    assert_rows(
        profile.style_gaps(wide_df, RULES), [("jais", 2, 0.5, 0.125, 0.5, -0.125)]
    )


def test_incoming_style_drift(spark):
    baseline_rows = [
        (["aa"], 0.0, 1, 1),
        (["aa", "bb"], 0.2, 1, 2),
        (["bb", "bb", "cc"], 0.4, 1, 3),
    ]
    end_of_day = datetime(2025, 3, 1, 23, 59, tzinfo=timezone.utc)
    incoming_rows = [
        (end_of_day, ["aa", "new", "new"], 0.5, 2, 3),
        (end_of_day, ["aa", "bb", "bb", "cc", "odd"], 0.5, 9, 5),
        (None, ["cc"], 0.0, 1, 1),
    ]
    incoming_df = create_local_dataframe(
        spark, incoming_rows, f"sent_at timestamp, {TEXT_STATS_SCHEMA}"
    )
    assert_rows(
        profile.daily_drift(
            incoming_df, create_local_dataframe(spark, baseline_rows, TEXT_STATS_SCHEMA)
        ),
        [
            (date(2025, 3, 1), 2, 1.5, None, 2.0, 3 / 8),
            (None, 1, -1.0, None, -1.0, 0.0),
        ],
    )


def test_best_model_per_metric(spark):
    runs = {
        ("decisive", "validation"): ([0.1, 0.9], [0.6, 0.7]),
        ("decisive", "test"): ([0.1], [0.9]),
        ("timid", "validation"): ([0.1, 0.2], [0.3, 0.4]),
        ("unvalidated", "test"): ([0.0], [1.0]),
    }
    assert_rows(
        selection.best_per_metric(create_scores_df(spark, runs)),
        [
            ("accuracy", "decisive", 0.75, 1.0),
            ("f1", "decisive", round((2 / 3 + 4 / 5) / 2, 4), 1.0),
            ("auc", "timid", 1.0, None),
        ],
    )


def test_thresholds_at_max_fpr_keeps_classifier_without_valid_threshold(spark):
    runs = {
        ("sound", "validation"): ([0.1, 0.2, 0.5, 0.7], [0.3, 0.6, 0.8, 0.9]),
        ("sound", "test"): ([0.1, 0.6], [0.5, 0.6, 0.7, 0.9, 1.0]),
        ("saturated", "validation"): ([1.0, 0.0], [1.0]),
        ("saturated", "test"): ([1.0], [1.0]),
    }
    assert_rows(
        selection.thresholds_at_max_fpr(
            create_scores_df(spark, runs), max_false_alarm_rate=0.25
        ),
        [("sound", 0.6, 0.75, 0.25, 0.8, 0.5), ("saturated", None, 0.0, 0.0, 0.0, 0.0)],
    )


def test_calibration(spark):
    scores = create_scores_df(
        spark, {("c", "test"): ([0.0, 0.05, 0.9], [0.1, 0.95, 1.0])}
    )
    assert_rows(
        evaluation.calibration(scores, ["classifier"]),
        [("c", 0, 2, 0.025, 0.0), ("c", 1, 1, 0.1, 1.0), ("c", 9, 3, 0.95, 2 / 3)],
    )


def test_influential_tokens(spark):
    detector = LinearDetector(
        "d", TextRules(min_tokens=2, hash_slots=1), 0.0, (-0.5, 9, 9, 9)
    )
    records = create_local_dataframe(
        spark, [("aa bb aa",), ("cc aa",), ("bb",)], "text string"
    )
    assert_rows(
        most_influential_tokens(records, detector, k=2),
        [(1, "aa", 3, 0, -0.5, -1.5), (2, "bb", 1, 0, -0.5, -0.5)],
    )
