"""Tests for ordinal toxicity scoring, using invented words as insults of increasing severity."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    to_multiset,
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
)
from textlens.llm.common.arrays import lengths_to_offsets
from textlens.llm.ordinal import fit_cumulative_link
from textlens.llm.toxicity import TrainingConfig, score_severity, train_severity
from textlens.sources.small import create_local_dataframe

INSULTS = [[""], ["grump", "Fizzle"], ["zorgblat", "quixx"], ["WREXXOR", "jagdrix"]]
GRADES_SCHEMA = "doc_id long, grade int"


def generate_graded_texts(doc_ids, suffix=""):
    def build_text(doc_id):
        insult = random.Random(doc_id).choice(INSULTS[doc_id % 4])
        return f"{generate_text(doc_id, 20)}, {insult}{suffix}! {generate_text(-doc_id - 0.5, 20)}"

    return [(doc_id, build_text(doc_id)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    grades = [
        *((n, n % 4) for n in range(400)),
        (3, 0),
        (None, 3),
        (4, None),
        (9_001, 0),
        (-7, 2),
    ]
    docs = documents(spark, generate_graded_texts(range(400)) + edge_case_rows())
    return train_severity(
        docs,
        create_local_dataframe(spark, grades, GRADES_SCHEMA),
        TrainingConfig(max_examples=300),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.5])
    thresholds = np.array([0.5, 2.0, 2.5])
    features = rng.random((40_000, 4)) < 0.3
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=40_000))
    fitted = fit_cumulative_link(
        features.nonzero()[1], lengths_to_offsets(features.sum(1)), levels, 4, 0.01
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_model_generalizes_to_held_out_texts_and_unseen_suffixes(spark, model):
    docs = documents(
        spark,
        generate_graded_texts(range(1_000, 1_200))
        + generate_graded_texts([2_003], "ish"),
    )
    *rows, inflected = score_severity(docs, model).collect()
    assert [row.grade for row in rows] == [row.doc_id % 4 for row in rows]
    assert all(abs(row.severity - row.grade) < 0.3 for row in rows)
    assert all(row.toxic == (row.p_toxic > 0.5) == (row.grade > 0) for row in rows)
    assert inflected.toxic


def test_edge_case_rows_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    rows = [*edge_case_rows(), (1, generate_text("long", 30_000) + " jagdrix")]
    scored_df = score_severity(documents(spark, rows), model)
    assert collect_multiset(scored_df, "doc_id", "toxic", "own") == to_multiset(
        (i, i == 1, "theirs") for i, _ in rows
    )


@pytest.mark.parametrize(("grades", "grade"), [([], 0), ([(1, 2)], 2)])
def test_scores_are_constant_with_fewer_than_two_grades(
    spark, no_documents, grades, grade
):
    docs = documents(spark, generate_graded_texts([1, 2]))
    model = train_severity(docs, create_local_dataframe(spark, grades, GRADES_SCHEMA))
    assert collect_multiset(score_severity(docs, model), "severity", "toxic") == {
        (grade, grade > 0): 2
    }
    assert score_severity(no_documents, model).collect() == []
