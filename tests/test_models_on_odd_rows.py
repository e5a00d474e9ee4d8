"""Check that training queries still produce predictive models on the edge-case tables.

A third of the texts are the same boilerplate reply, which appears in both classes, so no model
can be perfect.
"""

import numpy as np
import pytest

from tests.support import pairwise_auc


def has_finite_weights(rows):
    return list(rows.slot) == list(range(-1, 4099)) and np.isfinite(rows.weight).all()


def ranks_held_out_texts(rows):
    return has_sound_scores(rows) and pairwise_auc(rows.label, rows.p_generated) >= 0.75


def has_sound_scores(rows):
    prediction_matches_score = rows.prediction == (rows.p_generated > 0.5)
    return (
        len(rows) > 0
        and (prediction_matches_score & rows.p_generated.between(0, 1)).all()
    )


def reports_a_useful_model(rows):
    return rows.auc.max() >= 0.75


EXPECTATIONS = {
    "train_logistic": has_finite_weights,
    "score_logistic": ranks_held_out_texts,
    "train_random_forest": ranks_held_out_texts,
    "stylometry_importance": lambda rows: 0 <= rows.importance.min()
    and rows.importance.sum() < 1,
    "train_classifier_by_name": reports_a_useful_model,
    "train_detector": reports_a_useful_model,
    "train_detector_by_paper": reports_a_useful_model,
    "tune_logistic_penalty": reports_a_useful_model,
    "feature_ablation": reports_a_useful_model,
    "save_reload_detector": lambda rows: len(rows) > 0
    and rows.p_before.equals(rows.p_after),
    "trial_retrained_detector": lambda rows: set(rows.current_prediction) == {0.0, 1.0},
    "run_end_to_end": has_sound_scores,
}


@pytest.mark.parametrize("tables", ["odd_dir"])
@pytest.mark.parametrize("name", EXPECTATIONS)
def test_model_query_meets_expectations(results, tables, name):
    assert EXPECTATIONS[name](results[tables, name].result().to_pandas())
