"""Check that every query runs on empty tables and fixed-size results keep their row counts."""

import pytest

from textlens.queries import catalog

FIXED_ROW_COUNTS = {
    "stage_counts": 1,
    "audit_stream_output": 1,
    "idf_weights": 4096,
    "train_logistic": 4100,
    "stylometry_importance": 3,
    "train_classifier_by_name": 4,
    "train_detector": 4,
    "train_detector_by_paper": 4,
    "tune_logistic_penalty": 4,
    "feature_ablation": 3,
}


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", catalog())
def test_row_count(results, tables, name):
    assert results[tables, name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
