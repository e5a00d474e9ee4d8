"""Check that every query in the catalog is documented and tested."""

from pathlib import Path

from tests.support import load_reference_sql
from textlens.queries import catalog

# Approximate queries are tested in `test_sketches`, fitted models in `test_training` or `test_streaming`.
BEYOND_SQL = {
    "approx_frequent_bigrams",
    "approx_roc_auc",
    "approx_style_quantiles",
    "approx_vocabulary_size",
    "feature_ablation",
    "run_end_to_end",
    "save_reload_detector",
    "score_logistic",
    "stylometry_importance",
    "train_classifier_by_name",
    "train_detector",
    "train_detector_by_paper",
    "train_logistic",
    "train_random_forest",
    "trial_retrained_detector",
    "tune_logistic_penalty",
}


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name, query in catalog().items() if not load_reference_sql(query)
    } == BEYOND_SQL


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in catalog() if f"| `{name}` |" not in readme] == []
