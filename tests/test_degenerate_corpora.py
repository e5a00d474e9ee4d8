"""Tests for fitted statistics on degenerate corpora: one text, one label, or all duplicates."""

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import assert_matches_sql, load_reference_sql, write_tables
from textlens.queries import catalog

TEXT = "aa bb cc dd ee ff gg hh ii lengthy"
CORPUS_FITTED_QUERIES = [
    "attribute_generator",
    "cross_validate_naive_bayes",
    "describe_by_class",
    "incoming_style_drift",
    "train_naive_bayes",
]


def write_corpus_tables(spark, tmp_path_factory, rows):
    tables = {**build_edge_case_tables(), "labeled_texts": rows}
    return write_tables(spark, tmp_path_factory.mktemp("degenerate"), **tables)


@pytest.fixture(scope="module")
def one_text(spark, tmp_path_factory):
    return write_corpus_tables(
        spark, tmp_path_factory, [(2**63 - 1, None, TEXT, 1, "m", "")]
    )


@pytest.fixture(scope="module")
def one_label(spark, tmp_path_factory):
    rows = [
        (n, n, f"{TEXT} w{n % 7}" * (1 + n % 3), 1, f"m{n % 2}", "s") for n in range(60)
    ]
    return write_corpus_tables(spark, tmp_path_factory, rows)


@pytest.fixture(scope="module")
def only_copies(spark, tmp_path_factory):
    rows = [(n, n, TEXT, n % 3 % 2, f"m{n % 3}", "s") for n in range(90)]
    return write_corpus_tables(spark, tmp_path_factory, rows)


@pytest.mark.parametrize("tables", ["one_text", "one_label", "only_copies"])
@pytest.mark.parametrize("name", CORPUS_FITTED_QUERIES)
def test_query_matches_reference_sql(request, results, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        results[tables, name].result(), load_reference_sql(catalog()[name]), data_dir
    )
