"""Check that every query runs on sample tables with nulls, duplicate rows and duplicate keys."""

import pytest

from textlens.queries import catalog


@pytest.mark.parametrize("tables", ["dirty_dir"])
@pytest.mark.parametrize("name", catalog())
def test_query_runs_on_dirty_tables(results, tables, name):
    assert results[tables, name].result().num_columns > 0
