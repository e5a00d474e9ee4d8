"""Check that every query with reference SQL returns the same rows on Spark and DuckDB."""

import pytest

from tests.support import assert_matches_sql, load_reference_sql
from textlens.queries import catalog


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in catalog().items() if load_reference_sql(query)]
)
def test_query_matches_reference_sql(request, results, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        results[tables, name].result(), load_reference_sql(catalog()[name]), data_dir
    )
