"""Helpers for building test tables, querying them with DuckDB and comparing results."""

import math
from datetime import datetime
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from textlens.sources.small import create_local_dataframe
from textlens.sources.tables import SCHEMAS


def write_tables(spark, data_dir, **tables):
    """Write each table to `data_dir` as Parquet. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = create_local_dataframe(spark, tables.get(name, []), schema).toArrow()
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def load_reference_sql(query):
    """Return a query's reference SQL from its sibling `_sql` module, or None if undefined."""
    module = import_module(f"{query.__module__}_sql")
    return getattr(module, f"{query.__name__.upper()}_SQL", None)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return _sorted_rows(selected_df.toArrow())


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _order(row):
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _sorted_rows(table):
    columns = (
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_order)


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def _assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_rows(df, expected):
    """Assert that a DataFrame matches the expected tuples in any order, with float tolerance."""
    _assert_close(collect_sorted_rows(df), sorted(expected, key=_order))


def assert_matches_sql(result, statement, data_dir):
    """Assert that an Arrow table's column names and rows match a DuckDB statement's result."""
    expected = run_sql(statement, data_dir)
    assert result.column_names == expected.column_names
    _assert_close(_sorted_rows(result), _sorted_rows(expected))


def pairwise_auc(labels, scores):
    """Compute ROC AUC over all positive-negative pairs. Return None if either class is missing."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None
