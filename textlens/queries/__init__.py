"""Built-in queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that save a corpus, features or a detector also accept an output directory, `save_to`. If it
is omitted, their output is deleted when the application exits.

Each module has a companion `_sql` module with equivalent DuckDB SQL where possible.
The tests compare the Spark results against this reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textlens.queries import (
    evaluation,
    features,
    preparation,
    profile,
    scoring,
    streams,
    text,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in (
            preparation,
            text,
            profile,
            features,
            training,
            evaluation,
            scoring,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
