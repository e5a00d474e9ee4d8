"""Arithmetic on sparse vectors and model weights."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    exp,
    from_json,
    lit,
    sequence,
    size,
    unwrap_udt,
    zip_with,
)


def double_array(values: Iterable[float]) -> Column:
    """Build a constant double array, using JSON to send thousands of values in one JVM call."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def entries(indices: Column, values: Column) -> Column:
    """Zip index and value arrays into `(slot, value)` structs."""
    return arrays_zip(indices.alias("slot"), values.alias("value"))


def vector_entries(vector: Column) -> Column:
    """Return the stored `(slot, value)` pairs of a sparse or dense MLlib vector."""
    unwrapped = unwrap_udt(vector)
    dense_indices = sequence(lit(0), size(unwrapped["values"]) - 1)
    return entries(coalesce(unwrapped["indices"], dense_indices), unwrapped["values"])


def array_sum(values: Column) -> Column:
    """Sum an array in element order so that the floating-point result is deterministic."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def sparse_dot(vector: Column, weights: Iterable[float]) -> Column:
    """Compute the dot product of a sparse MLlib vector and constant weights."""
    unwrapped = unwrap_udt(vector)
    coefs = double_array(weights)
    return array_sum(
        zip_with(unwrapped["indices"], unwrapped["values"], lambda i, x: x * coefs[i])
    )


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability. Extreme margins saturate to 0 or 1, never NaN."""
    return 1 / (1 + exp(-margin))
