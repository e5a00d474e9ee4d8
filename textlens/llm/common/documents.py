"""Helpers for building document keys and adding result columns to any document schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from textlens.llm.common.texts import byte_lengths, slice_by_size

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024
KEY_FIELDS = ("no_id", "id", "text_hash")

TextFunction = Callable[[pa.Array], tuple]


def document_key() -> Column:
    """Build a composite key of ID and text hash, which tolerates null or duplicate IDs.

    Keys are never null. They sort by ID, with null IDs last. Rows with the same ID and text are
    treated as the same document, and every operator gives them the same result.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def doc_id_from_key(key_col: str) -> Column:
    """Extract the `doc_id` from a document key column."""
    return when(~col(f"{key_col}.no_id"), col(f"{key_col}.id"))


def key_documents(docs: DataFrame) -> DataFrame:
    """Select `key`, `text` and the original `row`, nested in a struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), "text", struct("*").alias("row"))


def merge_result_columns(
    keyed_docs: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Flatten `row` and add the result columns, replacing same-named columns in their position."""
    new_cols = dict(results)
    names = keyed_docs.schema["row"].dataType.names
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return keyed_docs.select(
        *row_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def map_texts(
    map_fn: TextFunction, schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `map_fn` to `text` as an Arrow UDF, returning a struct that matches `schema_ddl`.

    `map_fn` maps an Arrow array to a tuple of columns. It receives size-bounded slices regardless
    of Spark's batch size.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_slice(texts: pa.Array) -> pa.Array:
        columns = zip(map_fn(texts), arrow_fields, strict=True)
        arrays = [pa.array(column, field.type) for column, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(byte_lengths(texts), slice_bytes)
        return pa.concat_arrays(
            [process_slice(texts[row_slice]) for row_slice in slices]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batch, schema).asNondeterministic()("text")


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, so array lambdas in `body` do not recompute it per element."""
    return transform(array(value), lambda item: body(item))[0]
