"""Column expressions for stylometric features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    greatest,
    length,
    lit,
    octet_length,
    replace,
    size,
    try_divide,
    when,
)


def long_word_ratio(tokens: Column, long_word_length: int) -> Column:
    """Return the fraction of tokens over `long_word_length` code points, or 0.0 with no tokens."""
    n_long = size(F.filter(tokens, lambda token: length(token) > long_word_length))
    return n_long / greatest(size(tokens), lit(1))


def line_count(text: Column) -> Column:
    """Return the number of line feeds in the raw text plus one, or 0 for null or empty text."""
    n_bytes = octet_length(text)
    n_newlines = n_bytes - octet_length(replace(text, lit("\n")))
    return when(n_bytes > 0, n_newlines + 1).otherwise(0)


def type_token_ratio(tokens: Column) -> Column:
    """Return the ratio of distinct to total tokens (lexical diversity), or null with no tokens."""
    return try_divide(size(array_distinct(tokens)), size(tokens))
