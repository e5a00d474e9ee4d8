"""Normalize lines by lowercasing, replacing numbers with 0 and splitting into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    decode,
    explode,
    first,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# For comparison, each word is hashed to one character among the 2^20 code points above U+FFFF.
FIRST_SYMBOL = 0x10000
N_SYMBOLS = 0x100000
SYMBOL_BYTES = 4
SYMBOL_BITS = 21


def _normalize_words(line: Column | str) -> Column:
    normalized = regexp_replace(lower(line), "[0-9]+", "0")
    # Java regex tests character class members in order, so list the most common ones first.
    return array_remove(split(normalized, f"[ [^a-z[{WORD_CHARACTERS}]]]"), "")


def _word_to_symbol(word: Column) -> Column:
    return F.hash(word).bitwiseAND(N_SYMBOLS - 1) + FIRST_SYMBOL


def to_symbol_string(words: Column | str) -> Column:
    """Encode a normalized line's `words` as a string with one character per word."""
    hex_codes = transform(words, lambda word: lpad(F.hex(word), 2 * SYMBOL_BYTES, "0"))
    return decode(unhex(array_join(hex_codes, "")), "UTF-32")


def distinct_normalized_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return distinct non-empty normalized lines: `node` hash, `words` and `first` occurrence."""
    # Use a generator rather than a projection so that the filter does not split each line again.
    normalized = explode(array(_normalize_words("line"))).alias("normal")
    return (
        keyed_docs.select(
            "key", posexplode(split("text", "\n")).alias("position", "line")
        )
        .select(struct("key", "position").alias("first"), normalized)
        .withColumns({"node": xxhash64("normal"), "n_words": size("normal")})
        .filter("n_words > 0")
        .withColumn("words", transform("normal", _word_to_symbol))
        .groupBy("node", "n_words")
        .agg(F.min("first").alias("first"), first("words").alias("words"))
    )
