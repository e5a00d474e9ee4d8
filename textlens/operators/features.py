"""Raw feature extraction: hashed token counts followed by the style features.

These transformations need no fitting, so a table with `RAW_COLUMNS` can be materialized once and
reused across feature states and detectors.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    ln,
    size,
    unwrap_udt,
    when,
)

from textlens.functions.moments import sample_stddev
from textlens.functions.vectors import array_sum, entries, vector_entries
from textlens.operators.text import add_stylometry
from textlens.plans.scratch import materialize
from textlens.rules import STYLE_FEATURES, TextRules

RAW_COLUMNS = ("term_counts", *STYLE_FEATURES)
SCALED_STYLE_COLUMNS = ("scaled_long_word_ratio", "scaled_lines", "scaled_tokens")


def add_term_counts(tokenized: DataFrame, rules: TextRules) -> DataFrame:
    """Add `term_counts`, a sparse vector of token counts per MurmurHash3 slot."""
    hashing_tf = HashingTF(
        numFeatures=rules.hash_slots, inputCol="tokens", outputCol="term_counts"
    )
    return hashing_tf.transform(tokenized)


def add_token_slot(vocabulary: DataFrame, rules: TextRules) -> DataFrame:
    """Add the hash `slot` of each `token`."""
    hashed = add_term_counts(vocabulary.withColumn("tokens", array("token")), rules)
    slot = unwrap_udt("term_counts")["indices"][0]
    return hashed.select(*vocabulary.columns, slot.alias("slot"))


def add_raw_features(tokenized: DataFrame, rules: TextRules) -> DataFrame:
    """Add the `RAW_COLUMNS` to tokenized texts."""
    return add_term_counts(add_stylometry(tokenized, rules), rules)


def store_raw_features(
    tokenized: DataFrame, rules: TextRules, *keep_cols: str
) -> DataFrame:
    """Materialize `keep_cols` and the `RAW_COLUMNS` so later passes do not reprocess the text."""
    return materialize(
        add_raw_features(tokenized, rules).select(*keep_cols, *RAW_COLUMNS)
    )


def raw_entries(rules: TextRules) -> Column:
    """Return `(slot, value)` pairs for non-zero hash slots, then all style slots (even if zero)."""
    counts = unwrap_udt("term_counts")
    style_slots = array(*(lit(slot) for slot in rules.style_slots))
    style_values = array(*(col(name).cast("double") for name in STYLE_FEATURES))
    return entries(
        concat(counts["indices"], style_slots), concat(counts["values"], style_values)
    )


def explode_raw_features(
    df: DataFrame, rules: TextRules, *keep_cols: Column | str
) -> DataFrame:
    """Explode raw features to long format, with one row per text and `raw_entries` element."""
    return df.select(*keep_cols, inline(raw_entries(rules)))


def inverse_document_frequency(total_docs: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a slot that occurs in `doc_freq` of `total_docs` documents."""
    return ln((total_docs + 1) / (doc_freq + 1))


def inverse_deviation(spread: Column) -> Column:
    """Return the reciprocal of the standard deviation `spread`, or 0 if it is zero or null."""
    return when(spread > 0, 1 / spread).otherwise(0.0)


def scale_stylometry(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Scale each style feature to unit sample standard deviation.

    Features are not mean-centred, so they stay non-negative.
    """
    features = materialize(df.select(*keep_cols, *STYLE_FEATURES))
    stddevs = (sample_stddev(col(name)) for name in STYLE_FEATURES)
    factors = features.agg(*map(inverse_deviation, stddevs)).first()
    specs = zip(STYLE_FEATURES, factors, SCALED_STYLE_COLUMNS, strict=True)
    return features.select(
        *keep_cols, *((col(c) * f).alias(alias) for c, f, alias in specs)
    )


def summarize_vectors(df: DataFrame, rules: TextRules, *keep_cols: str) -> DataFrame:
    """Return each `features` vector's non-zero hash slot count, TF-IDF sum and style values."""

    def get_slot_value(slot: int) -> Column:
        return array_sum(F.filter("pairs", lambda pair: pair["slot"] == slot)["value"])

    terms = F.filter(
        "pairs", lambda p: (p["slot"] < rules.hash_slots) & (p["value"] != 0)
    )
    style_aliases = zip(rules.style_slots, SCALED_STYLE_COLUMNS, strict=True)
    return (
        df.withColumn("pairs", vector_entries(col("features")))
        .withColumn("terms", terms)
        .select(
            *keep_cols,
            size("terms").alias("n_slots"),
            array_sum(col("terms.value")).alias("tfidf_sum"),
            *(get_slot_value(slot).alias(name) for slot, name in style_aliases),
        )
    )
