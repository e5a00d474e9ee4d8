"""Corpus profiling: composition, style differences between classes and data drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from textlens.functions.moments import sample_stddev
from textlens.functions.style import type_token_ratio
from textlens.labels import GENERATED_COLUMNS, HUMAN_COLUMN
from textlens.operators.corpus import melt
from textlens.operators.text import add_stylometry, clean_texts
from textlens.operators.vocabulary import most_frequent_bigrams, most_frequent_tokens
from textlens.plans.scratch import materialize
from textlens.rules import STYLE_FEATURES, TextRules

MICROSECONDS_PER_DAY = 86_400_000_000

_GAP_NAMES = {
    "n_tokens": "tokens_gap",
    "long_word_ratio": "long_word_gap",
    "n_lines": "lines_gap",
    "type_token_ratio": "ttr_gap",
}
_SHIFT_NAMES = {
    "long_word_ratio": "long_word_shift",
    "n_lines": "lines_shift",
    "n_tokens": "tokens_shift",
}


def count_docs(corpus: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the texts for each combination of keys as `n_docs`."""
    return corpus.groupBy(*keys).agg(count("*").alias("n_docs"))


def label_shares(corpus: DataFrame) -> DataFrame:
    """Count texts per label, with their percentage of the corpus rounded to two decimal places."""
    total_docs = F.sum("n_docs").over(Window.partitionBy())
    return count_docs(corpus, "label").withColumn(
        "pct", F.round(100 * col("n_docs") / total_docs, 2)
    )


def author_counts(corpus: DataFrame) -> DataFrame:
    """Count texts per author (`model`), ranked by ascending count."""
    rank = row_number().over(Window.orderBy("n_docs", "model"))
    return count_docs(corpus, "model").withColumn("place", rank)


def mean_style(df: DataFrame, group_col: str = "label") -> DataFrame:
    """Average the style features per group, weighting texts equally regardless of length."""
    return df.groupBy(group_col).agg(
        count("*").alias("n_docs"),
        avg("n_tokens").alias("mean_tokens"),
        avg("long_word_ratio").alias("mean_long_word_ratio"),
        avg("n_lines").alias("mean_lines"),
        avg("type_token_ratio").alias("mean_ttr"),
    )


def corpus_report(corpus: DataFrame) -> DataFrame:
    """Summarize a materialized corpus as `(section, item, value)` rows for charting.

    The report covers class balance, lexical diversity, authors, and the top unigrams and bigrams.
    Each section scans only the columns it needs.
    """

    def unpivot_metrics(df: DataFrame, item_col: str, **metrics: Column) -> DataFrame:
        metric_cols = (
            value.cast("double").alias(section) for section, value in metrics.items()
        )
        wide_df = df.select(col(item_col).cast("string").alias("item"), *metric_cols)
        return wide_df.unpivot("item", None, "section", "value").select(
            "section", "item", "value"
        )

    n_docs = col("n_docs")
    n_occurrences = col("n_occurrences")
    label_stats = corpus.groupBy("label").agg(
        count("*").alias("n_docs"),
        avg(type_token_ratio(col("tokens"))).alias("mean_ttr"),
    )
    share = n_docs / F.sum(n_docs).over(Window.partitionBy())
    sections = [
        unpivot_metrics(
            label_stats,
            "label",
            label_rows=n_docs,
            label_share=share,
            mean_ttr=col("mean_ttr"),
        ),
        unpivot_metrics(count_docs(corpus, "model"), "model", model_rows=n_docs),
        unpivot_metrics(most_frequent_tokens(corpus), "token", unigram=n_occurrences),
        unpivot_metrics(most_frequent_bigrams(corpus), "bigram", bigram=n_occurrences),
    ]
    return reduce(DataFrame.union, sections)


def style_gaps(
    wide_df: DataFrame,
    rules: TextRules,
    generated_columns: Sequence[str] = GENERATED_COLUMNS,
) -> DataFrame:
    """Compute each model's mean style difference: generated text minus the paper's human abstract.

    Pairing texts from the same paper controls for topic. The human features are computed once and
    carried through the unpivot, which avoids a join.
    """

    def extract_style_features(texts: DataFrame) -> DataFrame:
        return add_stylometry(clean_texts(texts, rules), rules)

    papers = extract_style_features(wide_df.withColumnRenamed(HUMAN_COLUMN, "text"))
    papers = papers.withColumn("human", struct(*_GAP_NAMES))
    pairs = extract_style_features(melt(papers, generated_columns, keep=["human"]))
    gaps = (
        avg(col(name) - col("human")[name]).alias(g) for name, g in _GAP_NAMES.items()
    )
    return pairs.groupBy("model").agg(count("*").alias("n_pairs"), *gaps)


def _utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(floor(unix_micros(timestamp) / MICROSECONDS_PER_DAY))


def _materialize_token_stats(texts: DataFrame, *keys: str) -> DataFrame:
    """Materialize token counts and style statistics, grouped by `keys`, in a single pass.

    A null sentinel token is appended to every text. Its aggregated row holds the number of texts
    and the mean and standard deviation of each style feature.
    """
    token = explode(array_append("tokens", lit(None).cast("string"))).alias("token")
    doc_features = {name: when(isnull("token"), col(name)) for name in STYLE_FEATURES}
    moments = (
        array(avg(value), sample_stddev(value)).alias(name)
        for name, value in doc_features.items()
    )
    tokens = texts.select(*keys, *STYLE_FEATURES, token)
    return materialize(
        tokens.groupBy(*keys, "token").agg(count("*").alias("count"), *moments)
    )


def daily_drift(incoming: DataFrame, corpus: DataFrame) -> DataFrame:
    """Measure the drift of incoming texts from a baseline corpus for each UTC day.

    Both inputs must have tokens and style features. Each shift is the daily mean minus the corpus
    mean, in corpus standard deviations. `unseen_share` is the day's out-of-vocabulary token rate.
    An increase in either suggests a new kind of author, and that the detector needs retraining.
    """
    baseline = _materialize_token_stats(corpus)
    daily = _materialize_token_stats(
        incoming.withColumn("sent_on", _utc_date(col("sent_at"))), "sent_on"
    )
    baseline_moments = baseline.filter(isnull("token")).first() or dict.fromkeys(
        STYLE_FEATURES, (0.0, 0.0)
    )

    def compute_shift(feature: str) -> Column:
        mean, stddev = map(lit, baseline_moments[feature])
        return try_divide(col(feature)[0] - mean, stddev).alias(_SHIFT_NAMES[feature])

    shifts = daily.filter(isnull("token")).select(
        "sent_on", col("count").alias("n_records"), *map(compute_shift, STYLE_FEATURES)
    )

    # Aggregating before the join leaves one row per token and day, so common tokens cause no skew.
    n_unseen = F.sum(when(col("known"), 0).otherwise(col("count")))
    oov_rates = (
        daily.filter(isnotnull("token"))
        .join(baseline.select("token", lit(True).alias("known")), "token", "left")
        .groupBy(col("sent_on").alias("day"))
        .agg((n_unseen / F.sum("count")).alias("unseen_share"))
    )
    return shifts.join(oov_rates, col("sent_on").eqNullSafe(col("day")), "left").drop(
        "day"
    )
