"""Text steps over whole tables. None shuffles, and each works on batches and streams alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, explode, inline, length, size

from textlens.functions.style import line_count, long_word_ratio, type_token_ratio
from textlens.functions.text import (
    bigram,
    bigrams,
    normalize_letters,
    next_tokens,
    normalize,
    clean_symbols_and_spaces,
    tokenize,
    remove_stop_words,
    extract_words,
)
from textlens.rules import TextRules


def add_clean_text(texts: DataFrame, rules: TextRules) -> DataFrame:
    """Add `clean_text`, the normalized form of `text`."""
    return texts.withColumn("clean_text", normalize(col("text"), rules))


def add_tokens(texts: DataFrame, rules: TextRules) -> DataFrame:
    """Add `clean_text`, `tokens` and `n_tokens`. `clean_text` costs nothing unless it is used."""
    folded = col("folded_text")
    # Catalyst pushes a filter below a projection by copying the projected expression, so a filter
    # on the tokens would run the tokenizer twice. It never pushes one below a generator.
    tokens = explode(array(tokenize(folded, rules)))
    return (
        texts.withColumn("folded_text", normalize_letters(col("text"), rules))
        .withColumn("tokens", tokens)
        .withColumns(
            {
                "clean_text": clean_symbols_and_spaces(folded, rules),
                "n_tokens": size("tokens"),
            }
        )
        .drop("folded_text")
    )


def is_long_enough(rules: TextRules) -> Column:
    """Whether a tokenized text has enough tokens to be trained on or scored."""
    return col("n_tokens") >= rules.min_tokens


def clean_texts(texts: DataFrame, rules: TextRules) -> DataFrame:
    """Tokenize texts and keep those that reach the token minimum."""
    return add_tokens(texts, rules).filter(is_long_enough(rules))


def add_stylometry(tokenized: DataFrame, rules: TextRules) -> DataFrame:
    """Add `long_word_ratio`, `n_lines` and `type_token_ratio`."""
    tokens = col("tokens")
    return tokenized.withColumns(
        {
            "long_word_ratio": long_word_ratio(tokens, rules.long_word_length),
            "n_lines": line_count(col("text")),
            "type_token_ratio": type_token_ratio(tokens),
        }
    )


def add_bigrams(tokenized: DataFrame) -> DataFrame:
    """Add `bigrams`, the pairs of neighbouring tokens, and their count `n_bigrams`."""
    paired = tokenized.withColumn("bigrams", bigrams(col("tokens")))
    return paired.withColumn("n_bigrams", size("bigrams"))


def explode_tokens(tokenized: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per `token`, with the `bigram` that it starts, which is null at the end of a text.

    This stays in generated code, and is twice as fast as exploding the list from `add_bigrams`.
    """
    tokens = col("tokens")
    pairs = inline(arrays_zip(tokens, next_tokens(tokens))).alias("token", "follower")
    exploded = tokenized.select(*keep, pairs)
    return exploded.withColumn("bigram", bigram(col("token"), col("follower"))).drop(
        "follower"
    )


def add_token_filter_counts(texts: DataFrame, rules: TextRules) -> DataFrame:
    """Add `tokens`, and count each text's runs by their fate.

    `n_single` counts runs of one character, `n_stop` the stop words and `n_tokens` those kept.
    """
    runs = extract_words(normalize_letters(col("text"), rules), rules, min_length=1)
    return (
        texts.withColumn("runs", runs)
        .withColumn("words", F.filter("runs", lambda run: length(run) > 1))
        .withColumn("tokens", remove_stop_words(col("words"), rules))
        .withColumns(
            {
                "n_tokens": size("tokens"),
                "n_single": size("runs") - size("words"),
                "n_stop": size("words") - size("tokens"),
            }
        )
        .drop("runs", "words")
    )
