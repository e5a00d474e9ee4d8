"""Token and bigram statistics for a tokenized corpus.

Counts are partially aggregated before the shuffle, so even a very frequent token contributes only
one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    ln,
    struct,
    when,
    zeroifnull,
)

from textlens.functions.text import normalize_letters, normalize, extract_words
from textlens.labels import GENERATED, HUMAN
from textlens.operators.features import add_token_slot
from textlens.operators.text import explode_tokens
from textlens.plans.ordering import top_k, top_k_per_group
from textlens.plans.scratch import materialize
from textlens.rules import TextRules


def _count_occurrences(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*terms.columns).agg(count("*").alias("n_occurrences"))


def token_counts(corpus: DataFrame) -> DataFrame:
    """Count the occurrences of each `token` as `n_occurrences`."""
    return _count_occurrences(corpus.select(explode("tokens").alias("token")))


def most_frequent_tokens(corpus: DataFrame, k: int = 25) -> DataFrame:
    """Return the `k` most frequent tokens, breaking ties by code point order."""
    return top_k(token_counts(corpus), k, desc("n_occurrences"), "token")


def most_frequent_bigrams(corpus: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most frequent bigrams."""
    counts = _count_occurrences(explode_tokens(corpus).select("bigram").dropna())
    return top_k(counts, k, desc("n_occurrences"), "bigram")


def most_frequent_tokens_by(
    corpus: DataFrame, group_col: str, k: int = 25
) -> DataFrame:
    """Return the `k` most frequent tokens per group, with their document frequencies."""
    # Exploding each text's distinct tokens as well gives document frequency without shuffling ids.
    token_arrays = create_map(lit(False), "tokens", lit(True), array_distinct("tokens"))
    counts = (
        corpus.select(group_col, explode(token_arrays).alias("is_distinct", "listed"))
        .select(group_col, "is_distinct", explode("listed").alias("token"))
        .groupBy(group_col, "token")
        .agg(
            count_if(~col("is_distinct")).alias("n_occurrences"),
            count_if("is_distinct").alias("n_docs"),
        )
    )
    ranked = top_k_per_group(counts, group_col, k, desc("n_occurrences"), "token")
    return ranked.select(group_col, "place", "token", "n_occurrences", "n_docs")


def most_distinctive_tokens(corpus: DataFrame, k: int = 25) -> DataFrame:
    """Return the `k` tokens most strongly associated with each class, generated and human.

    `log_ratio` is the log of a token's generated-to-human frequency ratio, with add-one smoothing.
    """
    counts = materialize(
        corpus.select("label", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            count_if(col("label") == GENERATED).alias("n_generated"),
            count_if(col("label") == HUMAN).alias("n_human"),
        )
    )
    generated = col("n_generated") + 1
    human = col("n_human") + 1
    ratio = generated / human
    size_correction = counts.agg(F.sum(human) / F.sum(generated)).scalar()
    highest = top_k(counts, k, ratio.desc(), "token").select(
        lit("generated").alias("side"), "*"
    )
    lowest = top_k(counts, k, ratio.asc(), "token").select(
        lit("human").alias("side"), "*"
    )
    return highest.union(lowest).withColumn("log_ratio", ln(ratio * size_correction))


def summarize_slots(corpus: DataFrame, rules: TextRules) -> DataFrame:
    """Summarize hash collisions: the distinct token count and most frequent token per used slot."""
    top_entry = F.min(struct((-col("n_occurrences")).alias("rank"), "token"))
    return (
        add_token_slot(token_counts(corpus), rules)
        .groupBy("slot")
        .agg(
            count("*").alias("n_terms"),
            F.sum("n_occurrences").alias("n_occurrences"),
            top_entry["token"].alias("top_token"),
            (-top_entry["rank"]).alias("top_occurrences"),
        )
    )


def count_stop_word_hits(
    texts: DataFrame, stop_words: DataFrame, rules: TextRules
) -> DataFrame:
    """Count the removed and missed occurrences of each `word` in the stop word list.

    Texts are normalized and the list is not, so an entry spelled with a hamza or a diacritic never
    matches. `n_missed` counts the tokens that its normalized spelling would have removed.
    """
    stop_list = stop_words.select("word").distinct()
    stop_list = stop_list.withColumn("normalized_word", normalize(col("word"), rules))
    spelling_map = create_map(lit(True), "word", lit(False), "normalized_word")
    spellings = stop_list.select("*", explode(spelling_map).alias("as_listed", "run"))
    lookup = spellings.groupBy("run").agg(bool_or("as_listed").alias("is_stop_word"))

    raw_tokens = extract_words(normalize_letters(col("text"), rules), rules)
    hits = _count_occurrences(texts.select(explode(raw_tokens).alias("run"))).join(
        lookup, "run"
    )

    def count_hits(condition: Column) -> Column:
        return F.sum(when(condition, zeroifnull("n_occurrences")).otherwise(0))

    return (
        spellings.join(hits, "run", "left")
        .groupBy("word", "normalized_word")
        .agg(
            count_hits(col("as_listed")).alias("n_removed"),
            count_hits(~col("is_stop_word")).alias("n_missed"),
        )
    )
