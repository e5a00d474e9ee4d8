"""Filter low-quality documents with a short-circuit cascade of rules. Spark SQL only.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but never
the result. Each rule is timed on a sample, and the cascade greedily picks the rule that rejects the
most remaining documents per second (Munagala et al., 2005).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from textlens.llm.common.documents import (
    evaluate_once,
    key_documents,
    merge_result_columns,
)
from textlens.llm.common.texts import NON_WHITESPACE_PATTERN
from textlens.llm.common.workspace import CheckpointWorkspace

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 2_000
# Timings below this are indistinguishable from job startup noise.
MIN_RULE_SECONDS = 0.005

Rule = Callable[[Column], Column]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(NON_WHITESPACE_PATTERN), 0)


def count_characters(text: Column, char_class: str) -> Column:
    """Count the characters matching a regex character class, given without its brackets."""
    return length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def count_word_characters(words: Column) -> Column:
    """Count the code points across all words."""
    return length(array_join(words, "")).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return evaluate_once(_non_blank_lines(text), _count_duplicates).cast("long")


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by any repeated trigram, including its first occurrence."""

    def build_trigrams(items: Column) -> Column:
        def build_trigram(word: Column, index: Column) -> Column:
            gram = concat_ws(" ", word, items[index + 1], items[index + 2])
            return struct(gram.alias("gram"), index.alias("at"))

        return transform(
            F.slice(items, 1, greatest(size(items) - 2, lit(0))), build_trigram
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous = get(sorted_trigrams, index - 1)
            following = get(sorted_trigrams, index + 1)
            return (trigram["gram"] == previous["gram"]) | (
                trigram["gram"] == following["gram"]
            )

        spans = transform(
            F.filter(sorted_trigrams, is_duplicate)["at"], lambda i: sequence(i, i + 2)
        )
        return size(array_distinct(flatten(spans)))

    return evaluate_once(
        sort_array(evaluate_once(words, build_trigrams)), count_covered_words
    ).cast("long")


def _is_repetitive(n_repeated: Column, n_words: Column) -> Column:
    return 100 * n_repeated > MAX_REPEAT_PERCENT * n_words.cast("long")


def _character_share_above(char_class: str, max_ratio: float) -> Rule:
    return lambda text: count_characters(text, char_class) > max_ratio * length(text)


def _word_rule(predicate: Callable[[Column], Column]) -> Rule:
    return lambda text: evaluate_once(split_words(text), predicate)


def _line_ratio_rule(count_fn: Callable[[Column], Column], max_ratio: float) -> Rule:
    return lambda text: evaluate_once(
        _non_blank_lines(text), lambda lines: count_fn(lines) > max_ratio * size(lines)
    )


def _match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda items: size(F.filter(items, lambda item: item.rlike(pattern)))


def _has_abnormal_word_length(words: Column) -> Column:
    return ~try_divide(count_word_characters(words), size(words)).between(2, 15)


# Each rule takes a non-null text column and evaluates to true if the text is rejected.
BASE_RULES: Mapping[str, Rule] = {
    "few_words": _word_rule(lambda words: size(words) < MIN_WORDS),
    "repeated_phrases": _word_rule(
        lambda words: _is_repetitive(count_repeated_words(words), size(words))
    ),
}
STYLE_RULES: Mapping[str, Rule] = {
    "symbols": _character_share_above(SYMBOLS, 0.04),
    "capitals": _character_share_above(r"\p{Lu}", 0.3),
    "digits": _character_share_above("0-9", 0.25),
    "placeholder": lambda text: text.rlike("[Ll]orem [Ii]psum"),
    "word_length": _word_rule(_has_abnormal_word_length),
    "few_letters": _word_rule(
        lambda words: _match_counter(r"\p{L}")(words) < 0.7 * size(words)
    ),
    "duplicate_lines": _line_ratio_rule(_count_duplicates, 0.5),
    "bullet_lines": _line_ratio_rule(_match_counter(r"^\s*[-*•]"), 0.9),
    "ellipsis_lines": _line_ratio_rule(_match_counter(r"(\.\.\.|…)\s*$"), 0.5),
}
DEFAULT_RULES: Mapping[str, Rule] = {**BASE_RULES, **STYLE_RULES}


@dataclass(frozen=True)
class CascadeStep:
    """A cascade rule, its runtime on the sample, and how many rows it is the first to reject."""

    name: str
    seconds: float
    n_rejected: int


def order_rules(
    rule_seconds: Mapping[str, float], rejection_counts: Mapping[frozenset, int]
) -> list[CascadeStep]:
    """Order rules by rejections per second, counting only rows that pass the earlier rules.

    `rejection_counts` holds the sample's row counts, keyed by the set of rejecting rules. Ties go
    to the cheaper rule, and then to the one listed first.
    """
    steps, remaining = [], dict(rule_seconds)
    while remaining:
        candidates = [
            CascadeStep(
                name,
                cost,
                sum(
                    count for names, count in rejection_counts.items() if name in names
                ),
            )
            for name, cost in remaining.items()
        ]
        best = max(
            candidates, key=lambda step: (step.n_rejected / step.seconds, -step.seconds)
        )
        rejection_counts = {
            names: count
            for names, count in rejection_counts.items()
            if best.name not in names
        }
        steps.append(best)
        del remaining[best.name]
    return steps


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _time_predicate(sample_df: DataFrame, predicate: Column) -> float:
    writer = sample_df.select(predicate).write.format("noop").mode("append")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Measure each rule's cost and selectivity on about `sample_rows` rows, and order the rules."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    text = col("text")
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        sample_df = workspace.store(
            docs.select(_text_or_empty().alias("text")).sample(fraction, seed=0)
        )
        failed_rules = array(*(when(rule(text), name) for name, rule in rules.items()))
        rejection_counts = (
            sample_df.groupBy(array_compact(failed_rules)).count().collect()
        )
        # The sample is bounded, so run it in one task to keep scheduling noise out of the timings.
        sample_df = sample_df.coalesce(1)
        overhead = min(_time_predicate(sample_df, text == "") for _ in range(2))
        rule_seconds = {
            name: max(
                _time_predicate(sample_df, rule(text)) - overhead, MIN_RULE_SECONDS
            )
            for name, rule in rules.items()
        }
    return order_rules(
        rule_seconds, {frozenset(names): count for names, count in rejection_counts}
    )


def first_rejecting_rule(
    text: Column, rules: Mapping[str, Rule], steps: Sequence[CascadeStep]
) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are skipped."""
    rejections = (when(rules[step.name](text), step.name) for step in steps)
    return coalesce(*rejections, lit(None).cast("string"))


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Null text is treated as empty."""
    steps = plan_cascade(docs, rules, sample_rows)
    return docs.filter(first_rejecting_rule(_text_or_empty(), rules, steps).isNull())


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Compute metrics for every row, and apply the `rules` cascade to rows that pass `BASE_RULES`.

    Returns:
        All input rows and columns, plus `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
        `n_repeat_words`, `base_failed` and `kept`. Null or empty text gets 0 for every metric and
        fails. Rows are evaluated independently, so ids and duplicate rows do not affect the result.
    """
    steps = plan_cascade(docs, rules, sample_rows)
    words = col("words")
    metrics = {
        "n_words": size(words).cast("long"),
        "word_chars": count_word_characters(words),
        "n_symbols": count_characters(_text_or_empty(), SYMBOLS),
        "n_dup_lines": count_duplicate_lines(_text_or_empty()),
        "n_repeat_words": count_repeated_words(words),
    }
    metrics_df = (
        key_documents(docs)
        .withColumn("words", split_words(_text_or_empty()))
        .withColumns(metrics)
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | _is_repetitive(col("n_repeat_words"), n_words)
    passes_rules = (
        ~base_failed & first_rejecting_rule(_text_or_empty(), rules, steps).isNull()
    )
    metric_columns = {name: col(name) for name in metrics}
    return merge_result_columns(
        metrics_df, {**metric_columns, "base_failed": base_failed, "kept": passes_rules}
    )
