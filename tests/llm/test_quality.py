"""Tests for quality metrics, filter rules and rule ordering, using synthetic low-quality texts."""

from pyspark.sql.functions import col, isnotnull, raise_error

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from textlens.llm import quality
from textlens.llm.quality import DEFAULT_RULES, CascadeStep

CLEAN_TEXT = generate_text("clean", 80)
LOW_QUALITY_TEXTS = {
    "few_words": generate_text("few", 49),
    "repeated_phrases": " ".join([generate_text("again", 30)] * 2),
    "symbols": CLEAN_TEXT.replace(" ", "## "),
    "capitals": CLEAN_TEXT.upper(),
    "digits": CLEAN_TEXT.replace(" ", "2024 "),
    "placeholder": f"{CLEAN_TEXT} Lorem ipsum",
    "word_length": " ".join(word * 9 for word in words("wide", 80)),
    "few_letters": CLEAN_TEXT.replace(" ", " -- "),
    "duplicate_lines": CLEAN_TEXT + "\nagain" * 6,
    "bullet_lines": "\n".join(f"- {generate_text(line, 20)}" for line in range(4)),
    "ellipsis_lines": "\n".join(f"{generate_text(line, 20)}..." for line in range(4)),
}


def test_metrics_match_brute_force(spark):
    texts = ["a b c a b", "a b c x a b c", "a a a a", "A b c a b c", "x\n\n \nx\nx \n "]
    rows = [*enumerate([*texts, *LOW_QUALITY_TEXTS.values()]), *edge_case_rows()]
    metrics_df = quality.evaluate_quality(documents(spark, rows))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert collect_multiset(metrics_df, "doc_id", *columns) == to_multiset(expected)
    kept_ids = {
        doc_id for (doc_id,) in collect_multiset(metrics_df.filter("kept"), "doc_id")
    }
    assert kept_ids == {None, 9_000, 9_004, -(2**63), 2**63 - 1}
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_each_rule_rejects_only_its_target_text(spark):
    docs = documents(spark, enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]))
    flags_df = docs.select(
        *(rule(docs.text).alias(name) for name, rule in DEFAULT_RULES.items())
    )
    failed_rules = [
        [name for name in DEFAULT_RULES if row[name]] for row in flags_df.collect()
    ]
    assert failed_rules == [[], *([name] for name in LOW_QUALITY_TEXTS)]
    assert collect_multiset(quality.drop_low_quality(docs)) == collect_multiset(
        docs.filter("doc_id = 0")
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds_by_rule = {"slow": 10.0, "shadowed": 1.0, "broad": 1.0, "idle": 0.5}
    rejection_counts = {"broad shadowed": 50, "broad": 9, "slow": 90}
    outcomes = {
        frozenset(names.split()): count for names, count in rejection_counts.items()
    }
    assert quality.order_rules(seconds_by_rule, outcomes) == [
        CascadeStep("broad", 1.0, 59),
        CascadeStep("slow", 10.0, 90),
        CascadeStep("idle", 0.5, 0),
        CascadeStep("shadowed", 1.0, 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {
        "costly": lambda _: raise_error("reached").cast("boolean"),
        "cheap": isnotnull,
    }
    steps = [CascadeStep("cheap", 1.0, 1), CascadeStep("costly", 9.0, 0)]
    rejected_by = quality.first_rejecting_rule(col("text"), rules, steps)
    assert documents(spark, [(1, CLEAN_TEXT)]).select(rejected_by).collect() == [
        ("cheap",)
    ]


def test_empty_input(no_documents):
    assert quality.evaluate_quality(no_documents).collect() == []
