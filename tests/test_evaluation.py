"""Check evaluation metrics against MLlib, against their definitions and on edge cases."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, collect_sorted_rows
from textlens.functions.metrics import (
    CONFUSION_CELLS,
    accuracy,
    logistic_loss,
    round_metric,
    weighted_f1,
)
from textlens.operators.distributions import describe, equal_width_histogram
from textlens.operators.evaluation import evaluate
from textlens.operators.selection import best_thresholds
from textlens.sources.small import create_local_dataframe
from textlens.sources.tables import read_table

CONFUSION_MATRIX_SCHEMA = ", ".join(f"{name} bigint" for name in CONFUSION_CELLS)


def test_metrics_match_mllib_evaluators(spark, sample_dir):
    scores_df = read_table(spark, sample_dir, "heldout_scores")
    row = evaluate(scores_df.withColumn("run", lit(None).cast("int")), ["run"]).first()
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_generated", numBins=0
    )
    assert row.auc == round(auc_evaluator.evaluate(scores_df), 4)
    for name in ("accuracy", "f1"):
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert row[name] == round(evaluator.evaluate(scores_df), 4)


def test_metrics_round_half_up(spark):
    confusion_df = create_local_dataframe(
        spark, [(1, 31, 31, 1), (2469, 17531, 17531, 2469)], CONFUSION_MATRIX_SCHEMA
    )
    metrics_df = confusion_df.select(
        round_metric(accuracy()), round_metric(weighted_f1())
    )
    assert collect_sorted_rows(metrics_df) == [(0.0313, 0.0313), (0.1235, 0.1235)]


def test_f1_does_not_overflow_on_large_counts(spark):
    confusion_df = create_local_dataframe(
        spark, [(3 * 10**12, 10**12, 10**12, 3 * 10**12)], CONFUSION_MATRIX_SCHEMA
    )
    assert_rows(confusion_df.select(weighted_f1()), [(0.75,)])


def test_logistic_loss_is_finite_for_extreme_margins(spark):
    margins_df = create_local_dataframe(
        spark, [(1, 5000.0), (0, 5000.0), (1, -900.0)], "label int, margin double"
    )
    losses_df = margins_df.select(logistic_loss(col("label"), col("margin")))
    assert collect_sorted_rows(losses_df) == [(0.0,), (900.0,), (5000.0,)]


def test_score_equal_to_threshold_is_classified_negative(spark):
    rows = [(str(k), "validation", 0, k / 100) for k in range(1, 100)]
    rows += [(str(k), "validation", 1, k / 100 + 1e-15) for k in range(1, 100)]
    schema = "classifier string, split string, label int, p_generated double"
    thresholds_df = best_thresholds(create_local_dataframe(spark, rows, schema))
    assert_rows(
        thresholds_df, [(str(k), k / 100, 1.0, None, None) for k in range(1, 100)]
    )
    with pytest.raises(ValueError, match="even"):
        best_thresholds(create_local_dataframe(spark, rows, schema), n_steps=7)


def test_histogram_widens_range_for_constant_values(spark):
    df = create_local_dataframe(spark, [(0, 7), (0, 7)], "label int, x int")
    assert_rows(
        equal_width_histogram(df, "x", 2), [(0, 0, 6.5, 7.0, 0), (0, 1, 7.0, 7.5, 2)]
    )


def test_describe_handles_single_row_and_constant_groups(spark):
    df = create_local_dataframe(
        spark, [(0, 3.0), *[(1, 0.1)] * 7], "label int, x double"
    )
    assert_rows(
        describe(df, ["x"]),
        [(0, "x", 1, 3.0, None, *[3.0] * 5), (1, "x", 7, 0.1, 0.0, *[0.1] * 5)],
    )
