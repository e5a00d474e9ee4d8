"""DuckDB reference SQL for the `evaluation` queries."""

from textlens.queries.inputs_sql import text_measures_sql


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio, rounded half up to four decimals using integer arithmetic."""
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    return f"((20000 * ({numerator})::HUGEINT + {divisor}) // (2 * {divisor}) / 10000)"


def classification_metrics_sql(relation: str, group_keys: str) -> str:
    """Build SQL for `n_rows`, rounded `accuracy` and rounded weighted `f1` per group."""
    f1 = _rounded_ratio_sql(
        "2 * (true_0 * right_0 * base_1 + true_1 * right_1 * base_0)",
        "n_rows * base_0 * base_1",
    )
    return f"""(
    SELECT {group_keys}, n_rows, {_rounded_ratio_sql("right_0 + right_1", "n_rows")} AS accuracy, {f1} AS f1
    FROM (
        SELECT {group_keys}, count(*) AS n_rows,
            count_if(label = 0) AS true_0, count_if(label = 0 AND prediction = 0) AS right_0,
            count_if(label = 1) AS true_1, count_if(label = 1 AND prediction = 1) AS right_1,
            greatest(true_0 + count_if(prediction = 0), 1) AS base_0,
            greatest(true_1 + count_if(prediction = 1), 1) AS base_1
        FROM {relation} GROUP BY {group_keys}
    )
)"""


_AUC = _rounded_ratio_sql(
    "sum(label * twice_rank) - sum(label) * (sum(label) + 1)",
    "2 * sum(label) * sum(1 - label)",
)

EVALUATE_PREDICTIONS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER w + count(*) OVER w AS twice_rank FROM heldout_scores
    WINDOW w AS (PARTITION BY classifier, split ORDER BY p_generated)
)
SELECT * FROM {classification_metrics_sql("heldout_scores", "classifier, split")}
JOIN (SELECT classifier, split, {_AUC} AS auc FROM ranked GROUP BY ALL) USING (classifier, split)
"""

CONFUSION_MATRIX_SQL = """
SELECT classifier, split, label, count(*) FILTER (prediction = 0) AS predicted_0,
    count(*) FILTER (prediction = 1) AS predicted_1
FROM heldout_scores GROUP BY ALL
"""

PER_CLASS_METRICS_SQL = """
SELECT classifier, split, side AS label, n_true, n_predicted, n_correct,
    if(n_predicted = 0, 0, n_correct / n_predicted) AS precision_score,
    if(n_true = 0, 0, n_correct / n_true) AS recall_score,
    if(n_true + n_predicted = 0, 0, 2 * n_correct / (n_true + n_predicted)) AS f1
FROM (
    SELECT classifier, split, side, count(*) FILTER (label = side) AS n_true,
        count(*) FILTER (prediction = side) AS n_predicted,
        count(*) FILTER (label = side AND prediction = side) AS n_correct
    FROM (SELECT *, unnest([0, 1]) AS side FROM heldout_scores) GROUP BY ALL
)
"""

ROC_CURVE_SQL = """
SELECT DISTINCT classifier, split, dense_rank() OVER above AS point, p_generated AS threshold,
    (sum(label) OVER above)::BIGINT AS true_positives,
    (sum(1 - label) OVER above)::BIGINT AS false_positives,
    true_positives / nullif(sum(label) OVER run, 0) AS tpr,
    false_positives / nullif(sum(1 - label) OVER run, 0) AS fpr
FROM heldout_scores
WINDOW run AS (PARTITION BY classifier, split),
    above AS (PARTITION BY classifier, split ORDER BY p_generated DESC)
"""

MODEL_LEADERBOARD_SQL = f"""
SELECT classifier, row_number() OVER (ORDER BY f1 DESC, classifier)::INT AS place,
    n_rows, accuracy, f1, auc
FROM ({EVALUATE_PREDICTIONS_SQL}) WHERE split = 'validation'
"""

SELECT_BEST_MODEL_SQL = f"""
WITH metrics AS (
    SELECT classifier, split, unnest(['accuracy', 'f1', 'auc']) AS metric,
        unnest([accuracy, f1, auc]) AS value
    FROM ({EVALUATE_PREDICTIONS_SQL})
)
SELECT metric, classifier, chosen.value AS validation_value, tested.value AS test_value
FROM (SELECT * FROM metrics WHERE split = 'validation') chosen
LEFT JOIN (SELECT * FROM metrics WHERE split = 'test') tested USING (metric, classifier)
QUALIFY row_number() OVER (
    PARTITION BY metric ORDER BY coalesce(chosen.value, 0) DESC, classifier
) = 1
"""

TUNE_THRESHOLD_SQL = f"""
WITH tried AS (
    SELECT *, (p_generated > k / 100)::INT AS prediction
    FROM (SELECT * EXCLUDE (prediction), unnest(range(1, 100)) AS k FROM heldout_scores)
),
results AS {classification_metrics_sql("tried", "classifier, split, k")},
tested AS (SELECT * FROM results WHERE split = 'test')
SELECT classifier, k / 100 AS threshold, chosen.f1 AS validation_f1, tested.f1 AS test_f1,
    default_test_f1
FROM (SELECT * FROM results WHERE split = 'validation') chosen
LEFT JOIN tested USING (classifier, k)
LEFT JOIN (SELECT classifier, f1 AS default_test_f1 FROM tested WHERE k = 50) USING (classifier)
QUALIFY row_number() OVER (PARTITION BY classifier ORDER BY chosen.f1 DESC, abs(k - 50), k) = 1
"""

LIMIT_FALSE_ALARMS_SQL = f"""
WITH allowed AS (
    FROM ({ROC_CURVE_SQL}) WHERE split = 'validation' AND fpr <= 0.05
    QUALIFY row_number() OVER (PARTITION BY classifier ORDER BY threshold) = 1
), chosen AS (
    SELECT classifier, threshold, coalesce(tpr, 0) AS validation_recall,
        coalesce(fpr, 0) AS validation_false_alarm_rate
    FROM (SELECT DISTINCT classifier FROM heldout_scores WHERE split = 'validation')
    LEFT JOIN allowed USING (classifier)
)
SELECT chosen.*, avg(if(p_generated >= threshold, 1, 0)) FILTER (label = 1) AS test_recall,
    avg(if(p_generated >= threshold, 1, 0)) FILTER (label = 0) AS test_false_alarm_rate
FROM chosen LEFT JOIN (SELECT * FROM heldout_scores WHERE split = 'test') USING (classifier)
GROUP BY ALL
"""

SCORE_CALIBRATION_SQL = """
SELECT classifier, least(floor(p_generated * 10), 9)::INT AS bin, count(*) AS n_rows,
    avg(p_generated) AS mean_p_generated, avg(label) AS generated_share
FROM heldout_scores GROUP BY ALL
"""

ACCURACY_BY_GENERATOR_SQL = """
SELECT classifier, coalesce(model, 'unknown') AS model, count(*) AS n_rows,
    count(*) FILTER (prediction = label) AS n_correct, n_correct / n_rows AS accuracy,
    avg(p_generated) AS mean_p_generated
FROM heldout_scores LEFT JOIN (SELECT doc_id, model FROM labeled_texts) USING (doc_id)
GROUP BY 1, 2
"""

ACCURACY_BY_LENGTH_SQL = f"""
SELECT classifier, min_tokens, count(*) AS n_rows,
    count(*) FILTER (label = 0 AND prediction = 1) AS n_false_alarms,
    count(*) FILTER (label = 1 AND prediction = 0) AS n_missed,
    (n_rows - n_false_alarms - n_missed) / n_rows AS accuracy
FROM (
    SELECT *, list_max(
        [n FOR n IN [0, 5, 10, 20, 40, 80, 160, 320] IF n <= coalesce(n_tokens, 0)]
    ) AS min_tokens
    FROM heldout_scores
    LEFT JOIN (SELECT doc_id, n_tokens FROM {text_measures_sql("labeled_texts")}) USING (doc_id)
)
GROUP BY classifier, min_tokens
"""
