"""DuckDB SQL for the naive Bayes queries in `training`. Each model is refitted from scratch."""

from textlens.queries.evaluation_sql import classification_metrics_sql
from textlens.queries.inputs_sql import (
    PAPER_GROUP,
    WHOLE_CORPUS_FACTORS,
    bucket,
    scale_factors_sql,
    split,
)

_ROW_SPLIT = split("doc_id")
_PAPER_SPLIT = split(PAPER_GROUP)
_FOLD = f"({bucket(PAPER_GROUP, 42)} % 5)"


def _build_naive_bayes_ctes(
    train_sql: str, test_sql: str, target_col: str = "label"
) -> str:
    """Build the `parameters`, `scores` and `predictions` CTEs from `(fit, doc_id)` subqueries."""
    return f"""
trained AS (SELECT fit, doc_id, {target_col} AS class FROM ({train_sql}) JOIN corpus USING (doc_id)),
priors AS (
    SELECT fit, class, ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY fit)) AS log_prior
    FROM trained GROUP BY fit, class
),
parameters AS (
    SELECT fit, class, slot, factor, log_prior,
        ln((coalesce(mass, 0) + 1) / (sum(mass) OVER (PARTITION BY fit, class) + 4099))
            AS log_weight
    FROM priors JOIN factors USING (fit)
    LEFT JOIN (
        SELECT fit, class, slot, sum(raw * factor) AS mass
        FROM trained JOIN raw_values USING (doc_id) JOIN factors USING (fit, slot) GROUP BY ALL
    ) USING (fit, class, slot)
),
scores AS (
    SELECT fit, doc_id, class, any_value(log_prior) + sum(raw * factor * log_weight) AS score
    FROM ({test_sql}) JOIN raw_values USING (doc_id) JOIN parameters USING (fit, slot)
    GROUP BY ALL
),
predictions AS (
    SELECT fit, doc_id, label, model, first(class ORDER BY score DESC, class) AS prediction
    FROM scores JOIN corpus USING (doc_id) GROUP BY ALL
)"""


_ROW_SPLIT_NAIVE_BAYES = _build_naive_bayes_ctes(
    f"SELECT 0 AS fit, doc_id FROM corpus WHERE {_ROW_SPLIT} = 'train'",
    f"SELECT 0 AS fit, doc_id FROM corpus WHERE {_ROW_SPLIT} <> 'train'",
)

_TWO_CLASS_FITS = """(
    SELECT fit, count(*) AS n_train FROM trained GROUP BY fit HAVING count(DISTINCT class) = 2
)"""

TRAIN_NAIVE_BAYES_SQL = f"""
WITH {WHOLE_CORPUS_FACTORS}, {_ROW_SPLIT_NAIVE_BAYES}
SELECT class AS label, slot, log_prior, log_weight FROM parameters
"""

SCORE_NAIVE_BAYES_SQL = f"""
WITH {WHOLE_CORPUS_FACTORS}, {_ROW_SPLIT_NAIVE_BAYES}
SELECT doc_id, {_ROW_SPLIT} AS split, label,
    max(score) FILTER (class = 0) AS raw_human, max(score) FILTER (class = 1) AS raw_generated,
    1 / (1 + exp(raw_human - raw_generated)) AS p_generated,
    (raw_generated > raw_human)::DOUBLE AS prediction
FROM scores JOIN corpus USING (doc_id)
GROUP BY doc_id, label
"""

_TRAINING_FOLDS = (
    f"SELECT ({_FOLD} + unnest([1, 2, 3, 4])) % 5 AS fit, doc_id FROM corpus"
)

CROSS_VALIDATE_NAIVE_BAYES_SQL = f"""
WITH {scale_factors_sql(_TRAINING_FOLDS)},
{_build_naive_bayes_ctes("FROM members", f"SELECT {_FOLD} AS fit, doc_id FROM corpus")}
SELECT fit::INT AS fold, n_train, n_rows, accuracy, f1
FROM {classification_metrics_sql("predictions", "fit")} JOIN {_TWO_CLASS_FITS} USING (fit)
"""

_PER_GENERATOR = f"""SELECT fit, doc_id FROM (
    SELECT doc_id, label, model, {_PAPER_SPLIT} = 'train' AS is_train,
        unnest((SELECT list(DISTINCT model) FROM corpus WHERE label = 1)) AS fit
    FROM corpus
)"""

UNSEEN_GENERATOR_RECALL_SQL = f"""
WITH {scale_factors_sql(f"{_PER_GENERATOR} WHERE is_train AND model <> fit")},
{_build_naive_bayes_ctes("FROM members", f"{_PER_GENERATOR} WHERE NOT is_train")}
SELECT fit AS model, n_train, count(*) FILTER (label = 1 AND p.model = fit) AS n_unseen,
    avg(prediction) FILTER (label = 1 AND p.model = fit) AS recall,
    avg(prediction) FILTER (label = 0) AS false_alarm_rate
FROM {_TWO_CLASS_FITS} LEFT JOIN predictions p USING (fit)
GROUP BY fit, n_train
"""

_TRAIN_PAPERS = f"SELECT 0 AS fit, doc_id FROM corpus WHERE {_PAPER_SPLIT} = 'train'"
_HELD_OUT_PAPERS = (
    f"SELECT 0 AS fit, doc_id FROM corpus WHERE {_PAPER_SPLIT} <> 'train'"
)

ATTRIBUTE_GENERATOR_SQL = f"""
WITH {scale_factors_sql(_TRAIN_PAPERS)}, {_build_naive_bayes_ctes("FROM members", _HELD_OUT_PAPERS, "model")}
SELECT model, prediction AS predicted_model, count(*) AS n_docs,
    n_docs / sum(n_docs) OVER (PARTITION BY model) AS share
FROM predictions
GROUP BY model, prediction
"""
