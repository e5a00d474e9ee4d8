"""DuckDB reference SQL for the `scoring` queries."""

from textlens.queries.inputs_sql import (
    SCORED_INCOMING,
    scorable_rows_sql,
    scored,
    token_slots_sql,
)

SCORE_BATCH_SQL = f"""
SELECT doc_id, label, margin, p_generated, prediction FROM {scored("labeled_texts", "doc_id")}
"""

GENERATED_SHARE_BY_FEED_SQL = f"""
SELECT feed, count(*) AS n_records, count(margin) AS n_scored,
    count(*) FILTER (margin > 0) AS n_flagged, n_flagged / nullif(n_scored, 0) AS flagged_share,
    first(record_id ORDER BY margin DESC, record_id) FILTER (margin IS NOT NULL) AS top_record_id
FROM incoming_texts LEFT JOIN (SELECT record_id, margin FROM {SCORED_INCOMING}) USING (record_id)
GROUP BY feed
"""

COMPARE_SAVED_DETECTORS_SQL = f"""
SELECT CASE newer.label WHEN 0 THEN 'human' WHEN 1 THEN 'generated' ELSE 'unknown' END AS truth,
    older.prediction AS previous_prediction, newer.prediction AS current_prediction,
    count(*) AS n_records
FROM {SCORED_INCOMING} newer
JOIN {scored("incoming_texts", "record_id", "previous")} older USING (record_id)
GROUP BY ALL
"""

INFLUENTIAL_TOKENS_SQL = f"""
WITH texts AS MATERIALIZED {scorable_rows_sql("incoming_texts")},
weighted AS (
    SELECT token, count(*) AS n_occurrences, slot, coalesce(factor * coefficient, 0) AS weight
    FROM (SELECT unnest(tokens) AS token FROM texts)
    JOIN {token_slots_sql("texts")} USING (token)
    LEFT JOIN (SELECT * FROM detector_slots WHERE detector = 'current') USING (slot)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY abs(weight * n_occurrences) DESC, token)::INT AS place, *,
    weight * n_occurrences AS contribution
FROM weighted
QUALIFY place <= 50
"""
