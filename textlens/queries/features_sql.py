"""DuckDB reference SQL for the `features` queries."""

from textlens.queries.inputs_sql import (
    CORPUS,
    WHOLE_CORPUS_FACTORS,
    raw_values,
    scorable_rows_sql,
    token_slots_sql,
)

HASHED_TERM_COUNTS_SQL = f"""
WITH corpus AS MATERIALIZED {CORPUS}
SELECT doc_id, slot, raw::INT AS n_occurrences FROM {raw_values("corpus", "doc_id")}
WHERE slot < 4096
"""

IDF_WEIGHTS_SQL = f"""
WITH {WHOLE_CORPUS_FACTORS}
SELECT slot, n_docs, factor AS idf FROM factors WHERE slot < 4096
"""

SCALED_STYLOMETRY_SQL = f"""
WITH {WHOLE_CORPUS_FACTORS}
SELECT doc_id, sum(raw * factor) FILTER (slot = 4096) AS scaled_long_word_ratio,
    sum(raw * factor) FILTER (slot = 4097) AS scaled_lines,
    sum(raw * factor) FILTER (slot = 4098) AS scaled_tokens
FROM raw_values JOIN factors USING (slot)
GROUP BY doc_id
"""

FEATURE_VECTORS_SQL = f"""
WITH {WHOLE_CORPUS_FACTORS}
SELECT doc_id, slot, label, raw * factor AS value
FROM raw_values JOIN factors USING (slot) JOIN corpus USING (doc_id)
WHERE value <> 0
"""

APPLY_FITTED_FEATURES_SQL = f"""
WITH {WHOLE_CORPUS_FACTORS},
incoming AS MATERIALIZED {scorable_rows_sql("incoming_texts")}
SELECT record_id, slot, raw * factor AS value
FROM {raw_values("incoming", "record_id")} JOIN factors USING (slot)
WHERE value <> 0
"""

SLOT_VOCABULARY_SQL = f"""
WITH corpus AS MATERIALIZED {CORPUS},
counts AS (
    SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM corpus) GROUP BY token
)
SELECT slot, count(*) AS n_terms, sum(n)::BIGINT AS n_occurrences,
    first(token ORDER BY n DESC, token) AS top_token, max(n) AS top_occurrences
FROM counts JOIN {token_slots_sql("corpus")} USING (token)
GROUP BY slot
"""
