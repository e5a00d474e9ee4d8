"""DuckDB SQL equivalents of the `text` queries, with exact counts for the approximate queries."""

from textlens.queries.inputs_sql import (
    BIGRAMS,
    CORPUS,
    text_measures_sql,
    normalize_text_sql,
)

_ALL_TEXTS = text_measures_sql("labeled_texts")

NORMALIZE_CORPUS_SQL = (
    f"SELECT doc_id, {normalize_text_sql('text')} AS clean_text FROM labeled_texts"
)

TOKENIZE_CORPUS_SQL = f"""
SELECT doc_id, coalesce(array_to_string(tokens, ' '), '') AS tokens, n_tokens,
    len([w FOR w IN runs IF length(w) = 1])::INT AS n_single,
    (len(runs) - n_single - n_tokens)::INT AS n_stop
FROM {_ALL_TEXTS}
"""

STOP_WORD_HITS_SQL = f"""
WITH counts AS (
    SELECT run, count(*) AS n FROM (SELECT unnest(runs) AS run FROM {_ALL_TEXTS})
    WHERE length(run) > 1 GROUP BY run
)
SELECT word, normalized_word, coalesce(removed.n, 0) AS n_removed, coalesce(kept.n, 0) AS n_missed
FROM (SELECT DISTINCT word, {normalize_text_sql("word")} AS normalized_word FROM stop_words)
LEFT JOIN counts removed ON removed.run = word
LEFT JOIN (SELECT * FROM counts WHERE run NOT IN (SELECT word FROM stop_words)) kept
    ON kept.run = normalized_word
"""

DOCUMENT_BIGRAMS_SQL = f"""
SELECT doc_id, coalesce(array_to_string({BIGRAMS}, ' '), '') AS bigrams,
    greatest(n_tokens - 1, 0) AS n_bigrams
FROM {_ALL_TEXTS}
"""

DOCUMENT_STYLOMETRY_SQL = f"""
SELECT doc_id, n_tokens, long_word_ratio, n_lines, type_token_ratio FROM {_ALL_TEXTS}
"""

TOP_UNIGRAMS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INT AS place, token,
    count(*) AS n_occurrences
FROM (SELECT unnest(tokens) AS token FROM {CORPUS})
GROUP BY token
QUALIFY place <= 25
"""

TOP_BIGRAMS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, bigram)::INT AS place, bigram,
    count(*) AS n_occurrences
FROM (SELECT unnest({BIGRAMS}) AS bigram FROM {CORPUS})
GROUP BY bigram
QUALIFY place <= 20
"""

TOP_TERMS_BY_SOURCE_SQL = f"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, token)::INT AS place,
    token, count(*) AS n_occurrences, count(DISTINCT doc_id) AS n_docs
FROM (SELECT source, doc_id, unnest(tokens) AS token FROM {CORPUS})
GROUP BY source, token
QUALIFY place <= 25
"""

DISTINCTIVE_TERMS_SQL = f"""
WITH counts AS (
    SELECT token, count(*) FILTER (label = 1) AS n_generated, count(*) FILTER (label = 0) AS n_human
    FROM (SELECT label, unnest(tokens) AS token FROM {CORPUS})
    GROUP BY token
),
sides AS (
    SELECT *, unnest(['generated', 'human']) AS side, (n_generated + 1) / (n_human + 1) AS ratio,
        (SELECT (sum(n_human) + count(*)) / (sum(n_generated) + count(*)) FROM counts) AS scale
    FROM counts
)
SELECT side,
    row_number() OVER (PARTITION BY side ORDER BY if(side = 'human', ratio, -ratio), token)::INT
        AS place,
    token, n_generated, n_human, ln(ratio * scale) AS log_ratio
FROM sides
QUALIFY place <= 25
"""

EXACT_VOCABULARY_SIZE_SQL = f"""
SELECT model, count(*) AS n_tokens, count(DISTINCT token) AS distinct_tokens,
    count(DISTINCT bigram) AS distinct_bigrams
FROM (SELECT model, unnest(tokens) AS token, unnest({BIGRAMS}) AS bigram FROM {CORPUS})
GROUP BY ROLLUP (model)
"""

EXACT_BIGRAM_COUNTS_SQL = f"""
SELECT model, bigram, count(*) AS n_occurrences,
    (sum(count(*)) OVER (PARTITION BY model))::BIGINT AS n_bigrams
FROM (SELECT model, unnest({BIGRAMS}) AS bigram FROM {CORPUS})
GROUP BY model, bigram
"""
