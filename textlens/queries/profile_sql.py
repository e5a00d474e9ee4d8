"""DuckDB reference SQL for the `profile` queries, with exact values for checking approximations."""

from textlens.queries.inputs_sql import CORPUS, VALID_ROWS, scorable_rows_sql
from textlens.queries.preparation_sql import melt_sql
from textlens.queries.text_sql import TOP_BIGRAMS_SQL, TOP_UNIGRAMS_SQL


def _histogram_sql(column: str, n_bins: int) -> str:
    return f"""
WITH points AS (SELECT label, {column}::DOUBLE AS x FROM {CORPUS}),
ranges AS (
    SELECT label, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM points GROUP BY label
),
counts AS (
    SELECT label, least(floor((x - lo) * {n_bins} / (hi - lo)), {n_bins - 1}) AS bin, count(*) AS n
    FROM points JOIN ranges USING (label) GROUP BY ALL
)
SELECT label, bins.bin, lo + bins.bin * (hi - lo) / {n_bins} AS bin_low,
    lo + (bins.bin + 1) * (hi - lo) / {n_bins} AS bin_high, coalesce(n, 0) AS n_docs
FROM (SELECT *, unnest(range({n_bins}))::INT AS bin FROM ranges) bins
LEFT JOIN counts USING (label, bin)
"""


def _standardized_shift_sql(column: str) -> str:
    return f"""(avg({column}) - (SELECT avg({column}) FROM corpus))
        / (SELECT nullif(stddev_samp({column}), 0) FROM corpus)"""


CLASS_BALANCE_SQL = f"""
SELECT label, n_docs, ((20000 * n_docs + n_all) // (2 * n_all)) / 100 AS pct
FROM (SELECT label, count(*) AS n_docs, sum(n_docs) OVER () AS n_all FROM {CORPUS} GROUP BY label)
"""

SOURCE_MODEL_COUNTS_SQL = f"""
SELECT source, model, count(*) AS n_docs FROM {VALID_ROWS} GROUP BY ALL ORDER BY source, model
"""

MODEL_COUNTS_SQL = f"""
SELECT model, count(*) AS n_docs, row_number() OVER (ORDER BY count(*), model)::INT AS place
FROM {CORPUS} GROUP BY model
"""

STYLE_BY_CLASS_SQL = f"""
SELECT label, count(*) AS n_docs, avg(n_tokens) AS mean_tokens,
    avg(long_word_ratio) AS mean_long_word_ratio, avg(n_lines) AS mean_lines,
    avg(type_token_ratio) AS mean_ttr
FROM {CORPUS} GROUP BY label
"""

PROFILE_CORPUS_SQL = f"""
WITH classes AS ({STYLE_BY_CLASS_SQL})
SELECT 'label_rows' AS section, label::VARCHAR AS item, n_docs::DOUBLE AS value FROM classes
UNION ALL SELECT 'label_share', label::VARCHAR, n_docs / sum(n_docs) OVER () FROM classes
UNION ALL SELECT 'mean_ttr', label::VARCHAR, mean_ttr FROM classes
UNION ALL SELECT 'model_rows', model, n_docs FROM ({MODEL_COUNTS_SQL})
UNION ALL SELECT 'unigram', token, n_occurrences FROM ({TOP_UNIGRAMS_SQL})
UNION ALL SELECT 'bigram', bigram, n_occurrences FROM ({TOP_BIGRAMS_SQL})
"""

TOKEN_LENGTH_HISTOGRAM_SQL = _histogram_sql("n_tokens", 50)

LONG_WORD_HISTOGRAM_SQL = _histogram_sql("long_word_ratio", 40)

LINE_COUNT_HISTOGRAM_SQL = f"""
WITH counts AS (SELECT label, n_lines, count(*) AS n FROM {CORPUS} GROUP BY ALL)
SELECT label, n_lines, coalesce(n, 0) AS n_docs
FROM (
    SELECT label, unnest(generate_series(1, (SELECT max(n_lines) FROM counts)))::INT AS n_lines
    FROM (SELECT DISTINCT label FROM counts)
)
LEFT JOIN counts USING (label, n_lines)
"""

_STYLE_VALUES = f"""(
    SELECT source, label, unnest(['long_word_ratio', 'n_lines', 'n_tokens']) AS measure,
        unnest([long_word_ratio, n_lines, n_tokens]) AS x
    FROM {CORPUS}
)"""

DESCRIBE_BY_CLASS_SQL = f"""
SELECT label, measure, count(*) AS n_docs, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
    quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM {_STYLE_VALUES}
WHERE measure <> 'n_tokens'
GROUP BY ALL
"""

SORTED_STYLE_VALUES_SQL = f"""
SELECT source, label, measure, list(x ORDER BY x) AS sorted_values FROM {_STYLE_VALUES} GROUP BY ALL
"""

PAIRED_STYLE_GAP_SQL = f"""
WITH papers AS MATERIALIZED (SELECT row_number() OVER () AS delivery, * FROM paper_abstracts),
texts AS {scorable_rows_sql(melt_sql("papers"))}
SELECT g.model, count(*) AS n_pairs, avg(g.n_tokens - h.n_tokens) AS tokens_gap,
    avg(g.long_word_ratio - h.long_word_ratio) AS long_word_gap,
    avg(g.n_lines - h.n_lines) AS lines_gap,
    avg(g.type_token_ratio - h.type_token_ratio) AS ttr_gap
FROM texts g JOIN texts h USING (delivery)
WHERE g.label = 1 AND h.label = 0
GROUP BY g.model
"""

INCOMING_STYLE_DRIFT_SQL = f"""
WITH corpus AS MATERIALIZED {CORPUS},
incoming AS MATERIALIZED {scorable_rows_sql("incoming_texts")},
unseen AS (
    SELECT record_id, count(*) AS n_unseen
    FROM (SELECT record_id, unnest(tokens) AS token FROM incoming)
    WHERE token NOT IN (SELECT unnest(tokens) FROM corpus)
    GROUP BY record_id
)
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_on, count(*) AS n_records,
    {_standardized_shift_sql("long_word_ratio")} AS long_word_shift,
    {_standardized_shift_sql("n_lines")} AS lines_shift,
    {_standardized_shift_sql("n_tokens")} AS tokens_shift,
    coalesce(sum(n_unseen), 0) / sum(n_tokens) AS unseen_share
FROM incoming LEFT JOIN unseen USING (record_id)
GROUP BY sent_on
"""
