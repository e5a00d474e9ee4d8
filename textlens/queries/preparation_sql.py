"""DuckDB reference SQL for the `preparation` queries."""

from textlens.queries.inputs_sql import (
    CORPUS,
    HAS_TEXT,
    PAPER_GROUP,
    VALID_ROWS,
    bucket,
    raw_values,
    scorable_rows_sql,
    split,
)


def melt_sql(wide_relation: str) -> str:
    """Build SQL that unpivots non-blank abstracts into labelled rows, keeping all input columns."""
    return f"""(
    SELECT *, (model <> 'human')::INT AS label
    FROM (
        SELECT *,
            unnest(['human', 'allam', 'jais', 'llama', 'openai']) AS model,
            unnest([
                original_abstract, allam_generated_abstract, jais_generated_abstract,
                llama_generated_abstract, openai_generated_abstract
            ]) AS text
        FROM {wide_relation}
    )
    WHERE {HAS_TEXT}
)"""


STAGE_RAW_CSV_SQL = r"""
SELECT paper_id, nullif(COLUMNS('^(source|.*_abstract)$'), '') AS '\1' FROM paper_abstracts
"""

READ_WIDE_CSV_SQL = r"""
WITH pieces AS (
    SELECT file_id, source, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT file_id, source, regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
            '("([^"]|"")*")?[^,\n]*[,\n]'
        ) AS parts
        FROM csv_exports
    )
),
lines AS (
    SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS cell,
        count(*) FILTER (suffix(piece, chr(10))) OVER (
            PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM pieces
),
cells AS (
    SELECT file_id, source, line,
        row_number() OVER (PARTITION BY file_id, line ORDER BY n) AS place,
        nullif(if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '') AS content
    FROM lines
    QUALIFY cell <> '' OR count(*) OVER (PARTITION BY file_id, line) > 1
),
named AS (
    SELECT *, first(content) OVER (PARTITION BY file_id, place ORDER BY line) AS heading
    FROM cells
    QUALIFY line > min(line) OVER (PARTITION BY file_id)
)
SELECT file_id, source,
    max(try_cast(content AS BIGINT))
        FILTER (heading = 'paper_id' AND regexp_full_match(content, '[+-]?[0-9]+')) AS paper_id,
    max(content) FILTER (heading = 'original_abstract') AS original_abstract,
    max(content) FILTER (heading = 'allam_generated_abstract') AS allam_generated_abstract,
    max(content) FILTER (heading = 'jais_generated_abstract') AS jais_generated_abstract,
    max(content) FILTER (heading = 'llama_generated_abstract') AS llama_generated_abstract,
    max(content) FILTER (heading = 'openai_generated_abstract') AS openai_generated_abstract
FROM named
GROUP BY file_id, source, line
"""

_EXPORTED_TEXTS = scorable_rows_sql(melt_sql(f"({READ_WIDE_CSV_SQL})"))

PREPARE_CORPUS_SQL = f"""
SELECT paper_id, source, model, label, clean_text, n_tokens, long_word_ratio, n_lines
FROM {_EXPORTED_TEXTS}
"""

PREPARE_FEATURE_TABLE_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM {_EXPORTED_TEXTS}),
features AS (
    SELECT id, slot, raw * CASE
        WHEN slot < 4096 THEN ln(((SELECT count(*) FROM texts) + 1) / (count(*) OVER w + 1))
        WHEN min(raw) OVER w < max(raw) OVER w THEN 1 / stddev_samp(raw) OVER w
        ELSE 0 END AS value
    FROM {raw_values("texts", "id")}
    WINDOW w AS (PARTITION BY slot)
)
SELECT paper_id, model, label,
    count(*) FILTER (slot < 4096 AND value <> 0)::INT AS n_slots,
    sum(value) FILTER (slot < 4096) AS tfidf_sum,
    sum(value) FILTER (slot = 4096) AS scaled_long_word_ratio,
    sum(value) FILTER (slot = 4097) AS scaled_lines,
    sum(value) FILTER (slot = 4098) AS scaled_tokens
FROM texts JOIN features USING (id)
GROUP BY id, paper_id, model, label
"""

MELT_LABELED_SQL = (
    f"SELECT paper_id, text, label, model, source FROM {melt_sql('paper_abstracts')}"
)

VALIDATE_CORPUS_SQL = f"""
SELECT doc_id, CASE
    WHEN text IS NULL THEN 'null_text'
    WHEN NOT {HAS_TEXT} THEN 'blank_text'
    WHEN label IS NULL THEN 'null_label'
    WHEN label NOT IN (0, 1) THEN 'bad_label'
    WHEN model IS NULL THEN 'null_model'
    WHEN source IS NULL THEN 'null_source' END AS problem
FROM labeled_texts
WHERE problem IS NOT NULL
"""

UNION_CORPORA_SQL = f"""
SELECT 'paper_abstracts' AS origin, * FROM ({MELT_LABELED_SQL})
UNION ALL
SELECT 'labeled_texts', paper_id, text, label, model, source FROM {VALID_ROWS}
"""

CLEAN_CORPUS_SQL = f"""
SELECT doc_id, paper_id, text, clean_text, array_to_string(tokens, ' ') AS tokens, n_tokens,
    label, model, source
FROM {CORPUS}
"""

SAMPLE_ROWS_SQL = (
    f"SELECT doc_id, label, n_tokens FROM {CORPUS} WHERE {bucket('doc_id', 7)} < 5000"
)

TAKE_SAMPLE_SQL = f"""
SELECT doc_id, text, label FROM {VALID_ROWS}
WHERE {bucket("doc_id", 11)} < 50
ORDER BY md5('11:' || doc_id), doc_id
LIMIT 20
"""

SPLIT_DATASET_SQL = f"SELECT doc_id, label, {split('doc_id')} AS split FROM {CORPUS}"

SPLIT_BY_PAPER_SQL = (
    f"SELECT doc_id, paper_id, label, {split(PAPER_GROUP)} AS split FROM {CORPUS}"
)

STAGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM labeled_texts) AS n_loaded,
    (SELECT count(*) FROM {VALID_ROWS}) AS n_valid,
    count(*) AS n_clean,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'validation') AS n_validation,
    count(*) FILTER (split = 'test') AS n_test
FROM ({SPLIT_DATASET_SQL})
"""
