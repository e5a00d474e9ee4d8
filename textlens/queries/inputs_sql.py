"""DuckDB SQL for the text rules, features and scores that the other `_sql` modules build on.

These statements share no code or constants with the Spark implementation and favour simplicity over
performance, so they serve as an independent reference for its results.
"""

WHITESPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Normalization steps as (pattern, replacement) pairs, applied in order.
NORMALIZATION = (
    (r"[\x{64B}-\x{652}\x{640}]", ""),
    (r"[\x{621}-\x{623}\x{625}\x{649}\x{670}\x{671}]", "\u0627"),
    (r"[\x{FEF5}\x{FEF7}\x{FEF9}\x{FEFB}]", "\u0644\u0627"),
    (rf"[^\x{{600}}-\x{{6FF}}{WHITESPACE}A-Za-z0-9.,!?:;]", " "),
    (r"[ \t]+", " "),
    (f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", ""),
)

HAS_TEXT = f"regexp_matches(text, '[^{WHITESPACE}]')"

VALID_ROWS = f"""(
    SELECT * FROM labeled_texts
    WHERE {HAS_TEXT} AND label IN (0, 1) AND model IS NOT NULL AND source IS NOT NULL
)"""


def normalize_text_sql(column: str) -> str:
    """Build a SQL expression that normalizes a text column."""
    for pattern, replacement in NORMALIZATION:
        column = f"regexp_replace({column}, '{pattern}', '{replacement}', 'g')"
    return column


def text_measures_sql(relation: str) -> str:
    """Build SQL that adds normalized text, alphanumeric runs, tokens and stylometric features."""
    return rf"""(
    SELECT *,
        len(tokens)::INT AS n_tokens,
        len([w FOR w IN tokens IF length(w) > 6]) / greatest(len(tokens), 1) AS long_word_ratio,
        if(text <> '', len(string_split(text, chr(10))), 0)::INT AS n_lines,
        len(list_distinct(tokens)) / nullif(len(tokens), 0) AS type_token_ratio
    FROM (
        SELECT * EXCLUDE (stop_list),
            [w FOR w IN runs IF length(w) > 1 AND NOT list_contains(stop_list, w)] AS tokens
        FROM (
            SELECT *,
                regexp_extract_all(coalesce(clean_text, ''), '[\pL\pN]+') AS runs,
                (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
            FROM (SELECT *, {normalize_text_sql("text")} AS clean_text FROM {relation})
        )
    )
)"""


def scorable_rows_sql(relation: str) -> str:
    """Build SQL that adds text features and filters to rows with at least five tokens."""
    return f"(SELECT * FROM {text_measures_sql(relation)} WHERE n_tokens >= 5)"


CORPUS = scorable_rows_sql(VALID_ROWS)

BIGRAMS = "[tokens[i] || '_' || tokens[i + 1] FOR i IN range(1, len(tokens))]"

PAPER_GROUP = "coalesce(paper_id::VARCHAR, 'd' || doc_id)"


def bucket(key: str, seed: int) -> str:
    """Build a SQL expression that hashes a key to a bucket from 0 to 9,999."""
    return f"(('0x' || md5('{seed}:' || {key})[1:8])::BIGINT % 10000)"


def split(key: str) -> str:
    """Build a SQL expression that assigns a key to the train, validation or test split."""
    bucket_expr = bucket(key, 42)
    return f"if({bucket_expr} < 7000, 'train', if({bucket_expr} < 8500, 'validation', 'test'))"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"({value} * {factor}::HUGEINT % 4294967296)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + {value} // {2 ** (32 - bits)})"


def _xor_shift_right(value: str, bits: int) -> str:
    return f"xor({value}, {value} // {2**bits})"


def token_slots_sql(relation: str) -> str:
    """Build SQL mapping distinct tokens to hash slots: 32-bit MurmurHash3, seed 42, modulo 4096."""
    mixed_block = _multiply_uint32(
        _rotate_left(_multiply_uint32("block", 0xCC9E2D51), 15), 0x1B873593
    )
    next_state = (
        f"({_rotate_left('xor(state, block)', 13)} * 5 + {0xE6546B64}) % 4294967296"
    )
    return f"""(
    SELECT token, ({_xor_shift_right("stirred_twice", 16)} % 4096)::INT AS slot
    FROM (
        SELECT token,
            list_reduce(mixed[1:n // 4], lambda state, block: {next_state}, 42::HUGEINT) AS body,
            xor(xor(body, coalesce(mixed[n // 4 + 1], 0)), n) AS whole,
            {_multiply_uint32(_xor_shift_right("whole", 16), 0x85EBCA6B)} AS stirred,
            {_multiply_uint32(_xor_shift_right("stirred", 13), 0xC2B2AE35)} AS stirred_twice
        FROM (
            SELECT token, strlen(token) AS n, [{mixed_block} FOR block IN blocks] AS mixed
            FROM (
                SELECT token, [
                    ('0x' || x[7:8] || x[5:6] || x[3:4] || x[1:2])::BIGINT
                    FOR x IN regexp_extract_all(hex(encode(token)), '.{{2,8}}')
                ] AS blocks
                FROM (SELECT DISTINCT unnest(tokens) AS token FROM {relation})
            )
        )
    )
)"""


def raw_values(relation: str, key: str) -> str:
    """Build SQL for unscaled `(key, slot, raw)` values from a named relation with text features."""
    return f"""(
    SELECT {key}, slot, count(*)::DOUBLE AS raw
    FROM (SELECT {key}, unnest(tokens) AS token FROM {relation})
    JOIN {token_slots_sql(relation)} USING (token)
    GROUP BY ALL
    UNION ALL SELECT {key}, 4096, long_word_ratio FROM {relation}
    UNION ALL SELECT {key}, 4097, n_lines FROM {relation}
    UNION ALL SELECT {key}, 4098, n_tokens FROM {relation}
)"""


def scale_factors_sql(members_sql: str) -> str:
    """Build CTEs that fit scale factors on corpus subsets, given as `(fit, doc_id)` rows.

    The CTEs are `corpus`, `raw_values`, `members` and `factors` (one row per fit and slot).
    """
    return f"""
corpus AS MATERIALIZED {CORPUS},
raw_values AS MATERIALIZED {raw_values("corpus", "doc_id")},
members AS ({members_sql}),
factors AS (
    SELECT fit, slot, coalesce(n_used, 0) AS n_docs,
        CASE WHEN slot < 4096 THEN ln((n + 1) / (n_docs + 1))
             WHEN varies THEN 1 / deviation ELSE 0 END AS factor
    FROM (SELECT fit, count(*) AS n, unnest(range(4099))::INT AS slot FROM members GROUP BY fit)
    LEFT JOIN (
        SELECT fit, slot, count(*) AS n_used, stddev_samp(raw) AS deviation,
            min(raw) < max(raw) AS varies
        FROM members JOIN raw_values USING (doc_id) GROUP BY ALL
    ) USING (fit, slot)
)"""


WHOLE_CORPUS_FACTORS = scale_factors_sql("SELECT 0 AS fit, doc_id FROM corpus")


def scored(relation: str, key: str, detector: str = "current") -> str:
    """Build SQL for the scorable rows with a saved detector's margin, probability and prediction."""
    return f"""(
    WITH texts AS MATERIALIZED {scorable_rows_sql(relation)},
    margins AS (
        SELECT {key}, detector,
            any_value(intercept) + sum(raw * factor * coefficient ORDER BY slot) AS margin
        FROM {raw_values("texts", key)}
        JOIN detector_slots USING (slot)
        JOIN saved_detectors USING (detector)
        WHERE detector = '{detector}'
        GROUP BY ALL
    )
    SELECT *, 1 / (1 + exp(-margin)) AS p_generated, (margin > 0)::DOUBLE AS prediction
    FROM texts JOIN margins USING ({key})
)"""


SCORED_INCOMING = scored("incoming_texts", "record_id")
