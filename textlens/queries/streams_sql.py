"""DuckDB batch SQL equivalent to the final results of the `streams` queries."""

from textlens.queries.inputs_sql import SCORED_INCOMING, text_measures_sql, scored

_JSON_TEXT = r"""array_to_string([
    CASE WHEN unicode(c) < 32 AND unicode(c) NOT IN (8, 9, 10, 12, 13)
        THEN '\' || printf('u%04X', unicode(c)) ELSE (to_json(c)::VARCHAR)[2:-2] END
    FOR c IN regexp_extract_all(text, '(?s).')
], '')"""

_OUTPUT_MESSAGE_JSON = f"""concat(
    '{{"text":"', {_JSON_TEXT}, '"', ',"label":' || label, ',"prediction":', prediction, '}}'
)"""

_BEFORE_ROLLOUT = (
    "coalesce(epoch_us(sent_at) < epoch_us(TIMESTAMP '2025-03-04'), false)"
)

READ_PREDICTIONS_SQL = """
SELECT record_id, text, label, prediction, probability.values[1] AS p_human,
    probability.values[2] AS p_generated
FROM sink_predictions
"""

AUDIT_STREAM_OUTPUT_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (label IN (0, 1)) AS n_labelled,
    count(*) FILTER (label = prediction) AS n_correct,
    if(n_rows = 0, 0, n_correct / n_rows) AS accuracy,
    n_correct / nullif(n_labelled, 0) AS labelled_accuracy
FROM sink_predictions
"""

_DECODED_MESSAGES = """(
    SELECT topic, msg_partition, msg_offset, sent_at, body ->> '$.text' AS text,
        CASE WHEN json_type(body, '$.label') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.label' AS INT) END AS label
    FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS body FROM topic_messages)
)"""

_SUBSCRIBED_MESSAGES = (
    f"(SELECT * FROM {_DECODED_MESSAGES} WHERE topic IN ('abstracts', 'submissions'))"
)

DECODE_MESSAGES_SQL = f"SELECT * EXCLUDE (sent_at) FROM {_DECODED_MESSAGES}"

SUBSCRIBE_BROKER_TOPICS_SQL = f"""
SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at) FROM {_SUBSCRIBED_MESSAGES}
"""

ENCODE_MESSAGES_SQL = (
    f"SELECT record_id, {_OUTPUT_MESSAGE_JSON} AS out_value FROM sink_predictions"
)

PUBLISH_BROKER_TOPIC_SQL = ENCODE_MESSAGES_SQL

RUN_DETECTOR_STREAM_SQL = f"""
SELECT record_id, text, label, prediction, 1 - p_generated AS p_human, p_generated
FROM {SCORED_INCOMING}
"""

RESUME_DETECTOR_STREAM_SQL = f"""
SELECT record_id, label, prediction, p_generated FROM {SCORED_INCOMING}
"""

PRINT_STREAM_TO_CONSOLE_SQL = f"""
SELECT record_id, text, label, prediction, p_generated FROM {SCORED_INCOMING}
"""

SWAP_DETECTOR_ON_RESTART_SQL = f"""
SELECT record_id, detector, label, prediction, p_generated
FROM (
    SELECT * FROM {scored("incoming_texts", "record_id", "previous")} WHERE {_BEFORE_ROLLOUT}
    UNION ALL
    SELECT * FROM {SCORED_INCOMING} WHERE NOT {_BEFORE_ROLLOUT}
)
"""

RUN_MESSAGE_STREAM_SQL = f"""
SELECT topic, msg_partition, msg_offset, prediction, {_OUTPUT_MESSAGE_JSON} AS out_value
FROM {scored(_SUBSCRIBED_MESSAGES, "topic, msg_partition, msg_offset")}
"""

STREAM_INTAKE_COUNTS_SQL = f"""
SELECT topic, msg_partition, count(*) AS n_messages, count(*) FILTER (text IS NULL) AS n_no_text,
    count(text) FILTER (n_tokens < 5) AS n_too_short, count(*) FILTER (n_tokens >= 5) AS n_scorable,
    max(msg_offset) AS last_offset
FROM {text_measures_sql(_DECODED_MESSAGES)}
GROUP BY ALL
"""

STREAM_RUNNING_ACCURACY_SQL = f"""
SELECT feed, count(*) AS n_scored, count(*) FILTER (label IN (0, 1)) AS n_labelled,
    count(*) FILTER (label = 0 AND prediction = 1) AS n_false_alarms,
    count(*) FILTER (label = 1 AND prediction = 0) AS n_missed,
    (n_labelled - n_false_alarms - n_missed) / nullif(n_labelled, 0) AS labelled_accuracy
FROM {SCORED_INCOMING}
GROUP BY feed
"""

STREAM_HOURLY_DETECTIONS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start, count(*) AS n_scored,
    count(*) FILTER (prediction = 1) AS n_flagged, n_flagged / n_scored AS flagged_share
FROM {SCORED_INCOMING}
WHERE sent_at IS NOT NULL
GROUP BY hour_start
"""
