"""Serialization and deserialization of JSON broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline_outer,
    struct,
    to_json,
    when,
)

from textlens.functions.json_records import (
    PARSE_OPTIONS,
    CORRUPT_RECORD_FIELD,
    is_valid_json,
    with_corrupt_record_field,
)
from textlens.operators.text import add_tokens, is_long_enough
from textlens.rules import TextRules

MESSAGE_SCHEMA = "text string, label int"


def decode(messages: DataFrame) -> DataFrame:
    """Parse `text` and `label` from the `msg_value` bytes. Malformed messages never fail the job.

    Both fields are null unless the payload is a complete JSON object. A label that is not a 32-bit
    integer becomes null without affecting the text.
    """
    payload = col("msg_value").cast("string")
    body = from_json(payload, with_corrupt_record_field(MESSAGE_SCHEMA), PARSE_OPTIONS)
    # Use a generator so the payload is parsed once rather than once per field and filter.
    parsed = messages.select("*", inline_outer(array(body)))
    fields = {name: when(is_valid_json(), col(name)) for name in ("text", "label")}
    return parsed.withColumns(fields).drop(CORRUPT_RECORD_FIELD)


def encode(predictions: DataFrame) -> DataFrame:
    """Serialize text, label and prediction to compact JSON in `out_value`, omitting null fields."""
    body = struct("text", "label", "prediction")
    return predictions.withColumn(
        "out_value", to_json(body, {"ignoreNullFields": "true"})
    )


def count_intake(messages: DataFrame, rules: TextRules) -> DataFrame:
    """Count scorable and silently dropped messages per topic and partition."""
    has_text = col("text").isNotNull()
    return (
        add_tokens(decode(messages), rules)
        .groupBy("topic", "msg_partition")
        .agg(
            count("*").alias("n_messages"),
            count_if(~has_text).alias("n_no_text"),
            count_if(has_text & ~is_long_enough(rules)).alias("n_too_short"),
            count_if(has_text & is_long_enough(rules)).alias("n_scorable"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
