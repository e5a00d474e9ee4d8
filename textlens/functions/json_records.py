"""Distinguish malformed JSON from valid JSON with a field type mismatch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnull, try_parse_json

# With these options, Spark stores the raw text of records that don't fit the schema in this field.
CORRUPT_RECORD_FIELD = "unfitted_json"
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
    "allowNonNumericNumbers": "false",
}


def with_corrupt_record_field(schema: str) -> str:
    """Append `CORRUPT_RECORD_FIELD` to a DDL schema string."""
    return f"{schema}, {CORRUPT_RECORD_FIELD} string"


def is_valid_json() -> Column:
    """Return whether a parsed record was valid JSON. Only records flagged corrupt are reparsed.

    Spark keeps the other fields after a type mismatch, but also after some syntax errors.
    """
    return (
        isnull(CORRUPT_RECORD_FIELD) | try_parse_json(CORRUPT_RECORD_FIELD).isNotNull()
    )
