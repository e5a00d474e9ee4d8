"""Tests for decoding and encoding broker messages. The malformed messages are synthetic."""

import json

from tests.odd_tables import EDGE_CASE_MESSAGES
from tests.support import assert_rows, collect_sorted_rows
from textlens.operators.messages import decode, encode
from textlens.operators.text import add_tokens
from textlens.rules import TextRules
from textlens.sources.small import create_local_dataframe

PREDICTIONS_SCHEMA = "text string, label int, prediction double"


def decode_with_python(payload):
    try:
        body = json.loads(payload.decode())
        text, label = body.get("text"), body.get("label")
    except (AttributeError, ValueError):
        return None, None
    if not isinstance(text, str | None):
        text = json.dumps(text, separators=(",", ":"))
    return text, label if type(label) is int and -(2**31) <= label < 2**31 else None


def assert_decoded_like_python(spark, payloads):
    messages_df = create_local_dataframe(
        spark, enumerate(payloads), "id int, msg_value binary"
    )
    expected = [
        (index, *decode_with_python(payload)) for index, payload in enumerate(payloads)
    ]
    assert_rows(decode(messages_df).select("id", "text", "label"), expected)


def test_decode_matches_python_on_edge_case_messages(spark):
    assert_decoded_like_python(spark, EDGE_CASE_MESSAGES)


def test_decode_matches_python_on_truncated_or_corrupt_messages(spark):
    intact_payloads = [
        b'{"text": "a \\"b\\" \\n", "label": 1}',
        b'{"label": [1, {"a": "b"}], "text": "c", "more": {"label": 0}}',
        b'{"text": ["a", true], "label": "1"}',
    ]
    mutated_payloads = []
    for payload in intact_payloads:
        for offset in range(len(payload)):
            head = payload[:offset]
            tail = payload[offset + 1 :]
            mutated_payloads += [
                head,
                head + tail,
                head + b"?" + tail,
                head + b"\\" + tail,
            ]
    assert_decoded_like_python(
        spark, [p for p in mutated_payloads if not has_trailing_content(p)]
    )


def test_messages_with_nan_or_infinity_decode_to_null(spark):
    payloads = [
        b'{"text":"a","label":1,"x":NaN}',
        b'{"text":NaN,"label":1}',
        b'{"text":-Infinity}',
    ]
    messages_df = create_local_dataframe(
        spark, [(payload,) for payload in payloads], "msg_value binary"
    )
    assert (
        collect_sorted_rows(decode(messages_df), "text", "label") == [(None, None)] * 3
    )


def test_pathological_messages_do_not_fail_job(spark):
    payloads = [
        b'{"text": "aa \xff\xc3 bb", "label": "x"}',
        b'{"text": "\\ud800 alone", "text": 1, "label": []}',
        b'{"label": 1e999999999, "text": ' + b"9" * 5000 + b"}",
        b'{"label": ' + b"[" * 900 + b"]" * 900 + b"}",
        b'{"text": ' + b"[" * 100_000,
        '{"text": "aa"}'.encode("utf-16"),
        b"{'text': 'aa'} trailing",
    ]
    messages_df = create_local_dataframe(
        spark, [(payload,) for payload in payloads], "msg_value binary"
    )
    assert len(add_tokens(decode(messages_df), TextRules()).collect()) == len(payloads)


def has_trailing_content(payload):
    try:
        json.loads(payload)
    except ValueError as error:
        return "Extra data" in str(error)
    return False


def test_encode_omits_null_fields(spark):
    encoded_df = encode(
        create_local_dataframe(
            spark, [("a", None, 1.0), ("b", 0, 0.0)], PREDICTIONS_SCHEMA
        )
    )
    assert collect_sorted_rows(encoded_df, "out_value") == [
        ('{"text":"a","prediction":1.0}',),
        ('{"text":"b","label":0,"prediction":0.0}',),
    ]


def test_encode_escapes_only_quotes_backslashes_and_control_characters(spark):
    unescaped = "/\x7f\x85\u0628 \U0001f600"
    encoded_df = encode(
        create_local_dataframe(
            spark, [('"\\\b\t\n\f\r\x1f' + unescaped, 1, 1.0)], PREDICTIONS_SCHEMA
        )
    )
    escapes = "".join(
        "\\" + code for code in ['"', "\\", "b", "t", "n", "f", "r", "u001F"]
    )
    assert (
        encoded_df.first().out_value
        == f'{{"text":"{escapes}{unescaped}","label":1,"prediction":1.0}}'
    )


def test_encode_decode_round_trip(spark):
    text = "".join(chr(code_point) for code_point in range(0x700))
    encoded_df = encode(
        create_local_dataframe(spark, [(text, -1, 0.0)], PREDICTIONS_SCHEMA)
    )
    messages_df = encoded_df.select(
        encoded_df.out_value.cast("binary").alias("msg_value")
    )
    assert collect_sorted_rows(decode(messages_df), "text", "label") == [(text, -1)]
