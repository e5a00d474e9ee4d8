"""Test BPE encoding against tiktoken, and the encode/decode round trip."""

import random

import pyarrow as pa
import pytest
import regex
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit, when

from tests.llm import brute_force
from tests.llm.corpora import to_multiset, collect_multiset, documents, edge_case_rows
from textlens.llm.bpe import decode, encode
from textlens.llm.pretokens import SPLIT_PATTERN, character_classes, split_pretokens
from textlens.llm.queries import load_tokenizer

TEXT_FRAGMENTS = [
    *"'''   \n\t\r\x1c\x85\xa0stmdlSé中1٣½.!́😀\0",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def test_pretokens_match_split_pattern():
    texts = generate_edge_case_texts(50_000)
    pretokens, counts = split_pretokens(pa.array(texts), character_classes())
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert counts.tolist() == [len(matches) for matches in expected]
    assert pretokens.to_pylist() == [
        match.encode() for matches in expected for match in matches
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer):
    multi_plane_text = "a".join(
        chr(code_point) for code_point in range(0xE000, 0x40000, 97)
    )
    rows = [
        *enumerate([*generate_edge_case_texts(500), multi_plane_text]),
        *edge_case_rows(),
    ]
    reference = brute_force.build_encoder(tokenizer.ranks)
    encoded = encode(documents(spark, rows), tokenizer, block_bytes=2_000)
    decoded = encoded.withColumn("text", decode("token_ids", tokenizer).cast("string"))
    assert collect_multiset(decoded) == to_multiset(
        (i, reference.encode_ordinary(t or ""), t or "") for i, t in rows
    )


def test_handles_invalid_utf8_and_blocks_without_words(spark, tokenizer):
    invalid_text = when(col("id") == 0, lit(b"a\xff").cast("string"))
    docs = spark.range(4).select(col("id").alias("doc_id"), invalid_text.alias("text"))
    decoded = encode(docs, tokenizer).select(
        decode("token_ids", tokenizer).cast("string")
    )
    assert collect_multiset(decoded) == {("a�",): 1, ("",): 3}


def test_decode_raises_on_unknown_token_id(spark, tokenizer):
    with pytest.raises(SparkRuntimeException, match="not in the tokenizer"):
        spark.range(1).select(decode(array(lit(10**6)), tokenizer)).collect()


def test_empty_input(no_documents, tokenizer):
    assert encode(no_documents, tokenizer).collect() == []
