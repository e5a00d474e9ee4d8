"""Test suffix-array deduplication against a brute-force substring index."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
)
from textlens.llm.substring_dedup import TaskSizes, remove_repeated_passages
from textlens.llm.suffix_array import RecursionLevel, merged_ranks

SMALL_TASK_SIZES = TaskSizes(scan_bytes=40_000, sort_bytes=20_000)
DIGITS = "".join(random.Random(0).choices("0123456789", k=400))
ROWS = [
    (1, DIGITS),
    (2, f"<{DIGITS[:49]}><{DIGITS[100:150]}>{DIGITS[200:250]}{DIGITS[300:350]}"),
    (3, generate_text("border", 40)[:-30]),
    (4, generate_text("border", 40)[-30:] + DIGITS[:30]),
    (5, "é" + "ü" * 40),
    (6, "Ã¼ż" + "ü" * 40),
    *(
        (20 + n, replace_words(generate_text("original", 150), 7 * n, 9 * n + 3))
        for n in range(12)
    ),
    *(
        (50 + n, "".join(random.Random(n).choices("aaaaaaaaaaaab", k=1_500)))
        for n in range(20)
    ),
    *edge_case_rows(),
]


@pytest.mark.parametrize("min_bytes", [12, 50, 64])
def test_removes_exactly_the_substrings_seen_in_earlier_documents(spark, min_bytes):
    rows = remove_repeated_passages(
        documents(spark, ROWS), min_bytes, SMALL_TASK_SIZES
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, row.removed, bytes(row.kept_bytes)) for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.remove_duplicate_substrings(ROWS, min_bytes)
    )
    assert sum(row.text is None for row in rows) == 2 and {row.key for row in rows} == {
        "theirs"
    }
    assert all(
        (row.text or "") == row.kept_bytes.decode(errors="replace") for row in rows
    )


@pytest.mark.parametrize("depth", [5, 15, 16])
def test_merge_ranks_suffixes_at_all_offsets_mod_3(depth):
    text = bytes(random.Random(depth).choices(b"aaab", k=900))
    top_level = RecursionLevel(0, depth)
    sample_suffixes = [
        text[i : i + 3 * top_level.sample.depth] for i in range(len(text)) if i % 3
    ]
    ranks = np.unique(sample_suffixes, return_inverse=True)[1]
    block = {"text": np.frombuffer(text, np.uint8), "ranks1": ranks}
    suffixes = brute_force.sliding_windows(text, depth)
    merged = merged_ranks(top_level.merge_tuples(block, np.arange(len(suffixes))))
    assert merged.tolist() == [
        sum(other < suffix for other in suffixes) for suffix in suffixes
    ]


def test_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
