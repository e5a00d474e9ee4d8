"""Test MinHash near-duplicate groups against a brute-force comparison of all document pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_except

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    collect_multiset,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    words,
)
from textlens.llm.common import graph
from textlens.llm.minhash import (
    TensoredMinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)

ORIGINAL = generate_text("original", 120)
BOILERPLATE = generate_text("boilerplate", 60)
ROWS = [
    # Sharing 30 of 40 shingles exactly meets the Jaccard threshold; 29 falls below it.
    (1, generate_text("edge", 44)),
    (2, generate_text("edge", 34)),
    (3, generate_text("short", 44)),
    (4, generate_text("short", 33)),
    *(
        (20 - step, " ".join(words("chain", 200)[8 * step :][:80]))
        for step in range(10)
    ),
    *(
        (100 + n, replace_words(ORIGINAL, *range(n % 17, 120, 25 + n)))
        for n in range(60)
    ),
    *((200 + n, f"{BOILERPLATE} {generate_text(n, 5 + n)}") for n in range(30)),
    *((300 + n, ORIGINAL.replace("b", "B").replace(" ", "\n ")) for n in range(30)),
    *edge_case_rows(),
]


@pytest.mark.parametrize("crowds_have_leaders", [True, False])
def test_groups_match_brute_force(spark, monkeypatch, crowds_have_leaders):
    def pair_small_buckets_only(members, *args, leader_pairs=graph._leader_pairs):
        small_buckets = array_except("buckets", "crowded")
        return leader_pairs(members.withColumn("buckets", small_buckets), *args)

    if not crowds_have_leaders:
        monkeypatch.setattr(graph, "_leader_pairs", pair_small_buckets_only)
    expected = brute_force.find_near_duplicates(ROWS)
    assert [row[2] for row in expected[:6]] == [1, 1, 3, 4, 11, 11]
    assert collect_multiset(
        near_duplicate_groups(documents(spark, ROWS))
    ) == to_multiset(expected)


def test_keeps_one_unchanged_row_per_group(spark):
    duplicates = [
        (7, ORIGINAL),
        (7, ORIGINAL),
        (9, replace_words(ORIGINAL, 3)),
        (None, ORIGINAL),
    ]
    rows = [*duplicates, (1, ""), (2, "")]
    expected = documents(spark, [rows[0], *rows[-2:]])
    assert collect_multiset(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_multiset(expected)


def test_half_key_collision_rate_matches_theory():
    minhash = TensoredMinHash()
    text_arrays = (
        pa.array([generate_text(seed, count) for seed in range(2_000)])
        for count in (44, 34)
    )
    collisions = np.equal(
        *(np.array(minhash.sign(texts)[-1].to_pylist()) for texts in text_arrays)
    )
    probability = 0.75**minhash.hashes_per_half
    assert collisions.mean() == pytest.approx(probability, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(
        28 * probability * (1 - probability), rel=0.15
    )
    assert collisions.sum(axis=1).min() >= 2 and minhash.miss_chance(0.75) < 1e-5


def test_empty_input(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
