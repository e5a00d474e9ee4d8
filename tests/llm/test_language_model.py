"""Test Elias-Fano sequences against NumPy arrays, and trie scores against a brute-force model."""

from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, generate_text
from textlens.llm.elias_fano import EliasFano, encode
from textlens.llm.language_model import (
    TaskSizes,
    load_model,
    score_documents,
    train_model,
)
from textlens.llm.ngram_trie import Smoothing

SMALL_TASK_SIZES = TaskSizes(block_bytes=3_000, tokens_per_shard=4_000)
TRAINING_ROWS = [
    *((n, generate_text(n, n % 40, ["a", "B"])) for n in range(200)),
    *edge_case_rows(),
]
SCORING_ROWS = [
    *TRAINING_ROWS[190:],
    *((-n, generate_text(-n - 0.5, n, ["a", "b", "c"])) for n in range(1, 30)),
]


@pytest.mark.parametrize("count", [0, 1, 9, 70_000])
@pytest.mark.parametrize("limit", [1, 300, 2**40, 2**63 - 1])
def test_elias_fano_indexing_and_search_match_numpy(count, limit):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, limit, count))
    sequence = EliasFano(encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    targets = np.r_[values, values + 1, 0, limit, 2**63 - 1, rng.integers(0, limit, 99)]
    positions, found = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert found.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    assert 8 * len(encode(1_024 * np.arange(1, 10_001))) / 10_000 < 12.1


@pytest.mark.parametrize(
    ("order", "bits", "error"), [(2, 16, 2e-4), (3, 8, 0.04), (4, 16, 2e-4)]
)
def test_scores_match_brute_force_within_quantization_error(
    spark, tmp_path, order, bits, error
):
    smoothing = Smoothing(strength=2.0, bits=bits)
    model_dir = f"{tmp_path}/the model"
    model = train_model(
        documents(spark, TRAINING_ROWS), model_dir, order, smoothing, SMALL_TASK_SIZES
    )
    rows = score_documents(
        documents(spark, SCORING_ROWS), model, SMALL_TASK_SIZES
    ).collect()
    (_, training_texts), (ids, texts) = zip(*TRAINING_ROWS), zip(*SCORING_ROWS)
    reference = brute_force.ngram_scores(training_texts, texts, order, smoothing)

    def sort_key(row):
        return str(row[0]), row[3]

    expected = sorted(
        ((doc_id, *scores) for doc_id, scores in zip(ids, reference)), key=sort_key
    )
    for row, (*counts, base_score, score) in zip(
        sorted(rows, key=sort_key), expected, strict=True
    ):
        assert row[:4] == (*counts, pytest.approx(base_score))
        assert row.score == pytest.approx(score, abs=error * row.n_tokens)
    assert not any(level.flags.owndata for level in model.tries.open(0).values())
    assert load_model(spark, model_dir) == model
    with pytest.raises(FileExistsError):
        train_model(documents(spark, TRAINING_ROWS), model_dir)


def shuffle_file_sizes(spark):
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_training_cleans_up_ngram_shuffle_files(spark):
    docs = documents(spark, [(n, generate_text(n, 300)) for n in range(100)])
    existing_files = shuffle_file_sizes(spark)
    model = train_model(docs)
    leftover_bytes = sum(
        size
        for file, size in shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    assert leftover_bytes < model.n_tokens


def test_empty_input(spark, no_documents):
    model = train_model(no_documents)
    assert score_documents(no_documents, model).collect() == []
    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_training_on_single_null_text_learns_only_end_token(spark):
    docs = documents(spark, [(1, None)])
    (row,) = score_documents(docs, train_model(docs)).collect()
    assert (
        row[:4] == (1, 1, 1, pytest.approx(np.log10(0.75)))
        and row.base_score < row.score < 0
    )
