"""Test the built-in corpus queries against brute-force results on the smallest sample tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.brute_force import fold, sha256
from textlens.llm import queries
from textlens.llm.ngram_trie import Smoothing


@pytest.fixture(scope="module")
def table(data_root):
    def read_rows(name, *columns):
        rows = pq.read_table(
            data_root / "sf0.001" / f"{name}.parquet", columns=list(columns)
        )
        return sorted(tuple(row.values()) for row in rows.to_pylist())

    return read_rows


@pytest.fixture(scope="module")
def docs(table):
    return table("documents", "doc_id", "text")


@pytest.fixture(scope="module")
def futures(request, spark, data_root):
    """Run the selected tests' queries concurrently. Each test must be named `test_<query>`."""

    def run_query(name):
        return sorted(
            getattr(queries, name)(spark, str(data_root / "sf0.001")).collect()
        )

    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(3) as pool:
        yield {
            name: pool.submit(run_query, name.removeprefix("test_"))
            for name in test_names
        }


@pytest.fixture
def rows(request, futures, docs):
    result = futures[request.node.name].result()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in docs]
    return result


def test_fuzzy_line_dedup(rows, docs):
    def count_normalized_lines(texts):
        lines = (line for text in texts for line in text.split("\n"))
        return Counter(filter(None, map(brute_force.line_words, lines)))

    before = count_normalized_lines(text for _, text in docs)
    after = count_normalized_lines(row.text for row in rows)
    assert set(after.values()) == {1} and after.keys() <= before.keys()
    assert 0.9 * len(before) < len(after) < len(before)


def test_ring_shards(rows, docs):
    encoded_texts = [text.encode() for _, text in docs]
    assert [row[1:4] for row in rows] == [
        (len(data) + 1, crc32(data), "rows") for data in encoded_texts
    ]
    assert {row[4:] for row in rows} == {
        (n % 8, n // 8, None) for n in range(len(docs))
    }


def test_minhash_near_dedup(rows, docs):
    assert rows == brute_force.find_near_duplicates(docs)


def test_suffix_array_dedup(rows, docs):
    assert rows == [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in brute_force.remove_duplicate_substrings(
            docs
        )
    ]


def test_quality_cascade(rows, docs, table):
    assert [row[1:7] for row in rows] == [
        brute_force.compute_quality_metrics(text) for _, text in docs
    ]
    labels = dict(table("labels", "doc_id", "quality"))
    for row in (row for row in rows if row.doc_id in labels):
        assert row.kept == (labels[row.doc_id] == 1 and not row.base_failed)


def test_ppm_language_id(rows, table):
    labels = table("documents", "doc_id", "lang")
    assert [row.held_out for row in rows] == [fold(row.doc_id) == 0 for row in rows]
    assert (
        np.mean([(row.doc_id, row.lang_pred) in labels for row in rows if row.held_out])
        > 0.95
    )


def test_toxicity_severity(rows, table):
    labels = dict(table("labels", "doc_id", "toxic"))
    toxic, clean = (
        [row for row in rows if labels.get(row.doc_id) == label] for label in (1, 0)
    )
    assert np.mean([row.severity for row in toxic]) >= np.mean(
        [row.severity for row in clean]
    )
    assert not any(row.toxic for row in clean)


def test_ngram_lm_score(rows, docs):
    train_texts = [text for doc_id, text in docs if fold(doc_id) != 1]
    expected = brute_force.ngram_scores(
        train_texts, [text for _, text in docs], 3, Smoothing()
    )
    n_train_tokens = sum(row.n_tokens for row in rows if not row.held_out)
    for row, (n_tokens, n_known, base_score, score) in zip(rows, expected):
        assert row[1:5] == (fold(row.doc_id) == 1, n_tokens, n_known, n_train_tokens)
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(score, abs=0.02 * n_tokens)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_bpe_round_trip(rows, docs):
    reference_encoder = brute_force.build_encoder(queries.load_tokenizer().ranks)
    for row, (_, text) in zip(rows, docs):
        token_ids = reference_encoder.encode_ordinary(text)
        assert row[1:] == (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        )


def test_benchmark_decontamination(rows, docs, table):
    expected = brute_force.contamination(docs, table("benchmark", "item_id", "text"))
    for row, (_, n_words, hits, item_ids) in zip(rows, expected):
        digest = sha256(",".join(sorted(map(str, item_ids))))
        assert row[1:] == (n_words, len(hits), len(item_ids), digest, bool(hits))
