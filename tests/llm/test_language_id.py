"""Test PPM code lengths against a reference coder, and accuracy on three synthetic languages."""

import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
)
from textlens.llm import language_id
from textlens.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_identifier,
)
from textlens.sources.small import create_local_dataframe

LANGUAGES = {
    "aa": "ba ko mi ne sü".split(),
    "bb": "ab ko im ne ta".split(),
    "cc": list("中文字ba"),
}


def generate_samples(seeds, n_words):
    return [
        (lang, generate_text(seed, n_words, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        *generate_samples(range(20), 40),
        (None, "unlabelled"),
        ("dd", None),
        ("ee", ""),
    ]
    return create_local_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def identifier(training):
    return train_identifier(training)


def accuracy(identifier):
    labels, texts = zip(*generate_samples(range(100, 200), 6))
    return np.mean(identifier.classify(pa.array(texts))[0] == np.array(labels))


def test_code_lengths_match_brute_force(identifier):
    texts = [
        "",
        "b",
        "unseen \0 😀",
        *(text for _, text in generate_samples(["new"], 12)),
    ]
    lengths = identifier.code_lengths(pa.array(texts))
    assert list(identifier.trees) == list(LANGUAGES)
    for lang, lang_lengths in zip(LANGUAGES, lengths.T):
        training_texts = [
            text for label, text in generate_samples(range(20), 40) if label == lang
        ]
        assert lang_lengths.tolist() == pytest.approx(
            brute_force.ppm_bits(training_texts, texts, identifier.order)
        )


def test_held_out_accuracy_of_full_and_pruned_models(training, identifier):
    pruned = train_identifier(training, max_entries=400)
    assert (
        sum(len(level.grams) for tree in pruned.trees.values() for level in tree.levels)
        <= 400
    )
    assert accuracy(identifier) == 1 and accuracy(pruned) >= 0.97


def test_oversized_model_matches_in_memory_predictions(spark, training, identifier):
    texts = [
        text for _, text in generate_samples(range(100, 110), 6) + edge_case_rows()
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    in_memory, joined = (
        identify_languages(docs, model).toPandas().sort_values("doc_id")
        for model in (identifier, train_identifier(training, max_entries=400))
    )
    assert list(joined.columns) == list(in_memory.columns)
    assert list(joined.lang_pred) == list(in_memory.lang_pred)
    for column in ("score", "bits_per_byte"):
        assert list(joined[column]) == pytest.approx(
            list(in_memory[column]), nan_ok=True
        )


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = identify_languages(documents(spark, edge_case_rows()), identifier).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(edge_case_rows())
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in (LANGUAGES if has_letter else ["und"])
            and row.verdict == "theirs"
        )
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0


def test_drops_texts_in_unknown_languages(spark, identifier):
    texts = [
        generate_text("new", 9, LANGUAGES["aa"]),
        "совсем другой язык",
        "123",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_multiset(drop_unidentified(docs, identifier)) == collect_multiset(
        docs.filter("doc_id = 0")
    )


def test_only_one_fold_model_is_in_memory_at_a_time(spark, monkeypatch):
    original_load = language_id._identifier_of
    started = []
    freed = []
    live_model_counts = []

    def spy(*args):
        started.append(True)
        live_model_counts.append(len(started) - len(freed))
        model = original_load(*args)
        weakref.finalize(model, freed.append, True)
        return model

    monkeypatch.setattr(language_id, "_identifier_of", spy)
    rows = [
        (doc_id, *sample)
        for doc_id, sample in enumerate(generate_samples(range(20), 40))
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, lang string, text string")
    assert collect_multiset(
        language_id.drop_language_outliers(docs, n_folds=3)
    ) == to_multiset(rows)
    assert live_model_counts == [1, 1, 1]


def test_empty_input(spark, no_documents):
    empty_model = train_identifier(no_documents.withColumn("lang", lit("aa")))
    assert identify_languages(no_documents, empty_model).collect() == []
    predictions = identify_languages(documents(spark, [(1, "text")]), empty_model)
    assert collect_multiset(predictions, "lang_pred", "score") == {("und", 0.0): 1}
