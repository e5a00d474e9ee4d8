"""Test the naive Bayes studies against NumPy refits, using synthetic texts from 300 authors."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_rows
from textlens.models import bayes
from textlens.operators.features import store_raw_features
from textlens.operators.text import clean_texts
from textlens.rules import STYLE_FEATURES, TextRules
from textlens.sources.small import create_local_dataframe

RULES = TextRules(hash_slots=32)
N_AUTHORS = 300


@pytest.fixture(scope="module")
def raw(spark):
    rng, rows = np.random.default_rng(5), []
    for index in range(6 * N_AUTHORS):
        author_id = index // 6 if index % 6 else 0
        word_ids = rng.zipf(1.6, rng.integers(8, 30)) + author_id
        text = "".join(
            "w" * (1 + n % 7) + str(n) + (" " if n % 9 else "\n") for n in word_ids
        )
        split = "test" if rng.random() < 0.3 else "train"
        rows.append((text, int(author_id > 0), f"m{author_id:03}", split, index % 5))
    texts = create_local_dataframe(
        spark, rows, "text string, label int, model string, split string, fold int"
    )
    return store_raw_features(clean_texts(texts, RULES), RULES, *texts.columns[1:])


@pytest.fixture(scope="module")
def table(raw):
    rows = raw.collect()
    x = np.array(
        [
            [*row.term_counts.toArray(), *(row[n] for n in STYLE_FEATURES)]
            for row in rows
        ]
    )
    return x, *(np.array([row[name] for row in rows]) for name in raw.columns[:4])


def predict(x, target, is_train):
    counts, style = np.split(x[is_train], [RULES.hash_slots], axis=1)
    idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
    scaled = x * np.r_[idf, 1 / style.std(axis=0, ddof=1)]
    classes, class_counts = np.unique(target[is_train], return_counts=True)
    smoothed_sums = np.array(
        [scaled[is_train & (target == name)].sum(axis=0) + 1 for name in classes]
    )
    scores = (
        np.log(class_counts + 1)
        + scaled @ np.log(smoothed_sums / smoothed_sums.sum(axis=1, keepdims=True)).T
    )
    return classes[scores.argmax(axis=1)]


def test_cross_validation(raw, table):
    x, label, _, _, fold = table
    expected = [
        (
            test_fold,
            1440,
            360,
            float(
                (predict(x, label, fold != test_fold) == label)[
                    fold == test_fold
                ].mean()
            ),
        )
        for test_fold in range(5)
    ]
    rounded = [(*row[:3], round(row[3], 4)) for row in expected]
    assert_rows(bayes.cross_validate(raw, RULES).drop("f1"), rounded)


def test_recall_on_unseen_generators(raw, table):
    x, label, model, split, _ = table
    expected = []
    for author in sorted(set(model[label == 1])):
        is_train, is_unseen = (split == "train") & (model != author), model == author
        predictions = predict(x, label, is_train)
        unseen_preds, human_preds = (
            predictions[(split == "test") & mask] for mask in (is_unseen, label == 0)
        )
        recall = float(unseen_preds.mean()) if len(unseen_preds) else None
        expected.append(
            (
                author,
                is_train.sum(),
                len(unseen_preds),
                recall,
                float(human_preds.mean()),
            )
        )
    assert_rows(bayes.recall_on_unseen_generators(raw, RULES), expected)


def test_author_confusion_matrix(raw, table):
    x, _, model, split, _ = table
    y_true = model[split == "test"]
    y_pred = predict(x, model, split == "train")[split == "test"]
    pair_counts = Counter(zip(y_true, y_pred))
    expected = [
        (*pair, n, n / int((y_true == pair[0]).sum()))
        for pair, n in pair_counts.items()
    ]
    assert_rows(bayes.author_confusion_matrix(raw, RULES), expected)
