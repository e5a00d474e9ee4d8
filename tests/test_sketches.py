"""Check that every estimate is within its documented error bound of the exact result."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    exp,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tests.support import pairwise_auc, run_sql
from textlens.operators import sketches
from textlens.operators.distributions import nearest_rank_quartiles
from textlens.operators.text import explode_tokens
from textlens.plans import partitioning
from textlens.queries import evaluation, profile, profile_sql, text, text_sql
from textlens.sources.small import create_local_dataframe


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def long_tailed_corpus(spark, monkeypatch):
    """Build a corpus whose distinct bigrams far exceed sketch capacity; force a two-stage merge."""
    monkeypatch.setattr(partitioning, "TASKS_PER_MERGE", 2)

    def generate_token(position):
        uniform_value = pmod(xxhash64("id", position), lit(10**6)) / 10**6
        return floor(exp(uniform_value * 11)).cast("string")

    tokens = transform(sequence(lit(1), lit(40)), generate_token).alias("tokens")
    return spark.range(20_000, numPartitions=6).select(lit("m").alias("model"), tokens)


def assert_frequent_bigrams(estimates, exact):
    joined = exact.merge(estimates, "outer", on=["model", "bigram", "n_bigrams"])
    frequency = joined.n_occurrences / joined.n_bigrams
    is_reported = joined.n_estimate.notna()
    assert is_reported[frequency >= 0.0005].all() and is_reported.any()
    assert (frequency[is_reported] >= 0.0003).all()
    assert (
        (joined.n_estimate - joined.n_occurrences).abs() / joined.n_bigrams
    ).max() <= 0.0001


def test_frequent_bigrams(spark, data_dir):
    exact = run_sql(text_sql.EXACT_BIGRAM_COUNTS_SQL, data_dir).to_pandas()
    assert_frequent_bigrams(
        text.approx_frequent_bigrams(spark, data_dir).toPandas(), exact
    )


def test_frequent_bigrams_beyond_sketch_capacity(long_tailed_corpus):
    bigrams_df = explode_tokens(long_tailed_corpus, "model").dropna()
    exact = (
        bigrams_df.groupBy("model", "bigram")
        .agg(count("*").alias("n_occurrences"))
        .toArrow()
    )
    assert exact.num_rows > 300_000
    estimates = sketches.estimate_frequent_bigrams(long_tailed_corpus).toPandas()
    assert_frequent_bigrams(estimates, exact.to_pandas().assign(n_bigrams=20_000 * 39))


def test_vocabulary_size(spark, data_dir):
    estimates = {
        row.model: row for row in text.approx_vocabulary_size(spark, data_dir).collect()
    }
    exact = run_sql(text_sql.EXACT_VOCABULARY_SIZE_SQL, data_dir).to_pylist()
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected["model"]]
        assert estimate.n_tokens == expected["n_tokens"]
        for name in ("distinct_tokens", "distinct_bigrams"):
            assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_vocabulary_size_on_long_tailed_corpus(long_tailed_corpus):
    tokens_df = explode_tokens(long_tailed_corpus)
    exact = tuple(
        tokens_df.agg(count_distinct("token"), count_distinct("bigram")).first()
    )
    rows = sketches.estimate_vocabulary(long_tailed_corpus).collect()
    assert [row[2:] for row in rows] == [pytest.approx(exact, rel=0.05)] * 2


def test_style_quartiles(spark, data_dir):
    estimates = {
        row[:3]: row
        for row in profile.approx_style_quantiles(spark, data_dir).collect()
    }
    exact = run_sql(profile_sql.SORTED_STYLE_VALUES_SQL, data_dir).to_pylist()
    assert len(estimates) == len(exact)
    for *group_key, values in (expected.values() for expected in exact):
        row, n = estimates[tuple(group_key)], len(values)
        assert (row.n_docs, row.min_value, row.max_value) == (n, values[0], values[-1])
        for estimate, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def test_quartiles_of_one_large_group(spark):
    df = spark.range(400_000, numPartitions=7).withColumn("source", lit("hot"))
    row = nearest_rank_quartiles(df, ["source"], ["id"]).first()
    assert row[2:] == (400_000, 0, 99_999, 199_999, 299_999, 399_999)


def test_auc(spark, data_dir):
    runs = (
        run_sql("FROM heldout_scores", data_dir)
        .to_pandas()
        .groupby(["classifier", "split"])
    )
    estimates = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(runs)
    for row in estimates:
        run = runs.get_group((row.classifier, row.split))
        assert (row.n_generated, row.n_human) == (
            (run.label == 1).sum(),
            (run.label == 0).sum(),
        )
        exact = pairwise_auc(run.label, run.p_generated)
        assert row.auc_estimate == (exact and pytest.approx(exact, abs=0.002))


@pytest.mark.parametrize(
    "squeeze",
    [
        lambda x: x * 1e-200,
        lambda x: 1 - np.exp(-40 * x),
        lambda x: np.round(x * 3) / 3,
    ],
    ids=["near zero", "near one", "heavily tied"],
)
def test_auc_with_skewed_or_tied_scores(spark, monkeypatch, squeeze):
    monkeypatch.setattr(partitioning, "TASKS_PER_MERGE", 2)
    rng = np.random.default_rng(3)
    labels = (rng.random(12_000) < 0.8).astype(int)
    scores = squeeze(rng.beta(2 + labels, 2))
    rows = [("run", int(label), score) for label, score in zip(labels, scores)]
    scores_df = create_local_dataframe(
        spark, rows, "run string, label int, p_generated double"
    ).repartition(5)
    estimate = sketches.estimate_auc(scores_df, ["run"]).first().auc_estimate
    assert estimate == pytest.approx(pairwise_auc(labels, scores), abs=0.002)
