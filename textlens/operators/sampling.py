"""Hash-based samples, splits and folds that are stable across reruns, clusters and data growth."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from textlens.functions.hashing import bucket, bucket_threshold, seeded_md5
from textlens.labels import TEST, TRAIN, VALIDATION

SPLIT_SEED = 42
SPLIT_SHARES = (0.70, 0.15, 0.15)


def sample(df: DataFrame, fraction: float, seed: int, key: str = "doc_id") -> DataFrame:
    """Sample about `fraction` of the rows. For the same seed, a smaller fraction gives a subset."""
    return df.filter(bucket(col(key), seed) < bucket_threshold(fraction))


def capped_sample(
    df: DataFrame, cap: int, fraction: float, seed: int, key: str = "doc_id"
) -> DataFrame:
    """Apply `sample` and limit the result to the `cap` rows with the smallest key hashes."""
    return (
        sample(df, fraction, seed, key)
        .orderBy(seeded_md5(col(key), seed), key)
        .limit(cap)
    )


def paper_group_key() -> Column:
    """Return a key shared by all versions of a paper, or a per-text key if `paper_id` is null."""
    return coalesce(col("paper_id").cast("string"), concat(lit("d"), col("doc_id")))


def split_name(
    key: Column,
    shares: tuple[float, float, float] = SPLIT_SHARES,
    seed: int = SPLIT_SEED,
) -> Column:
    """Assign a key to a split, given the train, validation and test fractions in `shares`."""
    if min(shares) < 0 or not math.isclose(sum(shares), 1):
        raise ValueError(
            f"Split shares must be non-negative and add up to 1, not {shares}"
        )
    train_fraction, _, test_fraction = shares
    bucket_id = bucket(key, seed)
    return (
        when(bucket_id < bucket_threshold(train_fraction), TRAIN)
        .when(bucket_id < bucket_threshold(1 - test_fraction), VALIDATION)
        .otherwise(TEST)
    )


def split_rows(corpus: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add `split`, assigned independently for each text."""
    return corpus.withColumn("split", split_name(col("doc_id"), seed=seed))


def split_papers(corpus: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add `split`, assigned per paper so that its rare words cannot leak into held-out data."""
    return corpus.withColumn("split", split_name(paper_group_key(), seed=seed))


def assign_paper_folds(
    corpus: DataFrame, n_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a zero-based `fold`, keeping all versions of a paper in the same fold."""
    return corpus.withColumn(
        "fold", (bucket(paper_group_key(), seed) % n_folds).cast("int")
    )
