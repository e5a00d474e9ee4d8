"""Single-pass approximations using small mergeable sketches, for data too large to count exactly.

Each task emits one sketch per group. Sketches are merged in two stages, first by `merge_group`, so
no single reducer has to merge every sketch of a group that spans many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from textlens.functions.metrics import area_under_roc
from textlens.functions.vectors import double_array
from textlens.labels import GENERATED, HUMAN
from textlens.operators.text import explode_tokens
from textlens.plans.partitioning import merge_group

# 2^14 registers give a standard error of 0.8% on distinct counts.
HLL_PRECISION = 14
# The count error of a frequent-items sketch tracking m items is at most this factor times n / m.
FREQUENT_ITEMS_ERROR = 3.5


def estimate_vocabulary(corpus: DataFrame, group_col: str = "model") -> DataFrame:
    """Estimate distinct token and bigram counts per group, with the grand total as a null group."""
    # Sketching hashes is much faster than sketching strings. Guard against null bigrams, since
    # xxhash64 returns a non-null hash for null input.
    bigram_hash = when(col("bigram").isNotNull(), xxhash64("bigram"))
    return (
        explode_tokens(corpus, group_col)
        .withColumn("merge_group", merge_group())
        .groupBy(group_col, "merge_group")
        .agg(
            count("*").alias("n_tokens"),
            hll_sketch_agg(xxhash64("token"), HLL_PRECISION).alias("tokens"),
            hll_sketch_agg(bigram_hash, HLL_PRECISION).alias("bigrams"),
        )
        .rollup(group_col)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("tokens")).alias("distinct_tokens"),
            hll_sketch_estimate(hll_union_agg("bigrams")).alias("distinct_bigrams"),
        )
    )


def estimate_frequent_bigrams(
    corpus: DataFrame,
    group_col: str = "model",
    support: float = 0.0005,
    error: float = 0.0001,
) -> DataFrame:
    """Find the bigrams whose relative frequency within a group is at least `support`.

    There are no false negatives, counts are accurate to within `error` times the group total, and
    no bigram with a frequency below `support - 2 * error` is reported. Only the sketches are
    shuffled, not the long tail of rare bigrams.
    """
    if not 0 < 2 * error < support:
        raise ValueError("The error must be positive and less than half the support")
    n_tracked = lit(math.ceil(FREQUENT_ITEMS_ERROR / error))
    n_candidates = lit(math.ceil(1 / (support - 2 * error)))
    sketch = call_function("approx_top_k_accumulate", col("bigram"), n_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_tracked)
    candidates = call_function("approx_top_k_estimate", col("sketch"), n_candidates)
    return (
        explode_tokens(corpus, group_col)
        .dropna(subset="bigram")
        .withColumn("merge_group", merge_group())
        .groupBy(group_col, "merge_group")
        .agg(count("*").alias("n_bigrams"), sketch.alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("n_bigrams").alias("n_bigrams"), merged_sketch.alias("sketch"))
        .select(
            group_col, inline(candidates).alias("bigram", "n_estimate"), "n_bigrams"
        )
        .filter(col("n_estimate") >= (support - error) * col("n_bigrams"))
    )


def estimate_auc(
    scores: DataFrame, keys: Sequence[str], n_points: int = 1000
) -> DataFrame:
    """Estimate each group's area under the ROC curve to within about `2 / n_points`.

    Each class's scores are downsampled to evenly spaced quantiles, and the AUC is computed from the
    two samples. The bound is on rank error, so it also holds for tied or skewed scores.
    """
    midpoints = double_array((index + 0.5) / n_points for index in range(n_points))

    def sum_weights(label: int) -> Column:
        return F.sum(when(col("label") == label, col("n_rows")).otherwise(0))

    # Each quantile is weighted by the full row count of its sketch, so the totals must be divided
    # by `n_points` to recover row counts.
    points = (
        scores.withColumn("merge_group", merge_group())
        .groupBy(*keys, "label", "merge_group")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("p_generated", midpoints, 2 * n_points).alias(
                "quantiles"
            ),
        )
        .withColumn("score", explode("quantiles"))
        .groupBy(*keys, "score")
        .agg(
            sum_weights(GENERATED).alias("n_generated"),
            sum_weights(HUMAN).alias("n_human"),
        )
    )
    score_window = Window.partitionBy(*keys).orderBy("score")
    return (
        points.withColumn("n_human_so_far", F.sum("n_human").over(score_window))
        .groupBy(*keys)
        .agg(
            (F.sum("n_generated") / n_points).cast("long").alias("n_generated"),
            (F.sum("n_human") / n_points).cast("long").alias("n_human"),
            area_under_roc().alias("auc_estimate"),
        )
    )
