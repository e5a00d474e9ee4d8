"""Exact histograms and quartiles.

Each starts by counting documents per distinct value. Later passes read only this frequency table,
which is far smaller than the corpus, so documents are tokenized once and never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from textlens.functions.moments import stddev_from_sums
from textlens.operators.profile import count_docs
from textlens.plans.ordering import running_totals
from textlens.plans.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and `measure`, with `value` cast to double."""
    numeric = df.select(*keys, *(col(name).cast("double") for name in measures))
    return numeric.unpivot(list(keys), None, "measure", "value")


def equal_width_histogram(
    df: DataFrame, measure: str, n_bins: int, group_col: str = "label"
) -> DataFrame:
    """Count documents in equal-width bins over each group's range, including empty bins.

    The maximum falls in the last bin. A single-value range is padded by 0.5 on each side.
    """
    counts = materialize(
        count_docs(df, group_col, col(measure).cast("double").alias("value"))
    )
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = counts.groupBy(group_col).agg(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )

    low = col("low")
    span = col("high") - col("low")
    bin_idx = floor((col("value") - low) * n_bins / span).cast("int")
    binned = counts.join(ranges, group_col).withColumn(
        "bin", least(bin_idx, lit(n_bins - 1))
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(
            group_col,
            "bin",
            (low + col("bin") * span / n_bins).alias("bin_low"),
            (low + (col("bin") + 1) * span / n_bins).alias("bin_high"),
        )
        .agg(zeroifnull(F.sum("n_docs")).alias("n_docs"))
    )


def count_histogram(df: DataFrame, measure: str, group_col: str = "label") -> DataFrame:
    """Count each group's documents at every integer from 1 to the maximum across all groups."""
    counts = materialize(count_docs(df, group_col, measure))
    global_max = F.max(F.max(measure)).over(Window.partitionBy())
    all_bins = (
        counts.groupBy(group_col)
        .agg(global_max.alias("highest"))
        .select(group_col, explode(sequence(lit(1), "highest")).alias(measure))
    )
    return (
        counts.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(group_col, measure)
        .agg(zeroifnull(F.sum("n_docs")).alias("n_docs"))
    )


def _exact_quantile(probability: float) -> Column:
    rank = probability * (col("n_docs_total") - 1)
    lower = F.min(when(col("n_docs_so_far") > floor(rank), col("value")))
    upper = F.min(when(col("n_docs_so_far") > ceil(rank), col("value")))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def describe(
    df: DataFrame, measures: Sequence[str], group_col: str = "label"
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per measure."""
    keys = [group_col, "measure"]
    counts = count_docs(unpivot_measures(df, [group_col], measures), *keys, "value")

    value, weight = col("value"), col("n_docs")
    n_docs = F.sum(weight)
    min_value = F.min(value)
    max_value = F.max(value)
    total = F.sum(weight * value)
    sum_squares = F.sum(weight * value * value)
    return (
        running_totals(counts, keys, "value", ["n_docs"])
        .groupBy(*keys)
        .agg(
            n_docs.alias("n_docs"),
            (total / n_docs).alias("mean_value"),
            stddev_from_sums(n_docs, total, sum_squares, min_value == max_value).alias(
                "std_value"
            ),
            min_value.alias("min_value"),
            *(
                _exact_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            max_value.alias("max_value"),
        )
    )


def nearest_rank_quartiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute count, min, max and nearest-rank (uninterpolated) quartiles per group and measure.

    Input rows are hash-aggregated and never sorted, regardless of the number of groups.
    """
    group_cols = [*keys, "measure"]
    counts = count_docs(unpivot_measures(df, keys, measures), *group_cols, "value")

    def quantile(probability: float) -> Column:
        reaches_rank = col("n_docs_so_far") >= probability * col("n_docs_total")
        return F.min(when(reaches_rank, col("value")))

    return (
        running_totals(counts, group_cols, "value", ["n_docs"])
        .groupBy(*group_cols)
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.min("value").alias("min_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
