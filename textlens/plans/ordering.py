"""Top-k ranking and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, zeroifnull

from textlens.plans.partitioning import core_count
from textlens.plans.scratch import materialize

RANGES_PER_CORE = 4
MAX_RANGES = 20_000


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the first `k` rows in the given order, with a 1-based rank in a leading `place` column.

    Each task keeps its local top `k`, so the window ranks only the global top `k` rows.
    """
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group_col: str, k: int, *order: Column | str
) -> DataFrame:
    """Return the first `k` rows per group, with a 1-based rank in `place`.

    Spark applies the limit within each task before the shuffle, so a large group shuffles only `k`
    rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def add_range_bucket(df: DataFrame, value_col: str) -> DataFrame:
    """Add `value_range`, the ascending index of each row's approximate quantile of `value_col`."""
    n_ranges = min(RANGES_PER_CORE * core_count(df.sparkSession), MAX_RANGES)
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(value_col, probabilities, 0.25 / n_ranges))
    ) or [0.0]
    splits = [-math.inf, *boundaries, math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="value_range"
    ).transform(df)
    return bucketed.withColumn("value_range", col("value_range").cast("int"))


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add an exact running sum `<col>_so_far` and group total `<col>_total` for each of `sum_cols`.

    Sums are partitioned by `keys` and ordered by `order_col`. `counts` must have one row per key
    and distinct finite `order_col` value, so there are no ties. Rows are bucketed by quantile to
    handle skew. Each bucket is summed independently, then offset by the totals of the preceding
    buckets. Windows over a whole group process only one row per bucket.
    """
    direction = desc if descending else asc
    bucketed = add_range_bucket(materialize(counts), order_col)
    bucket_keys = ["value_range", *keys]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(direction("value_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucketed.groupBy(
        *(col(key).alias(f"offset_{key}") for key in bucket_keys)
    ).agg(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"{name}_before")
            for name in sum_cols
        ),
        *(
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_total")
            for name in sum_cols
        ),
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(direction(order_col))
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.withColumns(
            {f"{name}_within": F.sum(name).over(bucket_window) for name in sum_cols}
        )
        .join(
            offsets, [col(key).eqNullSafe(col(f"offset_{key}")) for key in bucket_keys]
        )
        .select(
            *counts.columns,
            *(
                (zeroifnull(f"{name}_before") + col(f"{name}_within")).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ),
            *(f"{name}_total" for name in sum_cols),
        )
    )
