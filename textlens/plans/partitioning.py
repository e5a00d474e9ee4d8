"""Helpers for partitioning data and running independent Spark jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, floor, lit, spark_partition_id

from textlens.sources.paths import resolve_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 1_000_000
PREFERRED_TASKS = 8
TASKS_PER_MERGE = 1024
MAX_CONCURRENT_JOBS = 4


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster runs at once."""
    return spark.sparkContext.defaultParallelism


def task_count(n_rows: int, rows_per_task: tuple[int, int]) -> int:
    """Return `PREFERRED_TASKS`, adjusted to fit the `(min, max)` bounds in `rows_per_task`.

    The result does not depend on cluster size, so partitioning is reproducible across clusters.
    """
    min_rows, max_rows = rows_per_task
    return max(
        1, min(PREFERRED_TASKS, n_rows // min_rows), math.ceil(n_rows / max_rows)
    )


def _count_row_groups(spark: SparkSession, file: str) -> int:
    _, path = resolve_path(spark, unquote(file))
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def _count_non_empty_tasks(df: DataFrame, limit: int) -> int:
    """Estimate the number of scan tasks that read rows, capped at `limit`.

    Spark splits Parquet files by byte range, but assigns each row group to a single split, so the
    remaining splits are empty.
    """
    files = df.inputFiles()
    n_tasks = min(df.rdd.getNumPartitions(), limit)
    if 0 < len(files) < n_tasks and all(file.endswith(".parquet") for file in files):
        return min(
            n_tasks, sum(_count_row_groups(df.sparkSession, file) for file in files)
        )
    return n_tasks


def spread(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition by the first column across all cores if the scan would use at most half of them.

    Tokenizing is far more expensive than reading, so the shuffle is worth its cost. A table with
    enough files or row groups is not shuffled. A stream's size is unknown, so its parallelism is
    estimated from the batch DataFrame `sized_like`.
    """
    n_cores = core_count(df.sparkSession)
    n_tasks = _count_non_empty_tasks(df if sized_like is None else sized_like, n_cores)
    return df if 2 * n_tasks > n_cores else df.repartition(n_cores, df.columns[0])


def broadcast_if_small(df: DataFrame, row_weight: Column | int = 1) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it has at most `MAX_BROADCAST_ROWS` rows.

    Each row counts as `row_weight` rows, to account for wide rows and array columns.
    """
    weighted_rows = df.agg(F.sum(lit(row_weight))).first()[0] or 0
    return broadcast(df) if weighted_rows <= MAX_BROADCAST_ROWS else df


def merge_group() -> Column:
    """Return a salt key that limits each sketch merge to the output of `TASKS_PER_MERGE` tasks."""
    return floor(spark_partition_id() / TASKS_PER_MERGE)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` for each item concurrently, overlapping short stages to keep executors busy."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
