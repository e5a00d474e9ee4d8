"""Utilities for persisting intermediate results to storage shared by all executors.

Data written here survives executor loss, so a node failure causes a task retry rather than failing
the whole job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from textlens.sources.paths import create_directory, resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Small row groups let multiple tasks read a single file in parallel.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def _delete_on_exit(spark: SparkSession, temp_dir: str) -> None:
    file_system, path = resolve_path(spark, temp_dir)
    file_system.deleteOnExit(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="textlens-")
    _delete_on_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared checkpoint root, deleted on JVM exit."""
    scratch_dir = (
        f"{_get_checkpoint_root(spark).rstrip('/')}/textlens-{uuid.uuid4().hex}"
    )
    create_directory(spark, scratch_dir)
    _delete_on_exit(spark, scratch_dir)
    return scratch_dir


def pin_partitions(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions and the row order within them."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_checkpoint_root(spark))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it can be reused without recomputation.

    Unlike a cache, the Parquet copy needs no unpersist, supports column pruning on each read, and
    gives the optimizer an actual size for choosing join strategies.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/table"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
