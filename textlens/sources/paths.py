"""Path utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textlens.sources.small import create_local_dataframe

logger = logging.getLogger(__name__)

OUTPUT_MARKER = "_TEXTLENS"
# The subdirectory where Spark stages output files until the write is committed.
TEMPORARY_DIR_NAME = "_temporary"


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def create_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve_path(spark, location)
    file_system.mkdirs(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a regular file."""
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def _list_entry_names(spark: SparkSession, location: str) -> Iterator[str]:
    file_system, path = resolve_path(spark, location)
    if file_system.exists(path):
        statuses = file_system.listStatusIterator(path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def is_missing_or_empty(spark: SparkSession, location: str) -> bool:
    """Return whether a location is missing or an empty directory."""
    return not any(_list_entry_names(spark, location))


def _is_replaceable(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` is textlens output or holds only such output and temporary files."""
    return exists(spark, f"{folder}/{OUTPUT_MARKER}") or all(
        name == TEMPORARY_DIR_NAME or exists(spark, f"{folder}/{name}/{OUTPUT_MARKER}")
        for name in _list_entry_names(spark, folder)
    )


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = resolve_path(spark, source)
    if not file_system.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def replacing_own_output(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` only if the write succeeds.

    The previous output is kept as `<folder>.replaced-<time>` for rollback. This backup is never
    deleted automatically.

    Raises:
        FileExistsError: If `folder` contains committed files not written through this function.
    """
    folder = folder.rstrip("/")
    if not _is_replaceable(spark, folder):
        raise FileExistsError(
            f"{folder} is not an earlier textlens output, so it is left alone"
        )
    suffix = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{folder}.unfinished-{suffix}"
    backup_dir = f"{folder}.replaced-{suffix}"
    file_system, staging_path = resolve_path(spark, staging_dir)
    try:
        yield staging_dir
        file_system.create(
            resolve_path(spark, f"{staging_dir}/{OUTPUT_MARKER}")[1]
        ).close()
    except BaseException:
        file_system.delete(staging_path, True)
        raise
    if exists(spark, folder):
        _rename(spark, folder, backup_dir)
        logger.info("The earlier output is kept as %s", backup_dir)
    _rename(spark, staging_dir, folder)


def read_stream_output(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's output directory, returning an empty DataFrame if it does not exist yet.

    Loading the directory rather than individual files makes Spark use the sink's commit log, which
    excludes partial output from failed micro-batches.
    """
    if not exists(spark, folder):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).format(file_format).load(folder)
