"""Checkpoint an operator's intermediate tables to storage shared by all executors."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from textlens.plans.scratch import ROW_GROUP_BYTES, create_scratch_dir
from textlens.sources.paths import resolve_path

WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python keeps several copies of it in the executor's off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": ROW_GROUP_BYTES,
}
# Flush multi-megabyte packed rows one at a time, without further encoding or compression.
LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

_active_writers: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str]] = {}
_lock = Lock()


def _swap_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings


@contextmanager
def _use_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `WRITE_SETTINGS` for as long as any thread is writing a table in the session."""
    with _lock:
        if not _active_writers[spark]:
            _saved_settings[spark] = _swap_settings(spark, WRITE_SETTINGS)
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _swap_settings(spark, _saved_settings.pop(spark))


def trim_driver_memory(spark: SparkSession) -> None:
    """Return the driver JVM's freed native memory to the OS, if the JVM supports it.

    Planning many different jobs causes heavy JIT compilation, which allocates off-heap buffers.
    """
    jvm = spark._jvm
    with suppress(Py4JError):
        server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0], arguments[1] = mbean_name, "systemTrimNativeHeap"
        # The server's implementation class is not exported, so invoke it through its interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getDeclaredMethods()
        next(method for method in methods if method.getName() == "invoke").invoke(
            server, arguments
        )


class CheckpointWorkspace:
    """A new folder under `spark.checkpoint.dir`, whose tables outlive any executor.

    Writing a table cuts its lineage, so the shuffle files behind it are released at once. The
    folder is removed when the workspace is closed, or else when the application ends.

    With `max_tasks`, `store` writes no more files than that. It suits tables that are far smaller
    than those for which the session's shuffle partitions were chosen.
    """

    def __init__(self, spark: SparkSession, max_tasks: int | None = None):
        self.spark = spark
        self.max_tasks = max_tasks
        self._folder = create_scratch_dir(spark)

    def __enter__(self) -> CheckpointWorkspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the workspace directory. Its tables cannot be read afterwards."""
        file_system, path = resolve_path(self.spark, self._folder)
        file_system.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        output_df = df.coalesce(self.max_tasks) if self.max_tasks else df
        with _use_write_settings(self.spark):
            output_df.write.options(**TABLE_OPTIONS).parquet(path)
        trim_driver_memory(self.spark)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, key: str, **options: object) -> DataFrame:
        """Materialize `df` bucketed by `key`, so a join on `key` shuffles only the other side."""
        name = f"textlens_{uuid.uuid4().hex}"
        limit_settings = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        n_buckets = min(int(self.spark.conf.get(setting)) for setting in limit_settings)
        writer = df.write.options(**TABLE_OPTIONS | options).bucketBy(n_buckets, key)
        with _use_write_settings(self.spark):
            writer.saveAsTable(name, format="parquet", path=f"{self._folder}/{name}")
        # The scan retains the bucketing, so the catalog entry can be dropped. The files remain.
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and keep its files until the application ends."""
    return CheckpointWorkspace(df.sparkSession).store(df)
