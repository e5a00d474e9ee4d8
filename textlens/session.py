"""SparkSession builders and default configuration. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing Python call sites adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or `spark-submit`."""
    builder = SparkSession.builder.appName("textlens")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(cores: int | str, memory: str) -> SparkSession:
    """Build a session tuned for local mode, where codegen and scheduling overhead is high."""
    session = build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        }
    )
    session.conf.set(
        "spark.sql.shuffle.partitions", session.sparkContext.defaultParallelism
    )
    return session


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with an isolated copy of the given session's configuration."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
