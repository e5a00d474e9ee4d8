"""Read and write JSON documents, such as saved settings, on any file system Spark supports."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from textlens.sources.paths import replacing_own_output


def write_document(spark: SparkSession, document: dict[str, Any], path: str) -> None:
    """Write a document as JSON, replacing any previous version."""
    json_df = spark.range(1, numPartitions=1).select(
        lit(json.dumps(document)).alias("value")
    )
    with replacing_own_output(spark, path) as staging_dir:
        json_df.write.text(staging_dir)


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load a document saved by `write_document`."""
    return json.loads(spark.read.text(path).first()["value"])
