"""JSON Lines readers and writers for a stream's input records and output predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, struct

from textlens.sources.paths import read_stream_output
from textlens.sources.tables import SCHEMAS

PREDICTION_SCHEMA = f"{SCHEMAS['sink_predictions']}, detector string"

# MLlib's type code for a serialized dense vector.
_DENSE_VECTOR_TYPE = 1


def append_json_lines(records: DataFrame, path: str) -> None:
    """Append records to a directory as JSON Lines files, omitting null fields."""
    writer = records.write.options(
        timeZone="UTC", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"
    )
    writer.mode("append").json(path)


def to_prediction_records(scored: DataFrame, detector_name: str) -> DataFrame:
    """Convert scored texts to the output schema, with `probability` shaped like an MLlib vector."""
    class_probs = array(1 - col("p_generated"), col("p_generated"))
    probability = struct(
        lit(_DENSE_VECTOR_TYPE).alias("type"), class_probs.alias("values")
    )
    return scored.select(
        "record_id",
        "text",
        "label",
        "prediction",
        probability.alias("probability"),
        lit(detector_name).alias("detector"),
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read stored predictions, flattening `probability` into `p_human` and `p_generated`."""
    class_probs = col("probability.values")
    return (
        read_stream_output(spark, path, "json", PREDICTION_SCHEMA)
        .withColumns(
            {"p_human": get(class_probs, 0), "p_generated": get(class_probs, 1)}
        )
        .drop("probability")
    )
