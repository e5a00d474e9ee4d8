"""Read and write the processed corpus as a Parquet table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textlens.rules import TextRules
from textlens.sources.paths import replacing_own_output

CORPUS_SCHEMA = (
    "doc_id bigint, paper_id bigint, text string, clean_text string, tokens array<string>, "
    "n_tokens int, label int, model string, source string"
)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed corpus."""
    return spark.read.schema(CORPUS_SCHEMA).parquet(path)


def read_corpus_rules(spark: SparkSession, path: str) -> TextRules:
    """Read a corpus's preprocessing rules, which detectors trained on it must use for scoring."""
    return TextRules(
        **json.loads(spark.read.parquet(path).schema["tokens"].metadata["rules"])
    )


def write_corpus(
    corpus: DataFrame, rules: TextRules, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Stage the corpus with `rules` in its schema metadata, then replace `path` on success."""
    table = corpus.select(*StructType.fromDDL(CORPUS_SCHEMA).names)
    table = table.withMetadata("tokens", {"rules": json.dumps(asdict(rules))})
    with replacing_own_output(corpus.sparkSession, path) as staging_dir:
        table.write.partitionBy(*partition_by).parquet(staging_dir)
