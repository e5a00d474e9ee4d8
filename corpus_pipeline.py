"""Preprocessing pipeline that converts raw documents into token ids for training.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last return the `documents` schema. Usage: `corpus_pipeline.py DATA_DIR OUTPUT`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, length, sha2, size, struct

from textlens.llm.bpe import decode, encode
from textlens.llm.common.workspace import CheckpointWorkspace
from textlens.llm.decontamination import drop_contaminated
from textlens.llm.language_id import drop_language_outliers
from textlens.llm.line_dedup import dedup_lines
from textlens.llm.minhash import drop_near_duplicates
from textlens.llm.queries import load_tokenizer, read_table
from textlens.plans.partitioning import spread
from textlens.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_documents(docs: DataFrame) -> DataFrame:
    return spread(docs.select(*DOCUMENT_COLUMNS))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on the `lang` column and drop documents matching no language.

    Each document is scored by a model trained without it or its duplicates. A document is also
    dropped if its text is null or has no letters, or if no other document has a language label.
    """
    return drop_language_outliers(_select_documents(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines, then drop documents whose remaining text is null or blank."""
    deduped_df = dedup_lines(_select_documents(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )
    # Filter through a generator: a pushed-down predicate would rebuild each text twice.
    non_blank_rows = F.filter(
        array(struct(*DOCUMENT_COLUMNS)), lambda row: row["text"].rlike(r"\S")
    )
    return deduped_df.select(inline(non_blank_rows))


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group and drop duplicate rows."""
    return drop_near_duplicates(_select_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the `benchmark` table."""
    return drop_contaminated(
        _select_documents(docs), read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and the SHA-256 of the decoded text."""
    tokenizer = load_tokenizer()
    return encode(_select_documents(docs), tokenizer).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2(decode("token_ids", tokenizer), 256),
        }
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `data_dir`, checkpointing after each stage."""
    docs = read_table(spark, data_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        workspace = CheckpointWorkspace(spark)
        docs = workspace.store(stage(spark, docs, data_dir))
        if previous_workspace:
            previous_workspace.close()
        previous_workspace = workspace
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
