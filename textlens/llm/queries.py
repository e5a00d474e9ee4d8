"""Predefined queries for the corpus operators. Each takes `(spark, data_dir)`.

`data_dir` contains the Parquet tables listed in `TABLES`. Queries return digests in place of full
texts or lists; call the operator directly to get the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
    zeroifnull,
)

from textlens.llm.bpe import Tokenizer, decode, encode
from textlens.llm.decontamination import find_contamination
from textlens.llm.language_id import identify_languages, train_identifier
from textlens.llm.language_model import score_documents, train_model
from textlens.llm.line_dedup import dedup_lines
from textlens.llm.minhash import near_duplicate_groups
from textlens.llm.quality import evaluate_quality
from textlens.llm.sharding import HashRing, assign_shards
from textlens.llm.substring_dedup import remove_repeated_passages
from textlens.llm.toxicity import score_severity, train_severity
from textlens.plans.partitioning import spread
from textlens.sources.tables import table_path

# Schemas vary between producers, so columns are cast on read. `item_id` may be of any type.
TABLES = {
    "documents": [
        "bigint(doc_id)",
        "string(text)",
        "string(lang)",
        "source",
        "n_chars",
    ],
    "benchmark": ["item_id", "string(text)"],
    "labels": ["bigint(doc_id)", "int(quality)", "int(toxic)"],
}
N_FOLDS = 5
N_SHARDS = 8
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, selecting and casting its columns as defined in `TABLES`."""
    return spark.read.parquet(table_path(data_dir, name)).selectExpr(*TABLES[name])


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str, *further: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *further)
    )


def _in_fold(fold: int) -> Column:
    """Check whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def _sha256_of_list(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedup_lines(_read_documents(spark, data_dir))


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return assign_shards(manifest, HashRing(N_SHARDS)).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats from removing 50-byte substrings found in earlier documents."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("text")


def ppm_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with PPM trees trained on all but the held-out fold."""
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", _in_fold(0))
    identifier = train_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, identifier).drop("text", "lang")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the labelled documents.

    Labels map to three grades: 0 is non-toxic, 1 is toxic, and 2 is both toxic and low quality.
    """
    grade = col("toxic") * when(col("quality") == 0, 2).otherwise(1)
    labels_df = read_table(spark, data_dir, "labels").withColumn("grade", grade)
    docs = _read_documents(spark, data_dir)
    return score_severity(docs, train_severity(docs, labels_df)).drop("text")


def ngram_lm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document log probabilities with a trigram model trained on all but the held-out fold."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1)
    model = train_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokenizer = load_tokenizer(tokenizer_dir)
    token_ids = col("token_ids")
    return encode(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        _sha256_of_list(token_ids.cast("array<string>")).alias("ids_sha256"),
        sha2(decode(token_ids, tokenizer), 256).alias("decoded_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: words and items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(item_ids).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
