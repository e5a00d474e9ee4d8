"""Jobs that build a stored corpus and a training feature table from raw wide-format CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, xxhash64, zeroifnull

from textlens.labels import GENERATED_COLUMNS
from textlens.models.feature_state import FeatureState
from textlens.operators.corpus import clean, melt
from textlens.operators.features import store_raw_features
from textlens.operators.text import add_stylometry
from textlens.plans.partitioning import core_count, spread
from textlens.rules import TextRules
from textlens.session import clone_session
from textlens.sources.corpus import read_corpus, write_corpus
from textlens.sources.paths import replacing_own_output
from textlens.sources.tables import SCHEMAS
from textlens.sources.wide_csv import (
    parse_records,
    read_csv_files,
    read_staged_csv,
    read_uniform_csv,
    split_records,
)

logger = logging.getLogger(__name__)

BYTES_PER_TASK = 64 * 1024 * 1024


class RawLayout(Enum):
    """Storage layout of the raw CSV input.

    Attributes:
        STAGED: A directory written by `stage_csv`.
        UNIFORM: A directory of files of any size that share the same header.
        FILES: A directory of files with arbitrary headers, each small enough to read as one value.
        TABLE: A Parquet table with the contents of one such file per row.
    """

    STAGED = "staged"
    UNIFORM = "uniform"
    FILES = "files"
    TABLE = "table"


@dataclass(frozen=True)
class PrepareConfig:
    """Settings for the raw CSV input, the Parquet corpus to overwrite, and text cleaning."""

    raw_path: str
    corpus_path: str
    layout: RawLayout = RawLayout.FILES
    rules: TextRules = TextRules()
    generated_columns: tuple[str, ...] = GENERATED_COLUMNS


@dataclass(frozen=True)
class PreparedCorpus:
    """The reloaded corpus with stylometric features, and the row count at each stage."""

    corpus: DataFrame
    n_loaded: int
    n_cleaned: int
    n_reloaded: int


def _read_staged(spark: SparkSession, path: str) -> DataFrame:
    # An empty `source` is valid, but is read back from CSV as null.
    return read_staged_csv(spark, path).fillna("", ["source"])


def _read_file_table(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.schema(SCHEMAS["csv_exports"]).parquet(path))


_READERS = {
    RawLayout.STAGED: _read_staged,
    RawLayout.UNIFORM: read_uniform_csv,
    RawLayout.FILES: read_csv_files,
    RawLayout.TABLE: _read_file_table,
}


def _read_with_rebalancing(
    raw_df: DataFrame,
    config: PrepareConfig,
    to_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read records from all files, repartitioning only those from oversized files.

    A multi-line CSV file is read by a single task regardless of size. Repartitioning its records
    avoids skew in the much more expensive steps that split and clean their fields.
    """
    spark = raw_df.sparkSession
    if config.layout is RawLayout.TABLE:
        file_bytes = zeroifnull(octet_length("csv_text"))
        sizes_df = raw_df.select(file_bytes.alias("length"))
    else:
        file_bytes = col("_metadata.file_size")
        sizes_df = spark.read.format("binaryFile").load(config.raw_path)
    total, largest = (
        size or 0 for size in sizes_df.agg(F.sum("length"), F.max("length")).first()
    )
    n_tasks = max(core_count(spark), total // BYTES_PER_TASK)
    skew_threshold = 2 * total // n_tasks
    if largest <= skew_threshold:
        return to_records(raw_df)
    oversized_df = to_records(raw_df.filter(file_bytes > skew_threshold)).repartition(
        n_tasks
    )
    return to_records(raw_df.filter(file_bytes <= skew_threshold)).unionByName(
        oversized_df
    )


def load_texts(spark: SparkSession, config: PrepareConfig) -> DataFrame:
    """Parse and unpivot the raw files, and assign each text a deterministic `doc_id`.

    The ID is a hash of the record key and the text's source column name. Records are keyed by file
    and record number, or by content in layouts without record numbers. In those layouts, exact
    duplicate records share the same IDs.
    """
    raw_df = _READERS[config.layout](spark, config.raw_path)
    if config.layout in (RawLayout.FILES, RawLayout.TABLE):
        wide_df = parse_records(
            _read_with_rebalancing(raw_df, config, split_records), "record_number"
        )
        record_key = xxhash64("file_id", "record_number")
    else:
        wide_df = _read_with_rebalancing(raw_df, config, lambda df: df)
        record_key = xxhash64(*wide_df.columns)
    wide_df = wide_df.withColumn("record_key", record_key)
    texts_df = melt(
        wide_df, config.generated_columns, keep=("record_key", "paper_id", "source")
    )
    return texts_df.withColumn("doc_id", xxhash64("record_key", "model")).drop(
        "record_key"
    )


def prepare(spark: SparkSession, config: PrepareConfig) -> PreparedCorpus:
    """Read, unpivot, validate, clean and write the corpus in one pass, then reload it.

    A null text, label, model or source after unpivoting fails the job and leaves any existing
    corpus unchanged.
    """
    loaded_obs = Observation()
    cleaned_obs = Observation()
    row_count = count("*").alias("n")
    # In Spark 4.1, a session that has used an `Observation` can no longer score with newly fitted
    # MLlib models that have a training summary. Clone the session so the caller's is unaffected.
    texts_df = load_texts(clone_session(spark), config).observe(loaded_obs, row_count)
    corpus_df = clean(texts_df, config.rules, strict=True).observe(
        cleaned_obs, row_count
    )
    write_corpus(corpus_df, config.rules, config.corpus_path)

    reloaded_df = read_corpus(spark, config.corpus_path)
    counts = loaded_obs.get["n"], cleaned_obs.get["n"], reloaded_df.count()
    logger.info("Texts loaded: %d, cleaned: %d, reloaded: %d", *counts)
    return PreparedCorpus(add_stylometry(reloaded_df, config.rules), *counts)


def prepare_features(
    spark: SparkSession, config: PrepareConfig, table_path: str, state_path: str
) -> tuple[DataFrame, FeatureState]:
    """Run `prepare`, fit features on the full corpus, then save and return the table and state."""
    keep_cols = ("doc_id", "paper_id", "model", "label")
    raw_features_df = store_raw_features(
        prepare(spark, config).corpus, config.rules, *keep_cols
    )
    state = FeatureState.fit(raw_features_df, config.rules)
    state.save(spark, state_path)
    features_df = state.add_vectors(raw_features_df).select(*keep_cols, "features")
    with replacing_own_output(spark, table_path) as staging_path:
        features_df.write.parquet(staging_path)
    return spark.read.schema(features_df.schema).parquet(table_path), state
