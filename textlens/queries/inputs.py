"""Loaders for the query inputs stored in a data directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from textlens.models.detectors import LinearDetector
from textlens.operators.corpus import clean
from textlens.operators.text import add_stylometry
from textlens.plans.partitioning import spread
from textlens.plans.scratch import create_scratch_dir
from textlens.rules import TextRules
from textlens.sources.corpus import read_corpus, write_corpus
from textlens.sources.tables import SCHEMAS, collect_stop_words, read_table, table_path
from textlens.streaming.sources import read_parquet_stream

CURRENT_DETECTOR = "current"
PREVIOUS_DETECTOR = "previous"


@dataclass(frozen=True)
class Inputs:
    """Reader for a data directory containing the tables defined in `textlens.sources.tables`."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def texts(self, name: str) -> DataFrame:
        """Read a table, partitioned to use all cores for CPU-intensive text processing."""
        return spread(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_parquet_stream(
            self.spark, table_path(self.data_dir, name), SCHEMAS[name]
        )

    @cached_property
    def rules(self) -> TextRules:
        """The default text rules, with stop words loaded from the data directory."""
        return TextRules(stop_words=collect_stop_words(self.table("stop_words")))

    def corpus(self) -> DataFrame:
        """Return the cleaned corpus with stylometric features. Spark prunes unused columns."""
        return add_stylometry(
            clean(self.texts("labeled_texts"), self.rules), self.rules
        )

    def stored_corpus(self) -> DataFrame:
        """Write the cleaned corpus to Parquet and read it back."""
        path = f"{create_scratch_dir(self.spark)}/corpus"
        write_corpus(self.corpus(), self.rules, path)
        return read_corpus(self.spark, path)

    def detector(self, name: str = CURRENT_DETECTOR) -> LinearDetector:
        """Load a saved detector by name."""
        detectors_df = self.table("saved_detectors")
        slots_df = self.table("detector_slots")
        return LinearDetector.from_tables(detectors_df, slots_df, name, self.rules)
