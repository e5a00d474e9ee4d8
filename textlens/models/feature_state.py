"""Fitted feature state: one scale factor per slot.

A hash slot's factor is its inverse document frequency, and a style slot's is its inverse standard
deviation. Both are computed in one aggregation by slot, so fitting reads the data once and no
single reducer has to merge the whole result.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    IDFModel,
    StandardScalerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from textlens.functions.moments import sample_stddev
from textlens.functions.vectors import double_array
from textlens.operators.features import (
    RAW_COLUMNS,
    inverse_deviation,
    inverse_document_frequency,
    explode_raw_features,
)
from textlens.rules import TextRules
from textlens.sources.documents import read_document, write_document


def text_count(n_docs: Column, rules: TextRules) -> Column:
    """Aggregate over slots to count texts, using the first style slot, which every text has."""
    return F.max(when(col("slot") == rules.hash_slots, n_docs))


def slot_scale_factor(
    n_texts: Column, n_docs: Column, stddev: Column, rules: TextRules
) -> Column:
    """Return the scale factor for `slot`: IDF for hash slots, inverse `stddev` for style slots."""
    return when(
        col("slot") < rules.hash_slots, inverse_document_frequency(n_texts, n_docs)
    ).otherwise(inverse_deviation(stddev))


def fit_scale_factors(raw: DataFrame, rules: TextRules) -> DataFrame:
    """Compute the document frequency `n_docs` and scale `factor` of every `slot`, used or not."""
    all_slots = raw.sparkSession.range(rules.n_features, numPartitions=1)
    all_slots = all_slots.select(col("id").cast("int").alias("slot"))
    style_value = when(col("slot") >= rules.hash_slots, col("value"))
    slot_stats = (
        explode_raw_features(raw, rules)
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(count("value").alias("n_docs"), sample_stddev(style_value).alias("spread"))
    )
    # The unpartitioned window is safe: it holds one row per slot, regardless of corpus size.
    n_texts = text_count(col("n_docs"), rules).over(Window.partitionBy())
    factor = slot_scale_factor(n_texts, col("n_docs"), col("spread"), rules)
    return slot_stats.select("slot", "n_docs", factor.alias("factor"))


@dataclass(frozen=True)
class FeatureState:
    """The text rules and scale factors needed to featurize a text as it was during training."""

    rules: TextRules
    factors: tuple[float, ...] = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.factors) != self.rules.n_features:
            raise ValueError(
                f"Expected {self.rules.n_features} factors, got {len(self.factors)}"
            )

    @classmethod
    def fit(cls, raw: DataFrame, rules: TextRules) -> FeatureState:
        """Fit the scale factors on a DataFrame of raw features."""
        rows = fit_scale_factors(raw, rules).select("slot", "factor").collect()
        factors = [factor for _, factor in sorted(rows)]
        # Round: a stddev's last digits depend on summation order and could change a tree split.
        style_factors = (
            float(f"{factor:.12g}") for factor in factors[rules.hash_slots :]
        )
        return cls(rules, (*factors[: rules.hash_slots], *style_factors))

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel, rules: TextRules) -> FeatureState:
        """Extract the scale factors from a fitted MLlib pipeline, so its classifier can be reused.

        The pipeline must put an `IDF` of hashed counts before the `STYLE_FEATURES`, which must be
        scaled by an uncentred `StandardScaler`.
        """
        stages = {type(stage): stage for stage in pipeline.stages}
        idf = stages.get(IDFModel)
        scaler = stages.get(StandardScalerModel)
        if (
            idf is None
            or scaler is None
            or scaler.getWithMean()
            or not scaler.getWithStd()
        ):
            raise ValueError(
                "The pipeline needs an IDF and an uncentred StandardScaler"
            )
        style_factors = (
            1 / stddev if stddev else 0.0 for stddev in scaler.std.toArray().tolist()
        )
        idf_weights = idf.idf.toArray().tolist()
        return cls(
            replace(rules, hash_slots=len(idf_weights)), (*idf_weights, *style_factors)
        )

    def restricted_to(self, slots: Container[int]) -> FeatureState:
        """Return a copy that zeroes all features outside `slots`, so that no model can use them."""
        masked = (
            factor if slot in slots else 0.0 for slot, factor in enumerate(self.factors)
        )
        return replace(self, factors=tuple(masked))

    def add_vectors(self, raw: DataFrame) -> DataFrame:
        """Add `features`, the MLlib vector of TF-IDF values and scaled style features."""
        assembler = VectorAssembler(inputCols=list(RAW_COLUMNS), outputCol="unscaled")
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.factors),
            inputCol="unscaled",
            outputCol="features",
        )
        return scaler.transform(assembler.transform(raw)).drop("unscaled")

    def cells(self, raw: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the scaled features in long format (`slot`, `value`). Every text yields rows."""
        scaled_value = col("value") * double_array(self.factors)[col("slot")]
        return explode_raw_features(raw, self.rules, *keep_cols).withColumn(
            "value", scaled_value
        )

    def nonzero_cells(self, raw: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the `cells` with a nonzero value."""
        return self.cells(raw, *keep_cols).filter(col("value") != 0)

    def to_document(self) -> dict[str, Any]:
        """Serialize the state to a plain dict."""
        return {"rules": asdict(self.rules), "factors": self.factors}

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> FeatureState:
        """Deserialize a state from the output of `to_document`."""
        return cls(TextRules(**document["rules"]), tuple(document["factors"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the state to `path`, overwriting any existing one."""
        write_document(spark, self.to_document(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        """Load a saved state."""
        return cls.from_document(read_document(spark, path))
