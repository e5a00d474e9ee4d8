"""Row and feature sampling that matches MLlib, so the same seed produces the same trees."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit, sequence


def sample_for_binning(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows used to compute bin thresholds."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled, df._jdf.schema()), spark
    )


def bootstrap(df: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """Count how often each tree samples each `row`. `counts` packs a byte per tree into longs."""
    spark = df.sparkSession
    jspark = spark._jvm.org.apache.spark
    encoder = jspark.sql.Encoders.tuple(
        jspark.sql.Encoders.INT(), jspark.sql.Encoders.LONG()
    )
    tree_ids = explode(sequence(lit(0), lit(n_trees - 1)))
    pairs = getattr(df.select(tree_ids, "row")._jdf, "as")(encoder).javaRDD()
    # The DataFrame API does not support stratified sampling with replacement.
    fractions = dict.fromkeys(range(n_trees), 1.0)
    sampled = jspark.api.java.JavaPairRDD.fromJavaRDD(pairs).sampleByKey(
        True, fractions, seed + 1
    )
    sampled_jdf = spark._jsparkSession.createDataset(sampled.rdd(), encoder).toDF()
    packed_counts = (
        expr(
            f"sum(if(shiftright(tree, 3) = {word_idx}, shiftleft(1L, 8 * (tree & 7)), 0L))"
        )
        for word_idx in range(math.ceil(n_trees / 8))
    )
    by_row = DataFrame(sampled_jdf, spark).toDF("tree", "row").groupBy("row")
    return by_row.agg(array(*packed_counts).alias("counts"))


def get_tree_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return tree IDs in Scala map key order, in which new nodes are queued for feature subsets."""
    scala = spark._jvm.scala.collection
    tree_map = scala.mutable.HashMap()
    for tree_id in set(tree_ids):
        tree_map.update(tree_id, 0)
    keys = getattr(scala.immutable.Map, "from")(tree_map).keysIterator()
    return [int(tree_id) for tree_id in keys.mkString(" ").split()]


def _next_bits(states: np.ndarray, n_bits: int) -> np.ndarray:
    """Advance the xorshift states in place and return the low `n_bits` of each."""
    states ^= states << 21
    states ^= states >> 35
    states ^= states << 4
    return states.view(np.int64) & ((1 << n_bits) - 1)


class FeatureSubsetSampler:
    """A queue of reservoir-sampled feature subsets, one for each node to split."""

    def __init__(self, spark: SparkSession, n_slots: int, n_trees: int, seed: int):
        self._n_slots = n_slots
        self._n_drawn = math.ceil(math.sqrt(n_slots)) if n_trees > 1 else n_slots
        self._seeds = spark._jvm.java.util.Random(seed)
        self._as_text = spark._jvm.java.util.Arrays.toString
        xorshift = getattr(spark._jvm.org.apache.spark.util.random, "XORShiftRandom$")
        self._first_state = getattr(xorshift, "MODULE$").hashSeed
        self._waiting: list[int] = []

    def peek(self, count: int) -> np.ndarray:
        """Return the next `count` subsets, one per row, without removing them from the queue."""
        seeds = self._seeds.longs(max(0, count - len(self._waiting))).toArray()
        self._waiting.extend(map(self._first_state, json.loads(self._as_text(seeds))))
        states = np.array(self._waiting[:count], np.int64).view(np.uint64)
        subsets = np.tile(np.arange(self._n_drawn, dtype=np.int32), (count, 1))
        for slot in range(self._n_drawn, self._n_slots):
            uniform = (
                (_next_bits(states, 26) << 27) + _next_bits(states, 27)
            ) * 2.0**-53
            positions = uniform * (slot + 1)
            (update_idx,) = (positions < self._n_drawn).nonzero()
            subsets[update_idx, positions[update_idx].astype(int)] = slot
        return subsets

    def discard(self, count: int) -> None:
        """Remove up to `count` previously peeked subsets from the queue."""
        del self._waiting[:count]
