"""Find near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a small
set of half keys, and every pair of them forms a table key (Andoni and Indyk, 2006). 28 half keys of
3 minhashes give 378 tables from 84 minhashes instead of 2,268. Candidate pairs are verified against
the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from textlens.llm.common.arrays import GOLDEN_GAMMA, mix64, unique_per_row, row_sums
from textlens.llm.common.documents import (
    doc_id_from_key,
    key_documents,
    map_texts,
    merge_result_columns,
)
from textlens.llm.common.graph import WIDE_ROW, link_buckets, with_both_sides
from textlens.llm.common.texts import (
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
    to_list_array,
)
from textlens.llm.common.workspace import CheckpointWorkspace, store
from textlens.plans.partitioning import broadcast_if_small

SET_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# The 64-bit words of a parity sketch, in which each shingle flips one bit.
PARITY_COLUMNS = [f"parity{i}" for i in range(8)]
SIGNATURE_FIELDS = (
    "n_shingles long, digest_high long, digest_low long, halves array<long>"
)


@dataclass(frozen=True)
class TensoredMinHash:
    """Shingling and hashing parameters for MinHash LSH.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        threshold: Minimum Jaccard similarity for two documents to be near-duplicates.
        n_halves: Number of half keys per document.
        hashes_per_half: Number of minhashes per half key.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    n_halves: int = 28
    hashes_per_half: int = 3

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two documents share no LSH bucket (5e-6 at the defaults)."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** (self.n_halves - 1) * (
            1 + (self.n_halves - 1) * p_match
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and their row offsets."""
        return unique_per_row(
            *TokenizedTexts.split(texts, NON_WHITESPACE_PATTERN).shingles(
                self.shingle_words
            )
        )

    def sign(self, texts: pa.Array) -> tuple:
        """Compute `SIGNATURE_FIELDS` per text. Equal shingle sets have equal 128-bit digests."""
        shingles, offsets = self.shingle_sets(texts)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        shingles32 = shingles.astype(np.uint32)
        seeds = np.arange(1, self.n_halves * self.hashes_per_half + 1, dtype=np.uint64)
        multipliers = (mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1).reshape(
            self.n_halves, -1
        )

        halves = np.zeros((len(texts), self.n_halves), np.uint64)
        for i, half_multipliers in enumerate(multipliers):
            half = np.full(len(starts), i, np.uint64)
            for multiplier in half_multipliers:
                half = mix64(
                    half * GOLDEN_GAMMA
                    + np.minimum.reduceat(shingles32 * multiplier, starts)
                )
            halves[non_empty, i] = half
        return (
            np.diff(offsets),
            row_sums(shingles, offsets).view(np.int64),
            row_sums(mix64(shingles), offsets).view(np.int64),
            to_list_array(
                halves.view(np.int64).ravel(), self.n_halves * np.arange(len(offsets))
            ),
        )

    def reaches_threshold(
        self, n_common: Column, n_left: Column, n_right: Column
    ) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        threshold = Fraction(str(self.threshold))
        n_common = n_common.cast("long")
        return threshold.denominator * n_common >= threshold.numerator * (
            n_left + n_right - n_common
        )


def _find_candidate_sets(sets: DataFrame, workspace: CheckpointWorkspace) -> DataFrame:
    """Return sets with at least two shared half keys, the minimum needed to share an LSH bucket."""
    halves = sets.select("node", explode("halves").alias("half"))
    shared_halves = workspace.store(
        halves.groupBy("half").count().filter("count > 1").select("half")
    )
    return workspace.store(
        halves.join(broadcast_if_small(shared_halves), "half", "left_semi")
        .groupBy("node")
        .agg(sort_array(collect_list("half")).alias("halves"))
        .filter(size("halves") > 1)
        .join(sets.select("node", "key", "n_shingles"), "node")
    )


def _build_shingle_sets(
    keyed_docs: DataFrame, candidates: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    def hash_shingles(texts: pa.Array) -> tuple:
        shingles, offsets = scheme.shingle_sets(texts)
        return (to_list_array(shingles.view(np.int64), offsets),)

    candidate_keys = broadcast_if_small(candidates.select("key", "node"), WIDE_ROW)
    texts = (
        keyed_docs.join(candidate_keys, "key")
        .groupBy("node")
        .agg(first("text").alias("text"))
    )
    shingles = map_texts(hash_shingles, "hashes array<long>")["hashes"]
    return texts.select("node", shingles.alias("shingles"))


def _shared_shingle_stats(shingle_sets: DataFrame) -> DataFrame:
    """Compute each set's `size`, and the count (`n_shared`) and parities of its shared shingles.

    Subtracting a set's unique shingles from its totals avoids a join on high-frequency shingles.
    """
    shingles = shingle_sets.select("node", explode("shingles").alias("shingle"))
    unique_shingles = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("n_sets")
    )
    unique_shingles = unique_shingles.filter("n_sets = 1").select(
        "node", "shingle", lit(-1).alias("sign")
    )
    word_index = pmod(shiftright("shingle", 6), len(PARITY_COLUMNS))
    bit_expr = "1L << int(shingle & 63)"
    parities = (
        bit_xor(when(word_index == i, expr(bit_expr)).otherwise(0)).alias(name)
        for i, name in enumerate(PARITY_COLUMNS)
    )
    return (
        unique_shingles.union(shingles.withColumn("sign", lit(1)))
        .groupBy("node")
        .agg(
            expr("count_if(sign > 0) AS size"),
            F.sum("sign").alias("n_shared"),
            *parities,
        )
    )


def _assign_lsh_buckets(
    candidates: DataFrame, shingle_sets: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    """Return each candidate's LSH table keys as `buckets`, with its `_shared_shingle_stats`.

    Documents that share only boilerplate collide in large buckets. They have too many unique
    shingles to reach the threshold, so they are filtered out before pairwise comparison.
    """
    halves = col("halves")
    n_shared = col("n_shared")
    bucket_keys = transform(
        halves,
        lambda half, i: transform(
            F.slice(halves, 1, i), lambda other: xxhash64(half, other)
        ),
    )
    return (
        _shared_shingle_stats(shingle_sets)
        .filter(scheme.reaches_threshold(n_shared, col("size"), n_shared))
        .join(candidates.select("node", "halves"), "node")
        .withColumn("buckets", flatten(bucket_keys))
    )


def _cluster_sets(
    keyed_docs: DataFrame,
    sets: DataFrame,
    scheme: TensoredMinHash,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    candidates = _find_candidate_sets(sets, workspace)
    shingle_sets = workspace.store(_build_shingle_sets(keyed_docs, candidates, scheme))

    def may_match(left: Column, right: Column) -> Column:
        max_overlap = least(left["n_shared"], right["n_shared"])
        return scheme.reaches_threshold(max_overlap, left["size"], right["size"])

    def passes_sketch_filter(left: Column, right: Column) -> Column:
        """Check the parity sketch bound, accepting a pair only in its first shared bucket or a pool.

        Each bit that differs between two sketches implies a shingle found in only one of the sets.
        """
        hamming_distance = sum(
            bit_count(left[name].bitwiseXOR(right[name])) for name in PARITY_COLUMNS
        )
        max_overlap = shiftright(
            left["n_shared"] + right["n_shared"] - hamming_distance, 1
        )
        common_halves = array_intersect(left["halves"], right["halves"])
        is_first_bucket = col("bucket") == xxhash64(
            get(common_halves, 1), get(common_halves, 0)
        )
        return (
            may_match(left, right)
            & scheme.reaches_threshold(max_overlap, left["size"], right["size"])
            & when(col("pooled"), size(common_halves) > 1).otherwise(is_first_bucket)
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        n_common = size(array_intersect("left", "right"))
        is_similar = scheme.reaches_threshold(n_common, size("left"), size("right"))
        return (
            with_both_sides(pairs, shingle_sets)
            .filter(is_similar)
            .select("high", "low")
        )

    nodes = workspace.store(_assign_lsh_buckets(candidates, shingle_sets, scheme))
    counts = struct("size", "n_shared").alias("traits")
    members = nodes.select(explode("buckets").alias("bucket"), "node", counts)
    sketch = struct("size", "n_shared", "halves", *PARITY_COLUMNS).alias("traits")
    sketch_filter = nodes.select("node", sketch), passes_sketch_filter
    return link_buckets(members, may_match, verify_pairs, workspace, sketch_filter)


def _find_group_representatives(
    keyed_docs: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with the minimum key of its group as `head`."""
    with CheckpointWorkspace(keyed_docs.sparkSession) as workspace:
        signatures = keyed_docs.select(
            "key", map_texts(scheme.sign, SIGNATURE_FIELDS).alias("signature")
        )
        signatures = workspace.store(signatures.select("key", "signature.*"))
        sets = workspace.store(
            signatures.filter("n_shingles > 0")
            .groupBy(*SET_DIGEST_COLUMNS, "n_shingles")
            .agg(F.min("key").alias("key"), first("halves").alias("halves"))
            .withColumn("node", monotonically_increasing_id())
        )
        components = broadcast_if_small(
            _cluster_sets(keyed_docs, sets, scheme, workspace)
        )
        clustered_sets = sets.join(components, "node", "left").select(
            *SET_DIGEST_COLUMNS, "key", coalesce("component", "node").alias("component")
        )
        representatives = workspace.store(
            clustered_sets.groupBy("component").agg(F.min("key").alias("head"))
        )
        set_representatives = clustered_sets.join(representatives, "component").select(
            *SET_DIGEST_COLUMNS, "head"
        )
        return store(
            signatures.join(set_representatives, SET_DIGEST_COLUMNS, "left").select(
                "key", "n_shingles", coalesce("head", "key").alias("head")
            )
        )


def near_duplicate_groups(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Group documents into connected components of similar shingle sets.

    Text is split on ASCII whitespace and A-Z is lowercased. A null, empty or blank text has no
    shingles and matches no other document.

    Returns:
        One row per input row with `doc_id`, `n_shingles`, `component_id` (the group's minimum id)
        and `kept` (whether the two ids are equal). `component_id` is null if every id in the
        group is null.
    """
    doc_id = doc_id_from_key("key")
    component_id = doc_id_from_key("head")
    return _find_group_representatives(key_documents(docs), scheme).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep one unmodified row with the minimum id from each of the `near_duplicate_groups`."""
    keyed_docs = key_documents(docs)
    representatives = (
        _find_group_representatives(keyed_docs, scheme)
        .filter("key = head")
        .select("key")
    )
    unique_docs = keyed_docs.groupBy("key").agg(first("row").alias("row"))
    return merge_result_columns(
        unique_docs.join(representatives.distinct(), "key", "left_semi"), {}
    )
