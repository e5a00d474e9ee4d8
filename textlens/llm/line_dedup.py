"""Remove exact and near-duplicate lines across a corpus.

A word edit only changes the few n-grams that overlap it. A line with too many unique n-grams
therefore has no near-duplicate, and two similar lines must share one of their rarest n-grams
(prefix filtering, Chaudhuri et al., 2006). Bucketing lines by those n-grams gives candidate pairs
with no false negatives. Pairs are verified by word-level edit similarity, and the first occurrence
in each connected component is kept.

All steps are DataFrame operations. Those that produce a row per n-gram, bucket or pair run in
multiple passes, each on one batch of the corpus, regardless of how many lines are similar.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    array_union,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    ifnull,
    least,
    levenshtein,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from textlens.llm.common.documents import (
    evaluate_once,
    key_documents,
    merge_result_columns,
)
from textlens.llm.common.graph import (
    connected_components,
    link_buckets,
    with_both_sides,
)
from textlens.llm.common.workspace import CheckpointWorkspace, store
from textlens.llm.line_forms import (
    SYMBOL_BITS,
    SYMBOL_BYTES,
    WORD_CHARACTERS,
    distinct_normalized_lines,
    to_symbol_string,
)
from textlens.plans.partitioning import broadcast_if_small, core_count

# Trigrams rarely match by chance. Bigrams better distinguish lines that quote the same passage.
SCREEN_WIDTH, BUCKET_WIDTH = 3, 2
# Each pass processes a fraction of the corpus, with a minimum size to avoid tiny batches.
PASSES_PER_CORPUS = 4
MIN_WORDS_PER_PASS = 1_000_000
# Target size in bytes of the candidate lines' words in each linking task.
BLOCK_BYTES = 4 * 1024 * 1024
MASKS = ("mask0", "mask1", "mask2", "mask3")
MASK_BITS = 64 * len(MASKS)


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold for treating two lines as duplicates.

    Attributes:
        min_similarity: Minimum value of 1 - word edit distance / word count of the longer line.
    """

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def allowed_edits(self, max_length: Column) -> Column:
        """Return the maximum word edit distance for a match, given the longer line's length."""
        return (max_length - ceil(max_length * self.min_similarity - 5e-7)).cast("int")

    def gram_width(self, wanted: int) -> int:
        """Return the largest n, up to `wanted`, for which similar lines must share an n-gram."""
        return max(
            n for n in range(1, wanted + 1) if n * (1 - self.min_similarity) <= 1
        )

    def max_lost_grams(self, n_words: Column, width: int) -> Column:
        """Return the maximum number of a line's n-grams that can be missing from a similar line.

        An edit changes at most `width` n-grams. A longer line allows more edits, but each extra
        word is an insertion, which changes one n-gram fewer. For widths returned by `gram_width`,
        this offsets the additional edits.
        """
        return floor(n_words * (width * (1 - self.min_similarity)) + 1e-5)


@dataclass(frozen=True)
class _PassPlanner:
    """Splits work into passes sized relative to the corpus word count."""

    corpus_words: int
    workspace: CheckpointWorkspace

    def count(self, n_words: int, corpus_passes: int = PASSES_PER_CORPUS) -> int:
        """Return the number of passes for `n_words` if the full corpus takes `corpus_passes`."""
        return max(
            1,
            math.ceil(
                n_words / max(self.corpus_words / corpus_passes, MIN_WORDS_PER_PASS)
            ),
        )

    def run(
        self,
        count: int,
        df: DataFrame,
        key: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Split `df` by hash of `key`, transform and checkpoint each batch, and union them."""
        batches = (df.filter(pmod(xxhash64(key), count) == i) for i in range(count))
        return reduce(
            DataFrame.union,
            (self.workspace.store(transform(batch)) for batch in batches),
        )


def _word_count(lines: DataFrame) -> int:
    return lines.agg(F.sum("n_words")).first()[0] or 0


def _explode_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Return one row per n-gram of `width` words, zero-padding both ends of each line."""
    padding = array_repeat(lit(0), width - 1)
    last_words = posexplode(concat("words", padding)).alias("end", "last")
    ngram = col("last").cast("long")
    for offset in range(1, width):
        symbol = zeroifnull(get("words", col("end") - offset)).cast("long")
        ngram = ngram.bitwiseOR(shiftleft(symbol, SYMBOL_BITS * offset))
    return lines.select("*", last_words).select("node", ngram.alias("gram"))


def _filter_by_shared_ngrams(
    lines: DataFrame, n_words: int, rule: LineSimilarity, passes: _PassPlanner
) -> DataFrame:
    """Keep lines that share enough n-grams with other lines to possibly have a near-duplicate."""
    width = rule.gram_width(SCREEN_WIDTH)

    def count_unique(ngrams: DataFrame) -> DataFrame:
        counts = ngrams.groupBy("gram").agg(
            F.count("*").alias("uses"), F.min("node").alias("node")
        )
        # Repartition first: a task sees each line about once, so map-side aggregation won't help.
        return (
            counts.filter("uses = 1")
            .select("node")
            .repartition("node")
            .groupBy("node")
            .count()
        )

    with CheckpointWorkspace(lines.sparkSession) as temp_workspace:
        temp_passes = replace(passes, workspace=temp_workspace)
        unique_counts = temp_passes.run(
            passes.count(n_words), _explode_ngrams(lines, width), "gram", count_unique
        )
        unique_counts = unique_counts.groupBy("node").agg(
            F.sum("count").alias("n_unique")
        )
        may_match = zeroifnull("n_unique") <= rule.max_lost_grams(col("n_words"), width)
        lines_with_counts = lines.join(unique_counts, "node", "left")
        return passes.workspace.store(
            lines_with_counts.filter(may_match).drop("n_unique")
        )


def _find_candidate_lines(
    lines: DataFrame, rule: LineSimilarity, passes: _PassPlanner
) -> tuple[DataFrame, int]:
    """Return the near-duplicate candidates and their total word count.

    N-grams shared only with pruned lines become unique, so filtering again prunes more lines.
    Filtering repeats while it at least halves the word count and could save a downstream pass.
    """
    previous_words = passes.corpus_words
    lines = lines.filter(rule.allowed_edits(col("n_words") + 1) > 0).drop("first")
    while True:
        lines = _filter_by_shared_ngrams(lines, previous_words, rule, passes)
        remaining_words = _word_count(lines)
        if 2 * remaining_words > previous_words or passes.count(remaining_words) == 1:
            return lines, remaining_words
        previous_words = remaining_words


def _run_lengths(sorted_values: Column) -> Column:
    """Count the occurrences of each distinct value in a sorted array."""
    positions = sequence(lit(1), size(sorted_values))
    run_ends = F.filter(
        positions,
        lambda i: ~get(sorted_values, i).eqNullSafe(get(sorted_values, i - 1)),
    )
    return evaluate_once(
        run_ends,
        lambda ends: F.transform(
            ends, lambda end, i: end - zeroifnull(get(ends, i - 1))
        ),
    )


def _word_multiset(words: Column) -> Column:
    """Encode a line's words as a multiset, with a distinct id for each occurrence of a word."""

    def encode_occurrences(word: Column, count: Column) -> Column:
        base = shiftleft(word.cast("long"), 32)
        return sequence(base + 1, base + count)

    def encode_words(sorted_words: Column) -> Column:
        return flatten(
            zip_with(
                array_distinct(sorted_words),
                _run_lengths(sorted_words),
                encode_occurrences,
            )
        )

    return evaluate_once(sort_array(words), encode_words)


def _line_signature(words: Column, rule: LineSimilarity) -> Column:
    """Build a signature of a line's length and the `MASKS` bitmasks, where each word sets one bit.

    If another line lacks a bit, it lacks every word mapped to that bit. `spare_bits` is the
    maximum number of bits a similar line can lack, which is low for repetitive lines.
    """

    def build_mask(bits: Column, mask_index: int) -> Column:
        def set_bit(acc: Column, bit: Column) -> Column:
            return acc.bitwiseOR(call_function("shiftleft", expr("1L"), bit % 64))

        mask_bits = F.filter(bits, lambda bit: shiftright(bit, 6) == mask_index)
        return aggregate(mask_bits, expr("0L"), set_bit)

    def consume_edits(acc: Column, count: Column) -> Column:
        edits = acc["edits"] - count
        return struct(
            edits.alias("edits"), (acc["n"] + (edits >= 0).cast("int")).alias("n")
        )

    def build_signature(bits: Column) -> Column:
        initial = struct(
            rule.allowed_edits(size(bits)).alias("edits"), lit(0).alias("n")
        )
        spare_bits = aggregate(sort_array(_run_lengths(bits)), initial, consume_edits)[
            "n"
        ]
        masks = (build_mask(bits, i).alias(name) for i, name in enumerate(MASKS))
        return struct(
            size(bits).alias("n_words"), spare_bits.alias("spare_bits"), *masks
        )

    return evaluate_once(
        sort_array(F.transform(words, lambda word: word % MASK_BITS)), build_signature
    )


def _find_shared_ngrams(lines: DataFrame, rule: LineSimilarity) -> DataFrame:
    """Give each `gram` found in multiple lines a unique `bucket` id, lower for rarer n-grams."""
    width = rule.gram_width(BUCKET_WIDTH)
    frequency = least(F.count("*"), lit((1 << (63 - SYMBOL_BITS * width)) - 1))
    bucket = (
        shiftleft(frequency, SYMBOL_BITS * width).bitwiseOR(col("gram")).alias("bucket")
    )
    is_shared = (F.min("node") < F.max("node")).alias("is_shared")
    ngrams = _explode_ngrams(lines, width).groupBy("gram").agg(bucket, is_shared)
    return ngrams.filter("is_shared").drop("is_shared")


def _rarest_grams(
    lines: DataFrame, shared_ngrams: DataFrame, rule: LineSimilarity
) -> DataFrame:
    """Select each line's `max_lost_grams` + 1 rarest n-grams as `buckets`, omitting unique ones.

    N-grams are ranked globally, so the rarest one that two similar lines share is in both prefixes.
    Repeated n-grams count once per occurrence, since a line without the n-gram lacks all of them.
    """
    width = rule.gram_width(BUCKET_WIDTH)
    length = col("n_words")
    ranked = (
        _explode_ngrams(lines, width)
        .join(shared_ngrams, "gram")
        .drop("gram")
        .repartition("node")
    )
    ranked = ranked.groupBy("node").agg(
        sort_array(collect_list("bucket")).alias("ranked")
    )
    n_unique = length + (width - 1) - size("ranked")
    prefix_length = (rule.max_lost_grams(length, width) + 1 - n_unique).cast("int")
    buckets = array_distinct(F.slice("ranked", 1, prefix_length)).alias("buckets")
    candidates = lines.join(ranked, "node").filter(prefix_length > 0)
    return candidates.select(
        "node", buckets, _line_signature(col("words"), rule).alias("traits")
    )


def _passes_signature_filter(one: Column, other: Column, max_edits: Column) -> Column:
    """Check a lower bound on edit distance computed from two `_line_signature` structs.

    Turning `one` into `other` takes an edit for each word only `one` has, plus any length increase.
    """
    missing_bits = sum(
        bit_count(one[name].bitwiseAND(bitwise_not(other[name]))) for name in MASKS
    )
    min_insertions = greatest(other["n_words"] - one["n_words"], lit(0))
    return missing_bits <= least(max_edits - min_insertions, one["spare_bits"])


def _shares_enough_words(one: Column, other: Column, rule: LineSimilarity) -> Column:
    """Check the `_passes_signature_filter` bound on `_word_multiset`s, without bit collisions."""
    max_length = greatest(size(one), size(other))
    return size(array_except(one, other)) + max_length - size(
        one
    ) <= rule.allowed_edits(max_length)


def _is_similar(left: Column, right: Column, rule: LineSimilarity) -> Column:
    """Check the edit distance, first trying a much cheaper upper bound summed over short chunks."""
    max_length = greatest(F.length(left), F.length(right))
    max_edits = rule.allowed_edits(max_length)
    chunk_size = ceil(sqrt(max_length)).cast("int")
    upper_bound = aggregate(
        sequence(lit(1), max_length, chunk_size),
        lit(0),
        lambda acc, i: acc
        + levenshtein(left.substr(i, chunk_size), right.substr(i, chunk_size)),
    )
    return (upper_bound <= max_edits) | (
        call_function("levenshtein", left, right, max_edits) >= 0
    )


def _positions_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("first.key").agg(
        collect_list("first.position").alias("positions")
    )


def _select_lines(lines: Column, positions: Column | str) -> Column:
    return evaluate_once(
        lines, lambda values: F.transform(positions, lambda i: values[i])
    )


def _cluster_lines(
    lines: DataFrame, rule: LineSimilarity, workspace: CheckpointWorkspace
) -> DataFrame:
    passes = _PassPlanner(_word_count(lines), workspace)
    candidates, n_words = _find_candidate_lines(lines, rule, passes)
    n_passes = passes.count(n_words)
    n_tasks = max(core_count(workspace.spark), SYMBOL_BYTES * n_words // BLOCK_BYTES)
    shared_ngrams = workspace.store(_find_shared_ngrams(candidates, rule))

    def with_multisets(nodes: DataFrame) -> DataFrame:
        return nodes.join(candidates, "node").withColumn(
            "details", _word_multiset(col("words"))
        )

    multiset_filter = with_multisets, partial(_shares_enough_words, rule=rule)

    def verify_pairs(pairs: DataFrame, passes: _PassPlanner) -> DataFrame:
        pair_counts = (
            pairs.select(explode(array("high", "low")).alias("node"))
            .groupBy("node")
            .count()
        )
        paired_lines = candidates.join(pair_counts, "node").withColumn(
            "words", to_symbol_string("words")
        )
        paired_lines = paired_lines.select(
            "node", "words", expr("n_words * count AS n_words")
        )
        is_similar = _is_similar(col("left"), col("right"), rule)
        with CheckpointWorkspace(workspace.spark, n_tasks) as temp_workspace:
            texts = temp_workspace.store(paired_lines)

            def filter_similar_pairs(batch: DataFrame) -> DataFrame:
                text_pairs = with_both_sides(batch, texts.drop("n_words"))
                return text_pairs.filter(is_similar).select("high", "low")

            return passes.run(
                passes.count(_word_count(texts), 1), pairs, "high", filter_similar_pairs
            )

    def may_match(one: Column, other: Column) -> Column:
        max_edits = rule.allowed_edits(greatest(one["n_words"], other["n_words"]))
        return _passes_signature_filter(
            one, other, max_edits
        ) & _passes_signature_filter(other, one, max_edits)

    def cluster_batch(batch: DataFrame) -> DataFrame:
        with CheckpointWorkspace(workspace.spark, n_tasks) as temp_workspace:
            verify_batch = partial(
                verify_pairs, passes=replace(passes, workspace=temp_workspace)
            )
            return workspace.store(
                link_buckets(
                    batch,
                    may_match,
                    verify_batch,
                    temp_workspace,
                    None,
                    multiset_filter,
                )
            )

    def assign_buckets(batch: DataFrame) -> DataFrame:
        return _rarest_grams(batch, shared_ngrams, rule)

    # Ranking reads a frequency alongside every word, so halve the batch size.
    bucketed = passes.run(passes.count(2 * n_words), candidates, "node", assign_buckets)
    members = bucketed.select("node", explode("buckets").alias("bucket"), "traits")
    if n_passes == 1:
        return cluster_batch(members)
    edges = passes.run(n_passes, members, "bucket", cluster_batch).toDF("high", "low")
    return connected_components(edges, workspace).toDF("node", "component")


def dedup_lines(docs: DataFrame, rule: LineSimilarity = LineSimilarity()) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by `doc_id`, then position.

    Lines are split on `\\n`. Lines without a letter or digit are always kept, and kept lines are
    not modified. Exact duplicates are detected by a 64-bit hash of the normalized line.

    Returns:
        All input rows and columns, with the deduplicated `text`, `n_lines` and `n_removed_lines`.
        A null text stays null and has no lines; a text with all lines removed becomes empty. Rows
        with a null id sort last, and rows with the same id and text keep the same lines.
    """
    keyed_docs = key_documents(docs)
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        lines = workspace.store(distinct_normalized_lines(keyed_docs))
        components = broadcast_if_small(_cluster_lines(lines, rule, workspace))
        groups = lines.join(components, "node", "left").groupBy(
            coalesce("component", "node")
        )
        first_positions = store(
            _positions_by_document(groups.agg(F.min("first").alias("first")))
        )

    non_word_positions = F.transform(
        "lines", lambda line, i: when(~line.rlike(f"[{WORD_CHARACTERS}]"), i)
    )
    kept_positions = sort_array(
        array_union(array_compact(non_word_positions), ifnull("positions", array()))
    )
    n_lines = zeroifnull(array_size("lines")).cast("long")
    split_docs = keyed_docs.join(first_positions, "key", "left").withColumn(
        "lines", split("text", "\n")
    )
    return merge_result_columns(
        split_docs.withColumn("kept", kept_positions),
        {
            "text": array_join(_select_lines(col("lines"), "kept"), "\n"),
            "n_lines": n_lines,
            "n_removed_lines": n_lines - zeroifnull(array_size("kept")),
        },
    )
