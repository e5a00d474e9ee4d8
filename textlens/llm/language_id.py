"""Identify languages using prediction by partial matching (PPM, escape method C, with exclusion).

Each language has a tree of byte contexts and their next-byte counts. A byte is encoded in the
longest known context, escaping to shorter contexts until one contains it. Counts are frozen after
training, and the predicted language is the one whose tree encodes the text in the fewest bits.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    percentile,
    pmod,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from textlens.llm.common.arrays import (
    run_start_mask,
    search_sorted,
    offsets_to_row_indices,
    row_sums,
)
from textlens.llm.common.blocks import release_memory
from textlens.llm.common.documents import key_documents, map_texts, merge_result_columns
from textlens.llm.common.texts import (
    byte_lengths,
    bytes_and_offsets,
    sliding_uint64_view,
    slice_by_size,
)
from textlens.llm.common.workspace import CheckpointWorkspace, store
from textlens.plans.partitioning import broadcast_if_small, run_in_parallel

UNDETERMINED = "und"
# Padding for the context of a text's first bytes. This value never occurs in UTF-8.
TEXT_START = 0xFF
MAX_ORDER = 6
SLICE_BYTES = 2 * 1024 * 1024
GRAMS_PER_FLUSH = 1_000_000
RAW_BITS_PER_BYTE = 8.0
# A text is an outlier above this multiple of its language's baseline bits per byte. The spare bits
# allow for a rare word or number, which would otherwise dominate the rate of a short text.
USUAL_BITS_FACTOR, SPARE_BITS = 2, 32
ENTRY_COLUMNS = ("length", "gram", "count")
VERDICT_FIELDS = "lang_pred string, score double, bits_per_byte double"


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte with its `order` preceding bytes as a big-endian int, plus text offsets."""
    data, offsets = bytes_and_offsets(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    ngrams = sliding_uint64_view(padded)[: len(data)].view(">i8").astype(np.int64)
    ngrams &= (1 << 8 * (order + 1)) - 1
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] |= sum(
            TEXT_START << 8 * lag for lag in range(position + 1, order + 1)
        )
    return ngrams, offsets


@dataclass(frozen=True)
class TreeLevel:
    """All contexts of one length, and the n-grams they form with their successor bytes.

    `excluded` is the total count of a context's successors in the next shorter context, where they
    are excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_followers: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Frozen PPM statistics for one language, ordered from the empty context to the longest."""

    levels: tuple[TreeLevel, ...]

    @classmethod
    def from_counts(
        cls, lengths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ) -> ContextTree:
        """Build a tree from n-grams sorted by context length and then by value."""
        levels: list[TreeLevel] = []
        for length in range(lengths.max() + 1):
            level_ngrams = ngrams[lengths == length]
            level_counts = counts[lengths == length]
            offsets = np.append(
                np.flatnonzero(run_start_mask(level_ngrams >> 8)), len(level_ngrams)
            )
            suffix_counts = np.zeros_like(level_counts)
            if levels:
                parent = levels[-1]
                suffix_counts = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(level_ngrams, length))
                ]
            totals = row_sums(level_counts, offsets)
            excluded = row_sums(suffix_counts, offsets)
            contexts = level_ngrams[offsets[:-1]] >> 8
            levels.append(
                TreeLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    np.diff(offsets),
                    excluded,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded_counts = np.zeros(len(ngrams), np.int64)
        pending = np.ones(len(ngrams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            has_context, context_idx = search_sorted(
                level.contexts, _last_bytes(ngrams[rows] >> 8, length)
            )
            rows = rows[has_context]
            has_ngram, ngram_idx = search_sorted(
                level.grams, _last_bytes(ngrams[rows], length + 1)
            )
            weights = level.n_followers[context_idx]
            denominators = level.totals[context_idx] - excluded_counts[rows] + weights
            weights[has_ngram] = level.counts[ngram_idx]
            probs[rows] *= weights / denominators
            excluded_counts[rows] = level.excluded[context_idx]
            pending[rows[has_ngram]] = False
        probs[pending] /= max(256 - len(self.levels[0].grams), 1)
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one context tree per language, in alphabetical order.

    If the model is too large for memory, `entries` is a materialized table of all counts, used to
    score documents. `trees`, and therefore this class's methods, then cover only frequent contexts.
    """

    order: int
    trees: dict[str, ContextTree]
    entries: DataFrame | None = None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths in bits per text and tree, scoring distinct n-grams once."""
        ngrams, offsets = byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            lengths[:, column] = row_sums(
                tree.code_lengths(unique_ngrams)[indices], offsets
            )
        return lengths

    def classify(self, texts: pa.Array) -> tuple:
        """Predict the language of each text, returning the columns in `VERDICT_FIELDS`."""
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        lengths = self.code_lengths(texts)
        min_bits = lengths.min(axis=1)
        best_languages = np.array(list(self.trees), object)[lengths.argmin(axis=1)]
        return (
            np.where(has_letter, best_languages, UNDETERMINED),
            has_letter / np.exp2(min_bits[:, None] - lengths).sum(axis=1),
            pa.array(min_bits / np.maximum(byte_lengths(texts), 1), mask=~has_letter),
        )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's highest-order n-grams by language, flushing to bound memory use."""

    def flush() -> list[pa.RecordBatch]:
        groups = pa.concat_tables(buffer).group_by(["lang", "gram"], use_threads=False)
        buffer.clear()
        sums = groups.aggregate([("count", "sum")]).select(
            ["lang", "gram", "count_sum"]
        )
        return sums.rename_columns(["lang", "gram", "count"]).to_batches()

    buffer: list[pa.Table] = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_size(byte_lengths(texts), SLICE_BYTES):
                ngrams, counts = pc.value_counts(
                    byte_ngrams(texts[chunk], order)[0]
                ).flatten()
                labels = pa.repeat(language, len(ngrams))
                buffer.append(
                    pa.table({"lang": labels, "gram": ngrams, "count": counts})
                )
                if sum(map(len, buffer)) > GRAMS_PER_FLUSH:
                    yield from flush()
    if buffer:
        yield from flush()


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie from 0 to {MAX_ORDER}, not {order}")
    labelled_docs = docs.select("lang", "text").dropna()
    return labelled_docs.mapInArrow(
        partial(_count_partition_ngrams, order=order),
        "lang string, gram long, count long",
    )


def _build_tree_entries(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Aggregate n-gram counts up to `order`, adding `tier`, the floored log2 context count."""
    suffix = expr("gram & ((1L << 8 * (length + 1)) - 1)")
    context_window = Window.partitionBy("lang", "length", shiftright("gram", 8))
    tier = floor(log2(F.sum("count").over(context_window)))
    return (
        ngram_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("length", explode(sequence(lit(0), lit(order))))
        .groupBy("lang", "length", suffix.alias("gram"))
        .agg(F.sum("count").alias("count"))
        .withColumn("tier", when(col("length") > 0, tier).otherwise(64))
    )


def _build_context_tree(entries: pa.Table) -> ContextTree:
    entries = entries.sort_by([("length", "ascending"), ("gram", "ascending")])
    return ContextTree.from_counts(
        *(entries[name].to_numpy() for name in ENTRY_COLUMNS)
    )


def train_identifier(
    docs: DataFrame, order: int = 3, max_entries: int = 2_000_000
) -> LanguageIdentifier:
    """Train a language identifier on rows with non-null `lang` and `text`, including duplicates.

    Args:
        docs: Training documents. If empty, the identifier has no languages.
        order: Maximum context length, in bytes.
        max_entries: Maximum number of tree entries held in memory. A larger model is materialized
            in full and joined to the documents, which is slower but gives the same code lengths.

    Raises:
        ValueError: If `order` is out of range, or the empty contexts alone exceed `max_entries`.
    """
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        entries = workspace.store(
            _build_tree_entries(_count_ngrams(docs, order), order)
        )
        return _identifier_of(entries, order, max_entries)


def _identifier_of(
    entries: DataFrame, order: int, max_entries: int
) -> LanguageIdentifier:
    tiers = sorted(entries.groupBy("tier").count().collect())
    stored_entries = (
        store(entries) if sum(size for _, size in tiers) > max_entries else None
    )
    while sum(size for _, size in tiers) > max_entries:
        if len(tiers) == 1:
            raise ValueError(
                f"There are too many languages for {max_entries:,} entries"
            )
        tiers.pop(0)
    frequent_entries = entries.filter(col("tier").isin([tier for tier, _ in tiers]))
    table = frequent_entries.select("lang", *ENTRY_COLUMNS).toArrow()

    languages = sorted(table["lang"].unique().to_pylist())
    trees = {
        lang: _build_context_tree(table.filter(pc.equal(table["lang"], lang)))
        for lang in languages
    }
    return LanguageIdentifier(order, trees, stored_entries)


def _extract_document_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch["text"]), SLICE_BYTES):
            ngrams, offsets = byte_ngrams(batch["text"][chunk], order)
            doc_ngrams = pa.table(
                {
                    "doc": batch["doc"][chunk].take(offsets_to_row_indices(offsets)),
                    "gram": ngrams,
                }
            )
            doc_ngrams = doc_ngrams.group_by(
                ["doc", "gram"], use_threads=False
            ).aggregate([([], "count_all")])
            yield from doc_ngrams.select(["doc", "gram", "count_all"]).to_batches()


def _ngram_code_lengths(ngrams: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Compute the code length (`bits`) of each `gram` per language from the materialized entries.

    All non-empty contexts of an n-gram end in the same byte, so a task needs only the root of one
    tree and the branch for that byte.
    """
    roots = {lang: tree.levels[0] for lang, tree in identifier.trees.items()}

    def score_branch(key: tuple, queries: pa.Table, entries: pa.Table) -> pa.Table:
        root = roots[key[0].as_py()]
        entries = entries.select(ENTRY_COLUMNS)
        root_entries = pa.table(
            [np.zeros_like(root.grams), root.grams, root.counts], schema=entries.schema
        )
        bits = _build_context_tree(
            pa.concat_tables([root_entries, entries])
        ).code_lengths(queries["gram"].to_numpy())
        return pa.table(
            {"lang": queries["lang"], "gram": queries["gram"], "bits": bits}
        )

    branches = identifier.entries.filter("length > 0")
    grouped_queries, grouped_entries = (
        df.withColumn("branch", expr("gram >> 8 & 255")).groupBy("lang", "branch")
        for df in (ngrams.withColumn("lang", explode(lit(list(roots)))), branches)
    )
    scored_ngrams = grouped_queries.cogroup(grouped_entries).applyInArrow(
        score_branch, "lang string, gram long, bits double"
    )
    by_language = sort_array(collect_list(struct("lang", "bits")))
    return scored_ngrams.groupBy("gram").agg(by_language["bits"].alias("bits"))


def _predict_with_join(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    keyed_docs = key_documents(docs).withColumn("doc", xxhash64("key"))
    languages = list(identifier.trees)
    texts = (
        keyed_docs.select("doc", "text")
        .filter(col("text").rlike(r"\pL"))
        .dropDuplicates(["doc"])
    )
    doc_ngrams = texts.mapInArrow(
        partial(_extract_document_ngrams, order=identifier.order),
        "doc long, gram long, count_all long",
    )
    bit_sums = [F.sum(col("count_all") * col("bits")[i]) for i in range(len(languages))]
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        ngram_bits = workspace.store(
            _ngram_code_lengths(doc_ngrams.select("gram").distinct(), identifier)
        )
        scored_ngrams = doc_ngrams.join(
            broadcast_if_small(ngram_bits, len(languages)), "gram"
        )
        lengths = store(
            scored_ngrams.groupBy("doc").agg(array(*bit_sums).alias("lengths"))
        )

    min_bits = array_min("lengths")
    best_language = get(
        lit(languages), array_position("lengths", min_bits).cast("int") - 1
    )
    normalizer = aggregate(
        "lengths", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    return keyed_docs.join(lengths, "doc", "left").select(
        "row",
        coalesce(best_language, lit(UNDETERMINED)).alias("lang_pred"),
        zeroifnull(1 / normalizer).alias("score"),
        (min_bits / greatest(octet_length("text"), lit(1))).alias("bits_per_byte"),
    )


def _predict_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    if identifier.entries is not None:
        return _predict_with_join(docs, identifier)
    prediction = map_texts(identifier.classify, VERDICT_FIELDS, SLICE_BYTES)
    return (
        key_documents(docs)
        .select("row", prediction.alias("verdict"))
        .select("row", "verdict.*")
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each row's language from its full text alone. In-memory models need no shuffle.

    Returns:
        All input rows and columns, plus `lang_pred`, `score` (its posterior under a uniform prior)
        and `bits_per_byte`. Ties are broken alphabetically. If the text is null or has no letters,
        or the model has no languages, these columns are `und`, 0 and null respectively.
    """
    predictions = _predict_languages(docs, identifier)
    return merge_result_columns(
        predictions, {name: col(name) for name in predictions.columns[1:]}
    )


def drop_unidentified(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    max_bits_per_byte: float = RAW_BITS_PER_BYTE,
) -> DataFrame:
    """Drop rows that fail the score or bits-per-byte threshold, leaving the rest unchanged."""
    is_identified = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return merge_result_columns(
        _predict_languages(docs, identifier).filter(is_identified), {}
    )


def _predict_out_of_fold(
    docs: DataFrame, n_folds: int, order: int, max_entries: int
) -> DataFrame:
    """Classify each row with a model trained on the other folds. Duplicate texts share a fold."""
    fold = pmod(xxhash64("text"), n_folds)
    # Prefix each language with its fold ID to count the n-grams of all folds in one pass.
    tagged_docs = docs.select(
        concat(fold.cast("string"), lit(":"), "lang").alias("lang"), "text"
    )
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        counts = _count_ngrams(tagged_docs, order).groupBy("lang", "gram")
        counts = workspace.store(counts.agg(F.sum("count").alias("count")))

        def build_training_entries(fold_id: int) -> DataFrame:
            tag = split("lang", ":", 2)
            training_counts = counts.filter(tag[0] != str(fold_id)).withColumn(
                "lang", tag[1]
            )
            return workspace.store(_build_tree_entries(training_counts, order))

        # Aggregate the folds in parallel, but hold only one model in memory at a time.
        predictions = []
        for fold_id, entries in run_in_parallel(
            docs.sparkSession, build_training_entries, range(n_folds)
        ).items():
            held_out_docs = docs.filter(fold == fold_id)
            predictions.append(
                _predict_languages(
                    held_out_docs, _identifier_of(entries, order, max_entries)
                )
            )
            # A UDF has a reference cycle that keeps its model alive until garbage collection runs.
            gc.collect()
            release_memory()
    return reduce(DataFrame.union, predictions)


def drop_language_outliers(
    docs: DataFrame,
    min_score: float = 0.5,
    n_folds: int = 5,
    order: int = 3,
    max_entries: int = 2_000_000,
) -> DataFrame:
    """Drop rows that fit no language learned from the `lang` and `text` of other rows.

    Predictions are out-of-fold, so a language must occur in more than one fold. Its baseline bits
    per byte is the upper quartile over its distinct, correctly classified texts. A text is dropped
    if it far exceeds the baseline, does not compress, or has no letters. Kept rows are unchanged.

    Raises:
        ValueError: If `n_folds` is less than 2, or for the same reasons as `train_identifier`.
    """
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed, not {n_folds}")
    predictions = _predict_out_of_fold(docs, n_folds, order, max_entries)
    rate = col("bits_per_byte")
    rates = (
        predictions.filter("lang_pred = row.lang").select("lang_pred", rate).distinct()
    )
    # Round to reduce cardinality, so the exact percentile needs little memory.
    upper_quartile = percentile(F.round(rate, 2), 0.75)
    baselines = store(rates.groupBy("lang_pred").agg(upper_quartile.alias("usual")))
    tolerance = try_divide(lit(SPARE_BITS), octet_length("row.text"))
    max_rate = least(
        USUAL_BITS_FACTOR * col("usual") + tolerance, lit(RAW_BITS_PER_BYTE)
    )
    predictions = predictions.join(broadcast(baselines), "lang_pred")
    return merge_result_columns(
        predictions.filter((col("score") >= min_score) & (rate <= max_rate)), {}
    )
