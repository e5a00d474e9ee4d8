"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

Each word window is fingerprinted by the minimum hash of its n-grams. Adjacent windows usually
select the same n-gram, which keeps the fingerprint count low, and identical windows always do, so
there are no false negatives. Fingerprints that also occur in the benchmark are expanded to the
windows that selected them, and those candidates are verified by exact word comparison.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
)

from textlens.llm.common.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    sliding_minimum,
)
from textlens.llm.common.documents import (
    evaluate_once,
    doc_id_from_key,
    key_documents,
    map_texts,
    merge_result_columns,
)
from textlens.llm.common.graph import WIDE_ROW
from textlens.llm.common.texts import (
    ALPHANUMERIC_WORD_PATTERN,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    window_hashes,
)
from textlens.llm.common.workspace import CheckpointWorkspace, store
from textlens.plans.partitioning import broadcast_if_small

# Every task holds a copy of the bitset filter, so its size is capped.
FILTER_BYTES_PER_PRINT = 128
MAX_FILTER_BYTES = 1 << 24
PRINT_FIELDS = "n_words long, prints array<struct<fingerprint long, start long, width long, passage string>>"


@dataclass(frozen=True)
class WinnowingConfig:
    """Window and n-gram sizes for winnowing. Shared spans of `window_words` are always detected."""

    window_words: int = 10
    gram_words: int = 5

    def picks(self, hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
        """Return the fingerprint, start, width and window count per run of equal fingerprints."""
        ngram_size = min(self.gram_words, width)
        window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
        starts = concat_ranges(offsets[:-1], window_counts)
        ngram_hashes = window_hashes(hashes, ngram_size).view(np.int64)
        min_hashes = sliding_minimum(ngram_hashes, width - ngram_size + 1)[starts]
        is_run_start = run_start_mask(min_hashes)
        is_run_start[lengths_to_offsets(window_counts)[:-1][window_counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        n_windows = np.diff(run_starts, append=len(min_hashes))
        return np.stack(
            [
                min_hashes[run_starts],
                starts[run_starts],
                np.full(len(run_starts), width),
                n_windows,
            ]
        )


def _compute_fingerprints(
    config: WinnowingConfig, widths: Sequence[int], wanted: np.ndarray
) -> Column:
    """Compute `PRINT_FIELDS` for each text, keeping fingerprints whose bit is set in `wanted`.

    Each fingerprint includes the passage covered by its windows, to avoid rescanning the text.
    """

    def winnow(texts: pa.Array) -> tuple:
        words = TokenizedTexts.split(texts, ALPHANUMERIC_WORD_PATTERN)
        hashes = words.hashes()
        candidates = [np.zeros((4, 0), np.int64)]
        for width in widths:
            runs = config.picks(hashes, words.offsets, width)
            filter_bits = wanted[runs[0] >> 6 & len(wanted) - 1] >> (runs[0] & 63) & 1
            candidates.append(runs[:, filter_bits > 0])
        runs = np.concatenate(candidates, axis=1)
        fingerprints, first_word, run_widths, n_windows = runs[
            :, np.argsort(runs[1], kind="stable")
        ]

        lengths = (
            words.ends[first_word + n_windows + run_widths - 2]
            - words.starts[first_word]
        )
        passage_bytes = words.data[concat_ranges(words.starts[first_word], lengths)]
        passages = to_binary_array(passage_bytes, lengths_to_offsets(lengths)).view(
            pa.string()
        )
        offsets = np.searchsorted(first_word, words.offsets)
        starts = first_word - np.repeat(words.offsets[:-1], np.diff(offsets))
        field_names = ["fingerprint", "start", "width", "passage"]
        structs = pa.StructArray.from_arrays(
            [fingerprints, starts, run_widths, passages], field_names
        )
        return words.counts, to_list_array(structs, offsets)

    return map_texts(winnow, PRINT_FIELDS)


def _extract_words(text: str) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(ALPHANUMERIC_WORD_PATTERN), 0)


def _word_windows(text: str) -> Column:
    """Return space-joined sliding windows of `width` words. The text needs at least that many."""
    width = col("width").cast("int")

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - width + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    return evaluate_once(_extract_words(text), build_windows)


def _build_bitset_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a size-capped bitset of all fingerprints. False positives are rare below the cap."""
    n_bytes = min(
        1 << (FILTER_BYTES_PER_PRINT * fingerprints.count()).bit_length(),
        MAX_FILTER_BYTES,
    )
    bitset = np.zeros(max(n_bytes // 8, 1), np.int64)
    cell_masks = (
        fingerprints.groupBy(expr(f"fingerprint >> 6 & {len(bitset) - 1} AS cell"))
        .agg(expr("bit_or(1L << int(fingerprint & 63)) AS bits"))
        .toArrow()
    )
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitset


def _find_benchmark_matches(
    keyed_docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Match rows against the benchmark, returning `key`, `n_words`, `hit_words` and `item_ids`."""
    width = least(array_size(_extract_words("text")), lit(config.window_words)).alias(
        "width"
    )
    items = benchmark.select("item_id", "text", width).filter(
        "text IS NOT NULL AND width > 0"
    )
    with CheckpointWorkspace(keyed_docs.sparkSession) as workspace:
        widths = sorted(row.width for row in items.select("width").distinct().collect())
        item_fingerprints = _compute_fingerprints(
            config, widths, wanted=np.array([-1])
        )["prints"]
        benchmark_fingerprints = workspace.store(
            items.select("width", item_fingerprints.alias("prints"))
            .select("width", explode("prints").alias("print"))
            .filter("print.width = width")
            .select("print.fingerprint")
            .distinct()
        )
        benchmark_windows = items.select(
            "item_id", explode(_word_windows("text")).alias("window")
        )
        benchmark_windows = workspace.store(benchmark_windows.distinct())

        doc_fingerprints = _compute_fingerprints(
            config, widths, _build_bitset_filter(benchmark_fingerprints)
        ).alias("own")
        fingerprinted_docs = workspace.store(
            keyed_docs.select("key", doc_fingerprints).select("key", "own.*")
        )
        candidate_windows = posexplode(_word_windows("passage")).alias("at", "window")
        span = expr("sequence(start + at, start + at + width - 1)")
        matches = (
            fingerprinted_docs.select("key", inline("prints"))
            .join(
                broadcast_if_small(benchmark_fingerprints), "fingerprint", "left_semi"
            )
            .select("key", "start", "width", candidate_windows)
            .join(
                broadcast_if_small(benchmark_windows, length("window") / 16 + 1),
                "window",
            )
            .groupBy("key")
            .agg(
                collect_set(span).alias("spans"),
                collect_set("item_id").alias("item_ids"),
            )
        )
        hit_words = array_distinct(flatten("spans"))
        return store(
            fingerprinted_docs.join(matches, "key", "left").select(
                "key",
                "n_words",
                sort_array(coalesce(hit_words, array())).alias("hit_words"),
                sort_array(coalesce("item_ids", array())).alias("item_ids"),
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find word windows from a benchmark's `(item_id, text)` in documents without shuffling texts.

    Words are runs of ASCII letters and digits or of any other script, with A-Z lowercased. An item
    shorter than the window size forms a single window, and an item with no words is ignored. An
    item with a null ID contributes to `hit_words` but is omitted from `item_ids`.

    Returns:
        One row per input row with `doc_id`, `n_words`, `hit_words` (zero-based positions of words
        in any matched window) and the sorted `item_ids` of those windows. Null text has no words.
    """
    matches = _find_benchmark_matches(key_documents(docs), benchmark, config)
    return matches.select(doc_id_from_key("key").alias("doc_id"), *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop rows where `find_contamination` finds a match, leaving the rest unchanged."""
    keyed_docs = key_documents(docs)
    contaminated_keys = (
        _find_benchmark_matches(keyed_docs, benchmark, config)
        .filter(size("hit_words") > 0)
        .select("key")
    )
    return merge_result_columns(
        keyed_docs.join(
            broadcast_if_small(contaminated_keys, WIDE_ROW), "key", "left_anti"
        ),
        {},
    )
