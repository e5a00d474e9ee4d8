"""Remove passages that already appear in an earlier document (Lee et al., 2022).

A distributed suffix array identifies the bytes to remove. Identical texts are deduplicated first,
and the array is built only over candidate passages. Equal substrings share the same anchor (their
minimum-hash window, or minimizer), so a substring whose anchor occurs only once must be unique.
This prefilter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from textlens.llm.common.arrays import (
    run_start_mask,
    group_sums,
    find_true_runs,
    lengths_to_offsets,
    concat_ranges,
    sliding_minimum,
    sorted_groups,
)
from textlens.llm.common.blocks import (
    Block,
    BlockTable,
    Columns,
    process_shard_requests,
    restore_request_order,
)
from textlens.llm.common.documents import (
    evaluate_once,
    doc_id_from_key,
    key_documents,
    merge_result_columns,
)
from textlens.llm.common.texts import (
    to_binary_array,
    byte_window_hashes,
    bytes_and_offsets,
    slice_by_size,
)
from textlens.llm.common.workspace import CheckpointWorkspace, store
from textlens.llm.suffix_array import find_repeats

ANCHOR_BYTES = 32
SLICE_BYTES = 64 * 1024
PASSAGE_FIELDS = "id long, text_hash long, start long, anchor long, text binary"
SPAN_FIELDS = "text_hash long, start long, end long"


@dataclass(frozen=True)
class TaskSizes:
    """Per-task memory budgets. These do not affect the result.

    Attributes:
        scan_bytes: Bytes of text per block or shard when counting anchors.
        sort_bytes: Bytes of text per block, or suffixes per shard, when sorting suffixes.
    """

    scan_bytes: int = 8_000_000
    sort_bytes: int = 1_500_000


def _build_text_block(rows: pa.Table) -> Block:
    text, offsets = bytes_and_offsets(rows["text"].combine_chunks())
    numeric_columns = {
        name: rows[name].to_numpy() for name in rows.column_names if name != "text"
    }
    return {"text": text, "lengths": np.diff(offsets), **numeric_columns}


def _anchor_runs(block: Block, min_bytes: int) -> Columns:
    """Return the anchor, start position and count for each run of substrings sharing an anchor."""
    offsets = lengths_to_offsets(block["lengths"])
    width = min(ANCHOR_BYTES, min_bytes)
    runs = []
    for batch in slice_by_size(block["lengths"], SLICE_BYTES):
        base_offset = offsets[batch.start]
        hashes = byte_window_hashes(
            block["text"][base_offset : offsets[batch.stop]], width
        )
        counts = np.maximum(block["lengths"][batch] - min_bytes + 1, 0)
        positions = concat_ranges(offsets[batch] - base_offset, counts)
        anchors = sliding_minimum(hashes.view(np.int64), min_bytes - width + 1)[
            positions
        ]
        is_run_start = run_start_mask(anchors)
        is_run_start[lengths_to_offsets(counts)[:-1][counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        runs.append(
            (
                anchors[run_starts],
                base_offset + positions[run_starts],
                np.diff(run_starts, append=len(anchors)),
            )
        )
    return [np.concatenate(column) for column in zip(*runs)]


def _locate_positions(
    block: Block, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each block position to a row index and a byte offset within that row."""
    offsets = lengths_to_offsets(block["lengths"])
    rows = np.searchsorted(offsets, positions, side="right") - 1
    return rows, positions - offsets[rows]


def _find_candidate_passages(
    blocks: BlockTable, min_bytes: int, n_shards: int
) -> DataFrame:
    """Return the maximal runs of substrings with repeated anchors, each with its minimum anchor."""

    def build_requests(block: Block) -> tuple[np.ndarray, Columns]:
        anchors, counts = np.unique(
            _anchor_runs(block, min_bytes)[0], return_counts=True
        )
        return anchors % n_shards, [anchors, counts > 1]

    def flag_repeated_anchors(_: int, columns: Columns) -> Columns:
        anchors, repeats_in_block = columns
        groups = sorted_groups(anchors)[1]
        return [group_sums(1 + repeats_in_block, groups)[groups] > 1]

    def extract_passages(block: Block, responses: pa.Table) -> Sequence:
        anchors, positions, counts = _anchor_runs(block, min_bytes)
        unique_indices, groups = sorted_groups(anchors)
        is_repeated = (
            restore_request_order(responses, anchors[unique_indices] % n_shards)[0][
                groups
            ]
            > 0
        )
        anchors = anchors[is_repeated]
        positions = positions[is_repeated]
        counts = counts[is_repeated]
        run_starts = np.flatnonzero(
            run_start_mask(positions - lengths_to_offsets(counts)[:-1])
        )
        lengths = np.add.reduceat(counts, run_starts) + min_bytes - 1
        rows, starts = _locate_positions(block, positions[run_starts])
        return (
            block["id"][rows],
            block["text_hash"][rows],
            starts,
            np.minimum.reduceat(anchors, run_starts),
            to_binary_array(
                block["text"][concat_ranges(positions[run_starts], lengths)],
                lengths_to_offsets(lengths),
            ),
        )

    return blocks.meet(
        process_shard_requests(blocks.send(build_requests), flag_repeated_anchors),
        extract_passages,
        PASSAGE_FIELDS,
    )


def _build_passage_blocks(
    texts_df: DataFrame, min_bytes: int, sizes: TaskSizes
) -> BlockTable:
    """Pack candidate passages into blocks, co-locating similar ones to shuffle fewer suffixes."""
    distinct_df = texts_df.groupBy("text_hash", "text").agg(F.min("id").alias("id"))
    blocks = BlockTable.cut(distinct_df, _build_text_block, sizes.scan_bytes)
    with CheckpointWorkspace(texts_df.sparkSession) as workspace:
        n_shards = blocks.shard_count(sizes.scan_bytes)
        passages_df = workspace.store(
            _find_candidate_passages(blocks, min_bytes, n_shards)
        )
        blocks.close()
        sorted_df = passages_df.repartitionByRange("anchor", "id").sortWithinPartitions(
            "anchor"
        )
        sorted_df = sorted_df.drop("anchor").withColumnRenamed("id", "owners")
        return BlockTable.cut(sorted_df, _build_text_block, sizes.sort_bytes)


def _find_repeated_spans(
    keyed_df: DataFrame, min_bytes: int, sizes: TaskSizes
) -> DataFrame:
    """Return each distinct text's lowest id (`first_id`) and sorted duplicate spans (`repeats`)."""

    def extract_spans(block: Block, repeat_mask: np.ndarray) -> Sequence:
        run_starts, run_ends = find_true_runs(repeat_mask)
        rows, row_offsets = _locate_positions(block, run_starts)
        starts = block["start"][rows] + row_offsets
        ends = starts + run_ends - run_starts + min_bytes - 1
        return block["text_hash"][rows], starts, ends

    texts_df = keyed_df.filter("NOT key.no_id").select(
        "key.id", "key.text_hash", "text"
    )
    blocks = _build_passage_blocks(texts_df, min_bytes, sizes)
    spans_df, blocks = find_repeats(
        blocks, min_bytes, extract_spans, SPAN_FIELDS, sizes.sort_bytes
    )
    repeats = sort_array(collect_list(struct("start", "end"))).alias("repeats")
    first_ids_df = texts_df.groupBy("text_hash").agg(F.min("id").alias("first_id"))
    result_df = store(
        first_ids_df.join(
            spans_df.groupBy("text_hash").agg(repeats), "text_hash", "left"
        )
    )
    blocks.close()
    return result_df


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.end < get(spans, i + 1).start),
    )
    return arrays_zip(first_spans.start.alias("start"), last_spans.end.alias("end"))


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(text_bytes).cast("long"))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a lower id.

    Texts are compared as UTF-8 bytes, before any removal. Duplicates within a document, or between
    rows with the same id, are kept. Rows with a null id are left unchanged and never cause removals
    from other rows.

    Returns:
        All input rows and columns, plus `n_bytes` (the original size), `removed` (the merged byte
        ranges) and `kept_bytes`. `text` is replaced by the decoded `kept_bytes`, with U+FFFD for
        any split character. Null text stays null and counts as zero bytes.
    """
    keyed_df = key_documents(docs)
    spans_df = _find_repeated_spans(keyed_df, min_bytes, sizes)
    text_bytes = coalesce("text", lit("")).cast("binary")
    n_bytes = length(text_bytes).cast("long")
    is_exact_duplicate = (doc_id_from_key("key") > col("first_id")) & (
        n_bytes >= min_bytes
    )
    full_span = array(struct(lit(0).alias("start"), n_bytes.alias("end")))
    removed_spans = coalesce(
        when(is_exact_duplicate, full_span), _merge_spans(col("repeats")), array()
    )
    deduped_df = (
        keyed_df.join(spans_df, col("key.text_hash") == col("text_hash"), "left")
        .withColumn("removed", removed_spans)
        .withColumn(
            "kept",
            evaluate_once(
                text_bytes, lambda value: _remove_spans(value, col("removed"))
            ),
        )
    )
    return merge_result_columns(
        deduped_df,
        {
            "text": when(
                isnotnull("text"), make_valid_utf8(col("kept").cast("string"))
            ),
            "n_bytes": n_bytes,
            "removed": col("removed"),
            "kept_bytes": col("kept"),
        },
    )
