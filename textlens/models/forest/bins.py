"""Training rows stored as sparse blocks of binned feature values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    unwrap_udt,
)

from textlens.functions.vectors import vector_entries
from textlens.models.forest.draws import bootstrap, sample_for_binning
from textlens.plans.partitioning import core_count
from textlens.plans.scratch import pin_partitions

THRESHOLD_SAMPLE_ROWS = 10_000
# Must be a power of two so that a block of row IDs never spans two partitions.
BLOCK_ROWS = 1 << 12
# Number of rows to densify at a time, small enough to fit in the CPU cache.
CHUNK_ROWS = 64
PARTITIONS_PER_TASK = 4


@dataclass(frozen=True)
class Bins:
    """Per-slot bin `thresholds` (padded with infinity), bin counts and the bin index of zero.

    An extra row-count slot follows the feature slots. Every row falls into its second bin.
    """

    thresholds: np.ndarray
    widths: np.ndarray
    of_zero: np.ndarray

    @property
    def n_slots(self) -> int:
        """The number of feature slots, which is also the index of the row-count slot."""
        return len(self.widths) - 1

    @property
    def slot_type(self) -> np.dtype:
        """The smallest dtype that can hold a slot index."""
        return np.min_scalar_type(self.n_slots)


def _compute_bin_thresholds(
    counts: dict[float, float], n_sampled: float, max_bins: int
) -> list[float]:
    """Return thresholds midway between a slot's values that give roughly equal-frequency bins."""
    n_nonzero = sum(counts.values())
    if n_sampled - n_nonzero > 100 * n_nonzero * math.ulp(1.0):
        counts = {**counts, 0.0: n_sampled - n_nonzero}
    values = sorted(counts)
    thresholds = []
    n_seen = counts[values[0]]
    target = n_sampled / max_bins
    for lower, value in zip(values, values[1:]):
        if len(values) <= max_bins or abs(n_seen - target) < abs(
            n_seen + counts[value] - target
        ):
            thresholds.append((lower + value) / 2)
            target += n_sampled / max_bins
        n_seen += counts[value]
    return thresholds


def fit_bins(df: DataFrame, max_bins: int, seed: int) -> Bins:
    """Fit quantile bins for each slot of `features` on a bounded sample, as MLlib does."""
    n_rows = df.count()
    n_slots = df.first()["features"].size
    fraction = min(max(max_bins**2, THRESHOLD_SAMPLE_ROWS) / n_rows, 1.0)
    sample = sample_for_binning(df, fraction, seed)
    entries = sample.select(inline(vector_entries(col("features"))))
    counts = entries.filter("value != 0").groupBy("slot", "value").count().toArrow()
    counts = sorted(zip(*counts.to_pydict().values()))
    thresholds_by_slot = {
        slot: _compute_bin_thresholds(
            {value: n for _, value, n in group},
            fraction * n_rows,
            min(max_bins, n_rows),
        )
        for slot, group in groupby(counts, itemgetter(0))
    }
    thresholds_by_slot[n_slots] = [-1.0]
    thresholds = np.full(
        (n_slots + 1, max(map(len, thresholds_by_slot.values()))), np.inf
    )
    for slot, slot_thresholds in thresholds_by_slot.items():
        thresholds[slot, : len(slot_thresholds)] = slot_thresholds
    return Bins(
        thresholds,
        np.isfinite(thresholds).sum(axis=1) + 1,
        (thresholds < 0).sum(axis=1),
    )


def pack_arrays(key: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize arrays into a single-row batch with a `key` and one binary column per array."""
    return pa.record_batch(
        {"key": [key]} | {name: [arr.tobytes()] for name, arr in arrays.items()}
    )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup batches into one table per block. The input must be sorted by `row`."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_ids = batch["row"].to_numpy() // BLOCK_ROWS
            starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(block_ids)]):
                yield int(block_ids[start]), batch[start:end]

    for block_id, group in groupby(iter_slices(), itemgetter(0)):
        yield block_id, pa.Table.from_batches(batch_slice for _, batch_slice in group)


def _pack_rows(
    bins: Bins, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, table in _group_by_block(batches):
        slots, values = (table[name].combine_chunks() for name in ("slots", "values"))
        row_offsets = np.r_[0, slots.value_lengths().to_numpy().cumsum(dtype=np.int64)]
        slots = slots.flatten().to_numpy()
        values = values.flatten().to_numpy()
        binned = np.zeros(len(slots), np.uint8)
        active_idx = np.arange(len(slots))
        for thresholds in bins.thresholds.T:
            active_idx = active_idx[values[active_idx] > thresholds[slots[active_idx]]]
            binned[active_idx] += 1
        stored_idx = np.flatnonzero(binned != bins.of_zero[slots])
        yield pack_arrays(
            block_id,
            labels=table["label"].to_numpy().astype(np.uint8),
            starts=np.searchsorted(stored_idx, row_offsets).astype(np.int64),
            slots=slots[stored_idx].astype(bins.slot_type),
            bins=binned[stored_idx],
        )


def _pack_bootstrap_counts(n_trees: int, table: pa.Table) -> pa.Table:
    row_idx = table["row"].to_numpy() % BLOCK_ROWS
    counts = table["counts"].combine_chunks().flatten().to_numpy().astype("<i8")
    weights = np.zeros((row_idx.max() + 1, n_trees), np.uint8)
    weights[row_idx] = counts.view(np.uint8).reshape(len(row_idx), -1)[:, :n_trees]
    return pa.Table.from_batches([pack_arrays(table["key"][0].as_py(), draws=weights)])


def iter_dense_chunks(
    block: dict[str, bytes], bins: Bins, n_trees: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a block in dense chunks of (labels, bootstrap weights by tree, bin indices by slot)."""
    labels, binned = (
        np.frombuffer(block[name], np.uint8) for name in ("labels", "bins")
    )
    weights = (block["draws"] or b"").ljust(len(labels) * n_trees, b"\0")
    weights = np.frombuffer(weights, np.uint8).reshape(-1, n_trees)
    offsets = np.frombuffer(block["starts"], np.int64)
    flat_idx = np.repeat(
        np.arange(len(labels)) % CHUNK_ROWS * len(bins.widths), np.diff(offsets)
    )
    flat_idx += np.frombuffer(block["slots"], bins.slot_type)
    zero_bins = bins.of_zero.astype(np.uint8)
    for start in range(0, len(labels), CHUNK_ROWS):
        end = min(start + CHUNK_ROWS, len(labels))
        dense = np.tile(zero_bins, (end - start, 1))
        entries = slice(offsets[start], offsets[end])
        dense.put(flat_idx[entries], binned[entries])
        yield labels[start:end], weights[start:end], dense


def store_blocks(df: DataFrame, bins: Bins, n_trees: int, seed: int) -> DataFrame:
    """Bin and bootstrap all rows once, for reuse in every pass. See `iter_dense_chunks`."""
    indexed = df.withColumn("row", monotonically_increasing_id())
    vector = unwrap_udt("features")
    slots = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    entries = indexed.select(
        "row", "label", slots.alias("slots"), vector["values"].alias("values")
    )
    binned = entries.mapInArrow(
        partial(_pack_rows, bins),
        "key long, labels binary, starts binary, slots binary, bins binary",
    )
    weights = bootstrap(indexed, n_trees, seed).withColumn(
        "key", expr(f"row DIV {BLOCK_ROWS}")
    )
    weights = weights.groupBy("key").applyInArrow(
        lambda table: _pack_bootstrap_counts(n_trees, table), "key long, draws binary"
    )

    n_partitions = df.rdd.getNumPartitions()
    n_cores = core_count(df.sparkSession)
    n_tasks = min(
        n_partitions, n_cores * math.ceil(n_partitions / n_cores / PARTITIONS_PER_TASK)
    )
    blocks = binned.withColumn("task", spark_partition_id() % n_tasks)
    blocks = blocks.join(weights.hint("merge"), "key", "left").repartitionById(
        n_tasks, "task"
    )
    return pin_partitions(blocks.drop("key", "task"))
