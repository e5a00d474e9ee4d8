"""Sort the suffixes of many passages across a cluster using the difference cover modulo 3.

This is DC3 (Kärkkäinen and Sanders, 2003) in its distributed form (Kulla and Sanders, 2007),
truncated to the caller's comparison depth:

1. Sort the triples that start at two of every three positions, and use their ranks as
   lexicographic names.
2. Rank the sampled suffixes by recursing on the string of names.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions at a common offset of
   at most two, so comparing them takes only a few symbols and one rank.

The text itself is not shuffled. Every sort is global: blocks send fixed-size tuples to shards that
are range-partitioned by suffix order, and receive ranks in response. A block stores its
concatenated passages as `text`, along with their `lengths` and source document ids (`owners`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textlens.llm.common.arrays import (
    run_start_mask,
    hash_groups,
    lengths_to_offsets,
    concat_ranges,
    composite_sort_key,
    sorted_groups,
)
from textlens.llm.common.blocks import (
    Block,
    BlockTable,
    Columns,
    process_shard_requests,
    restore_request_order,
)
from textlens.llm.common.texts import byte_window_hashes

# Recursion base case: at this depth or less, suffixes are sorted directly.
BASE_DEPTH = 4
# Offsets to the first two sampled positions at or after a position, indexed by position modulo 3.
NEAR_STEP = np.array([1, 0, 0])
FAR_STEP = np.array([2, 1, 2])
MAX_SHARDS = 65_536
SAMPLES_PER_SHARD = 32
NO_OWNER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RecursionLevel:
    """A DC3 recursion level, where suffixes are compared by their first `depth` symbols.

    Each symbol represents 3^number bytes and is indexed by the position of its first byte.
    """

    number: int
    depth: int

    @property
    def width(self) -> int:
        """The number of bytes per symbol."""
        return 3**self.number

    @property
    def sample(self) -> RecursionLevel:
        """The next level, sized so that two symbols plus a sampled suffix fit in this level's depth."""
        return RecursionLevel(self.number + 1, (self.depth - 2) // 3)

    def holds(self, n_bytes: int) -> np.ndarray:
        """Return a mask of the positions sampled by every earlier level."""
        pattern = np.ones(1, bool)
        for _ in range(self.number):
            pattern = np.concatenate([np.zeros_like(pattern), pattern, pattern])
        return np.tile(pattern, n_bytes // self.width + 1)[:n_bytes]

    def by_position(self, block: Block, key_prefix: str) -> np.ndarray:
        """Scatter this level's stored values into an array indexed by byte position."""
        values = np.zeros(len(block["text"]), np.int64)
        values[self.holds(len(values))] = block[f"{key_prefix}{self.number}"]
        return values

    def symbols(
        self, block: Block, positions: np.ndarray, steps: Sequence[int]
    ) -> Columns:
        """Return the symbols at the given offsets from each position.

        At level 1, each byte triple is packed into an integer that serves as its rank.
        """
        if self.number == 0:
            symbols = block["text"]
        elif self.number == 1:
            text = block["text"].astype(np.int32)
            symbols = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
        else:
            symbols = self.by_position(block, "names")
        return [symbols[positions + step * self.width] for step in steps]

    def plain_tuples(self, block: Block, positions: np.ndarray) -> Columns:
        """Return the first `depth` symbols of the suffix at each position."""
        return self.symbols(block, positions, range(self.depth))

    def merge_tuples(self, block: Block, positions: np.ndarray) -> Columns:
        """Build the `merged_ranks` input: remainder, two ranks, two leading symbols and the tail."""
        remainders = positions // self.width % 3
        ranks = self.sample.by_position(block, "ranks")
        return [
            remainders,
            *(
                ranks[positions + steps[remainders] * self.width]
                for steps in (NEAR_STEP, FAR_STEP)
            ),
            *self.symbols(
                block, positions, [0, 1, *range(3 * self.sample.depth, self.depth)]
            ),
        ]


def merged_ranks(tuples: Columns) -> np.ndarray:
    """Return the number of suffixes that sort before each suffix.

    At each of the offsets 0, 1 and 2, two of the three residue classes land on sampled positions
    and can be compared. Every suffix takes part in two rounds, but counts suffixes of its own class
    in only one of them.
    """
    remainders, near_ranks, far_ranks, first_symbols, second_symbols, *tail_symbols = (
        tuples
    )
    head_key = composite_sort_key(first_symbols, second_symbols)
    tail_key = composite_sort_key(*tail_symbols)
    n_before = np.zeros(len(remainders), np.int64)
    for step in range(3):
        rows = np.flatnonzero(remainders != -step % 3)
        ranks = np.where(
            NEAR_STEP[remainders[rows]] == step, near_ranks[rows], far_ranks[rows]
        )
        unique_indices, groups = sorted_groups(head_key[rows], ranks, tail_key[rows])
        is_mod1 = remainders[rows] == (1 - step) % 3
        n_mod1_before = lengths_to_offsets(
            np.bincount(groups[is_mod1], minlength=len(unique_indices))
        )
        n_all_before = lengths_to_offsets(np.bincount(groups))
        n_before[rows] += np.where(is_mod1, n_all_before[groups], n_mod1_before[groups])
    return n_before


def _rank_tuples(tuples: Columns) -> np.ndarray:
    return sorted_groups(*tuples)[1]


def _valid_start_positions(block: Block, n_bytes: int) -> np.ndarray:
    """Return the positions with at least `n_bytes` remaining in their passage."""
    lengths = block["lengths"]
    return concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - n_bytes + 1, 0)
    )


def _prefixes(text: np.ndarray, positions: np.ndarray, n_bytes: int) -> np.ndarray:
    n_windows = max(len(text) - n_bytes + 1, 0)
    return np.ndarray((n_windows,), f"S{n_bytes}", text, strides=(1,))[positions]


@dataclass(frozen=True)
class _BlockSuffixes:
    """A block's suffixes for one sort, deduplicated before they are sent to the shards."""

    positions: np.ndarray
    groups: np.ndarray
    sent: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(
        cls, block: Block, level: RecursionLevel, splitters: np.ndarray
    ) -> _BlockSuffixes:
        text = block["text"]
        n_bytes = level.depth * level.width
        positions = _valid_start_positions(block, n_bytes)
        positions = positions[level.holds(len(text))[positions]]
        unique_indices, groups = hash_groups(
            byte_window_hashes(text, n_bytes)[positions]
        )
        unique_positions = positions[unique_indices]
        bounds = splitters.astype(f"S{n_bytes}")
        return cls(
            positions,
            groups,
            unique_positions,
            np.searchsorted(bounds, _prefixes(text, unique_positions, n_bytes)),
        )

    def answers(self, responses: pa.Table) -> np.ndarray:
        return restore_request_order(responses, self.shards)[0][self.groups]


def _choose_splitters(
    blocks: BlockTable, depth: int, suffixes_per_shard: int
) -> np.ndarray:
    """Sample prefixes that split the suffixes into roughly equal ranges, reused at every level."""
    n_shards = min(blocks.shard_count(suffixes_per_shard), MAX_SHARDS)
    fraction = min(1.0, SAMPLES_PER_SHARD * n_shards / max(blocks.size(), 1))

    def sample_prefixes(block_id: int, block: Block) -> Sequence:
        starts = _valid_start_positions(block, depth)
        rng = np.random.default_rng(block_id)
        sampled_starts = rng.choice(starts, rng.binomial(len(starts), fraction))
        return [_prefixes(block["text"], sampled_starts, depth).tolist()]

    sample = (
        blocks.rows(sample_prefixes, "prefix binary").toArrow()["prefix"].to_pylist()
    )
    return np.unique(np.array(sample, f"S{depth}"))[
        SAMPLES_PER_SHARD::SAMPLES_PER_SHARD
    ]


def _rank_suffixes(
    blocks: BlockTable,
    splitters: np.ndarray,
    level: RecursionLevel,
    tuples: Callable[[Block, np.ndarray], Columns],
    rank_fn: Callable[[Columns], np.ndarray],
    key_prefix: str,
) -> BlockTable:
    """Rank a level's suffixes globally and store the ranks as `{key_prefix}{level.number}`."""

    def build_requests(block: Block) -> tuple[np.ndarray, Columns]:
        suffixes = _BlockSuffixes.of(block, level, splitters)
        return suffixes.shards, tuples(block, suffixes.sent)

    def rank_shard(shard: int, columns: Columns) -> Columns:
        return [rank_fn(columns) + (shard << 32)]

    def store_ranks(block: Block, responses: pa.Table) -> Block:
        suffixes = _BlockSuffixes.of(block, level, splitters)
        ranks = np.zeros(len(block["text"]), np.int64)
        ranks[suffixes.positions] = suffixes.answers(responses)
        obsolete_keys = {f"names{level.number + 1}", f"ranks{level.number + 1}"}
        retained_arrays = {
            key: values for key, values in block.items() if key not in obsolete_keys
        }
        return {
            **retained_arrays,
            f"{key_prefix}{level.number}": ranks[level.holds(len(ranks))],
        }

    return blocks.revise(
        process_shard_requests(blocks.send(build_requests), rank_shard), store_ranks
    )


def _rank_sample(
    blocks: BlockTable, splitters: np.ndarray, level: RecursionLevel
) -> BlockTable:
    """Rank the suffixes at a level's sampled positions."""
    next_level = level.sample
    if level.number > 0:
        build_triples = RecursionLevel(level.number, 3).plain_tuples
        blocks = _rank_suffixes(
            blocks,
            splitters,
            RecursionLevel(next_level.number, 1),
            build_triples,
            _rank_tuples,
            "names",
        )
    if next_level.depth <= BASE_DEPTH:
        return _rank_suffixes(
            blocks,
            splitters,
            next_level,
            next_level.plain_tuples,
            _rank_tuples,
            "ranks",
        )
    blocks = _rank_sample(blocks, splitters, next_level)
    return _rank_suffixes(
        blocks, splitters, next_level, next_level.merge_tuples, merged_ranks, "ranks"
    )


def _find_min_owners(_: int, columns: Columns) -> Columns:
    """For each suffix in a shard, return the lowest owner id among suffixes with the same prefix."""
    owners, *tuples = columns
    ranks = merged_ranks(tuples)
    suffix_array = np.argsort(ranks)
    is_run_start = run_start_mask(ranks[suffix_array])
    run_min_owners = np.minimum.reduceat(
        owners[suffix_array], np.flatnonzero(is_run_start)
    )
    min_owners = np.empty_like(owners)
    min_owners[suffix_array] = run_min_owners[np.cumsum(is_run_start) - 1]
    return [min_owners]


def find_repeats(
    blocks: BlockTable,
    depth: int,
    build_output: Callable[[Block, np.ndarray], Sequence],
    schema: str,
    suffixes_per_shard: int,
) -> tuple[DataFrame, BlockTable]:
    """Find the positions whose next `depth` bytes also occur in a passage with a lower owner id.

    Returns:
        A DataFrame with the given `schema`, produced by calling `build_output` on each block and
        its repeat mask, and the block table that replaces `blocks`. Close that table once the
        DataFrame has been materialized.
    """
    if depth <= BASE_DEPTH:
        raise ValueError(f"Repeats must be longer than {BASE_DEPTH} bytes")
    top_level = RecursionLevel(0, depth)
    splitters = _choose_splitters(blocks, depth, suffixes_per_shard)

    def get_suffixes_and_owners(block: Block) -> tuple[_BlockSuffixes, np.ndarray]:
        suffixes = _BlockSuffixes.of(block, top_level, splitters)
        return (
            suffixes,
            np.repeat(block["owners"], block["lengths"])[suffixes.positions],
        )

    def build_requests(block: Block) -> tuple[np.ndarray, Columns]:
        suffixes, owners = get_suffixes_and_owners(block)
        min_owners = np.full(len(suffixes.sent), NO_OWNER)
        np.minimum.at(min_owners, suffixes.groups, owners)
        return suffixes.shards, [
            min_owners,
            *top_level.merge_tuples(block, suffixes.sent),
        ]

    def flag_repeats(block: Block, responses: pa.Table) -> Sequence:
        suffixes, owners = get_suffixes_and_owners(block)
        repeat_mask = np.zeros(len(block["text"]), bool)
        repeat_mask[suffixes.positions] = suffixes.answers(responses) < owners
        return build_output(block, repeat_mask)

    ranked = _rank_sample(blocks, splitters, top_level)
    return (
        ranked.meet(
            process_shard_requests(ranked.send(build_requests), _find_min_owners),
            flag_repeats,
            schema,
        ),
        ranked,
    )
