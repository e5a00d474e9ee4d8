"""Token-level and byte-level joins that avoid creating a Spark row per token or byte.

Documents are batched into size-bounded blocks, which are stored as NumPy arrays and never shuffled.
Each block sends its distinct keys to the shards that own them, packed as one chunk per shard. Spark
shuffles the request chunks, each shard processes them, and the responses are shuffled back to their
blocks. This limits skew: a hot key costs its shard only one entry per block.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textlens.llm.common.arrays import run_start_mask, lengths_to_offsets
from textlens.llm.common.texts import byte_lengths, slice_by_size
from textlens.llm.common.workspace import LARGE_ROW_OPTIONS, CheckpointWorkspace
from textlens.plans.partitioning import core_count

Block = dict[str, np.ndarray]
Columns = Sequence[np.ndarray]

MAX_SLICE_SIZE = 1_000_000
BLOCK_FIELDS = (
    "block long, size long, "
    "arrays array<struct<name string, dtype string, length long, planes binary>>"
)
SHARD_CHUNK_FIELDS = "block long, shard long, size long, columns array<binary>"


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def release_memory() -> None:
    """Return unused memory to the OS so a long-lived process does not stay at its peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into one plane per byte position, which compresses much better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T


def _compress_planes(planes: np.ndarray, codec: pa.Codec) -> bytes:
    return codec.compress(planes.tobytes(), asbytes=True)


def _decompress_into(
    planes: Sequence[np.ndarray], packed: bytes, codec: pa.Codec
) -> None:
    shape = len(planes), max(map(len, planes), default=0)
    unpacked = np.frombuffer(
        codec.decompress(packed, math.prod(shape)), np.uint8
    ).reshape(shape)
    for plane, values in zip(planes, unpacked):
        plane[:] = values


def _serialize_block(block_id: int, block: Block) -> list[list]:
    release_memory()
    codec = pa.Codec("zstd", 1)
    arrays = [
        (
            name,
            values.dtype.str,
            len(values),
            _compress_planes(_to_byte_planes(values), codec),
        )
        for name, values in block.items()
    ]
    return [[block_id], [max(map(len, block.values()))], [arrays]]


def _deserialize_block(serialized: pa.Scalar) -> Block:
    release_memory()
    codec, block = pa.Codec("zstd"), {}
    for array in serialized.as_py():
        block[array["name"]] = values = np.empty(array["length"], array["dtype"])
        _decompress_into(_to_byte_planes(values), array["planes"], codec)
    return block


def _pack_chunks(columns: Columns, sizes: np.ndarray) -> list[list[bytes]]:
    """Split columns into compressed chunks, prefixing each with a bitmask of non-zero planes."""
    codec = pa.Codec("zstd", 1)
    offsets = lengths_to_offsets(sizes).tolist()
    chunks: list[list[bytes]] = [[] for _ in sizes]
    for column in columns:
        values = column.astype(np.int64, copy=False)
        nonzero_mask = (
            _to_byte_planes(np.bitwise_or.reduce(values, keepdims=True))[:, 0] > 0
        )
        header = np.packbits(nonzero_mask).tobytes()
        planes = _to_byte_planes(values)[nonzero_mask]
        for chunk, start, end in zip(chunks, offsets, offsets[1:]):
            chunk.append(header + _compress_planes(planes[:, start:end], codec))
    return chunks


def unpack_chunks(chunks: pa.Table) -> Columns:
    """Decompress one or more chunks and concatenate them into int64 columns."""
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(chunks["size"].to_numpy()).tolist()
    columns = np.zeros((len(chunks["columns"][0]), offsets[-1]), np.int64)
    column_planes = list(map(_to_byte_planes, columns))
    for chunk, start, end in zip(chunks["columns"], offsets, offsets[1:]):
        for packed, planes in zip(chunk.as_py(), column_planes):
            nonzero_planes = [
                planes[i, start:end] for i in range(8) if packed[0] << i & 128
            ]
            _decompress_into(nonzero_planes, packed[1:], codec)
    return columns


def restore_request_order(
    responses: pa.Table, shards: np.ndarray, n_columns: int = 1
) -> Columns:
    """Unpack a block's responses in request order. `shards` gives the shard of each request."""
    columns = np.zeros((n_columns, len(shards)), np.int64)
    if len(shards):
        columns[:, _argsort_by_shard(shards)] = unpack_chunks(
            responses.sort_by("shard")
        )
    return columns


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def rebatch(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.Table]:
    """Regroup rows into tables whose total size, as measured by `size_fn`, is about `limit`."""
    buffer, buffered_size = [], 0
    for batch in filter(len, batches):
        row_sizes = size_fn(batch)
        for row_slice in slice_by_size(row_sizes, min(limit // 8 + 1, MAX_SLICE_SIZE)):
            buffer.append(batch[row_slice])
            buffered_size += (row_sizes[row_slice] + 1).sum()
            if buffered_size >= limit:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_shards(
    chunks: DataFrame,
    map_fn: Callable[[int, Iterator[pa.Table]], Iterator[Sequence]],
    schema_ddl: str,
    max_entries: int,
) -> DataFrame:
    """Apply `map_fn` to each shard's chunks, in tables of about `max_entries` entries.

    `map_fn` must yield columns that match `schema_ddl`.
    """
    schema = _arrow_schema(schema_ddl)

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        tables = rebatch(batches, lambda batch: batch["size"].to_numpy(), max_entries)
        for columns in map_fn(key[0].as_py(), tables):
            yield from pa.table(list(columns), schema=schema).to_batches()

    return chunks.groupBy("shard").applyInArrow(process_shard, schema_ddl)


def process_shard_requests(
    requests: DataFrame,
    handler: Callable[[int, Columns], Columns],
    max_entries: int = 2**62,
) -> DataFrame:
    """Compute one response per request, for a whole shard or about `max_entries` at a time."""

    def handle_requests(shard: int, tables: Iterator[pa.Table]) -> Iterator[Sequence]:
        for table in tables:
            packed = _pack_chunks(
                handler(shard, unpack_chunks(table)), table["size"].to_numpy()
            )
            yield table["block"], table["shard"], table["size"], packed

    return map_shards(requests, handle_requests, SHARD_CHUNK_FIELDS, max_entries)


class BlockTable:
    """A checkpointed table of blocks, so task retries read the same data and repeat its requests."""

    def __init__(self, df: DataFrame):
        self._workspace = CheckpointWorkspace(df.sparkSession)
        self._table = self._workspace.store_bucketed(df, "block", **LARGE_ROW_OPTIONS)

    @classmethod
    def cut(
        cls, df: DataFrame, build_fn: Callable[[pa.Table], Block], block_bytes: int
    ) -> BlockTable:
        """Build one block per `block_bytes` of `text` in each partition, without splitting rows."""
        schema = _arrow_schema(BLOCK_FIELDS)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = rebatch(
                batches, lambda batch: byte_lengths(batch["text"]), block_bytes
            )
            for block_id, table in enumerate(
                tables, TaskContext.get().partitionId() << 32
            ):
                yield pa.record_batch(
                    _serialize_block(block_id, build_fn(table)), schema=schema
                )

        return cls(df.mapInArrow(build_blocks, BLOCK_FIELDS))

    def close(self) -> None:
        """Delete the stored blocks."""
        self._workspace.close()

    def size(self) -> int:
        """Return the sum of block sizes, where a block's size is its longest array's length."""
        return self._table.agg(F.sum("size")).first()[0] or 0

    def shard_count(self, max_shard_size: int) -> int:
        """Return the shard count for at most `max_shard_size` entries each, at least one per core."""
        return max(
            core_count(self._table.sparkSession),
            math.ceil(self.size() / max_shard_size),
        )

    def parts(self, n_parts: int) -> Iterator[BlockTable]:
        """Yield hash-partitioned views. Processing them sequentially needs less shuffle space."""
        for part_id in range(n_parts):
            part = copy.copy(self)
            part._table = self._table.filter(
                pmod(xxhash64("block"), n_parts) == part_id
            )
            yield part

    def rows(
        self, map_fn: Callable[[int, Block], Sequence], schema_ddl: str
    ) -> DataFrame:
        """Apply `map_fn` to each block's ID and arrays, and return its columns as a DataFrame."""
        schema = _arrow_schema(schema_ddl)

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, serialized in zip(
                    batch["block"].to_pylist(), batch["arrays"]
                ):
                    yield pa.record_batch(
                        list(map_fn(block_id, _deserialize_block(serialized))),
                        schema=schema,
                    )

        return self._table.mapInArrow(map_blocks, schema_ddl)

    def send(
        self, request_fn: Callable[[Block], tuple[np.ndarray, Columns]]
    ) -> DataFrame:
        """Pack each block's requests into one chunk per shard.

        `request_fn` returns the target shard of each request and the integer request columns.
        """

        def pack_requests(block_id: int, block: Block) -> Sequence:
            shards, columns = request_fn(block)
            order = _argsort_by_shard(shards)
            starts = np.flatnonzero(run_start_mask(shards[order]))
            sizes = np.diff(starts, append=len(order))
            packed = _pack_chunks([column[order] for column in columns], sizes)
            return np.full(len(starts), block_id), shards[order[starts]], sizes, packed

        return self.rows(pack_requests, SHARD_CHUNK_FIELDS)

    def meet(
        self,
        responses: DataFrame,
        map_fn: Callable[[Block, pa.Table], Sequence],
        schema_ddl: str,
    ) -> DataFrame:
        """Cogroup blocks with `responses` on `block` and apply `map_fn` to each group."""
        return self._cogroup(
            responses, lambda _, block, group: map_fn(block, group), schema_ddl
        )

    def revise(
        self, responses: DataFrame, update_fn: Callable[[Block, pa.Table], Block]
    ) -> BlockTable:
        """Update each block from its responses, store the results and delete the old blocks."""

        def update_block(block_id: int, block: Block, group: pa.Table) -> Sequence:
            return _serialize_block(block_id, update_fn(block, group))

        updated = BlockTable(self._cogroup(responses, update_block, BLOCK_FIELDS))
        self.close()
        return updated

    def _cogroup(
        self,
        responses: DataFrame,
        map_fn: Callable[[int, Block, pa.Table], Sequence],
        schema_ddl: str,
    ) -> DataFrame:
        schema = _arrow_schema(schema_ddl)

        def process_group(block_row: pa.Table, group: pa.Table) -> pa.Table:
            columns = map_fn(
                block_row["block"][0].as_py(),
                _deserialize_block(block_row["arrays"][0]),
                group,
            )
            return pa.table(list(columns), schema=schema)

        blocks = self._table.groupBy("block")
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            process_group, schema_ddl
        )
