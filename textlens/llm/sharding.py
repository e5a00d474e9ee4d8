"""Assign rows to shards using consistent hashing with bounded loads (Mirrokni et al., 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node at or after its
key's hash, moving clockwise past any full shards. No shard exceeds its capacity, and few rows are
reassigned when the data or the number of shards changes. Spark SQL only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from textlens.llm.common.documents import merge_result_columns
from textlens.llm.common.workspace import CheckpointWorkspace
from textlens.plans.partitioning import broadcast_if_small
from textlens.sources.small import create_local_dataframe

# Ring positions use 52 bits so that a double can represent them exactly.
RING_BITS = 52
MAX_RING_POINTS = 1_000_000


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded loads.

    Attributes:
        n_shards: Number of shards. Shard ids start at 0.
        virtual_nodes: Number of ring points per shard. Higher values reduce overflow.
        slack: Fraction by which a shard may exceed the mean load. With 0, row counts differ by at
            most one.
    """

    n_shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.n_shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node and a slack of 0 or more"
            )
        if self.n_shards * self.virtual_nodes > MAX_RING_POINTS:
            raise ValueError(f"A ring may have at most {MAX_RING_POINTS:,} points")

    def points(self) -> list[tuple[int, int]]:
        """Return sorted `(position, shard)` pairs. A shard's points do not depend on other shards."""
        shard_by_position = {
            _ring_position(f"{shard}:{node}"): shard
            for shard in range(self.n_shards)
            for node in range(self.virtual_nodes)
        }
        return sorted(shard_by_position.items())

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's row capacity for a dataset of `n_rows` rows."""
        base_capacity, remainder = divmod(
            n_rows + math.ceil(self.slack * n_rows), self.n_shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.n_shards)]


def _ring_position(node_key: str) -> int:
    return int(hashlib.md5(node_key.encode()).hexdigest(), 16) % 2**RING_BITS


def _next_open_shards(
    node_shards: Sequence[int], open_shards: Collection[int]
) -> list[int]:
    """Map each arc to the next shard clockwise with spare capacity. The last arc wraps around."""
    targets = [next(shard for shard in node_shards if shard in open_shards)]
    for shard in reversed(node_shards):
        targets.append(shard if shard in open_shards else targets[-1])
    return targets[::-1]


def _add_row_numbers(
    df: DataFrame, group_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based row `number` within each group, ordered by column `part`, then by `order`.

    Each part is sorted in its own task. The group-level window processes only one row per part.
    """
    preceding_parts = (
        Window.partitionBy(group_col)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offset = zeroifnull(F.sum(count("*")).over(preceding_parts)).alias("before")
    part_row_number = row_number().over(
        Window.partitionBy(group_col, "part").orderBy(*order)
    )
    return (
        df.join(df.groupBy(group_col, "part").agg(part_offset), [group_col, "part"])
        .withColumn("number", col("before") + part_row_number - 1)
        .drop("part", "before")
    )


def _place_on_ring(
    df: DataFrame, key_col: str, ring: HashRing, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return each `row` with its ring segment (`arc`) and its sort key within a shard (`turn`).

    Exact duplicates are numbered before hashing so that every copy gets a distinct sort key.
    """
    position = shiftrightunsigned(xxhash64(col("row")[key_col]), 64 - RING_BITS)
    with CheckpointWorkspace(df.sparkSession) as staging:
        packed_df = df.select(struct("*").alias("row")).withColumns(
            {
                "content": xxhash64(col("row").cast("string")),
                "part": spark_partition_id(),
            }
        )
        numbered_df = _add_row_numbers(staging.store(packed_df), "content", ["content"])
        positioned_df = numbered_df.select(
            "row",
            position.cast("double").alias("position"),
            xxhash64("content", "number").alias("turn"),
        )
        splits = [-math.inf, *(point + 0.5 for point, _ in ring.points()), math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol="position", outputCol="arc"
        ).transform(positioned_df)
        return workspace.store(
            bucketed_df.select("row", col("arc").cast("int"), "turn")
        )


def assign_shards(df: DataFrame, ring: HashRing, key_col: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within that shard.

    Each pass routes pending rows to the next shard with spare capacity and carries any overflow to
    the next pass. A pass fills about half of the open shards, and only the first processes all
    rows. The result does not depend on partitioning. Null keys are hashed like any other key, and
    rows that share a key overflow individually. All columns are shuffled, so for wide rows, pass
    only the ids and join back afterwards.
    """
    spark = df.sparkSession
    workspace = CheckpointWorkspace(spark)
    pending_df = _place_on_ring(df, key_col, ring, workspace)
    n_rows = pending_df.count()
    capacities = ring.capacities(n_rows)
    loads = [0] * ring.n_shards
    node_shards = [shard for _, shard in ring.points()]
    n_parts = (
        16 * int(spark.conf.get("spark.sql.shuffle.partitions")) // ring.n_shards + 1
    )

    assigned_dfs = [
        pending_df.limit(0).select(
            "row", lit(0).alias("shard"), col("turn").alias("slot")
        )
    ]
    while sum(loads) < n_rows:
        open_shards = {
            shard for shard, load in enumerate(loads) if load < capacities[shard]
        }
        routes = [
            (arc, shard, loads[shard], capacities[shard])
            for arc, shard in enumerate(_next_open_shards(node_shards, open_shards))
        ]
        routes = create_local_dataframe(
            spark, routes, "arc int, shard int, load long, capacity long"
        )
        routed_df = pending_df.join(broadcast_if_small(routes), "arc")
        routed_df = routed_df.withColumn(
            "part", shiftright("turn", 64 - n_parts.bit_length())
        )
        routed_df = _add_row_numbers(routed_df, "shard", ["turn"])
        routed_df = workspace.store(
            routed_df.withColumn("slot", col("load") + col("number"))
        )

        assigned_dfs.append(
            routed_df.filter("slot < capacity").select("row", "shard", "slot")
        )
        pending_df = routed_df.filter("slot >= capacity").select(*pending_df.columns)
        for shard, n_assigned in assigned_dfs[-1].groupBy("shard").count().collect():
            loads[shard] += n_assigned

    result_df = reduce(DataFrame.union, assigned_dfs)
    return merge_result_columns(result_df, {"shard": col("shard"), "slot": col("slot")})


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned by shard, with contiguous slots in each file."""
    (
        assigned_df.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(path)
    )
