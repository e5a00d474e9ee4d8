"""Cluster similar items into connected components using their shared hash buckets."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from textlens.llm.common.workspace import CheckpointWorkspace
from textlens.plans.partitioning import broadcast_if_small

# Buckets are salted into tiles of this size to spread their comparisons across tasks.
TILE_SIZE = 256
# Initial sample size for comparisons in large buckets, and its growth factor per round.
FIRST_SCOUTS, SCOUT_GROWTH = 3, 32
DRAW_RANGE = 1 << 40
# Size of a broadcast row that contains a struct, measured in narrow rows.
WIDE_ROW = 4
# Maximum edges to contract in a single task, and star steps between convergence checks.
EDGES_PER_MERGE, STEPS_PER_MERGE = 500_000, 4
# Number of earlier buckets tracked per bucket member, used to skip duplicate comparisons.
REMEMBERED_BUCKETS = 4
# Buckets may be pooled if their core exceeds this size and their sizes are within this factor.
POOL_FACTOR = 4

LinkPredicate = Callable[[Column, Column], Column]
PairVerifier = Callable[[DataFrame], DataFrame]
DetailLoader = Callable[[DataFrame], DataFrame]


def _canonical_edge(left: Column | str, right: Column | str) -> tuple[Column, Column]:
    return greatest(left, right).alias("high"), least(left, right).alias("low")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that violate the star structure, with their minimum neighbour as `least`."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    nodes = nodes.agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).drop(
        "degree"
    )


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    """Run several star steps on a bounded edge set in one partition, without a shuffle."""
    edges = edges.coalesce(1)
    min_node = least("node", F.min("neighbour").over(Window.partitionBy("node")))
    for _ in range(STEPS_PER_MERGE):
        large_star = (
            _symmetrize_edges(edges)
            .withColumn("low", min_node)
            .filter("neighbour > node")
        )
        small_star = large_star.withColumn(
            "least", F.min("low").over(Window.partitionBy("neighbour"))
        )
        edges = small_star.selectExpr(
            "if(low = least, neighbour, low) AS high", "least AS low"
        )
    return edges.distinct()


def connected_components(edges: DataFrame, workspace: CheckpointWorkspace) -> DataFrame:
    """Contract `(high, low)` edges until each non-root node points to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which need O(log^2 n)
    passes even on a chain. Unless all edges fit in one task, each node's minimum neighbour is
    aggregated and joined back, so a high-degree node's edges need not share a partition.
    """
    edges = workspace.store(
        edges.filter("high != low").select(*_canonical_edge("high", "low"))
    )
    if edges.count() <= EDGES_PER_MERGE:
        while True:
            edges = workspace.store(_contract_edges_locally(edges))
            if _find_non_star_nodes(edges.coalesce(1)).isEmpty():
                return edges

    edges = workspace.store(edges.distinct())
    while True:
        non_star_nodes = workspace.store(_find_non_star_nodes(edges))
        if non_star_nodes.isEmpty():
            return edges

        large_star = edges.join(
            broadcast_if_small(non_star_nodes), col("low") == col("node"), "left"
        )
        large_star = large_star.select("high", coalesce("least", "low").alias("low"))
        min_neighbours = workspace.store(
            large_star.groupBy("high").agg(F.min("low").alias("least"))
        )
        small_star = large_star.join(broadcast_if_small(min_neighbours), "high").filter(
            "low != least"
        )
        small_star = (
            small_star.select("low", "least").union(min_neighbours).toDF("high", "low")
        )
        edges = workspace.store(small_star.distinct())


def _find_colliding_nodes(
    members: DataFrame, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return one row per node that shares a bucket, with those buckets and their total size."""
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    bucket_sizes = workspace.store(bucket_sizes)
    # Repartition first: map-side partial aggregation would build costly single-bucket lists.
    collisions = members.drop("traits").join(bucket_sizes, "bucket").repartition("node")
    multi_pair_buckets = collect_list(when(col("size") > 2, col("bucket")))
    colliding_nodes = collisions.groupBy("node").agg(
        F.sum("size").alias("company"),
        collect_list("bucket").alias("buckets"),
        sort_array(multi_pair_buckets, asc=False).alias("crowded"),
    )
    return workspace.store(
        colliding_nodes.join(members.select("node", "traits").distinct(), "node")
    )


def _leader_pairs(
    sharers: DataFrame, may_link: LinkPredicate, workspace: CheckpointWorkspace
) -> DataFrame:
    """Pair each bucket's members with its most central node, the likely source of duplicates."""
    members = sharers.select(
        explode("buckets").alias("bucket"), "company", "node", "traits"
    )
    leader = F.max(struct("company", "node", "traits")).alias("leader")
    leaders = workspace.store(members.groupBy("bucket").agg(leader))
    return (
        members.join(leaders, "bucket")
        .filter(col("node") != col("leader.node"))
        .filter(may_link(col("traits"), col("leader.traits")))
        .select(*_canonical_edge("node", "leader.node"))
        .distinct()
    )


def _component_sizes(star_edges: DataFrame) -> DataFrame:
    return star_edges.groupBy("low").agg((count("*") + 1).alias("n_nodes"))


def _build_bucket_cells(
    sharers: DataFrame, star_edges: DataFrame, n_earlier_buckets: int
) -> DataFrame:
    """Group the members of buckets with more than two nodes into cells by bucket and component.

    Each cell lists up to about `TILE_SIZE` members in `seats`, so a cluster of near-duplicates
    takes only a few rows per bucket and can be relabelled in bulk.
    """
    labels = star_edges.join(_component_sizes(star_edges), "low").withColumnRenamed(
        "high", "node"
    )
    labelled_nodes = sharers.filter(size("crowded") > 0).join(labels, "node", "left")
    tile = pmod(xxhash64("node"), ceil(col("n_nodes") / TILE_SIZE))
    earlier_buckets = F.slice("crowded", col("place") + 2, n_earlier_buckets).alias(
        "earlier"
    )
    return (
        labelled_nodes.select("*", posexplode("crowded").alias("place", "bucket"))
        .groupBy("bucket", coalesce("low", "node").alias("component"), zeroifnull(tile))
        .agg(collect_list(struct("node", earlier_buckets)).alias("seats"))
        .select("bucket", "component", "seats")
    )


def _relabel_cells(cells: DataFrame, star_edges: DataFrame) -> DataFrame:
    cells = cells.join(star_edges, col("component") == col("high"), "left")
    return cells.select(
        "bucket", coalesce("low", "component").alias("component"), "seats"
    )


def _filter_multi_component_buckets(
    cells: DataFrame, workspace: CheckpointWorkspace
) -> tuple[DataFrame, int]:
    """Return the cells of multi-component buckets and the size of the largest such bucket.

    The `core` column identifies each bucket's largest component.
    """
    cells = workspace.store(cells)
    component_counts = cells.groupBy("bucket", "component").agg(
        F.sum(size("seats")).alias("count")
    )
    bucket_stats = component_counts.groupBy("bucket").agg(
        max_by("component", "count").alias("core"),
        F.max("count").alias("core_size"),
        F.sum("count").alias("size"),
    )
    bucket_stats = workspace.store(bucket_stats.filter("size > core_size"))
    max_bucket_size = bucket_stats.agg(F.max("size")).first()[0] or 0
    cells = cells.join(bucket_stats, "bucket")
    return workspace.store(cells) if max_bucket_size else cells, max_bucket_size


def _explode_members(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Explode cells into one row per `member`, joined with its features."""
    members = cells.select("bucket", "core", "size", "component", inline("seats"))
    member = struct("node", "traits", "component", "earlier").alias("member")
    return members.join(features, "node").select("bucket", "core", "size", member)


def _sample_candidate_pairs(
    cells: DataFrame, features: DataFrame, sample_size: int, may_link: LinkPredicate
) -> DataFrame:
    """Pair each non-core member with samples of its bucket's core and non-core members.

    Each sample has about `sample_size` members. The sampling hash excludes the bucket, so buckets
    with the same members get the same sample.
    """

    def is_sampled(member: Column) -> Column:
        hash_fraction = (
            pmod(xxhash64(member["node"], lit(sample_size)), DRAW_RANGE) / DRAW_RANGE
        )
        return (
            hash_fraction * expr("if(component = core, core_size, size - core_size)")
            < sample_size
        )

    sampled_members = _explode_members(
        cells.withColumn("seats", F.filter("seats", is_sampled)), features
    )
    return (
        _explode_members(cells.filter("component != core"), features)
        .join(sampled_members.select("bucket", col("member").alias("scout")), "bucket")
        .withColumn("pooled", lit(False))
        .filter("member.component != scout.component")
        .filter(may_link(col("member.traits"), col("scout.traits")))
        .select(*_canonical_edge("member.node", "scout.node"))
    )


def _stray_pairs(seats: DataFrame, may_link: LinkPredicate, pooled: bool) -> DataFrame:
    """Generate all cross-component candidate pairs in a bucket or pool from its non-core members.

    In unpooled buckets, a pair is skipped if both nodes list the same earlier bucket. It is never
    skipped in the first bucket they share.
    """
    is_new_pair = (
        lit(True) if pooled else ~arrays_overlap("stray.earlier", "member.earlier")
    )
    seats = seats.select(
        "bucket", "member", "core", ceil(col("size") / TILE_SIZE).alias("n")
    )
    non_core = seats.filter("member.component != core").select(
        "bucket",
        explode(sequence(lit(0), col("n") - 1)).alias("tile"),
        col("member").alias("stray"),
    )
    salted_members = seats.withColumn("tile", pmod(xxhash64("member.node"), "n"))
    return (
        non_core.join(salted_members, ["bucket", "tile"])
        .withColumn("pooled", lit(pooled))
        .filter("member.component = core OR member.component < stray.component")
        .filter(may_link(col("stray.traits"), col("member.traits")))
        .filter(is_new_pair)
        .select(*_canonical_edge("stray.node", "member.node"))
    )


def _merge_overlapping_buckets(
    cells: DataFrame, star_edges: DataFrame, workspace: CheckpointWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Merge buckets into pools, returning the pool members and the cells of unpooled buckets.

    Near-duplicates share most of their buckets. Buckets with the same core and a similar size are
    pooled when that saves comparisons. A pool contains each of their non-core members and each
    node of the core component once.
    """
    pool_id = xxhash64("core", floor(log(float(POOL_FACTOR), "size")))
    can_pool = col("core_size") > POOL_FACTOR
    cells = cells.withColumn(
        "pool", when(can_pool, pool_id).otherwise(xxhash64("component"))
    )
    non_core = cells.filter(can_pool).filter("component != core")
    non_core = non_core.withColumn("node", explode("seats.node"))
    non_core = non_core.groupBy("pool", "core", "node", "component")
    non_core = workspace.store(non_core.agg(F.sum("size").alias("n_tests")))
    pools = workspace.store(
        non_core.groupBy("pool", "core")
        .agg(count("*").alias("n_strays"), avg("n_tests").alias("tests_per_stray"))
        .join(_component_sizes(star_edges), col("core") == col("low"))
        .withColumn("size", col("n_strays") + col("n_nodes"))
        .filter("size <= 2 * tests_per_stray")
        .select("pool", "core", "size")
    )
    roots = pools.withColumn("node", col("core"))
    core_members = roots.unionByName(
        star_edges.toDF("node", "core").join(pools, "core")
    )
    members = non_core.drop("n_tests").join(pools, ["pool", "core"])
    members = members.unionByName(core_members.withColumn("component", col("core")))
    return members, cells.join(pools, "pool", "left_anti")


def _remaining_candidate_pairs(
    cells: DataFrame,
    features: DataFrame,
    star_edges: DataFrame,
    may_link: LinkPredicate,
    detail_filter: tuple[DetailLoader, LinkPredicate] | None,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Return `_stray_pairs` for all buckets. Details are loaded only for pools, where it is cheap."""
    pool_members, unpooled_cells = _merge_overlapping_buckets(
        cells, star_edges, workspace
    )
    pool_members = pool_members.join(features, "node")
    may_link_in_pool = may_link
    if detail_filter:
        load_details, details_match = detail_filter
        pool_members = load_details(pool_members).withColumn(
            "traits", struct("traits", "details")
        )

        def may_link_in_pool(left: Column, right: Column) -> Column:
            is_candidate = may_link(left["traits"], right["traits"])
            return is_candidate & details_match(left["details"], right["details"])

    member = struct("node", "traits", "component").alias("member")
    pool_members = workspace.store(
        pool_members.select(col("pool").alias("bucket"), member, "core", "size")
    )
    pairs = _stray_pairs(
        workspace.store(_explode_members(unpooled_cells, features)),
        may_link,
        pooled=False,
    )
    return pairs.union(_stray_pairs(pool_members, may_link_in_pool, pooled=True))


def link_buckets(
    members: DataFrame,
    may_link: LinkPredicate,
    verify_pairs: PairVerifier,
    workspace: CheckpointWorkspace,
    strict_filter: tuple[DataFrame, LinkPredicate] | None = None,
    detail_filter: tuple[DetailLoader, LinkPredicate] | None = None,
) -> DataFrame:
    """Cluster nodes that share a bucket and pass both checks, without enumerating all pairs.

    Members are first compared with their bucket's leader, which links a cluster of near-duplicates
    in linear time. Clusters that exclude the leader are linked through a few sampled members.
    After that, only pairs still in different components are compared. Nothing is capped, so the
    components match those of an exhaustive pairwise comparison. Buckets may be pooled, so some
    pairs with no common bucket are also compared; the checks must reject any unwanted ones.

    Args:
        members: Distinct rows of `bucket`, `node` and the node's features in `traits`.
        may_link: A cheap, symmetric predicate on the features of two nodes.
        verify_pairs: Takes candidate pairs `(high, low)` and returns the true matches.
        workspace: Stores the intermediate tables and the result.
        strict_filter: A table of larger `traits` by `node` and a stricter predicate on them, used
            only after the leader pass. Where the `pooled` column is false, the predicate may read
            `bucket` to accept a pair in only one of its buckets.
        detail_filter: A function that adds `details` to rows with a `node`, and a strict predicate
            on the details of two nodes. Applied to pairs in pools.

    Returns:
        `node` and `component` (the minimum reachable node), for nodes where the two differ.
    """
    colliding_nodes = _find_colliding_nodes(members, workspace)
    checked_pairs = workspace.store(_leader_pairs(colliding_nodes, may_link, workspace))
    star_edges = connected_components(verify_pairs(checked_pairs), workspace)

    features, may_link = strict_filter or (
        colliding_nodes.select("node", "traits"),
        may_link,
    )
    sample_size, is_last_round = FIRST_SCOUTS, False
    cells, max_bucket_size = _filter_multi_component_buckets(
        _build_bucket_cells(
            colliding_nodes, star_edges, 0 if strict_filter else REMEMBERED_BUCKETS
        ),
        workspace,
    )
    while max_bucket_size and not is_last_round:
        is_last_round = max_bucket_size <= SCOUT_GROWTH * sample_size
        if is_last_round:
            candidates = _remaining_candidate_pairs(
                cells, features, star_edges, may_link, detail_filter, workspace
            )
        else:
            # Few sampled pairs pass a strict filter, so only sample buckets too large to check fully.
            large_bucket_cells = cells.filter(
                col("size") > (SCOUT_GROWTH if strict_filter else 4) * sample_size
            )
            candidates = _sample_candidate_pairs(
                large_bucket_cells, features, sample_size, may_link
            )
        candidates = workspace.store(
            candidates.distinct().join(checked_pairs, ["high", "low"], "left_anti")
        )
        checked_pairs = checked_pairs.union(candidates)
        sample_size = SCOUT_GROWTH * sample_size
        if not candidates.isEmpty():
            star_edges = connected_components(
                star_edges.unionByName(verify_pairs(candidates)), workspace
            )
            if not is_last_round:
                cells, max_bucket_size = _filter_multi_component_buckets(
                    _relabel_cells(cells, star_edges), workspace
                )
    return star_edges.toDF("node", "component")


def with_both_sides(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join a `(node, content)` table to both nodes of each pair, as `left` and `right`."""
    return pairs.join(contents.toDF("high", "left"), "high").join(
        contents.toDF("low", "right"), "low"
    )
