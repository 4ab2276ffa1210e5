"""Link similar members within groups of any size, without materializing all pairs.

Each task processes a tile of bounded size and returns only its spanning forest. Most groups fit in
one tile. Larger groups are hash-partitioned into blocks, and the most central member (the pivot)
is replicated to each, which connects most of a near-duplicate group in linear time. Members not
yet connected to the pivot are called loose. If many remain, provably isolated ones are pruned,
which eliminates groups that only share boilerplate, and groups with few candidates per member are
split into their buckets. The remaining loose members are compared with every other block, so group
sizes are never capped and no link is lost.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spyhop.functions.money import total
from spyhop.llm.batches import limit_batch_bytes
from spyhop.scale.joins import GroupAggregates
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics
from spyhop.scale.skew import get_shuffle_partitions

BLOCK_BYTES = 4 * 1024 * 1024

# Per-member overhead added to the payload size, which bounds the number of pairs in a tile.
_MEMBER_BYTES = 2048
# Up to this many blocks of loose members, direct comparison is cheaper than pruning them first.
_SMALL_GROUP_BLOCKS = 4

# Similarity predicate: maps the tile indices of a member and its candidates to a mask of matches.
Test = Callable[[int, np.ndarray], np.ndarray]


def find_component_roots(is_connected: np.ndarray, is_similar: Test) -> np.ndarray:
    """Return, for each member of a tile, the index of the first member in its connected component.

    Members flagged in ``is_connected`` come first and are known to be in the same component. A
    visited member is never tested as a candidate again.
    """
    roots = np.where(is_connected, 0, np.arange(len(is_connected)))
    stack = np.flatnonzero(is_connected).tolist()
    unvisited = np.flatnonzero(~is_connected)
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
            continue
        member = stack.pop()
        is_match = is_similar(member, unvisited)
        roots[unvisited[is_match]] = roots[member]
        stack += unvisited[is_match].tolist()
        unvisited = unvisited[~is_match]
    return roots


def _build_spanning_forests(
    tiled: DataFrame, payloads: DataFrame, make_predicate: Callable[[pa.Array], Test]
) -> DataFrame:
    """Return ``group``, ``node`` and ``root`` for each loose member linked within a tile."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["members"].offsets.to_pylist()
            members = batch["members"].values
            nodes = members.field("node").to_numpy()
            payload = members.field("payload")
            is_connected = ~members.field("is_loose").to_numpy(zero_copy_only=False)
            groups, roots = np.zeros_like(nodes), nodes.copy()
            for group, tile in zip(
                batch["group"].to_pylist(), map(slice, offsets, offsets[1:])
            ):
                root_indices = find_component_roots(
                    is_connected[tile], make_predicate(payload[tile])
                )
                groups[tile], roots[tile] = group, nodes[tile][root_indices]
            forest = pa.record_batch({"group": groups, "node": nodes, "root": roots})
            yield forest.filter(pa.array((roots != nodes) & ~is_connected))

    limit_batch_bytes(tiled.sparkSession)
    member = struct("is_loose", "node", "payload")
    return (
        tiled.join(payloads, "node")
        # Near duplicates compress so well that AQE would coalesce all their tiles into one task.
        .repartition(get_shuffle_partitions(tiled.sparkSession), "group", "tile")
        .groupBy("group", "tile")
        .agg(sort_array(collect_list(member)).alias("members"))
        .select("group", "members")
        .mapInArrow(search_tiles, "group long, node long, root long")
    )


def _blocks(weight: Column, block_bytes: int) -> Column:
    """Return an aggregate for the number of blocks needed by members with a non-null ``weight``."""
    return least(F.count(weight), ceil(F.sum(weight) / block_bytes))


def _assign_block(count: str) -> Column:
    return pmod(xxhash64("group", "node"), col(count))


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.Array], Test],
    find_isolated: Callable[[DataFrame], DataFrame],
    block_bytes: int = BLOCK_BYTES,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connectivity as all similar pairs in each group.

    ``members`` is scanned several times. It has long ``group`` and ``node`` columns, the payload
    size in ``bytes``, and a ``centrality`` that only affects performance. ``payloads`` has one
    ``payload`` per node. ``make_predicate`` builds the similarity predicate for a tile's payloads.
    ``find_isolated`` takes a DataFrame of nodes and returns some that are similar to no other.

    If groups are disjoint, ``buckets`` may supply smaller, overlapping groups such that any two
    similar nodes share a bucket. A node's centrality is then the total size of its buckets.
    """
    weight = col("bytes") + _MEMBER_BYTES
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _blocks(weight, block_bytes).alias("blocks"),
        max_by("node", "centrality").alias("pivot"),
    )
    large_groups = GroupAggregates(
        group_stats.filter(col("blocks") > 1), ["group"], "size"
    )
    is_pivot = col("node").eqNullSafe(col("pivot"))
    assigned_block = array(coalesce(_assign_block("blocks"), lit(0)))
    tiles = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
        assigned_block
    )
    tiled = large_groups.join(members, "left").select(
        "group", "node", (~is_pivot).alias("is_loose"), explode(tiles).alias("tile")
    )
    forests = _build_spanning_forests(tiled, payloads, make_predicate)
    edges = []
    if large_groups.largest:
        forests = materialize_as_table(forests)
        with_roots = large_groups.join(members).join(forests, ["group", "node"], "left")
        is_loose = (coalesce("root", "node") != col("pivot")).alias("is_loose")
        flagged, metrics = materialize_with_metrics(
            materialize_as_table,
            with_roots.select(*members.columns, is_loose),
            loose_bytes=total(weight, where=col("is_loose")),
        )
        if metrics["loose_bytes"] > _SMALL_GROUP_BLOCKS * block_bytes:
            isolated = find_isolated(flagged.select("node").distinct())
            prunable = isolated.withColumn("is_loose", lit(True))
            flagged = materialize_as_table(
                flagged.join(prunable, prunable.columns, "left_anti")
            )
            flagged, subgroups = _split_sparse_groups(
                flagged, buckets, weight, block_bytes
            )
            if subgroups is not None:
                edges = [
                    link_within_groups(
                        subgroups, payloads, make_predicate, find_isolated, block_bytes
                    )
                ]
        cross_block_forests = _build_spanning_forests(
            _tile_loose_members(flagged, weight, block_bytes), payloads, make_predicate
        )
        forests = forests.unionByName(cross_block_forests)
    return reduce(
        DataFrame.unionByName, edges, forests.select("node", "root").toDF("src", "dst")
    )


def _split_sparse_groups(
    members: DataFrame, buckets: DataFrame | None, weight: Column, block_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of dense groups, and the buckets that replace sparse groups, if any.

    A group is sparse if it has many loose members and their average candidate count is below the
    group size. Only buckets with a loose member can add an edge, and buckets with identical members
    are deduplicated.
    """
    if buckets is None:
        return members, None
    is_loose = col("is_loose")
    size = F.count("*").alias("size")
    has_many_loose = _blocks(when(is_loose, weight), block_bytes) > _SMALL_GROUP_BLOCKS
    is_sparse = has_many_loose & (avg(when(is_loose, col("centrality"))) < F.count("*"))
    group_stats = members.groupBy("group").agg(size, is_sparse.alias("is_sparse"))
    sparse_groups = GroupAggregates(group_stats.filter("is_sparse"), ["group"], "size")
    if not sparse_groups.largest:
        return members, None
    dense_members = (
        sparse_groups.join(members, "left")
        .filter(isnull("is_sparse"))
        .select(*members.columns)
    )
    bucketed = sparse_groups.join(members).drop("group", "size").join(buckets, "node")
    fingerprint = struct(
        F.min("node").alias("first"), bit_xor(xxhash64("node")).alias("all")
    )
    distinct_buckets = (
        bucketed.groupBy("group")
        .agg(size, fingerprint.alias("membership"), some(is_loose).alias("is_open"))
        .filter(col("is_open") & (col("size") > 1))
        .groupBy("size", "membership")
        .agg(F.min("group").alias("group"))
    )
    subgroups = GroupAggregates(
        distinct_buckets.select("group", "size"), ["group"], "size"
    ).join(bucketed)
    return dense_members, materialize_as_table(
        subgroups.select("group", "node", "bytes", "centrality")
    )


def _tile_loose_members(
    members: DataFrame, weight: Column, block_bytes: int
) -> DataFrame:
    """Build tiles that pair each block of loose members with every other block in its group."""
    is_loose = col("is_loose")
    block_counts = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _blocks(when(is_loose, weight), block_bytes).alias("loose"),
        _blocks(when(~is_loose, weight), block_bytes).alias("settled"),
    )
    block = when(is_loose, _assign_block("loose")).otherwise(
        col("loose") + _assign_block("settled")
    )
    partner_count = col("loose") + when(is_loose, col("settled")).otherwise(0)
    tile = sort_array(array("block", "partner")).alias("tile")
    return (
        GroupAggregates(block_counts.filter(col("loose") > 0), ["group"], "size")
        .join(members)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .filter(col("block") != col("partner"))
        .select("group", "node", "is_loose", tile)
        # Spark's size estimate ignores the explode, so without the hint it might broadcast this.
        .hint("merge")
    )
