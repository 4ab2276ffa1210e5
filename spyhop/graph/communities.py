"""Community detection for wallets that trade mostly among themselves.

Implements a parallel variant of the Louvain method (Blondel et al., 2008). Nodes move between
communities, communities are contracted into nodes, and this repeats until no merge improves
modularity. A sweep is accepted only if it increases the exact modularity, so the algorithm
terminates without a cap on sweeps or levels. Sampling is hash-based, so results are deterministic.
"""

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from spyhop.functions.money import total
from spyhop.graph.edges import ENDPOINT_COLUMNS, get_counterparty_legs, get_wallet_pairs
from spyhop.graph.neighbourhoods import PartitionedAdjacency
from spyhop.operators.trades import build_wallet_encoder
from spyhop.scale.joins import join_group_aggregates, join_lookup
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics
from spyhop.scale.ranking import top_k
from spyhop.schemas import CONTRACT
from spyhop.sources.inputs import read_input

logger = logging.getLogger(__name__)

# Moving every wallet at once would make neighbours oscillate between communities.
_MOVE_FRACTION = 0.8
# Once a sweep gains less than this, contracting the graph converges faster than sweeping again.
_MIN_MODULARITY_GAIN = 0.005

_PAIRS_SCHEMA = "address long, counterparty long, weight long"
_CANDIDATE_TYPE = "struct<worth double, own boolean, volume long, community long, members long, links long>"
_CANDIDATES_SCHEMA = f"address long, degree long, reach array<int>, here {_CANDIDATE_TYPE}, there {_CANDIDATE_TYPE}"


@dataclass(frozen=True)
class _Clustering:
    """A community assignment and its proposed moves.

    Attributes:
        nodes: Each node's current ``community`` and proposed community (``choice``).
        score: Modularity scaled by ``link_ends**2`` so that it is an exact integer.
        restless: Number of nodes whose best community is not their current one.
        keenest: Address of the node with the largest gain from moving.
    """

    nodes: DataFrame
    score: int
    restless: int
    keenest: int | None


def wallet_communities(trades: DataFrame) -> DataFrame:
    """Return each connected wallet with its community's ID (minimum address) and size.

    Always runs Louvain from two initializations and keeps the result with higher modularity. One
    groups wallets by their most-traded collection, so the result is never worse than that grouping.
    The other starts from singleton communities, so it can find communities within a collection.
    """
    encoder = build_wallet_encoder(trades)
    trades = encoder.encode(trades, "buyer", "seller")
    trade_counts = get_counterparty_legs(trades).groupBy("address", CONTRACT).count()
    with PartitionedAdjacency(
        get_wallet_pairs(trades).withColumn("weight", lit(1).cast("long"))
    ) as graph:
        wallets = materialize_as_table(
            top_k(
                trade_counts, ["address"], [desc("count"), asc_nulls_last(CONTRACT)], 1
            )
            .select("address", xxhash64(CONTRACT).alias("favourite"))
            .join(graph.nodes.withColumnRenamed("partners", "degree"), "address")
        )
        link_ends = max(graph.size, 1)
        seed_dfs = [
            wallets.withColumn("community", F.col(seed_col))
            for seed_col in ("favourite", "address")
        ]
        seed_dfs = [df.drop("favourite") for df in seed_dfs]
        # Later levels consist of many small Spark jobs, so run both initializations concurrently.
        with ThreadPoolExecutor(len(seed_dfs)) as pool:
            with_session = inheritable_thread_target(trades.sparkSession)
            futures = [
                pool.submit(with_session(_detect_communities), graph, link_ends, df)
                for df in seed_dfs
            ]
    score, labels = max(
        (future.result() for future in futures), key=lambda result: result[0]
    )
    logger.info("wallet communities: modularity %.4f", score / link_ends**2)
    labelled = labels.join(encoder.table("address", "wallet"), "address")
    labelled = materialize_as_table(labelled.select("wallet", "community"))
    communities = labelled.groupBy("community").agg(
        F.min("wallet").alias("community_id"), F.count("*").alias("community_wallets")
    )
    members = join_group_aggregates(
        labelled, communities, ["community"], "community_wallets"
    )
    return members.select(
        F.col("wallet").alias("address"), "community_id", "community_wallets"
    )


def _detect_communities(
    graph: PartitionedAdjacency, link_ends: int, nodes: DataFrame
) -> tuple[int, DataFrame]:
    """Run Louvain levels until convergence and return the score and each wallet's ``community``."""
    labels = nodes.select("address", "community")
    score = 0
    with ExitStack() as exit_stack:
        for level in count():
            initial = _evaluate_clustering(graph, nodes, link_ends)
            optimized = _run_local_moves(graph, initial, link_ends, level)
            if level and optimized is initial:
                return score, labels
            new_labels = optimized.nodes.select("address", "community")
            if level:
                merged = join_lookup(
                    labels, new_labels.toDF("community", "into"), ["community"], "left"
                )
                new_labels = merged.select(
                    "address", coalesce("into", "community").alias("community")
                )
            labels, score = new_labels, score + optimized.score - (
                initial.score if level else 0
            )
            graph, nodes = _contract_graph(graph, optimized.nodes)
            exit_stack.close()
            exit_stack.enter_context(graph)


def _run_local_moves(
    graph: PartitionedAdjacency, best: _Clustering, link_ends: int, level: int
) -> _Clustering:
    """Run local-move sweeps while the modularity gain exceeds ``_MIN_MODULARITY_GAIN``.

    A sweep that does not improve the score is discarded and retried with fewer nodes moving.
    """
    move_fraction = 1.0 if level else _MOVE_FRACTION
    for sweep in count():
        if not best.restless:
            return best
        uniform_hash = xxhash64(lit(level), lit(sweep), "address") / 2.0**64 + 0.5
        should_move = (uniform_hash < move_fraction) | (
            F.col("address") == best.keenest
        )
        community = (
            when(should_move, F.col("choice"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        updated_nodes = best.nodes.select("address", "degree", "reach", community)
        candidate = _evaluate_clustering(graph, updated_nodes, link_ends)
        if candidate.score > best.score + _MIN_MODULARITY_GAIN * link_ends**2:
            best = candidate
        elif candidate.score > best.score:
            return candidate
        elif move_fraction:
            move_fraction = (
                move_fraction / 2 if move_fraction * best.restless > 2 else 0
            )
        else:
            # Even the best single move's apparent gain was only floating-point error.
            return best


def _evaluate_clustering(
    graph: PartitionedAdjacency, nodes: DataFrame, link_ends: int
) -> _Clustering:
    """Compute a clustering's modularity score and the best community for each node."""
    volumes = nodes.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("members")
    )
    nodes_with_stats = join_group_aggregates(nodes, volumes, ["community"], "members")
    candidates = _find_block_candidates(graph, nodes_with_stats, link_ends)
    if graph.hubs is not None:
        candidates = candidates.unionByName(
            _find_hub_candidates(graph, nodes_with_stats, link_ends)
        )
    # To stop two singletons from swapping, only the one with the smaller (volume, community) moves.
    current_key, target_key = (
        struct(f"{side}.volume", f"{side}.community") for side in ("here", "there")
    )
    can_move = (current_key < target_key) | (
        F.col("here.members") + F.col("there.members") > 2
    )
    has_better_community = ~F.col("there.own")
    node_cols = "address", "degree", "reach"
    move_cols = (
        "here.community",
        F.col("there.community").alias("wish"),
        can_move.alias("may_go"),
    )
    candidates, metrics = materialize_with_metrics(
        lambda df: materialize_as_table(df.select(*node_cols, *move_cols)),
        candidates,
        inside=total("here.links"),
        by_chance=total(F.col("degree").cast("decimal(18,0)") * F.col("here.volume")),
        restless=count_if(has_better_community),
        keenest=F.max(struct(F.col("there.worth") - F.col("here.worth"), "address"))[
            "address"
        ],
    )
    should_move = F.col("may_go") | (F.col("address") == metrics["keenest"])
    next_community = when(should_move, F.col("wish")).otherwise(F.col("community"))
    return _Clustering(
        candidates.select(*node_cols, "community", next_community.alias("choice")),
        metrics["inside"] * link_ends - int(metrics["by_chance"]),
        metrics["restless"],
        metrics["keenest"],
    )


def _find_block_candidates(
    graph: PartitionedAdjacency, nodes_with_stats: DataFrame, link_ends: int
) -> DataFrame:
    """Return each non-hub node's current community as ``here`` and its best one as ``there``."""

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def score_candidates(edges: pa.Table, nodes: pa.Table) -> pa.Table:
        address, degree, community, volume, members = (
            nodes[name].fill_null(0).to_numpy()
            for name in ("address", "degree", "community", "volume", "members")
        )
        src, dst = map(
            pd.Index(address).get_indexer,
            (edges[col].to_numpy() for col in ENDPOINT_COLUMNS),
        )
        src_nodes = np.flatnonzero(np.bincount(src))
        # Each community is represented by its first node in this block. A node's current community
        # is always a candidate, even if the node has no edge into it.
        _, first_idx, inverse_idx = np.unique(
            community, return_index=True, return_inverse=True
        )
        candidate_keys = (
            np.r_[src, src_nodes] * len(address)
            + first_idx[inverse_idx][np.r_[dst, src_nodes]]
        )
        candidate_idx, candidate_keys = pd.factorize(candidate_keys)
        node, peer = np.divmod(candidate_keys, len(address))
        weight = np.bincount(
            candidate_idx[: len(src)], edges["weight"].to_numpy(), len(candidate_keys)
        )
        is_current = community[node] == community[peer]
        gain = weight - degree[node] * (
            (volume[peer] - is_current * degree[node]) / link_ends
        )
        fields = {
            "worth": gain,
            "own": is_current,
            "volume": volume[peer],
            "community": community[peer],
        }
        order = np.lexsort([*reversed(fields.values()), node])
        fields |= {"members": members[peer], "links": weight.astype(np.int64)}
        current, best = (
            pa.StructArray.from_arrays(
                [values[order[mask]] for values in fields.values()], list(fields)
            )
            for mask in (is_current[order], np.diff(node[order], append=-1) != 0)
        )
        result = nodes.select(["address", "degree", "reach"]).take(src_nodes)
        return result.append_column("here", current).append_column("there", best)

    return graph.visit(
        ~F.col("of_hub"),
        nodes_with_stats,
        score_candidates,
        _CANDIDATES_SCHEMA,
        "community",
        private=["degree"],
    )


def _find_hub_candidates(
    graph: PartitionedAdjacency, nodes_with_stats: DataFrame, link_ends: int
) -> DataFrame:
    """Return each hub's current and best community, summing its edge weights across blocks."""
    hubs = nodes_with_stats.join(broadcast(graph.hubs), "address")
    community_cols = "community", "volume", "members"
    dst_nodes = nodes_with_stats.select(
        F.col("address").alias("counterparty"), *community_cols
    )
    neighbours = graph.links.where("of_hub").join(dst_nodes, "counterparty")
    is_current = F.col("own")
    degree = F.col("degree")
    volume = F.col("volume")
    volume_excluding_node = volume - when(is_current, degree).otherwise(0)
    candidates = (
        hubs.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("address", *community_cols)
        .agg(total("weight").alias("links"), bool_or(isnull("weight")).alias("own"))
        .join(broadcast(hubs.drop(*community_cols)), "address")
        .withColumn(
            "worth", F.col("links") - degree * (volume_excluding_node / link_ends)
        )
    )
    candidate = struct("worth", "own", "volume", "community", "members", "links")
    return candidates.groupBy("address", "degree", "reach").agg(
        F.max(when(is_current, candidate)).alias("here"),
        F.max(candidate).alias("there"),
    )


def _contract_graph(
    graph: PartitionedAdjacency, nodes: DataFrame
) -> tuple[PartitionedAdjacency, DataFrame]:
    """Contract each community into a single node.

    Return the graph of inter-community edges and its nodes, each in a singleton community.
    Communities with no inter-community edges are dropped.
    """

    def relabel(edges: pa.Table, endpoints: pa.Table) -> pa.Table:
        node_index = pd.Index(endpoints["address"].to_numpy())
        community = endpoints["community"].to_numpy()
        pair = [
            community[node_index.get_indexer(edges[col].to_numpy())]
            for col in ENDPOINT_COLUMNS
        ]
        return pa.table(
            [np.minimum(*pair), np.maximum(*pair), edges["weight"]],
            [*ENDPOINT_COLUMNS, "weight"],
        )

    is_ascending = F.col("address") < F.col("counterparty")
    labels = nodes.select("address", "reach", "community")
    pairs = graph.visit(is_ascending, labels, relabel, _PAIRS_SCHEMA, "community")
    community_edges = (
        pairs.where(is_ascending)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
    )
    graph = PartitionedAdjacency(community_edges)
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("degree"))
    singletons = volumes.select(
        F.col("community").alias("address"), "degree", "community"
    )
    return graph, materialize_as_table(
        singletons.join(graph.nodes.drop("partners"), "address")
    )


def query_wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The communities of wallets that trade mostly among themselves."""
    return wallet_communities(read_input(spark, data_dir, "trades"))
