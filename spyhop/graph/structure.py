"""Per-wallet metrics on the trade graph: blacklist distance, k-core membership and PageRank."""

from collections import defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, zeroifnull

from spyhop.functions.money import total
from spyhop.graph.chains import resolve_chain_endpoints
from spyhop.graph.edges import (
    PartitionedEdges,
    symmetrize_edges,
    build_trade_edges,
    get_wallet_pairs,
)
from spyhop.operators.blacklist import drop_blacklisted, flag_blacklisted
from spyhop.operators.trades import explode_trade_legs, build_wallet_encoder
from spyhop.scale.joins import join_group_aggregates, join_lookup, can_broadcast
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics
from spyhop.scale.ordered import order_within_groups, row_number
from spyhop.sources.inputs import read_inputs

# Compact the accumulated updates into one table at this interval to keep the query plan small.
_STEPS_PER_GATHER = 32


def blacklist_distance(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each wallet's nearest blacklisted wallet and hop count, breaking ties by lowest address.

    Chains of non-blacklisted degree-2 wallets are first contracted into single weighted edges. A
    multi-source shortest-path search then runs from all blacklisted wallets, and wallets inside a
    chain take the shorter of the paths through its two endpoints.
    """
    encoder = build_wallet_encoder(trades)
    wallets = encoder.table("address", "wallet")
    # Rank blacklisted wallets by address so that the rank can replace the address in tie-breaks.
    blacklisted = materialize_as_table(
        flag_blacklisted(wallets, blacklist, "wallet").where("listed")
    )
    blacklisted = (
        order_within_groups(blacklisted, ["listed"], ["wallet"])
        .add(source=row_number())
        .rows()
    )
    blacklisted = materialize_as_table(blacklisted)
    edges = symmetrize_edges(
        materialize_as_table(
            get_wallet_pairs(encoder.encode(trades, "buyer", "seller"))
        )
    )
    neighbours = array(F.min("counterparty"), F.max("counterparty")).alias("neighbours")
    chain_nodes = materialize_as_table(
        edges.groupBy("address")
        .agg(F.count("*").alias("degree"), neighbours)
        .where(col("degree") == 2)
        .join(blacklisted, "address", "left_anti")
    )
    chain_edges = chain_nodes.select(
        "address", explode("neighbours").alias("counterparty")
    )
    walks = resolve_chain_endpoints(chain_edges)
    # A wallet adjacent to an endpoint has one walk of length 1 to it, and one across the chain.
    chain_entries = walks.where(col("length") == 1).select(
        "address", col("end").alias("entry")
    )
    shortcuts = walks.join(chain_entries, chain_entries.columns).select(
        "entry", "end", col("length") + 1
    )
    weighted_edges = edges.withColumn("length", lit(1)).union(shortcuts)
    non_chain_paths = _find_shortest_paths(
        weighted_edges, blacklisted, closed=chain_nodes.select("address")
    )

    endpoint_paths = join_lookup(walks, non_chain_paths.toDF("end", "way"), ["end"])
    chain_paths = _select_shortest_paths(
        endpoint_paths.select("address", _extend_path("length"))
    )
    paths = non_chain_paths.unionByName(chain_paths).select("address", "way.*")
    sources = blacklisted.select("source", col("wallet").alias("nearest_listed"))
    distances = wallets.join(join_lookup(paths, sources, ["source"]), "address", "left")
    return distances.select(col("wallet").alias("address"), "hops", "nearest_listed")


def _extend_path(length_col: str) -> Column:
    return col("way").withField("hops", col("way.hops") + col(length_col)).alias("way")


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("address").agg(F.min("way").alias("way"))


def _find_shortest_paths(
    weighted_edges: DataFrame, sources: DataFrame, closed: DataFrame
) -> DataFrame:
    """Return each reachable wallet's shortest path as ``way``, avoiding ``closed`` wallets.

    Each iteration propagates and stores only the paths that improved.
    """
    initial_path = struct(lit(0).alias("hops"), "source")
    paths = sources.select("address", initial_path.alias("way"))
    with PartitionedEdges(weighted_edges) as edges:
        frontier = paths.join(edges.degrees, "address", "left_semi")
        for iteration in count(1):
            messages = edges.send(frontier).select(
                "counterparty", _extend_path("length")
            )
            candidates = _select_shortest_paths(messages.toDF("address", "way")).join(
                closed, "address", "left_anti"
            )
            not_improved = (col("address") == col("held")) & (
                col("way") >= col("held_way")
            )
            frontier, metrics = materialize_with_metrics(
                materialize_as_table,
                candidates.join(
                    paths.toDF("held", "held_way"), not_improved, "left_anti"
                ),
                wallets=F.count("*"),
            )
            if not metrics["wallets"]:
                return materialize_as_table(_select_shortest_paths(paths))
            paths = paths.unionByName(frontier)
            if iteration % _STEPS_PER_GATHER == 0:
                paths = materialize_as_table(_select_shortest_paths(paths))


def compute_k_core(trades: DataFrame, blacklist: DataFrame, k: int = 5) -> DataFrame:
    """Return the k-core: the largest set of wallets that each traded with at least ``k`` others in it.

    Wallets with a remaining degree below ``k`` are removed iteratively. Each iteration traverses
    only their edges and stores only the degrees that change. Once the remaining edges are few
    enough to broadcast, a single task finishes the peeling.
    """
    core_degree = col("core_partners")
    pruned_degree_sum = total("partners", where=core_degree < k)

    def get_latest_degrees(updates: DataFrame) -> DataFrame:
        return updates.groupBy("address", "partners").agg(
            F.min(core_degree).alias("core_partners")
        )

    with PartitionedEdges(build_trade_edges(trades)) as edges:
        degrees = edges.degrees.selectExpr("address", "degree AS partners")
        updated = degrees = degrees.withColumn("core_partners", col("partners"))
        remaining_endpoints, pruned_endpoints = degrees.agg(
            total("partners"), pruned_degree_sum
        ).first()
        for iteration in count(1):
            remaining_endpoints -= pruned_endpoints
            if not pruned_endpoints or can_broadcast(degrees, remaining_endpoints // 2):
                break
            decrements = (
                edges.send(updated.where(core_degree < k))
                .groupBy("counterparty")
                .count()
            )
            affected = degrees.join(decrements.toDF("address", "lost"), "address")
            updated, metrics = materialize_with_metrics(
                materialize_as_table,
                affected.groupBy("address", "partners", "lost")
                .agg(F.min(core_degree).alias("before"))
                .where(col("before") >= k)
                .selectExpr("address", "partners", "before - lost AS core_partners"),
                leaving=pruned_degree_sum,
            )
            degrees, pruned_endpoints = degrees.unionByName(updated), metrics["leaving"]
            if iteration % _STEPS_PER_GATHER == 0:
                degrees = materialize_as_table(
                    get_latest_degrees(degrees).where(core_degree >= k)
                )
        core = materialize_as_table(get_latest_degrees(degrees).where(core_degree >= k))
        if pruned_endpoints:
            core_edges = edges.send(core.select("address")).where(
                "address < counterparty"
            )
            core_edges = core_edges.join(
                core.selectExpr("address AS counterparty"), "counterparty"
            )
            core = core.drop("core_partners").join(
                _compute_k_core_local(core_edges, k), "address"
            )
        return flag_blacklisted(core, blacklist)


def _compute_k_core_local(edges: DataFrame, k: int) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def peel(batches):
        adjacency = defaultdict(set)
        for batch in batches:
            for src, dst in batch.itertuples(index=False):
                adjacency[src].add(dst)
                adjacency[dst].add(src)
        to_remove = [
            wallet for wallet, neighbours in adjacency.items() if len(neighbours) < k
        ]
        while to_remove:
            wallet = to_remove.pop()
            for neighbour in adjacency.pop(wallet):
                adjacency[neighbour].remove(wallet)
                if len(adjacency[neighbour]) == k - 1:
                    to_remove.append(neighbour)
        if adjacency:
            yield pd.DataFrame(
                [(wallet, len(neighbours)) for wallet, neighbours in adjacency.items()]
            )

    return edges.repartition(1).mapInPandas(peel, "address string, core_partners long")


def _build_spend_share_edges(payments: DataFrame) -> DataFrame:
    """Build buyer-to-seller edges weighted by the seller's ``share`` of the buyer's USD spend."""
    buyer_totals = payments.groupBy("buyer").agg(
        F.sum("usd").alias("spent"), F.count("*").alias("sellers")
    )
    return join_group_aggregates(payments, buyer_totals, ["buyer"], "sellers").select(
        col("buyer").alias("address"),
        col("seller").alias("counterparty"),
        (col("usd") / col("spent")).alias("share"),
    )


def wallet_pagerank(
    trades: DataFrame, blacklist: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for non-blacklisted wallets over USD-weighted buyer-to-seller edges.

    Dangling nodes (wallets with no purchases) distribute their score uniformly over all wallets.
    """
    paid_trades = trades.where(
        (col("buyer") != col("seller")) & (col("amount_usd") > 0)
    )
    encoder = build_wallet_encoder(paid_trades, blacklist)
    paid_trades = encoder.encode(paid_trades, "buyer", "seller")
    blacklisted = encoder.encode(blacklist, "participant")
    payments = paid_trades.groupBy("buyer", "seller").agg(
        F.sum("amount_usd").alias("usd")
    )
    payments = materialize_as_table(
        drop_blacklisted(payments, blacklisted, "buyer", "seller", count_in=paid_trades)
    )
    wallets = explode_trade_legs(payments).select("address").distinct()
    wallets, metrics = materialize_with_metrics(
        materialize_as_table, wallets, wallets=F.count("*")
    )
    num_wallets = max(metrics["wallets"], 1)

    # A wallet's score is the sum of its incoming contributions, if any, plus a uniform base score.
    incoming = wallets.withColumn("earned", lit(0.0))
    base_score = 1 / num_wallets
    with PartitionedEdges(_build_spend_share_edges(payments)) as edges:
        for _ in range(iterations):
            contribution = damping * col("share") * (zeroifnull("earned") + base_score)
            incoming, metrics = materialize_with_metrics(
                materialize_as_table,
                edges.send(incoming, "left")
                .groupBy(col("counterparty").alias("address"))
                .agg(F.sum(contribution).alias("earned")),
                earned=total("earned"),
            )
            # Scores sum to one, so redistribute the teleport and dangling mass uniformly.
            base_score = (1 - metrics["earned"]) / num_wallets
    score = (zeroifnull("earned") + base_score).alias("score")
    scores = wallets.join(incoming, "address", "left").select("address", score)
    return encoder.decode(scores, "address")


def query_blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each wallet to the nearest blacklisted wallet."""
    return blacklist_distance(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_trading_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-core: wallets that each trade with at least five other wallets in the core."""
    return compute_k_core(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_wallet_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets by PageRank over the USD-weighted payment graph."""
    return wallet_pagerank(*read_inputs(spark, data_dir, "trades", "blacklist"))
