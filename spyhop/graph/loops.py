"""Detection of circular trading that pairwise rules cannot catch."""

from collections.abc import Sequence
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    pandas_udf,
    sort_array,
    struct,
    xxhash64,
)

from spyhop.functions.money import total
from spyhop.graph.components import find_scc_edges
from spyhop.operators.trades import is_buy, explode_trade_legs
from spyhop.operators.wash import get_identified_trades
from spyhop.scale.joins import GroupAggregates
from spyhop.scale.lineage import materialize
from spyhop.scale.sieve import BloomFilter
from spyhop.schemas import CONTRACT, TOKEN_KEYS
from spyhop.sources.inputs import read_input

MAX_EDGES_PER_TASK = 50_000

TOKEN_MONTH_KEY = ("month", *TOKEN_KEYS)
COLLECTION_MONTH_KEY = ("month", CONTRACT)


def build_token_edges(trades: DataFrame) -> DataFrame:
    """Aggregate ``trades`` and ``usd`` by month, token, seller and buyer, excluding self-trades."""
    sales = get_identified_trades(trades).where(col("buyer") != col("seller"))
    grouped = sales.groupBy(*TOKEN_MONTH_KEY, "seller", "buyer")
    return grouped.agg(F.count("*").alias("trades"), total("amount_usd").alias("usd"))


def _filter_transit_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep edges whose endpoints each buy and sell within ``scope``, and add their degrees."""
    edges = materialize(edges)
    degrees = (
        explode_trade_legs(edges)
        .groupBy(*scope, "address")
        .agg(F.count("*").alias("degree"), count_if(is_buy()).alias("purchases"))
        .where(col("purchases").between(1, col("degree") - 1))
    )
    lookup = GroupAggregates(degrees.drop("purchases"), [*scope, "address"], "degree")
    for party in ("seller", "buyer"):
        edges = lookup.join(edges.withColumn("address", col(party)))
        edges = edges.withColumnRenamed("degree", f"{party}_degree").drop("address")
    return edges


def _label_edges_by_scc(sellers: Column, buyers: Column) -> Column:
    """Label each of a token's edges with its SCC's root wallet, or null if in none (Kosaraju)."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def label_edges(sellers, buyers) -> list[str | None]:
        successors, predecessors = {}, {}
        for seller, buyer in zip(sellers, buyers):
            successors.setdefault(seller, []).append(buyer)
            predecessors.setdefault(buyer, []).append(seller)
        postorder = []
        visited = set()
        stack = [(seller, False) for seller in successors]
        while stack:
            wallet, explored = stack.pop()
            if explored:
                postorder.append(wallet)
            elif wallet not in visited:
                visited.add(wallet)
                stack += [
                    (wallet, True),
                    *[(buyer, False) for buyer in successors.get(wallet, ())],
                ]
        roots = {}
        stack = [(wallet, wallet) for wallet in postorder]
        while stack:
            wallet, root = stack.pop()
            if wallet not in roots:
                roots[wallet] = root
                stack += [(seller, root) for seller in predecessors.get(wallet, ())]
        return [
            roots[s] if roots[s] == roots[b] else None for s, b in zip(sellers, buyers)
        ]

    @pandas_udf("array<string>")
    def label_edges_udf(sellers: pd.Series, buyers: pd.Series) -> pd.Series:
        return pd.Series(list(map(label_edges, sellers, buyers)), dtype=object)

    return label_edges_udf(sellers, buyers)


def token_trading_loops(
    trades: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find the strongly connected components (SCCs) of each token's monthly trade graph.

    Edges from a wallet that never buys the token, or to one that never sells it, are pruned first,
    which eliminates most tokens. Each token-month with at most ``max_edges_per_task`` remaining
    edges is processed in a single task. Larger ones, such as heavily traded editions, use a
    distributed join-based algorithm that gives the same result.
    """
    edges = build_token_edges(trades)
    edges = materialize(
        _filter_transit_edges(edges, TOKEN_MONTH_KEY).select(*edges.columns)
    )
    edge_counts = edges.groupBy(*TOKEN_MONTH_KEY).count()
    group_sizes = GroupAggregates(
        edge_counts.where(col("count") > 1), TOKEN_MONTH_KEY, "count"
    )
    edges_with_counts = group_sizes.join(edges)
    labelled_edges = (
        edges_with_counts.where(col("count") <= max_edges_per_task)
        .groupBy(*TOKEN_MONTH_KEY)
        .agg(collect_list(struct("seller", "buyer", "trades", "usd")).alias("arrow"))
        .withColumn(
            "loop", _label_edges_by_scc(col("arrow.seller"), col("arrow.buyer"))
        )
        .select(*TOKEN_MONTH_KEY, inline(arrays_zip("arrow", "loop")))
        .select(*TOKEN_MONTH_KEY, "arrow.*", "loop")
    )
    if group_sizes.largest > max_edges_per_task:
        endpoints = {
            endpoint: struct(*TOKEN_MONTH_KEY, col(party).alias("wallet"))
            for endpoint, party in (("src", "seller"), ("dst", "buyer"))
        }
        scc_edges = find_scc_edges(
            edges_with_counts.where(col("count") > max_edges_per_task).withColumns(
                endpoints
            )
        )
        scc_edges = scc_edges.withColumn("loop", col("loop.wallet"))
        labelled_edges = labelled_edges.unionByName(
            scc_edges.select(*labelled_edges.columns)
        )
    # Every wallet in an SCC sells within it, so the distinct sellers are exactly its members.
    return (
        labelled_edges.where(isnotnull("loop"))
        .groupBy(*TOKEN_MONTH_KEY, "loop")
        .agg(
            F.min("seller").alias("first_wallet"),
            count_distinct("seller").alias("wallets"),
            F.sum("trades").alias("trade_count"),
            F.sum("usd").alias("volume_usd"),
        )
        .drop("loop")
    )


def three_wallet_cycles(trades: DataFrame) -> DataFrame:
    """Find directed cycles of sales among three wallets within a collection and month."""
    token_edges = materialize(build_token_edges(_find_cycle_candidates(trades)))
    cycles = _find_canonical_cycles(
        token_edges.groupBy(*COLLECTION_MONTH_KEY, "seller", "buyer").agg(
            F.count("*").alias("tokens"),
            F.sum("trades").alias("trades"),
            F.sum("usd").alias("usd"),
        )
    )
    # A shared token must appear on all three legs, so start from the leg with the fewest tokens.
    legs = [col("legs")[index] for index in range(3)]
    for index, leg in enumerate(legs):
        leg_tokens = token_edges.select(
            *TOKEN_MONTH_KEY, "seller", "buyer", lit(True).alias(f"on_{index}")
        )
        join_keys = [
            *(TOKEN_MONTH_KEY if index else COLLECTION_MONTH_KEY),
            "seller",
            "buyer",
        ]
        cycles = cycles.withColumns({"seller": leg["seller"], "buyer": leg["buyer"]})
        cycles = cycles.join(leg_tokens, join_keys, "left")
    return (
        cycles.groupBy(*COLLECTION_MONTH_KEY, "wallets")
        .agg(
            F.max(sum(leg["trades"] for leg in legs)).alias("trade_count"),
            F.max(sum(leg["usd"] for leg in legs)).alias("volume_usd"),
            count_if(col("on_1") & col("on_2")).alias("shared_tokens"),
        )
        .select(
            *COLLECTION_MONTH_KEY,
            "wallets.*",
            "trade_count",
            "volume_usd",
            "shared_tokens",
        )
    )


def _find_cycle_candidates(trades: DataFrame) -> DataFrame:
    """Return all trades on a 3-cycle, plus a few false positives, shuffling only hashes."""
    sales = get_identified_trades(trades).where(col("buyer") != col("seller"))
    hash_cols = {"seller_hash": "seller", "buyer_hash": "buyer"}
    # Hash collisions only add false positives, unless the two endpoints of an edge collide.
    for salt in map(lit, count()):
        hash_exprs = {
            name: xxhash64(salt, *COLLECTION_MONTH_KEY, party)
            for name, party in hash_cols.items()
        }
        hashed = sales.withColumns(hash_exprs)
        if not hashed.where(col("seller_hash") == col("buyer_hash")).count():
            break
    triangles = _find_triangles(
        hashed.select(*hash_cols).toDF(*hash_cols.values()).distinct(), scope=()
    )
    legs = triangles.select(F.stack(lit(3), *"xyyzzx").alias(*hash_cols)).distinct()
    return (
        BloomFilter.of(legs, legs.columns)
        .keep(hashed, legs.columns)
        .select(*trades.columns)
    )


def _find_triangles(
    edges: DataFrame, scope: Sequence[str], leg_cols: Sequence[str] = ()
) -> DataFrame:
    """List each directed triangle ``x``, ``y``, ``z`` once.

    Any ``leg_cols`` are returned in the structs ``xy``, ``yz`` and ``zx``. Each triangle is
    enumerated only from its lowest-degree wallet (Suri and Vassilvitskii, 2011), which avoids
    generating all pairs of a hub's neighbours.
    """
    seller_rank, buyer_rank = (
        struct(f"{party}_degree", party) for party in ("seller", "buyer")
    )
    edge_attrs = [struct(*leg_cols).alias("leg")] if leg_cols else []
    edges = materialize(
        _filter_transit_edges(edges, scope).select(
            *scope,
            "seller",
            "buyer",
            *edge_attrs,
            (seller_rank < buyer_rank).alias("upward"),
        )
    )

    def alias_endpoints(
        df: DataFrame, seller_alias: str, buyer_alias: str
    ) -> DataFrame:
        aliases = {
            "seller": seller_alias,
            "buyer": buyer_alias,
            "leg": f"{seller_alias}{buyer_alias}",
        }
        df = df.drop("upward")
        return df.toDF(*[aliases.get(name, name) for name in df.columns])

    return (
        alias_endpoints(edges.where("upward"), "x", "y")
        .join(alias_endpoints(edges.where(~col("upward")), "z", "x"), [*scope, "x"])
        .join(alias_endpoints(edges, "y", "z"), [*scope, "y", "z"])
    )


def _find_canonical_cycles(edges: DataFrame) -> DataFrame:
    """List each directed triangle once, in canonical form.

    ``wallets`` is rotated to start at the smallest address and ``legs`` is sorted by token count.
    """
    rotations = [
        struct(
            *[
                col(wallet).alias(f"wallet_{suffix}")
                for wallet, suffix in zip(rotation, "abc")
            ]
        )
        for rotation in ("xyz", "yzx", "zxy")
    ]
    leg_cols = "tokens", "seller", "buyer", "trades", "usd"
    return _find_triangles(edges, COLLECTION_MONTH_KEY, leg_cols).select(
        *COLLECTION_MONTH_KEY,
        least(*rotations).alias("wallets"),
        sort_array(array("xy", "yz", "zx")).alias("legs"),
    )


def query_token_trading_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of wallets that trade a single token in a loop within a month."""
    return token_trading_loops(read_input(spark, data_dir, "trades"))


def query_three_wallet_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-wallet trading cycles within a collection and month."""
    return three_wallet_cycles(read_input(spark, data_dir, "trades"))
